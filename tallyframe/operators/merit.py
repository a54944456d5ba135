"""Counterparty merit: rewards, escalating streak penalties, price penalties and manual changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import policy
from tallyframe.functions.running import bucket_width, reset_streak, running_sum, seq_bucket, time_bucket
from tallyframe.operators.ingest import DOCUMENT_LOG_SQL

def scans(log: DataFrame) -> DataFrame:
    """Every parsed response, repeated documents included: the unit that merit counts."""
    return log.filter(F.col("outcome") == F.lit(policy.PARSED)).select(
        "seq", "entity_id", "entity_name", "is_error", "processed_at")


def entity_registry(log: DataFrame) -> DataFrame:
    """One row per exact counterparty name on a parsed response, id = first seq carrying it."""
    first = scans(log).groupBy("entity_name").agg(
        F.min_by(F.struct("seq", "processed_at"), "seq").alias("_f"))
    return first.select(F.col("_f.seq").alias("id"), F.col("entity_name").alias("name"),
                        F.col("_f.processed_at").alias("first_seen_at"),
                        F.lit(policy.START_MERIT).cast("bigint").alias("merit"),
                        F.lit(policy.START_STREAK).cast("bigint").alias("streak"))


def error_streak(log: DataFrame, width: int | None = None) -> DataFrame:
    """Consecutive low-confidence scans per counterparty, reset by a clean scan, in seq order."""
    s = scans(log)
    s = s.withColumn("_b", seq_bucket(F.col("seq"), width or bucket_width(log)))
    out = reset_streak(s, ["entity_name"], "_b", ["seq"], "is_error", "streak")
    return out.select("seq", "entity_id", "entity_name", "is_error", "streak", "processed_at")


# Penalty by position in an error streak (1, 2, 3, 4, then 5 or more), as positive points.
STREAK_PENALTY_BY_POSITION = policy.STREAK_PENALTIES


def penalty_for(streak):
    """Penalty ladder by position in the error streak."""
    p = policy.STREAK_PENALTIES
    expr = F.when(streak == 1, F.lit(-p[0]))
    for n in range(2, len(p)):
        expr = expr.when(streak == n, F.lit(-p[n - 1]))
    return expr.otherwise(F.lit(-p[-1])).cast("bigint")


def streak_penalty(streaks: DataFrame) -> DataFrame:
    errors = streaks.filter("is_error")
    reason = F.concat(F.lit(policy.STREAK_REASON_PREFIX), F.col("streak").cast("string"), F.lit(")"))
    return errors.select("seq", "entity_id", "streak", penalty_for(F.col("streak")).alias("change"),
                         reason.alias("reason"), F.col("processed_at").alias("timestamp"))


def reward_events(log: DataFrame) -> DataFrame:
    return scans(log).select(
        "seq", F.lit(policy.STEP_REWARD).alias("step"), F.lit(0).alias("line_no"), "entity_id",
        "entity_name", F.lit(policy.REWARD).cast("bigint").alias("change"),
        F.lit(policy.REWARD_REASON).alias("reason"), F.col("processed_at").alias("timestamp"))


def streak_events(streaks: DataFrame) -> DataFrame:
    errors = streaks.filter("is_error")
    reason = F.concat(F.lit(policy.STREAK_REASON_PREFIX), F.col("streak").cast("string"), F.lit(")"))
    return errors.select(
        "seq", F.lit(policy.STEP_STREAK).alias("step"), F.lit(0).alias("line_no"), "entity_id",
        "entity_name", penalty_for(F.col("streak")).alias("change"), reason.alias("reason"),
        F.col("processed_at").alias("timestamp"))


def price_events(penalties: DataFrame) -> DataFrame:
    return penalties.select(
        "seq", F.lit(policy.STEP_PRICE).alias("step"), "line_no", "entity_id",
        F.col("vendor_name").alias("entity_name"), "change", "reason", "timestamp")


def manual_events(adjustments: DataFrame, registry: DataFrame) -> DataFrame:
    """Manual changes, attached to the entity with exactly that name (null when none)."""
    ids = registry.select(F.col("name").alias("entity_name"), F.col("id").alias("entity_id"))
    return adjustments.join(ids, "entity_name", "left").select(
        "seq", F.lit(policy.STEP_MANUAL).alias("step"), F.lit(0).alias("line_no"), "entity_id",
        "entity_name", F.col("change").cast("bigint").alias("change"), "reason",
        F.col("processed_at").alias("timestamp"))


def merit_events(log: DataFrame, streaks: DataFrame, penalties: DataFrame,
                 adjustments: DataFrame, registry: DataFrame) -> DataFrame:
    """Append-only log of every merit change; arrival order is (seq, step, line_no)."""
    parts = [reward_events(log), streak_events(streaks), price_events(penalties),
             manual_events(adjustments, registry)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("seq").cast("bigint"), F.col("step").cast("int"),
                      F.col("line_no").cast("int"), F.col("entity_id").cast("bigint"),
                      "entity_name", "change", "reason", "timestamp")


def current_streak(streaks: DataFrame) -> DataFrame:
    return streaks.groupBy("entity_name").agg(F.max_by("streak", "seq").alias("streak"))


def merit_update(registry: DataFrame, events: DataFrame, streaks: DataFrame) -> DataFrame:
    """Per entity: 100 plus the sum of its events' changes, and its current error streak."""
    totals = events.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.sum("change").alias("_sum"))
    cur = current_streak(streaks).withColumnRenamed("entity_name", "name")
    r = registry.select(F.col("id").alias("entity_id"), "name")
    return (r.join(totals, "entity_id", "left").join(cur, "name", "left")
            .select("entity_id", "name",
                    (F.lit(policy.START_MERIT) + F.coalesce(F.col("_sum"), F.lit(0))).cast("bigint").alias("merit"),
                    F.coalesce(F.col("streak"), F.lit(0)).cast("bigint").alias("streak")))


def merit_trend(events: DataFrame, registry: DataFrame, unit: str = "hour") -> DataFrame:
    """Running merit per entity after each event, ordered by (timestamp, seq, step, line_no)."""
    e = events.filter(F.col("entity_id").isNotNull())
    e = e.withColumn("_b", time_bucket(F.col("timestamp"), unit))
    out = running_sum(e, ["entity_id"], "_b", ["timestamp", "seq", "step", "line_no"], "change", "_run")
    names = registry.select(F.col("id").alias("entity_id"), "name")
    return out.join(names, "entity_id", "inner").select(
        "seq", "step", "line_no", "name", "change", "timestamp",
        (F.lit(policy.START_MERIT) + F.col("_run")).cast("bigint").alias("cumulative_merit"))


def merit_audit_trail(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Each change with its counterparty's name, newest first; unknown names drop out."""
    names = registry.select(F.col("id").alias("entity_id"), "name")
    return (events.join(names, "entity_id", "inner")
            .select("name", "change", "reason", "timestamp", "seq", "step", "line_no")
            .orderBy(F.desc("timestamp"), F.desc("seq"), F.desc("step"), F.desc("line_no")))


def entity_error_profile(streaks: DataFrame) -> DataFrame:
    return streaks.groupBy("entity_id", "entity_name").agg(
        F.count(F.lit(1)).alias("scans"), F.count_if("is_error").alias("errors"),
        F.max("streak").alias("longest_streak"),
        F.max_by("streak", "seq").alias("current_streak")).select(
        "entity_id", "entity_name", "scans", "errors",
        (F.col("errors") / F.col("scans")).cast("double").alias("error_rate"),
        F.col("longest_streak").cast("bigint"), F.col("current_streak").cast("bigint"))


def merit_balance_asof(registry: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Merit of each entity registered by ``as_of``, from events logged up to then."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    totals = events.filter(F.col("entity_id").isNotNull() & (F.col("timestamp") <= cutoff)) \
        .groupBy("entity_id").agg(F.sum("change").alias("_sum"))
    r = registry.filter(F.col("first_seen_at") <= cutoff).select(F.col("id").alias("entity_id"), "name")
    return r.join(totals, "entity_id", "left").select(
        "entity_id", "name",
        (F.lit(policy.START_MERIT) + F.coalesce(F.col("_sum"), F.lit(0))).cast("bigint").alias("merit"))


def monthly_merit_change(events: DataFrame) -> DataFrame:
    """Per entity and month: net change, event count and merit at month end."""
    e = events.filter(F.col("entity_id").isNotNull())
    monthly = e.groupBy("entity_id", F.trunc("timestamp", "month").alias("month")).agg(
        F.sum("change").alias("net_change"), F.count(F.lit(1)).alias("events"))
    w = (Window.partitionBy("entity_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("entity_id", "month", F.col("net_change").cast("bigint"), "events",
                          (F.lit(policy.START_MERIT) + F.sum("net_change").over(w)).cast("bigint").alias("merit_end"))


def merit_leaderboard(scores: DataFrame, size: int = 10) -> DataFrame:
    """Top and bottom ``size`` entities by merit, ties to the smaller entity id."""
    top = scores.orderBy(F.desc("merit"), F.asc("entity_id")).limit(size)
    bottom = scores.orderBy(F.asc("merit"), F.asc("entity_id")).limit(size)
    wt = Window.orderBy(F.desc("merit"), F.asc("entity_id"))
    wb = Window.orderBy(F.asc("merit"), F.asc("entity_id"))
    return (top.select(F.lit("top").alias("board"), F.row_number().over(wt).alias("rank"),
                       "entity_id", "name", "merit")
            .unionByName(bottom.select(F.lit("bottom").alias("board"),
                                       F.row_number().over(wb).alias("rank"),
                                       "entity_id", "name", "merit")))


# Reference SQL (DuckDB dialect), built on the document log of the ingest reference SQL.
ENTITY_REGISTRY_SQL = DOCUMENT_LOG_SQL + """
SELECT CAST(min(seq) AS BIGINT) AS id, entity_name AS name, arg_min(processed_at, seq) AS first_seen_at,
       CAST(100 AS BIGINT) AS merit, CAST(0 AS BIGINT) AS streak
FROM d WHERE outcome = 'parsed' GROUP BY entity_name
"""

_STREAKS_SQL = DOCUMENT_LOG_SQL + """
, s AS (
  SELECT seq, entity_id, entity_name, is_error, processed_at,
         sum(CASE WHEN is_error THEN 0 ELSE 1 END) OVER (PARTITION BY entity_name ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM d WHERE outcome = 'parsed'),
es AS (
  SELECT seq, CAST(entity_id AS BIGINT) AS entity_id, entity_name, is_error, processed_at,
         CAST(CASE WHEN is_error THEN sum(CASE WHEN is_error THEN 1 ELSE 0 END) OVER (
             PARTITION BY entity_name, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE 0 END AS BIGINT) AS streak
  FROM s)
"""

ERROR_STREAK_SQL = _STREAKS_SQL + """
SELECT seq, entity_id, entity_name, is_error, streak FROM es
"""

STREAK_PENALTY_SQL = _STREAKS_SQL + """
SELECT seq, entity_id, streak,
       CAST(CASE streak WHEN 1 THEN -1 WHEN 2 THEN -2 WHEN 3 THEN -2 WHEN 4 THEN -3 ELSE -5 END AS BIGINT) AS change,
       'Administrative error (Streak ' || CAST(streak AS VARCHAR) || ')' AS reason, processed_at AS timestamp
FROM es WHERE is_error
"""

ENTITY_ERROR_PROFILE_SQL = _STREAKS_SQL + """
SELECT entity_id, entity_name, CAST(count(*) AS BIGINT) AS scans,
       CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE is_error) AS DOUBLE) / count(*) AS error_rate,
       CAST(max(streak) AS BIGINT) AS longest_streak, CAST(arg_max(streak, seq) AS BIGINT) AS current_streak
FROM es GROUP BY entity_id, entity_name
"""
