"""Price fairness on received invoices, price penalties and the market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import policy
from tallyframe.functions.money import mean_half_up
from tallyframe.functions.running import bucket_width, seq_bucket
from tallyframe.operators.ingest import document_lines

DEC = "decimal(18,4)"


def received_price_lines(log: DataFrame) -> DataFrame:
    """Lines of stored received invoices with an item name; the vendor is the document's entity."""
    lines = document_lines(log, (policy.INVOICE_RECEIVED,))
    return lines.filter(F.col("item_name").isNotNull()).select(
        "seq", "line_no", F.col("entity_name").alias("vendor_name"), "entity_id", "item_name",
        "price", "processed_at", "doc_date")


def previous_price(lines: DataFrame, width: int) -> DataFrame:
    """Attach the previous line's price per (vendor, item) in (seq, line_no) order.

    Lines are split into seq-range buckets so a dominant (vendor, item) pair is
    spread over many tasks: the previous line inside a bucket comes from a local
    window, and the first line of a bucket takes the last line of the nearest
    earlier bucket from a small per-bucket summary.
    """
    keys = ["vendor_name", "item_name"]
    b = lines.withColumn("_b", seq_bucket(F.col("seq"), width))
    w = Window.partitionBy(*keys, "_b").orderBy("seq", "line_no")
    b = (b.withColumn("_rn", F.row_number().over(w))
          .withColumn("_prev", F.lag("price").over(w)))
    last = b.groupBy(*keys, "_b").agg(F.max_by("price", F.struct("seq", "line_no")).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    last = last.select(*keys, "_b", F.lag("_last").over(ws).alias("_carry"),
                       (F.row_number().over(ws) == 1).alias("_first_bucket"))
    j = b.join(last, [*keys, "_b"], "inner")
    repeat = ~((F.col("_rn") == 1) & F.col("_first_bucket"))
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return j.filter(repeat).withColumn("last_price", prev).drop("_b", "_rn", "_prev", "_carry", "_first_bucket")


def rate_at(lines: DataFrame, rates: DataFrame, log: DataFrame) -> DataFrame:
    """As-of lookup: the rate of the latest feed row fetched at or before each line's time.

    Feed rows become validity intervals ``[fetched_at, next fetched_at)`` in
    (fetched_at, seq) order; ties give empty intervals, so the larger seq wins.
    Each interval is expanded over the hours it spans, and lines join on their
    hour and keep the one interval containing their time.  The expanded table
    grows with the calendar span and the feed, not with the number of lines,
    and each line meets about one candidate, so a busy hour adds no pairs.  The last
    interval ends with the latest ``processed_at`` of ``log``.
    Lines before the first feed row take the default rate.
    """
    order = Window.orderBy("fetched_at", "seq")
    # The feed is ordered once as a whole: its size follows elapsed time (one or two
    # fetches a day), not document volume.
    iv = rates.select("fetched_at", "seq", "rate",
                      F.lead("fetched_at").over(order).alias("_end"))
    horizon = log.agg(F.max("processed_at").alias("_max"))
    iv = iv.join(F.broadcast(horizon), F.lit(True), "inner")
    last_hour = F.date_trunc("hour", F.greatest(
        F.coalesce(F.col("_end"), F.col("_max")), F.col("fetched_at")))
    hours = iv.select(
        F.col("fetched_at").alias("_start"), "_end", "rate",
        F.explode(F.sequence(F.date_trunc("hour", F.col("fetched_at")), last_hour,
                             F.expr("INTERVAL 1 HOUR"))).alias("_hour"))
    l = lines.withColumn("_hour", F.date_trunc("hour", F.col("processed_at")))
    cand = hours.filter(F.col("_end").isNull() | (F.col("_start") < F.col("_end")))
    # Intervals do not overlap, so a line meets one at most and the join adds no rows.
    cand = cand.select(F.col("_hour").alias("_of"), "_start", "_end", F.col("rate").alias("_rate"))
    out = l.join(cand, (F.col("_hour") == F.col("_of")) & (F.col("_start") <= F.col("processed_at"))
                 & (F.col("_end").isNull() | (F.col("processed_at") < F.col("_end"))), "left")
    return out.withColumn("inflation", F.coalesce(F.col("_rate"),
                                                  F.lit(policy.DEFAULT_INFLATION).cast(DEC))) \
        .drop("_hour", "_of", "_start", "_end", "_rate")


def _rate_text(rate):
    s = F.regexp_replace(rate.cast("string"), "0+$", "")
    return F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)


def price_fairness(log: DataFrame, rates: DataFrame, width: int | None = None) -> DataFrame:
    """Every repeat price per (vendor, item) judged against twice the inflation rate of its time."""
    return judge(previous_price(received_price_lines(log), width or bucket_width(log)), rates, log)


def judge(repeats: DataFrame, rates: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Verdict for lines carrying ``last_price`` and ``price``, at the rate of their time.

    ``log`` is a table with the latest ``processed_at`` of the lines that is cheaper to read than they are.
    """
    rep = rate_at(repeats, rates, repeats if log is None else log)
    last, new, infl = F.col("last_price"), F.col("price"), F.col("inflation")
    ok = last.isNotNull() & new.isNotNull() & (last != F.lit(0))
    # pct > m * inflation  <=>  (new - last) * (100 / m) > inflation * last  (for last > 0),
    # compared in exact decimals: DECIMAL(18,4) * DECIMAL(18,4) fits DECIMAL(37,8).
    scaled_rise = (new - last) * F.lit(100 // policy.INFLATION_MULTIPLIER)
    bound = infl * last
    unfair = F.when(last > 0, scaled_rise > bound).otherwise(scaled_rise < bound)
    pct_dec = F.try_divide((new - last) * F.lit(100), last)
    pct = F.when(ok, pct_dec)
    is_fair = F.when(ok, ~unfair)
    reason = (F.when(is_fair, F.lit(policy.FAIR_REASON))
              .when(~is_fair, F.concat(F.lit(policy.UNFAIR_REASON_PREFIX),
                                       F.bround(pct_dec, 1).cast("decimal(38,1)").cast("string"),
                                       F.lit("% vs "), _rate_text(infl), F.lit("% inflation"))))
    return rep.select("seq", "line_no", "vendor_name", "item_name", "last_price",
                      F.col("price").alias("new_price"), "inflation",
                      pct.cast("double").alias("pct"), is_fair.alias("is_fair"),
                      reason.alias("reason"), "entity_id", "processed_at")


FAIRNESS_COLUMNS = ["seq", "line_no", "vendor_name", "item_name", "last_price", "new_price",
                    "inflation", "pct", "is_fair", "reason"]


def price_penalty(fairness: DataFrame) -> DataFrame:
    """A five-point deduction for the vendor per unfair price."""
    return fairness.filter(F.col("is_fair") == F.lit(False)).select(
        "seq", "line_no", "entity_id", "vendor_name",
        F.lit(-policy.PRICE_PENALTY).cast("bigint").alias("change"), "reason",
        F.col("processed_at").alias("timestamp"))


def vendor_price_summary(fairness: DataFrame) -> DataFrame:
    return fairness.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.count("is_fair").alias("judged"),
        F.count_if(F.col("is_fair") == F.lit(False)).alias("unfair"),
        F.max("pct").alias("max_pct")).withColumn(
        "penalty_points", (F.col("unfair") * F.lit(-policy.PRICE_PENALTY)).cast("bigint"))


def market_index(log: DataFrame) -> DataFrame:
    """Per item on received invoices: unweighted mean unit price and latest invoice date."""
    return mean_prices(received_price_lines(log))


def mean_prices(lines: DataFrame) -> DataFrame:
    """The market index of the items on ``lines(item_name, price, doc_date)``."""
    return lines.groupBy("item_name").agg(
        F.sum("price").alias("_sum"), F.count("price").alias("_n"),
        F.max("doc_date").alias("last_updated")).select(
        "item_name", mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_price"), "last_updated")


def market_index_monthly(log: DataFrame) -> DataFrame:
    lines = received_price_lines(log)
    return lines.groupBy("item_name", F.trunc("processed_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("_sum"), F.count("price").alias("_n"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price")).select(
        "item_name", "month", "lines", mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_price"),
        "min_price", "max_price")
