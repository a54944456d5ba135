"""Running computations per key that stay parallel when one key dominates.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task; with a counterparty holding a large share of all scans that task
becomes the whole job.  These helpers cut each key's history into ordered
buckets (ranges of the ordering column), compute the running value inside each
(key, bucket) in parallel, and add a carry computed from a small per-bucket
summary table.  The result equals the single-window computation exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the whole table per bucket, about; a key's share of a bucket is never more.
BUCKET_ROWS = 100_000


def bucket_width(rows: DataFrame, order_col: str = "seq", bucket_rows: int = BUCKET_ROWS) -> int:
    """The width of ranges of ``order_col`` that hold about ``bucket_rows`` rows each."""
    low, high, n = rows.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    return max(1, (high - low + 1) * bucket_rows // n) if n else 1


def seq_bucket(c: Column, width: int) -> Column:
    """The range of ``width`` that a value is in; integer division, exact for any long."""
    size = F.lit(width).cast("bigint")
    return F.call_function("div", c - F.pmod(c, size), size)


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    return F.date_trunc(unit, ts)


def running_sum(df: DataFrame, keys: list[str], bucket: str, order: list, value: str,
                out: str) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one."""
    w_local = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local", F.sum(value).over(w_local))
    summary = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bsum"))
    w_s = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, F.coalesce(F.sum("_bsum").over(w_s), F.lit(0)).alias("_carry"))
    return (local.join(summary, [*keys, bucket], "inner")
            .withColumn(out, F.col("_carry") + F.col("_local")).drop("_carry", "_local"))


def reset_streak(df: DataFrame, keys: list[str], bucket: str, order: list, flag: str,
                 out: str) -> DataFrame:
    """``out`` = number of consecutive rows with ``flag`` true ending at this row (0 when false).

    Per key, rows are numbered globally; the streak is the row's number minus the
    number of the last row with ``flag`` false at or before it.
    """
    w_local = Window.partitionBy(*keys, bucket).orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (df.withColumn("_p", F.row_number().over(w_local))
               .withColumn("_lc", F.max(F.when(~F.col(flag), F.col("_p"))).over(w_run)))
    # Per bucket: row count and local position of its last row with the flag false.
    summary = local.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_lc").alias("_last_clean_pos"))
    w_all = Window.partitionBy(*keys).orderBy(bucket)
    summary = (summary
               .withColumn("_cum", F.sum("_n").over(w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_start", F.col("_cum") - F.col("_n"))
               .withColumn("_clean_global", F.when(F.col("_last_clean_pos").isNotNull(),
                                                   F.col("_start") + F.col("_last_clean_pos")))
               .withColumn("_clean_before", F.max("_clean_global").over(
                   w_all.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, bucket, "_start", "_clean_before"))
    j = local.join(summary, [*keys, bucket], "inner")
    pos = F.col("_start") + F.col("_p")
    last_clean = F.coalesce(F.col("_start") + F.col("_lc"), F.col("_clean_before"), F.lit(0))
    return j.withColumn(out, (pos - last_clean).cast("bigint")).drop(
        "_p", "_lc", "_start", "_clean_before")
