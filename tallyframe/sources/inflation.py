"""Stored responses of the inflation-rate service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import payload as P
from tallyframe.functions import policy

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def inflation_rate(feed: DataFrame) -> DataFrame:
    """The top-level numeric ``rate`` of each response, else the 4.0 percent default.

    A body is usable only when it is exactly one JSON object whose ``rate`` is a
    JSON number; strings, booleans, nulls, nested rates, arrays and error pages
    fall back to the default.
    """
    P.accept_repeated_keys(feed.sparkSession)
    text = F.regexp_replace(F.col("body"), "\\A[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z", "")
    w = P.single_value(text)
    v = F.when(P.first_char(text) == F.lit("{"), F.try_variant_get(w, "$[0]", "variant"))
    rate_v = F.try_variant_get(v, "$.rate", "variant")
    rate = F.when(rate_v.isNotNull() & ~F.is_variant_null(rate_v)
                  & P.number_kind_ok(rate_v), P.to_decimal(rate_v))
    return feed.select("seq", "fetched_at", rate.alias("_rate")).select(
        "seq", "fetched_at",
        F.coalesce(F.col("_rate"), F.lit(policy.DEFAULT_INFLATION).cast("decimal(18,4)")).alias("rate"),
        F.col("_rate").isNotNull().alias("usable"))


# Reference SQL (DuckDB dialect, over tables registered under their names), used by tests.
INFLATION_RATE_SQL = """
WITH b AS (
  SELECT seq, fetched_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.rate') AS DECIMAL(18,4)) END AS r
  FROM inflation_feed)
SELECT seq, fetched_at, COALESCE(r, CAST(4.0 AS DECIMAL(18,4))) AS rate, r IS NOT NULL AS usable FROM b
"""
