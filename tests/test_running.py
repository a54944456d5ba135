"""Ranges that split one party's history over several tasks."""

from pyspark.sql import functions as F

from tallyframe.functions.running import bucket_width, seq_bucket


def test_ranges_follow_the_numbering(spark):
    for step in (1, 10**14):  # numbered one by one, or by time
        rows = spark.range(1000).select((F.col("id") * step).alias("seq"))
        width = bucket_width(rows, bucket_rows=100)
        sizes = [r["count"] for r in rows.groupBy(seq_bucket(F.col("seq"), width)).count().collect()]
        assert 10 <= len(sizes) <= 11 and max(sizes) <= 101
    assert bucket_width(rows.limit(0)) == 1


def test_ranges_are_exact_for_any_long(spark):
    rows = spark.createDataFrame([(-1,), (0,), (2**62 + 1,)], "seq long")
    assert [r[0] for r in rows.select(seq_bucket(F.col("seq"), 2)).collect()] == [-1, 0, 2**61]
