"""Tables that micro-batches write and read."""

from pyspark.sql import functions as F

from tallyframe.streaming import state


def test_written_rows_come_back_without_the_steps_that_made_them(spark, tmp_path):
    rows = spark.range(10).withColumn("twice", F.col("id") * 2).filter("twice > 4")
    back = state.written_output(rows, str(tmp_path), "numbers", 3)
    assert back.dtypes == rows.dtypes and back.count() == 7
    plan = back._jdf.queryExecution().analyzed().toString()
    assert "Filter" not in plan and "Range" not in plan


def test_a_table_that_no_batch_wrote_is_empty(spark, tmp_path):
    from tallyframe.streaming.ledger_stream import LAST_PRICE
    assert state.read_state(spark, str(tmp_path), "last_price", LAST_PRICE, 0).collect() == []
    assert state.read_output(spark, str(tmp_path), "last_price", LAST_PRICE).columns == [*LAST_PRICE.names, "batch_id"]
