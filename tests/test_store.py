"""The ledger's pointer, and exposure amounts that are rounded once."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.reports import _exposure
from tallyframe.sources.store import read_current, read_table, write_current, write_earlier, write_table


def test_latest_pointer_counts_and_a_broken_one_is_no_empty_ledger(spark, tmp_path):
    root = str(tmp_path / "ledger")
    assert read_current(spark, root) is None
    write_current(spark, root, "v-1")
    write_current(spark, root, "v-2")
    assert read_current(spark, root) == "v-2"
    for name in os.listdir(f"{root}/current"):
        if name.endswith(".parquet"):
            with open(f"{root}/current/{name}", "wb") as file:
                file.write(b"broken")
    with pytest.raises(Exception):
        read_current(spark, root)


def test_changed_rows_replace_earlier_ones_and_filters_reach_the_first_layer(spark, tmp_path):
    layers = [[("Nut", 1), ("Bolt", 2), (None, 3)], [("Nut", 4), ("Cap", 5)], [("Nut", 6), (None, 7)]]
    folders = [str(tmp_path / f"v-{i}") for i in range(3)]
    for folder, rows in zip(folders, layers):
        write_table(spark.createDataFrame(rows, "item_name string, avg_price int").withColumn("last_updated", F.current_date()), folder, "market_index")
    write_earlier(spark, folders[-1], folders[:-1])
    table = read_table(spark, folders[-1], "market_index")
    assert {(r.item_name, int(r.avg_price)) for r in table.collect()} == {("Nut", 6), ("Bolt", 2), (None, 7), ("Cap", 5)} and table.count() == 4
    expensive = table.filter("avg_price > 5")
    assert {r.item_name for r in expensive.collect()} == {"Nut", None}
    assert "GreaterThan(avg_price" in expensive._jdf.queryExecution().executedPlan().toString()


def test_exposure_is_rounded_once(spark):
    row = spark.createDataFrame([(Decimal("0.0999"), Decimal("0.0005"))], "qty decimal(18,4), price decimal(18,4)")
    got = row.select(_exposure(F.col("qty"), F.lit(0).cast("decimal(38,4)"), F.col("price")).alias("x")).first().x
    assert got == Decimal("0.0000")
