"""Shared ledger tables are reused only while the inputs are unchanged."""

from __future__ import annotations

import datetime
import json
import os

from tallyframe.plans.ledger import ADJUSTMENT_SCHEMA, Ledger, _fingerprint
from tallyframe.sources.inflation import FEED_SCHEMA
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA


def _write(spark, folder, seqs, mode="overwrite"):
    rows = [(s, f"u/{s}.png", datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=s),
             json.dumps({"id": f"I{s}", "type": "inv_sent", "client_name": "Acme",
                         "items": [{"name": "bolt", "qty": 1, "price": 2}]})) for s in seqs]
    spark.createDataFrame(rows, EXTRACTIONS_SCHEMA).write.mode(mode).parquet(f"{folder}/extractions.parquet")


def test_fingerprint_follows_inputs(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, [1, 2])
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{folder}/inflation_feed.parquet")
    spark.createDataFrame([], ADJUSTMENT_SCHEMA).write.parquet(f"{folder}/merit_adjustments.parquet")
    paths = [f"{folder}/extractions.parquet", f"{folder}/inflation_feed.parquet", f"{folder}/merit_adjustments.parquet"]
    a = _fingerprint(spark, paths, "")
    assert a == _fingerprint(spark, paths, "")
    assert a != _fingerprint(spark, paths, "bucket_width=1")
    first = Ledger.from_folder(spark, folder).log.count()
    _write(spark, folder, [3], mode="append")
    assert _fingerprint(spark, paths, "") != a
    assert Ledger.from_folder(spark, folder).log.count() == first + 1


def test_a_file_replaced_by_one_of_equal_size_is_noticed(spark, tmp_path):
    inner = tmp_path / "extractions.parquet" / "part=1"
    inner.mkdir(parents=True)
    (inner / "a.parquet").write_bytes(b"one")
    before = _fingerprint(spark, [str(tmp_path / "extractions.parquet"), str(tmp_path / "none")], "")
    assert before == _fingerprint(spark, [str(tmp_path / "extractions.parquet"), str(tmp_path / "none")], "")
    (inner / "a.parquet").write_bytes(b"two")
    os.utime(inner / "a.parquet", (5, 5))
    assert before != _fingerprint(spark, [str(tmp_path / "extractions.parquet"), str(tmp_path / "none")], "")
