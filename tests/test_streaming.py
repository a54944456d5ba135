"""Streams over hand-built micro-batches, with a restart, equal the batch results.

All documents below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os

from tallyframe.plans.ledger import Ledger
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA
from tallyframe.streaming import ledger_stream, matching_state, merit_state

BASE = datetime.datetime(2024, 5, 1)


def _row(seq, doc_id, doc_type, items, name="Acme", conf=None):
    doc = {"id": doc_id, "type": doc_type, "client_name": name,
           "items": [{"name": n, "qty": q, "price": p} for n, q, p in items]}
    if conf is not None:
        doc["confidence_score"] = conf
    return (seq, f"uploads/s{seq}.png", BASE + datetime.timedelta(hours=seq), json.dumps(doc))


BATCHES = [
    [_row(1, "INV-1", "inv_sent", [("bolt", 10, 2.0), ("nut", 5, 1.0)], conf=80),
     _row(2, "INV-2", "inv_sent", [("bolt", 4, 2.5)], conf=70),
     _row(3, "REC-1", "rec_sent", [("bolt", 6, 2.0)])],
    [_row(3, "REC-1", "rec_sent", [("bolt", 6, 2.0)]),            # re-delivered copy
     _row(4, "REC-2", "rec_sent", [("bolt", 7, 2.0), ("nut", 5, 1.0)], conf=50),
     _row(5, "INV-1", "inv_sent", [("bolt", 99, 9.0)], conf=40),   # a later version, not stored
     (6, "uploads/s6.png", BASE, "not json")],
    [_row(7, "REC-3", "rec_sent", [("bolt", 1, 2.5), ("gear", 1, 9.0)], name="Other"),
     _row(8, "PINV-1", "inv_rec", [("ink", 3, 4.0)], name="Vendor"),
     _row(9, "PREC-1", "rec_rec", [("ink", 3, 4.0)], name="Vendor")],
]


def _deliver(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in batches:
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, EXTRACTIONS_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"batch-{i}.parquet")
                os.rename(os.path.join(path, f), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _ingest_and_match(spark, inp, root, ckpt):
    ledger_stream.start(spark, inp, root, ckpt).awaitTermination()
    matching_state.start(spark, f"{root}/lines", f"{root}-matches", f"{ckpt}-matches").awaitTermination()
    return f"{root}-matches"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_equal_batch_across_restart(spark, tmp_path):
    inp, root, ckpt = str(tmp_path / "in"), str(tmp_path / "ledger"), str(tmp_path / "ck")
    _deliver(spark, inp, [(0, BATCHES[0])])
    _ingest_and_match(spark, inp, root, ckpt)
    _deliver(spark, inp, [(1, BATCHES[1]), (2, BATCHES[2])])
    out = _ingest_and_match(spark, inp, root, ckpt)

    everything = [r for b in BATCHES for r in b]
    led = Ledger(spark, spark.createDataFrame(everything, EXTRACTIONS_SCHEMA))
    from tallyframe.operators import ingest
    assert _sorted(ledger_stream.ingest_result(spark, root)) == _sorted(ingest.document_ingest(led.log))
    got = matching_state.matches(spark, out)
    exp = led.matches.select(*got.columns)
    assert _sorted(got) == _sorted(exp)
    assert _sorted(matching_state.fulfilment(spark, out)) == _sorted(led.item_fulfillment)


def test_keyed_merit_state_across_restart(spark, tmp_path):
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "merit"), str(tmp_path / "ck")
    _deliver(spark, inp, [(0, BATCHES[0]), (1, BATCHES[1])])
    merit_state.start(spark, inp, out, ckpt).awaitTermination()
    _deliver(spark, inp, [(2, BATCHES[2])])
    merit_state.start(spark, inp, out, ckpt).awaitTermination()
    got = {r["name"]: (r["entity_id"], r["merit"], r["streak"]) for r in merit_state.result(spark, out).collect()}
    # Acme: scans 1 (80), 2 (70), 3, 4 (50), 5 (40): +5 rewards, streak 1, 2, 0, 1, 2 -> -1 -2 -1 -2.
    assert got == {"Acme": (1, 100 + 5 - 6, 2), "Other": (7, 101, 0), "Vendor": (8, 102, 0)}


def test_untouched_lines_of_no_or_negative_quantity_stay_open(spark, tmp_path):
    inp, root, ckpt = str(tmp_path / "in"), str(tmp_path / "ledger"), str(tmp_path / "ck")
    batches = [
        [_row(1, "INV-1", "inv_sent", [("bolt", 0, 2.0), ("nut", -3, 1.0)]), _row(2, "INV-2", "inv_sent", [("bolt", 4, 2.0), ("nut", 4, 1.0)])],
        [_row(3, "REC-1", "rec_sent", [("bolt", 1, 2.0), ("nut", 1, 1.0)])],
        [_row(4, "REC-2", "rec_sent", [("bolt", 1, 2.0), ("nut", 5, 1.0)])],
    ]
    _deliver(spark, inp, list(enumerate(batches)))
    out = _ingest_and_match(spark, inp, root, ckpt)
    rows = spark.createDataFrame([r for b in batches for r in b], EXTRACTIONS_SCHEMA)
    got = matching_state.matches(spark, out)
    assert _sorted(got) == _sorted(Ledger(spark, rows).matches.select(*got.columns))


def test_lines_delivered_again_are_matched_once(spark, tmp_path):
    rows = [_row(1, "INV-1", "inv_sent", [("bolt", 5, 2.0)]), _row(2, "REC-1", "rec_sent", [("bolt", 3, 2.0), (None, 1, 1.0)])]
    lines = matching_state.item_lines(Ledger(spark, spark.createDataFrame(rows, EXTRACTIONS_SCHEMA)).log)
    folder, out, ckpt = (str(tmp_path / name) for name in ("lines", "out", "ck"))
    for _ in range(2):
        lines.write.mode("append").parquet(folder)
        matching_state.start(spark, folder, out, ckpt).awaitTermination()
    found = matching_state.matches(spark, out).select("receipt_seq", "receipt_line_no", "invoice_seq", "fulfilled_after").collect()
    assert sorted((r[0], r[1], r[2], r[3] and float(r[3])) for r in found) == [(2, 0, 1, 3.0), (2, 1, None, None)]

def _started_with_many_partitions(spark, start):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "64")
    try:
        start().awaitTermination()
        assert spark.conf.get(name) == "64"
    finally:
        spark.conf.set(name, before)


def test_ingest_stream_writes_no_more_files_than_two_a_core(spark, tmp_path):
    inp, root = str(tmp_path / "in"), tmp_path / "ledger"
    rows = [_row(i, f"INV-{i}", "inv_sent", [("bolt", 1, 2.0)], name=f"Client {i}") for i in range(200)]
    _deliver(spark, inp, [(0, rows)])
    _started_with_many_partitions(spark, lambda: ledger_stream.start(spark, inp, str(root), str(tmp_path / "ck")))
    assert 0 < len(list((root / "keys" / "batch_id=0").glob("*.parquet"))) <= 2 * spark.sparkContext.defaultParallelism
    assert ledger_stream.ingest_result(spark, str(root)).count() == 200


def test_matching_keeps_two_state_partitions_a_core(spark, tmp_path):
    lines = matching_state.item_lines(Ledger(spark, spark.createDataFrame(BATCHES[0], EXTRACTIONS_SCHEMA)).log)
    folder, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "out"), tmp_path / "ck"
    lines.write.parquet(folder)
    _started_with_many_partitions(spark, lambda: matching_state.start(spark, folder, out, str(ckpt)))
    kept = [p for p in (ckpt / "state" / "0").iterdir() if p.name.isdigit()]
    assert 0 < len(kept) <= 2 * spark.sparkContext.defaultParallelism


def test_scans_are_filtered_without_parsing_again(spark):
    found = merit_state.scans(spark.createDataFrame(BATCHES[0], EXTRACTIONS_SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("parseJson" in step for step in plan)
    assert not any("parseJson" in step for step in plan if "Filter" in step)
