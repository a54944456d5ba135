"""Determinism and property tests of the matching scan.

The documents below are generated and made up for the tests.
"""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import reference_ledger as RL
from tallyframe.operators import reconcile
from tallyframe.plans.ledger import Ledger
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA

BASE = datetime.datetime(2024, 3, 1)
ITEMS = ["bolt", "nut", "Bolt", "gear"]


def _ext(spark, docs):
    rows = []
    for seq, (doc_type, lines) in enumerate(docs, start=1):
        payload = json.dumps({"id": f"D{seq}", "type": doc_type, "client_name": "Acme",
                              "items": [{"name": n, "qty": q, "price": 1.5} for n, q in lines]})
        rows.append((seq, f"s{seq}", BASE + datetime.timedelta(hours=seq), payload))
    return spark.createDataFrame(rows, EXTRACTIONS_SCHEMA)


def _expected(led):
    inv = [tuple(r) for r in reconcile.invoice_lines_in(led.log).select(
        "side", "seq", "line_no", "parent_id", "item_name", "qty").collect()]
    rec = [tuple(r) for r in reconcile.receipt_lines_in(led.log).select(
        "side", "receipt_seq", "receipt_line_no", "receipt_id", "item_name", "qty_received").collect()]
    return RL.fifo(inv, rec)


def _got(led):
    return {(r["side"], r["receipt_seq"], r["receipt_line_no"]):
            None if r["invoice_seq"] is None else
            (r["invoice_seq"], r["invoice_line_no"], r["invoice_id"], r["fulfilled_after"], r["status_after"])
            for r in led.matches.collect()}


doc = st.tuples(st.sampled_from(["inv_sent", "rec_sent", "inv_rec", "rec_rec"]),
                st.lists(st.tuples(st.sampled_from(ITEMS + [None]),
                                   st.one_of(st.none(), st.integers(-2, 12), st.sampled_from([0.5, 2.25]))),
                         max_size=4))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(doc, min_size=1, max_size=14))
def test_matching_equals_sequential_model(spark, docs):
    led = Ledger(spark, _ext(spark, docs))
    got, exp = _got(led), _expected(led)
    assert got == exp
    # Matched plus orphan quantity equals received quantity, per side.
    recv = {}
    for r in led.matches.collect():
        if r["qty_received"] is not None:
            recv[r["side"]] = recv.get(r["side"], Decimal(0)) + r["qty_received"]
    total = {}
    for r in reconcile.receipt_lines_in(led.log).collect():
        if r["qty_received"] is not None:
            total[r["side"]] = total.get(r["side"], Decimal(0)) + r["qty_received"]
    assert recv == total
    # At most one line per side and item is Partial at the end.
    partial = {}
    for r in reconcile.all_line_progress(led.log, led.matches).collect():
        if r["status"] == "Partial":
            k = (r["side"], r["item_name"])
            partial[k] = partial.get(k, 0) + 1
    assert all(v == 1 for v in partial.values())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    import os
    from tallyframe.sources.payloads import read_extractions
    ext = read_extractions(spark, os.path.join(data_dir, "sf0.001", "extractions.parquet"))
    base = _got(Ledger(spark, ext))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        shuffled = ext.repartition(5).sortWithinPartitions("payload")
        again = _got(Ledger(spark, shuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
    assert base == again
