"""Spark results against plain sequential models over the test tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import reference_ledger as RL
import reference_parse as RP
from tallyframe.plans import queries as q
from tallyframe.plans.ledger import Ledger


def _nn(x):
    return None if x is None or (isinstance(x, float) and x != x) else x


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_payload_parse_matches_python_decoder(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["seq"]: r for r in q.payload_parse(spark, folder).collect()}
    raw = pq.read_table(os.path.join(folder, "extractions.parquet")).to_pylist()
    assert len(got) == len({r["seq"] for r in raw})
    for r in raw:
        outcome, fields = RP.decode(r["payload"])
        g = got[r["seq"]]
        assert g["outcome"] == outcome, r["payload"]
        if fields:
            assert g["id"] == fields["id"] and g["type"] == fields["type"]
            assert g["total"] == fields["total"] and g["doc_date"] == fields["doc_date"]
            items = None if g["items"] is None else [(i["name"], i["qty"], i["price"]) for i in g["items"]]
            assert items == fields["items"]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_fifo_matches_sequential_model(spark, data_dir, scale):
    led = Ledger.from_folder(spark, os.path.join(data_dir, scale))
    from tallyframe.operators import reconcile
    inv = [tuple(r) for r in reconcile.invoice_lines_in(led.log).select(
        "side", "seq", "line_no", "parent_id", "item_name", "qty").collect()]
    rec = [tuple(r) for r in reconcile.receipt_lines_in(led.log).select(
        "side", "receipt_seq", "receipt_line_no", "receipt_id", "item_name", "qty_received").collect()]
    expected = RL.fifo(inv, rec)
    rows = led.matches.collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[(r["side"], r["receipt_seq"], r["receipt_line_no"])]
        g = None if r["invoice_seq"] is None else (
            r["invoice_seq"], r["invoice_line_no"], r["invoice_id"], r["fulfilled_after"], r["status_after"])
        assert e == g


def test_error_streak_matches_model_with_tiny_buckets(spark, data_dir):
    """Bucketed streaks equal the one-pass model, also when buckets are far smaller than runs."""
    folder = os.path.join(data_dir, "sf0.01")
    for width in (1 << 30, 1 << 40, 1 << 62):
        led = Ledger.from_folder(spark, folder, bucket_width=width)
        rows = led.streaks.collect()
        exp = RL.streaks([(r["seq"], r["entity_name"], r["is_error"]) for r in rows])
        assert {r["seq"]: r["streak"] for r in rows} == exp


def test_merit_balance_equals_trend_end_and_events(spark, data_dir):
    led = Ledger.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    scores = {r["entity_id"]: r["merit"] for r in led.scores.collect()}
    ev = led.events.collect()
    total = {}
    for e in ev:
        if e["entity_id"] is not None:
            total[e["entity_id"]] = total.get(e["entity_id"], 0) + e["change"]
    assert scores == {k: 100 + total.get(k, 0) for k in scores}
    last = {}
    for t in led.merit_trend.collect():
        k = (t["timestamp"], t["seq"], t["step"], t["line_no"])
        if t["name"] not in last or k > last[t["name"]][0]:
            last[t["name"]] = (k, t["cumulative_merit"])
    names = {r["name"]: r["merit"] for r in led.scores.collect()}
    for name, (_, m) in last.items():
        assert names[name] == m


def test_price_fairness_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    led = Ledger.from_folder(spark, folder)
    from tallyframe.operators import pricing
    lines = [tuple(r) for r in pricing.received_price_lines(led.log).select(
        "seq", "line_no", "vendor_name", "item_name", "price", "processed_at").collect()]
    rates = [tuple(r) for r in led.rates.select("seq", "fetched_at", "rate").collect()]
    exp = RL.fairness(lines, rates)
    got = {(r["seq"], r["line_no"]): (r["last_price"], r["new_price"], r["inflation"], r["is_fair"])
           for r in led.fairness.collect()}
    assert got == exp
