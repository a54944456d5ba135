"""Small hand-built ledgers with known answers, including odd rows.

All documents, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.operators import merit, pricing, reconcile, reports, settlement
from tallyframe.plans.ledger import Ledger
from tallyframe.sources import inflation
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA, payload_parse

BASE = datetime.datetime(2024, 1, 1, 9, 0, 0)


def _ext(spark, payloads):
    rows = [(seq, f"uploads/scan_{seq}.png", BASE + datetime.timedelta(days=seq), p) for seq, p in payloads]
    return spark.createDataFrame(rows, EXTRACTIONS_SCHEMA)


def _doc(doc_id, doc_type, items, name="Acme", **extra):
    d = {"id": doc_id, "type": doc_type, "client_name": name,
         "items": [{"name": n, "qty": q, "price": p} for n, q, p in items]}
    d.update(extra)
    return json.dumps(d)


def D(x):
    return Decimal(x).quantize(Decimal("0.0001"))


# ingest --------------------------------------------------------------------------------

def test_ingest_cases(spark):
    fenced = "```json\n" + _doc("INV-1", "inv_sent", [("bolt", 10, 2.0), ("nut", 5, 1.0)]) + "\n```"
    payloads = [
        (1, fenced),
        (2, _doc("INV-1", "inv_sent", [("bolt", 1, 2.0)])),                 # same type and id again
        (3, _doc("INV-1", "inv_rec", [("bolt", 1, 2.0)], name="Supplier")),  # same id, other type
        (4, json.dumps({"id": "INV-4", "type": "inv_sent", "client_name": "Acme", "items": []})),
        (5, json.dumps({"id": "INV-5", "type": "inv_sent", "client_name": "Acme"})),
        (6, json.dumps({"id": "INV-6", "type": "inv_sent", "client_name": "Acme", "items": None})),
        (7, json.dumps({"type": "inv_sent", "client_name": "Acme", "items": []})),   # no id
        (8, json.dumps({"id": "M-1", "type": "memo", "client_name": "Acme"})),
        (9, json.dumps({"id": "R-9", "type": "rec_sent", "vendor_name": "", "client_name": "Acme"})),
        (10, json.dumps({"id": "R-10", "type": "rec_sent"})),
        (11, None), (12, "{}"), (13, "[]"), (14, "null"), (15, " \n{ }\t"),
        (16, ""), (17, "nope"), (18, '[{"id":"a"}]'),
        (19, "```json\n{\"id\": \"X\", \"type\": \"inv_sent\"}\n```\nNote: unreadable date."),
        (20, json.dumps({"id": "X20", "type": "inv_sent", "total": "12.50"})),
        (21, json.dumps({"id": "X21", "type": "inv_sent", "items": "3 x bolt"})),
        (22, json.dumps({"id": "X22", "type": "inv_sent", "date": "2025-02-30", "total": 1.23456})),
        (23, '{"id": "X23", "type": "inv_sent", "items": [{"name": "bo```lt", "qty": 1, "price": 2}]}'),
        (24, json.dumps({"id": "X24", "type": "INV_SENT"})),
        (25, "0"), (26, '""'), (27, "false"), (28, "true"),
    ]
    ext = _ext(spark, payloads)
    ext = ext.unionByName(ext.filter(F.col("seq") == 1))   # a re-delivered copy
    led = Ledger(spark, ext)
    log = {r["seq"]: r for r in led.log.collect()}
    assert len(log) == 28
    outcome = {s: r["outcome"] for s, r in log.items()}
    for s in (11, 12, 13, 14, 15, 25, 26, 27):
        assert outcome[s] == "empty", s
    for s in (16, 17, 18, 19, 20, 21, 28):
        assert outcome[s] == "malformed", s
    assert outcome[22] == "parsed" and log[22]["doc_date"] is None and log[22]["total"] == D("1.2346")
    assert outcome[23] == "parsed"
    assert log[1]["stored"] and not log[2]["stored"] and log[3]["stored"]
    assert log[7]["stored"] and len(log[7]["doc_id"]) == 64
    assert log[8]["doc_type"] is None and not log[8]["stored"]
    assert log[24]["doc_type"] is None
    assert log[9]["entity_name"] == "Acme" and log[10]["entity_name"] == "Unknown Entity"
    heads = {(r["doc_type"], r["id"]) for r in led.headers.collect()}
    assert ("inv_sent", "INV-1") in heads and ("inv_rec", "INV-1") in heads
    lines = led.open_lines.collect()
    per_doc = {}
    for r in lines:
        per_doc[r["seq"]] = per_doc.get(r["seq"], 0) + 1
    assert per_doc == {1: 2, 3: 1, 23: 1}
    assert [r["item_name"] for r in lines if r["seq"] == 23] == ["bolt"]
    rewards = merit.reward_events(led.log).count()
    assert rewards == sum(1 for o in outcome.values() if o == "parsed")


def test_payload_parse_columns(spark):
    df = payload_parse(_ext(spark, [(1, _doc("A", "inv_sent", [("x", 2.5, 1.00005)]))]))
    r = df.collect()[0]
    assert r["outcome"] == "parsed" and r["items"][0]["qty"] == D("2.5") and r["items"][0]["price"] == D("1.0001")


# reconciliation ------------------------------------------------------------------------

def _fifo_ledger(spark):
    return Ledger(spark, _ext(spark, [
        (1, _doc("INV-1", "inv_sent", [("bolt", 10, 2.00), ("nut", 5, 1.00)])),
        (2, _doc("INV-2", "inv_sent", [("bolt", 4, 2.50)])),
        (3, _doc("REC-1", "rec_sent", [("bolt", 6, 2.00), ("nut", 5, 1.00)])),
        (4, _doc("REC-2", "rec_sent", [("bolt", 7, 2.00)])),
        (5, _doc("REC-3", "rec_sent", [("gear", 1, 9.00)])),
        (6, _doc("INV-3", "inv_sent", [("gear", 2, 9.00)])),
        (7, _doc("REC-4", "rec_sent", [("bolt", 1, 2.50), ("Bolt", 1, 2.50)])),
    ]))


def test_fifo_worked_case(spark):
    led = _fifo_ledger(spark)
    status = {r["id"]: r["status"] for r in led.invoice_status.collect()}
    assert status == {"INV-1": "Completed", "INV-2": "Partial", "INV-3": "Incomplete"}
    rh = {r["id"]: (r["inv_id"], r["amount"], r["matched_amount"]) for r in led.receipt_headers.collect()}
    assert rh == {"REC-1": ("INV-1", D("12"), D("17")), "REC-2": ("INV-1", D("14"), D("14")),
                  "REC-4": ("INV-2", D("2.5"), D("2.5"))}
    ful = {r["item_name"]: (r["total"], r["got"]) for r in led.item_fulfillment.collect()}
    assert ful == {"bolt": (D("14"), D("14")), "nut": (D("5"), D("5")), "gear": (D("2"), D("0"))}
    share = {r["item_name"]: (r["exposure"], round(r["share"], 4)) for r in led.exposure_share.collect()}
    assert share == {"bolt": (D("7.5"), 0.2941), "gear": (D("18"), 0.7059)}
    oldest = {r["item_name"]: r["parent_id"] for r in reconcile.oldest_open_line(led.progress).collect()}
    assert oldest == {"bolt": "INV-2", "gear": "INV-3"}
    orphans = {(r["receipt_id"], r["item_name"]) for r in reconcile.orphan_receipts(led.matches).collect()}
    assert orphans == {("REC-3", "gear"), ("REC-4", "Bolt")}
    bolt = [r for r in led.matches.collect() if r["receipt_id"] == "REC-2"][0]
    assert bolt["fulfilled_after"] == D("13") and bolt["status_after"] == "Completed"


def test_zero_and_null_quantities(spark):
    led = Ledger(spark, _ext(spark, [
        (1, _doc("I1", "inv_sent", [("a", 0, 1.0), ("a", 3, 1.0), ("b", None, 1.0)])),
        (2, _doc("R1", "rec_sent", [("a", 0, 1.0), ("a", 0, 1.0), ("b", 1, 1.0), (None, 1, 1.0), ("a", None, 1)])),
    ]))
    m = {r["receipt_line_no"]: (r["invoice_line_no"], r["status_after"]) for r in led.matches.collect()}
    # A zero receipt completes a zero-quantity line, then makes the next line Partial.
    assert m == {0: (0, "Completed"), 1: (1, "Partial"), 2: (None, None), 3: (None, None), 4: (None, None)}
    prog = {r["line_no"]: r["status"] for r in led.progress.collect()}
    assert prog == {0: "Completed", 1: "Partial", 2: "Incomplete"}


# merit ---------------------------------------------------------------------------------

def test_merit_worked_case(spark):
    conf = [80, 85, 89, 70, 60, 50, 90, 10, None]
    payloads = []
    for i, c in enumerate(conf, start=1):
        extra = {} if c is None else {"confidence_score": c}
        payloads.append((i, _doc(f"M{i}", "inv_sent", [], **extra)))
    led = Ledger(spark, _ext(spark, payloads))
    streaks = [r["streak"] for r in led.streaks.orderBy("seq").collect()]
    assert streaks == [1, 2, 3, 4, 5, 6, 0, 1, 0]
    pen = [r["change"] for r in merit.streak_penalty(led.streaks).orderBy("seq").collect()]
    assert pen == [-1, -2, -2, -3, -5, -5, -1]
    assert led.scores.collect()[0]["merit"] == 90
    assert led.events.count() == 16
    trend = [r["cumulative_merit"] for r in led.merit_trend.orderBy("timestamp", "seq", "step").collect()]
    assert trend[:6] == [99, 100, 98, 99, 97, 98]
    assert led.audit_trail.collect()[0]["seq"] == 9


def test_manual_adjustment_for_unknown_name_changes_no_score(spark):
    from tallyframe.plans.ledger import ADJUSTMENT_SCHEMA
    adj = spark.createDataFrame([(15, "Acme", -10, "manual", BASE + datetime.timedelta(days=15)),
                                 (16, "acme", 5, None, BASE + datetime.timedelta(days=16))], ADJUSTMENT_SCHEMA)
    led = Ledger(spark, _ext(spark, [(1, _doc("A", "inv_sent", []))]), merit_adjustments=adj)
    ev = led.events.collect()
    assert len(ev) == 3 and [e["entity_id"] for e in ev if e["seq"] == 16] == [None]
    assert led.scores.collect()[0]["merit"] == 91


# pricing -------------------------------------------------------------------------------

CASES = [  # last, new, inflation, fair, reason
    ("100", "108", "4.0", True, "Price hike within acceptable market bounds."),
    ("100", "90", "4.0", True, "Price hike within acceptable market bounds."),
    ("100", "120", "4.0", False, "Unfair price hike: 20.0% vs 4.0% inflation"),
    ("100", "108.01", "4.0", False, "Unfair price hike: 8.0% vs 4.0% inflation"),
    ("100", "112.25", "4.0", False, "Unfair price hike: 12.2% vs 4.0% inflation"),
    ("100", "100", "-1.0", False, "Unfair price hike: 0.0% vs -1.0% inflation"),
    ("1.00", "1.08", "4.0", True, "Price hike within acceptable market bounds."),
    ("0", "5", "4.0", None, None),
    ("100", "111", "2.75", False, "Unfair price hike: 11.0% vs 2.75% inflation"),
]


def test_price_fairness_cases(spark):
    from pyspark.sql import types as T
    lines, feed = [], []
    for i, (last, new, infl, _, _) in enumerate(CASES):
        day = BASE + datetime.timedelta(days=10 * i)
        lines.append((i, 0, "V", f"item{i}", Decimal(last), Decimal(new), day + datetime.timedelta(hours=1), 7))
        feed.append((i, day, json.dumps({"rate": float(infl)})))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("line_no", T.IntegerType()),
                           T.StructField("vendor_name", T.StringType()), T.StructField("item_name", T.StringType()),
                           T.StructField("last_price", T.DecimalType(18, 4)), T.StructField("price", T.DecimalType(18, 4)),
                           T.StructField("processed_at", T.TimestampNTZType()), T.StructField("entity_id", T.LongType())])
    rates = inflation.inflation_rate(spark.createDataFrame(feed, inflation.FEED_SCHEMA))
    out = {r["seq"]: r for r in pricing.judge(spark.createDataFrame(lines, schema), rates).collect()}
    for i, (_, _, _, fair, reason) in enumerate(CASES):
        assert out[i]["is_fair"] == fair, i
        assert out[i]["reason"] == reason, i
    assert out[7]["pct"] is None and out[2]["pct"] == 20.0


def test_inflation_bodies(spark):
    bodies = ['{"rate": 6.5}', '{"rate": 0}', "{}", "Service unavailable", '{"rate": null}',
              '{"rate": "3.1"}', '{"data": {"rate": 3.1}}', "[3.1]", None, "", ' {"rate": 2} ']
    feed = spark.createDataFrame([(i, BASE, b) for i, b in enumerate(bodies)], inflation.FEED_SCHEMA)
    got = {r["seq"]: (r["rate"], r["usable"]) for r in inflation.inflation_rate(feed).collect()}
    four = (D("4"), False)
    assert got == {0: (D("6.5"), True), 1: (D("0"), True), 2: four, 3: four, 4: four, 5: four,
                   6: four, 7: four, 8: four, 9: four, 10: (D("2"), True)}


# settlement ----------------------------------------------------------------------------

def test_targeted_settlement_case(spark):
    dues = spark.createDataFrame(
        [("A", "bolt", D("10"), D("2")), ("A", "nut", D("5"), D("0")), ("A", "gear", D("2"), D("0")),
         ("C", None, D("1"), D("0")), ("D", "x", None, None), ("E", "y", D("3"), D("1")), ("E", "y", D("3"), D("1"))],
        "inv_id string, item string, qty_due decimal(18,4), qty_paid decimal(18,4)")
    pays = spark.createDataFrame(
        [(1, "A", "bolt", D("3")), (2, "A", "bolt", D("5")), (3, "A", "bolt", D("4")), (4, "A", "nut", D("1")),
         (5, "B", "bolt", D("9")), (6, "A", "BOLT", D("1")), (7, "A", "nut", None)],
        "payment_id long, inv_id string, item_name string, qty_received decimal(18,4)")
    got = {(r["inv_id"], r["item"]): (r["qty_paid_after"], r["settled"])
           for r in settlement.targeted_settlement(dues, pays).collect()}
    assert got == {("A", "bolt"): (D("14"), True), ("A", "nut"): (D("1"), False),
                   ("A", "gear"): (D("0"), False), ("D", "x"): (D("0"), None), ("E", "y"): (D("2"), False)}
    unmatched = {r["payment_id"] for r in settlement.unmatched_payments(dues, pays).collect()}
    assert unmatched == {5, 6}


def test_audit_sample_is_reproducible(spark):
    payloads = [(i, _doc(f"I{i}", "inv_sent", [])) for i in range(1, 400)]
    led = Ledger(spark, _ext(spark, payloads))
    a = {r["id"] for r in reports.audit_sample(led.headers, 0.1, 7).collect()}
    b = {r["id"] for r in reports.audit_sample(led.headers.repartition(5), 0.1, 7).collect()}
    assert a == b and 10 <= len(a) <= 70


def test_mean_half_up_is_exact(spark):
    from decimal import ROUND_HALF_UP
    from pyspark.sql import functions as F
    from tallyframe.functions.money import mean_half_up
    # Each group's exact mean sits just below or exactly on a rounding midpoint.
    groups = {"a": ["1.0000", "1.0001"], "b": ["-1.0000", "-1.0001"], "c": ["0.0001"] * 3 + ["0.0000"],
              "d": ["2.5000"], "e": ["0.0001", "0.0000", "0.0000"]}
    rows = [(g, Decimal(v)) for g, vs in groups.items() for v in vs]
    rows += [("f", Decimal("0.0001"))] * 10000 + [("f", Decimal("0.0000"))] * 10001
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(
        mean_half_up(F.sum("v"), F.count("v")).alias("m")).collect()}
    for g in got:
        vals = [v for k, v in rows if k == g]
        exact = (sum(vals) / len(vals)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert got[g] == exact, g


def test_small_amounts_keep_all_their_places(spark):
    items = [("bolt", "0.0999", "0.0005"), ("nut", "1.0001", "0.0137")]
    text = '{"id": "%s", "type": "inv_sent", "client_name": "Acme", "total": 0.0137, "items": [%s]}'
    lines = ", ".join('{"name": "%s", "qty": %s, "price": %s}' % i for i in items)
    led = Ledger(spark, _ext(spark, [(i, text % (f"I{i}", lines)) for i in (1, 2, 3)]))
    from tallyframe.operators import ingest
    check = ingest.header_total_check(led.headers).first()
    assert (check.lines_amount, check.matches) == (Decimal("0.0138"), False)
    bill = reports.double_billing(led.log).first()
    assert (bill.invoices, bill.amount, bill.excess) == (3, Decimal("0.01375132"), Decimal("0.02750264"))
