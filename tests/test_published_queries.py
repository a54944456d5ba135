"""Published queries and jobs over one small ledger with known answers.

All documents, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from test_worked_cases import _doc, _ext

from tallyframe.plans import jobs, queries
from tallyframe.plans.ledger import ADJUSTMENT_SCHEMA
from tallyframe.sources import inflation, scans, store

RESPONSES = [
    (1, _doc("INV-1", "inv_sent", [("bolt", 10, 2.0), ("nut", 5, 1.0)])),
    (2, _doc("INV-2", "inv_sent", [("bolt", 4, 2.5)], name="ACME ")),
    (3, _doc("REC-1", "rec_sent", [("bolt", 6, 2.0), ("nut", 5, 1.0)])),
    (4, _doc("BILL-1", "inv_rec", [("gear", 2, 10.0)], name="Supplier")),
    (5, _doc("BILL-2", "inv_rec", [("gear", 2, 20.0)], name="Supplier", confidence_score=50)),
    (6, _doc("PAY-1", "rec_rec", [("gear", 2, 10.0)], name="Supplier")),
    (7, "oops"),
    (8, _doc("INV-3", "inv_sent", [("BOLT", 4, 2.5)], name="acme")),
    (9, '{"id": "X", "id": "INV-4", "type": "inv_sent", "items": []}'),  # names a key twice
]


def _folder(spark, path, responses):
    _ext(spark, responses).write.parquet(f"{path}/extractions.parquet")
    spark.createDataFrame([], inflation.FEED_SCHEMA).write.parquet(f"{path}/inflation_feed.parquet")
    spark.createDataFrame([], ADJUSTMENT_SCHEMA).write.parquet(f"{path}/merit_adjustments.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("inputs"), RESPONSES)


D, DAY = Decimal, datetime.date
CASES = {
    "document_route": ("seq, bucket", {(1, "payment_to_be_received_inv"), (2, "payment_to_be_received_inv"), (3, None),
                                       (4, "payment_to_be_sent_inv"), (5, "payment_to_be_sent_inv"), (6, None),
                                       (8, "payment_to_be_received_inv"), (9, "payment_to_be_received_inv")}),
    "entity_lookup": ("seq, entity_id", {(1, 1), (2, 2), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (9, 9)}),
    "price_penalty": ("seq, line_no, entity_id, change", {(5, 0, 4, -5)}),
    "vendor_price_summary": ("vendor_name, repeats, judged, unfair, max_pct, penalty_points", {("Supplier", 1, 1, 1, 100.0, -5)}),
    "invoices_received": ("id, entity_id, status", {("BILL-1", 4, "Completed"), ("BILL-2", 4, "Incomplete")}),
    "invoices_sent": ("id, entity_id, status", {("INV-1", 1, "Partial"), ("INV-2", 2, "Incomplete"),
                                                ("INV-3", 8, "Incomplete"), ("INV-4", 9, "Incomplete")}),
    "receipts_received": ("*", {("PAY-1", "BILL-1", DAY(2024, 1, 7), D("20"), "Completed")}),
    "receipts_sent": ("*", {("REC-1", "INV-1", DAY(2024, 1, 4), D("12"), "Completed")}),
    "bucket_tracker": ("parent_id, item_name, qty_total, qty_fulfilled, status", {
        ("INV-1", "bolt", 10, 6, "Partial"), ("INV-1", "nut", 5, 5, "Completed"), ("INV-2", "bolt", 4, 0, "Incomplete"),
        ("INV-3", "BOLT", 4, 0, "Incomplete"), ("BILL-1", "gear", 2, 2, "Completed"), ("BILL-2", "gear", 2, 0, "Incomplete"),
        ("REC-1", "bolt", 6, 6, "Completed"), ("REC-1", "nut", 5, 5, "Completed"), ("PAY-1", "gear", 2, 2, "Completed")}),
    "top_exposure_items": ("rank, item_name, exposure", {(1, "bolt", 18), (2, "BOLT", 10)}),
    "payables_exposure": ("*", {("Supplier", 1, 1, 40)}),
    "counterparty_exposure": ("*", {(1, "Acme", 1, 1, 8, 102, 0), (2, "ACME ", 1, 1, 10, 101, 0), (8, "acme", 1, 1, 10, 101, 0)}),
    "open_invoice_age": ("id, open_lines, exposure", {("INV-1", 1, 8), ("INV-2", 1, 10), ("INV-3", 1, 10), ("INV-4", 0, None)}),
    "counterparty_activity": ("name, inv_sent, inv_rec, rec_sent, rec_rec, matched_receipt_lines", {
        ("Acme", 1, 0, 1, 0, 2), ("ACME ", 1, 0, 0, 0, 0), ("acme", 1, 0, 0, 0, 0), ("Supplier", 0, 2, 0, 1, 1),
        ("Unknown Entity", 1, 0, 0, 0, 0)}),
    # Supplier: three scans, one of them an error (-1), and one unfair price (-5).
    "merit_balance_asof": ("entity_id, merit", {(1, 102), (2, 101), (4, 97), (8, 101), (9, 101)}),
    "monthly_merit_change": ("entity_id, net_change, events, merit_end", {(1, 2, 2, 102), (2, 1, 1, 101), (4, -3, 5, 97),
                                                                         (8, 1, 1, 101), (9, 1, 1, 101)}),
    "entity_name_variants": ("folded_name, variants, scans", {("acme", 3, 4)}),
    "item_name_variants": ("folded_name, variants, invoice_lines, orphan_lines", {("bolt", 2, 3, 0)}),
    "heavy_items": ("item_name, approx_lines", {("bolt", 2), ("gear", 2), ("nut", 1), ("BOLT", 1)}),
    "stale_open_lines": ("seq, line_no, entity_name, opened_on, age_days, exposure", {
        (1, 0, "Acme", DAY(2024, 1, 2), 730, 8), (2, 0, "ACME ", DAY(2024, 1, 3), 729, 10),
        (8, 0, "acme", DAY(2024, 1, 9), 723, 10)}),
    "counterparty_name_merge": ("*", {("acme", 1, 3, 104), ("supplier", 4, 1, 97), ("unknown entity", 9, 1, 101)}),
    "double_billing": ("first_seq, folded_name, invoices, amount, excess", {(2, "acme", 2, 10, 10)}),
}


@pytest.mark.parametrize("name", CASES)
def test_query(spark, folder, name):
    columns, expected = CASES[name]
    rows = getattr(queries, name)(spark, folder).selectExpr(*columns.split(", ")).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_stale_lines_are_older_than_the_limit(spark, folder):
    rows = queries.stale_open_lines(spark, folder, DAY(2024, 1, 13), 10).collect()
    assert [(r.seq, r.age_days) for r in rows] == [(1, 11)]  # exactly ten days is not enough


def test_merit_jobs_charge_once(spark, folder):
    for _ in range(2):
        jobs.merit_update_job(spark, folder)
        jobs.price_fairness_job(spark, folder)
    trail = store.read_table(spark, jobs.home(spark, folder), "merit_audit_trail")
    assert trail.count() == 10 and trail.filter("change = -5").count() == 1


def _tables(spark, root):
    version = store.read_current(spark, root)
    return {name: sorted(map(repr, store.read_table(spark, version, name).collect())) for name in store.LEDGER_TABLES}


def test_appending_equals_building_and_replaces(spark, folder, tmp_path, monkeypatch):
    half, root = _folder(spark, tmp_path / "half", RESPONSES[:4]), str(tmp_path / "ledger")
    jobs.ledger_build(spark, half, root)
    late = _ext(spark, [*RESPONSES[2:], (10, _doc("INV-1", "inv_sent", [("bolt", 99, 1.0)]))])  # an id that is stored
    feed, adjustments = spark.createDataFrame([], inflation.FEED_SCHEMA), spark.createDataFrame([], ADJUSTMENT_SCHEMA)
    jobs.ledger_append(spark, root, late, feed, adjustments)
    once = _tables(spark, root)
    jobs.ledger_append(spark, root, late, feed, adjustments)
    assert _tables(spark, root) == once
    version = store.read_current(spark, root)
    assert not any(spark.read.parquet(f"{version}/{name}").count() for name in store.LEDGER_TABLES)  # nothing changed, nothing written
    monkeypatch.setattr(jobs, "MOST_LAYERS", 1)
    jobs.ledger_append(spark, root, late, feed, adjustments)
    assert _tables(spark, root) == once and len(store.layers(spark, store.read_current(spark, root))) == 1
    whole = _folder(spark, tmp_path / "whole", [*RESPONSES, (10, _doc("INV-1", "inv_sent", [("bolt", 99, 1.0)]))])
    jobs.ledger_build(spark, whole, str(tmp_path / "other"))
    assert _tables(spark, str(tmp_path / "other")) == once
    jobs.ledger_build(spark, half, root)
    assert len(_tables(spark, root)["inv_sent"]) == 2
    jobs.ledger_append(spark, root, _ext(spark, [RESPONSES[-1]]), feed, adjustments)
    with pytest.raises(ValueError):  # earlier than what the ledger holds by now
        jobs.ledger_append(spark, root, _ext(spark, RESPONSES), feed, adjustments)
    with pytest.raises(ValueError):
        jobs.ledger_append(spark, str(tmp_path / "nowhere"), late, feed, adjustments)


def test_quarantine_keeps_payloads(spark, folder):
    jobs.ledger_build(spark, folder)
    version = store.read_current(spark, jobs.ledger_root(spark, folder))
    assert [(r.seq, r.payload) for r in spark.read.parquet(f"{version}/quarantine").collect()] == [(7, "oops")]


def test_a_path_uploaded_twice_is_listed_once_per_run(spark, tmp_path):
    uploads = tmp_path / "uploads"
    for content in (b"one", b""):
        uploads.mkdir(exist_ok=True)
        (uploads / "a.PNG").write_bytes(content)
        (uploads / "notes.txt").write_bytes(b"stays")
        rows = scans.document_scan(spark, str(uploads), str(tmp_path / "archive"), str(tmp_path / "listing")).collect()
        assert [(r.path, r.extension, r.length) for r in rows] == [("a.PNG", "png", len(content))]
    assert (uploads / "notes.txt").exists() and not (uploads / "a.PNG").exists()

