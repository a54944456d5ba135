"""Corrections and explanations on a small ledger made up for these tests."""

import datetime
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import policy
from tallyframe.operators import balances, ledger_check, orphans, reconcile, rescans, typos
from tallyframe.plans import jobs
from tallyframe.plans.ledger import Ledger
from tallyframe.sources import store
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA


def _document(seq, kind, doc_id, items, party="Acme", confidence=None, **extra):
    items = [{"name": n, "qty": q, "price": p} for n, q, p in items]
    fields = {"id": doc_id, "type": kind, "client_name": party, "items": items, "confidence_score": confidence, **extra}
    return seq, f"scan_{seq}.png", datetime.datetime(2024, 1, 1) + datetime.timedelta(days=seq), json.dumps(fields)


DOCUMENTS = [
    _document(1, "inv_sent", "I1", [("bolt", 5, 2.5), ("nut", 4, 0.0001), (None, 3, 1)], confidence=40, total=1),
    _document(2, "inv_sent", "I1", [("bolt", 2, 2.5), ("Nut", 4, 1)], confidence=95, total=2),
    _document(3, "inv_sent", "I1", [("bolt", 9, 9)], confidence=95, total=3),
    _document(4, "inv_sent", "I1", [("bolt", 9, 9)], party="Other", confidence=99),
    _document(5, "inv_sent", "I5", [("bolt", 7, 3), ("nut", 0, 3), ("glue", 1, None)], party="Brick", confidence=10),
    _document(36, "rec_sent", "R1", [("bolt", 3, 2), ("BOLT ", 1, 2), ("nut", 1, 1), (None, 1, 1), ("bolt", None, 1), ("late", 1, 1), ("never", 1, 1)]),
    _document(37, "rec_sent", "R2", [("bolt", 4, 2), ("nut", 4, 2), ("glue", 2, 2)], confidence=50),
    _document(38, "rec_sent", "R2", [("bolt", 1, 2)], total=7),
    _document(70, "inv_sent", "I9", [("late", 2, 2), ("bolt", 2, 2)]),
    _document(71, "rec_sent", "R3", [("bolt", 1, 2), ("bolt", -1, 2), ("late", 1, 2)], party="Brick"),
    _document(72, "inv_rec", "V1", [("never", 1, 1)], confidence=20), _document(73, "rec_rec", "P1", [("never", 2, 1), ("never", 2, 1)]),
]


@pytest.fixture(scope="module")
def led(spark):
    return Ledger(spark, spark.createDataFrame(DOCUMENTS, EXTRACTIONS_SCHEMA)).materialize()


def test_rescans_replace_documents_and_their_matches(spark, led):
    used = rescans.best_rescans(led.log)
    assert sorted((r.seq, r.used_seq) for r in used.collect()) == [(1, 2), (37, 38)]
    log, matches = rescans.correct_rescans(led.log, led.matches, used)
    # The same as a ledger in which the better version came first.
    payload = {d[0]: d[3] for d in DOCUMENTS}
    better = [(s, p, at, payload[{1: 2, 37: 38}.get(s, s)]) for s, p, at, _ in DOCUMENTS]
    whole = Ledger(spark, spark.createDataFrame(better, EXTRACTIONS_SCHEMA))
    assert sorted(map(str, matches.select(whole.matches.columns).drop("entity_id").collect())) == \
        sorted(map(str, whole.matches.drop("entity_id").collect()))
    status = reconcile.invoice_status(log, reconcile.all_line_progress(log, matches))
    assert sorted(status.collect()) == sorted(whole.invoice_status.collect())
    rows = {r.seq: r for r in rescans.replaced_documents(led.log, used, led.invoice_status, status).collect()}
    assert (rows[1].total_before, rows[1].total_after, rows[1].status_before, rows[1].status_after) == (1, 2, "Partial", "Partial")
    assert (rows[37].total_before, rows[37].total_after, rows[37].status_before, rows[37].status_after) == (None, 7, None, None)


def test_each_cause_of_an_orphan(led):
    found = orphans.orphan_causes(reconcile.orphan_receipts(led.matches), led.progress_all)
    causes = {(r.receipt_seq, r.receipt_line_no): (r.cause, r.suggested_seq, r.suggested_invoice_id) for r in found.collect()}
    assert causes == {
        (36, 1): ("misspelt", 5, "I5"), (36, 3): ("no_name", None, None), (36, 4): ("no_quantity", 5, "I5"),
        (36, 5): ("too_early", 70, "I9"), (36, 6): ("never_invoiced", None, None), (73, 1): ("all_filled", None, None)}


def test_balances_roll_forward(led):
    lines = reconcile.invoice_lines_in(led.log)
    rows = balances.receivables_rollforward(balances.balance_changes(lines, led.matches)).collect()
    by_client = defaultdict(list)
    for r in sorted(rows):
        assert r.opening + r.invoiced - r.settled == r.closing
        assert r.opening == (by_client[r.entity_id][-1].closing if by_client[r.entity_id] else 0)
        by_client[r.entity_id].append(r)
    owed = defaultdict(Decimal)
    for r in led.progress_all.filter("side = 'receivable' AND qty IS NOT NULL AND price IS NOT NULL").collect():
        owed[r.entity_id] += 0 if r.status == policy.COMPLETED else (r.qty - r.qty_fulfilled) * r.price
    assert {e: months[-1].closing for e, months in by_client.items()} == owed
    first = by_client[1][0]
    assert (first.month, first.opening, first.invoiced, first.settled) == (datetime.date(2024, 1, 1), 0, Decimal("15.5004"), 0)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    rng, names = random.Random(3), set()
    for _ in range(25):
        name = "".join(rng.choices("ab é", k=rng.randint(6, 22)))
        for _ in range(6):
            names.add(name)
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(name) + 1)
                name = name[:at] + rng.choice(["", "a", "b", "xé"]) + name[at + rng.randint(0, 1):]
            name = name.ljust(6, "b")
    names = sorted(names)
    rows = [(kind, n, i) for kind in ("item", "counterparty") for i, n in enumerate(names)]
    found = typos.similar_names(spark.createDataFrame(rows, "kind string, name string, uses long")).collect()
    expected = [(a, b, d, i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and (d := _distance(a, b)) <= 2]
    for kind in ("item", "counterparty"):
        assert sorted(tuple(r)[1:] for r in found if r.kind == kind) == expected


def test_damaged_ledger_fails_its_checks(spark, led):
    tables = {name: df.select(store.TABLE_SCHEMAS[name].fieldNames()) for name, df in jobs.build_tables(led).items()}

    def counts(changed):
        return {r.check: (r.checked, r.failed) for r in ledger_check.check_counts(ledger_check.checked_rows(tables | changed)).collect()}
    good = counts({})
    assert {c: f for c, (_, f) in good.items()} == dict.fromkeys(good, 0) and len(good) == 6
    bad = counts({
        "inv_sent": tables["inv_sent"].filter("id != 'I1'").union(tables["inv_sent"].filter("id = 'I5'")),
        "entity_master": tables["entity_master"].filter("name != 'Brick'").withColumn("merit", F.col("merit") + F.when(F.col("name") == "Acme", 1).otherwise(0))})
    assert bad["unique_headers"][1] == 2 and bad["line_has_invoice"][1] == 3 and bad["receipt_has_invoice"][1] > 0
    assert bad["event_has_entity"][1] > 0 and bad["merit_adds_up"][1] == 1 and bad["invoice_has_lines"][1] == 0
