"""Open invoice lines in keyed state: right matches over many batches, with few calls to the state store."""

import random

import pandas as pd

from tallyframe.functions.fifo import LineQueue
from tallyframe.streaming.matching_state import BLOCK, OpenLines


class CountedState:
    """Stands in for a map in the state store and counts the calls to it."""

    def __init__(self, calls):
        self.values, self.calls = {}, calls

    def getValue(self, key):
        self.calls.append("get")
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls.append("put")
        self.values[key] = value

    def containsKey(self, key):
        self.calls.append("has")
        return key in self.values

    def removeKey(self, key):
        self.calls.append("remove")
        del self.values[key]


class Handle:
    def __init__(self):
        self.calls, self.maps = [], {}

    def getMapState(self, name, *schemas):
        return self.maps.setdefault(name, CountedState(self.calls))


def _batches(seed, count, size):
    """Made-up invoice and receipt lines of two items."""
    draw, seq = random.Random(seed), 0
    for _ in range(count):
        rows = []
        for _ in range(size):
            seq += 1
            rows.append(("receivable", draw.choice(["bolt", "nut"]), draw.random() < 0.6, seq, 0, f"D{seq}", draw.randint(1, 9), True, "1.0000"))
        draw.shuffle(rows)
        yield pd.DataFrame(rows, columns=["side", "item_name", "is_receipt", "seq", "line_no", "parent_id", "qty_scaled", "has_qty", "price"])


def test_many_lines_take_few_state_calls_and_match_like_one_queue():
    handle, stream, queues = Handle(), OpenLines(), {"bolt": LineQueue(), "nut": LineQueue()}
    stream.init(handle)
    for batch in _batches(5, 6, 2000):
        expected = {}
        for row in batch.sort_values("seq").itertuples():
            if row.is_receipt:
                expected[row.seq] = queues[row.item_name].receive(row.qty_scaled)
            else:
                queues[row.item_name].open_line(row.seq, 0, row.parent_id, row.qty_scaled)
        before = len(handle.calls)
        out = pd.concat(stream.handleInputRows((0,), iter([batch.iloc[:900], batch.iloc[900:]]), None))
        found = {r.receipt_seq: None if pd.isna(r.invoice_seq) else (r.invoice_seq, r.invoice_line_no, r.invoice_id, r.fulfilled_scaled, r.status_after)
                 for r in out.itertuples() if not pd.isna(r.receipt_seq)}
        assert found == expected
        assert len(handle.calls) - before < len(batch) / 10
        # The same lines again change nothing.
        assert pd.concat(stream.handleInputRows((0,), iter([batch]), None)).receipt_seq.isna().all()
    still_open = sum(len(q.lines) for q in queues.values())
    assert len(handle.maps["blocks"].values) <= still_open / BLOCK + 4


def test_lines_without_a_name_stay_apart_and_unmatched():
    handle, stream = Handle(), OpenLines()
    stream.init(handle)
    rows = [("payable", None, False, 1, 0, "A", 5, True, "1.0000"), ("payable", None, True, 2, 0, "B", 5, True, "1.0000"),
            ("payable", "nut", False, 3, 0, "C", 5, True, "1.0000"), ("payable", "nut", True, 4, 0, "D", 5, True, None)]
    batch = pd.DataFrame(rows, columns=["side", "item_name", "is_receipt", "seq", "line_no", "parent_id", "qty_scaled", "has_qty", "price"])
    out = pd.concat(stream.handleInputRows((0,), iter([batch]), None)).set_index("receipt_seq")
    assert out.loc[4, "invoice_id"] == "C" and pd.isna(out.loc[2, "invoice_id"]) and out.loc[2, "item_name"] is None
