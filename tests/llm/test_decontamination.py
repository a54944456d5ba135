"""Benchmark passages: the alignment against a plain table, and planted copies against clean texts."""

import random

import numpy as np
import pytest

from tallyframe.llm import decontamination as d


def plain_alignment(a, b):
    best, above = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b, 1):
            row.append(max(0, above[j] - d.GAP, row[-1] - d.GAP, above[j - 1] + (d.MATCH if x == y else -d.CHANGE)))
        above, best = row, max(best, *row)
    return best / (d.MATCH * len(a))


def test_alignment_equals_a_plain_table():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(1, 25)).astype(np.uint64) for _ in "ab")
        assert d.alignment(a, b)[0] == pytest.approx(plain_alignment(a.tolist(), b.tolist()))


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_copies_are_found_and_clean_texts_left_alone(spark, monkeypatch, at_once):
    monkeypatch.setattr(d, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(3)
    words = ["the", "of", "and"] * 60 + [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(words, k=n)
    items = [text(rng.randint(15, 50)) for _ in range(20)]
    rows, expected = [], set()
    for i in range(200):
        body = text(rng.randint(0, 300))
        if i % 4 == 0:
            copy = list(items[i % 20])
            for k in rng.sample(range(len(copy)), len(copy) // 8):
                copy[k] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = [w.upper() + "," for w in copy]
            expected.add((i, i % 20))
        rows.append((i, " ".join(body), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (502, "of the", "x"), (503, "the " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([*[(i, " ".join(t)) for i, t in enumerate(items)], (90, None), (91, ""), (92, "of the")], "item_id long, text string")
    found = d.with_leaks(docs, bench).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == expected
    assert all(len(r.leaks) == 0 for r in d.with_leaks(docs, bench.limit(0)).collect())
    assert d.with_leaks(docs.limit(0), bench).collect() == []


def test_copies_with_every_fifth_word_changed_are_found(spark):
    rng = random.Random(5)
    items = [rng.choices([f"w{i}" for i in range(3000)], k=40) for _ in range(30)]
    edited = [" ".join("changed" if k % 5 == i % 5 else w for k, w in enumerate(t)) for i, t in enumerate(items)]
    exact = [" ".join(t) for t in items]
    bench = spark.createDataFrame(list(enumerate(exact)), "item_id long, text string")
    for texts in (edited, edited + exact):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {(r.doc_id, x.item_id) for r in d.with_leaks(docs, bench).collect() for x in r.leaks}
        assert found == {(i, i % 30) for i in range(len(texts))}
