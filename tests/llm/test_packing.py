"""Packing against a search through all bins, and its promises on skewed documents."""

import os
import random
from collections import Counter, defaultdict

from tallyframe.llm import packing as p
from tallyframe.llm.near_duplicates import near_duplicates
from tallyframe.llm.token_totals import TOKENIZER, count_tokens


def test_each_document_takes_the_tightest_compatible_bin():
    rng = random.Random(4)
    bins, plain = p.Bins(50, 2), []
    for _ in range(2000):
        length, source, copies = rng.randint(1, 50), rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(40)])
        fits = [(b["room"], i) for i, b in enumerate(plain) if b["room"] >= length and (source is None or b["sources"][source] < 2)
                and (copies is None or copies not in b["copies"])]
        number = bins.place(length, source, copies)
        if fits:
            assert (plain[number]["room"], number) in fits and plain[number]["room"] == min(fits)[0]
        else:
            assert number == len(plain)
            plain.append({"room": 50, "sources": Counter(), "copies": set()})
        plain[number]["room"] -= length
        plain[number]["sources"][source] += 1
        plain[number]["copies"].add(copies)


def test_whole_documents_are_packed_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(p, "GROUP", 300)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(99)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 9, 60, 350]))) for _ in range(900)]
    texts += [texts[0].upper()] * 50 + [None, "", " \n"]
    docs = spark.createDataFrame([(i, t, "hot" if i % 3 else f"s{i % 7}", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, copies string")
    measured = {r.doc_id: r for r in p.measured(docs).collect()}
    rows = p.pack(p.measured(docs), capacity=100, per_source=2).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        bins[r.bin_id].append(r)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken"), "rb") as file:
        ranks = file.read()
    for i, text in enumerate(texts):
        ends = [0, *[s + n for s, n in sorted(pieces[i])]]
        assert [s for s, _ in sorted(pieces[i])] == ends[:-1] and ends[-1] == count_tokens(text or "", ranks)
    assert sorted(r.doc_id for r in bins.pop(None)) == [950, 951]
    for own in bins.values():
        assert sum(r.length for r in own) <= 100
        parts = [measured[r.doc_id] for r in own if r.length < 100]
        assert len({d.copies for d in parts}) == len(parts) and max(Counter(d.source for d in parts).values(), default=0) <= 2


def test_near_copies_share_no_bin(spark, tmp_path):
    rng = random.Random(2)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = [" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.union(docs.limit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    group = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert max(Counter(group.values()).values()) > 20
    rows = p.document_packing(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    assert max(Counter((r.bin_id, group[r.doc_id]) for r in rows if r.length).values()) == 1


def test_odd_rows(spark):
    schema = "doc_id long, n_tokens long, source string, copies long"
    assert p.pack(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, 5, None, None), (None, 5, None, None), (3, None, "a", 1), (3, -4, "a", 1)], schema)
    rows = p.pack(docs).collect()
    assert sorted((r.doc_id or 0, r.length, r.bin_id) for r in rows if r.length) == [(0, 5, 0), (0, 5, 0)]
    assert [(r.doc_id, r.bin_id) for r in rows if not r.length] == [(3, None)] * 2
