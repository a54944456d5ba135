"""Repeated passages against counting every window of every text."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm.repeats import anchors
from tallyframe.llm.substring_dedup import without_repeats
from tallyframe.llm.text_arrays import window_names


def plain_result(texts, size):
    split = [(t or "").encode().split() for t in texts]
    often = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if often[tuple(words[i:i + size])] > 1 for k in range(size)}
        out.append((b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


def made_up_texts(size):
    rng = random.Random(size)
    words = ["the", "of"] * 30 + [f"w{i}" for i in range(200)]
    passages = [rng.choices(words, k=size + d) for d in (-1, 0, 1, 20)] + [["ha"] * (2 * size), ["a", "b"] * size]
    texts = []
    for _ in range(150):
        text = rng.choices(words, k=rng.randint(0, 80))
        for p in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = p
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return [*texts, texts[3], texts[4], texts[4], None, "", None, " \t", "É x\x85y", "again " * 9000, "ha " * (size - 1)]


@pytest.mark.parametrize("size", [35, 20])
def test_removed_words_equal_a_count_of_all_windows(spark, size):
    texts = made_up_texts(size)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(4)
    rows = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeats(docs, window=size).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_result(texts, size)


def test_equal_windows_have_equal_anchors():
    rng = np.random.default_rng(7)
    for rounds in (1, 2, 3):
        seen = {}
        shared = rng.integers(0, 6, 60).astype(np.uint64)
        for _ in range(60):
            text = np.concatenate([rng.integers(0, 6, rng.integers(0, 40)), shared, rng.integers(0, 6, 30)]).astype(np.uint64)
            for window, anchor in zip(window_names(text, 35).tolist(), anchors(text, 35, rounds)[0].tolist()):
                assert seen.setdefault(window, anchor) == anchor


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).collect() == []
    rows = without_repeats(spark.createDataFrame([(None, "x " * 40), (None, None)], schema)).collect()
    assert sorted((r.text, r.n_words, r.n_removed) for r in rows) == [("", 0, 0), ("", 40, 40)]
