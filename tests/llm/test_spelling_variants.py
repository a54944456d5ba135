"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

import pytest

from tallyframe.llm import spelling_variants as sv


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    form, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_apart(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, near[word], counts.get(form[word])))
    return sorted(rows)


def made_up_words(seed):
    rng = random.Random(seed)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(7, 14)))
        for step in range(6):
            counts.setdefault(word, rng.choice([2, 2, 5, 30, 400, 5000, 60000]))
            at = rng.randrange(len(word) + 1)
            word = (word[:at] + rng.choice(["", "a", "b", "b"]) + word[at + rng.randint(0, 1):])[:16].ljust(7, "a")
    return counts


@pytest.mark.parametrize("seed", range(3))
def test_variants_equal_comparing_all_pairs(spark, seed):
    counts = made_up_words(seed)
    rows = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == plain_variants(counts)


def test_counts_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(sv, "SLICE", 10)
    texts = ["Straße Ärgernis ÄRGERNIS ärgernis", None, "", "x" * 50 + " letters1letters LETTERS", "short words only", "letters " * 30, "÷×÷×÷×÷×"]
    found = {r.word: r.n for r in sv.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    assert found == Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))


def test_no_words(spark):
    assert sv.spelling_variants(sv.word_counts(spark.createDataFrame([], "text string"))).collect() == []
