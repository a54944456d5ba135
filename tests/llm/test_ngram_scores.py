"""Loss differences against a plain bigram model, and on texts that resemble one side."""

import math
from collections import Counter

import pytest

from tallyframe.llm import ngram_scores as ns


def plain_score(text, target, background):
    sizes = [sum(len((t or "").split()) for t in x) for x in (target, background)]

    def model(texts):
        words, pairs = Counter(), Counter()
        for t in texts:
            own = (t or "").split()
            words.update(own)
            pairs.update(zip([None, *own], own))
        scale = min(sizes) / sum(words.values())
        return [Counter({k: n * scale for k, n in x.items()}) for x in (words, pairs)]

    def loss(words, pairs, before, word):
        share = (words[word] + 1) / (sum(words.values()) + 2**ns.WORD_BITS)
        seen = words[before] if before else 0
        return -math.log(((pairs[before, word] if before else 0) + ns.BACKOFF * share) / (seen + ns.BACKOFF))
    own = text.split()
    return sum(loss(*model(target), a, b) - loss(*model(background), a, b) for a, b in zip([None, *own], own)) / len(own)


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(ns, "LEAST_SEEN", 0)
    target = ["the cat sat on the mat", "the cat ran", "a cat sat", None, ""]
    background = [*target, "stocks fell on the day", "the market fell", "stocks ran up"]
    texts = [None, "", "the cat sat", "stocks fell", "unseen words only", "the market  fell\non the mat"]
    schema = "doc_id long, text string, loss_difference string"
    frame = lambda x: spark.createDataFrame([(i, t, "") for i, t in enumerate(x)], schema)
    rows = {r.doc_id: r for r in ns.cross_entropy_difference(frame(texts), frame(target), frame(background)).collect()}
    assert [(rows[i].n_scored, rows[i].loss_difference) for i in (0, 1)] == [(0, None), (0, None)]
    for i, text in list(enumerate(texts))[2:]:
        assert rows[i].loss_difference == pytest.approx(plain_score(text, target, background), abs=1e-9)
    assert rows[2].loss_difference < rows[3].loss_difference
    nothing = frame([])
    assert ns.cross_entropy_difference(nothing, nothing, nothing).collect() == []


def test_rare_entries_are_unknown_to_both():
    words, pairs = [30., 5., 0.], [25., 19.]
    model = ns.matched(tuple(map(ns.np.array, ([10., 5., 0.], [9., 9.]))), tuple(map(ns.np.array, (words, pairs))))
    assert [list(x) for x in model.target] == [[10, 0, 0], [9, 0]]
    assert model.background[0][0] == pytest.approx(30 * 15 / 35) and not model.background[0][1:].any()


def test_rare_words_stay_unknown_however_many_there_are(spark):
    common, rare = "the cat sat on the mat " * 5, [" ".join(f"w{i * 2000 + k}" for k in range(2000)) for i in range(700)]
    texts = [common] * 10 + rare
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.loss_difference for r in ns.cross_entropy_difference(docs, docs.filter("doc_id % 2 = 0"), docs).collect()}
    alike = [scores[i] for i in range(10, len(texts))]
    assert len(scores) == len(texts) and max(alike) - min(alike) < 1e-9


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_packed_counts_come_back(size):
    rng = ns.np.random.default_rng(size)
    names = ns.np.unique(rng.integers(0, 2**64, size, dtype=ns.np.uint64))
    counts = rng.integers(0, 2**40, (2, len(names)), dtype=ns.np.uint64)
    packed = ns.packed_counts(names, *counts)
    found, sides, lengths = ns.unpacked_counts([packed, packed])
    assert lengths == [len(names)] * 2 and (found == ns.np.tile(names, 2)).all() and (sides == ns.np.tile(counts, 2)).all()


def test_scores_do_not_depend_on_blocks_and_shares(spark, monkeypatch):
    texts = ["the cat sat on the mat", None, "stocks fell on the day", "the mat fell", ""] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    score = lambda: {r.doc_id: r.loss_difference for r in ns.cross_entropy_difference(docs, docs.filter("doc_id % 5 = 0"), docs).collect()}
    whole = score()
    monkeypatch.setattr(ns, "BLOCK", 200)
    monkeypatch.setattr(ns, "BLOCKS_A_SHARE", 1)
    assert score() == pytest.approx(whole, nan_ok=True) and len(whole) == len(texts)
