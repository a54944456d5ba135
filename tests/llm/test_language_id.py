"""Language identification by its accuracy on documents it never saw."""

import numpy as np
import pytest

from tallyframe.llm import language_id as li


def test_codewords_differ_widely():
    for n in range(2, 40):
        codes = li.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert len(codes) == n and min(apart) >= n / 2


def test_answers_do_not_depend_on_the_batch(monkeypatch):
    monkeypatch.setattr(li, "STRETCH", 50)
    weights = np.random.default_rng(1).normal(size=(1 << li.BUCKET_BITS, 3)).astype(np.float32)
    texts = ["the cat", None, "", "und so weiter " * 30, "é" * 99, "x"]
    together = li._answers(texts, weights)
    for text, row in zip(texts, together):
        assert li._answers([text], weights)[0] == pytest.approx(row, abs=1e-5)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    rows = li.document_languages(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(lang)
    held = [r for r in rows if r.held_out and r.lang_pred != li.UNKNOWN]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held) > 200
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "text string, lang string, score string"
    learned = spark.createDataFrame([("the cat and the dog", "en", ""), ("der Hund und die Katze", "de", ""),
                                     (None, "en", ""), ("le chien", None, "")], schema)
    model = li.fit(learned)
    assert model.languages == ["de", "en"]
    odd = spark.createDataFrame([(None, None, "x"), ("", None, "x"), ("12² -- !", "de", "x"), ("the dog", None, "x"),
                                 ("und die", "en", "x")], schema)
    assert [r.lang_pred for r in li.identify(odd, model).collect()] == ["und", "und", "und", "en", "de"]
    assert {r.lang_pred for r in li.identify(odd, li.fit(learned.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in li.identify(odd, li.fit(learned.limit(1))).collect()} == {"und", "en"}
    assert li.identify(odd.limit(0), model).collect() == []
