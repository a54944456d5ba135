"""The pipeline's stages on a few documents, odd rows included.  The credential is made up for the test."""

import random

import corpus_pipeline as cp
from tallyframe.llm.token_totals import with_token_counts


def text(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor sit amet".split()) + str(rng.randrange(500)) for _ in range(words))


def test_every_decision_takes_effect(spark, tmp_path):
    leak, secret = text(1, 30), "password = " + "h7" * 10
    docs = [(1, text(2)), (2, text(2)), (3, "too short"), (4, text(3) + " " + leak.upper()), (5, text(4) + " " + secret),
            (6, text(5)), (6, text(5)), (None, text(6)), (None, text(6)), (None, text(5)), (7, None), (8, text(7, 5000))]
    rows = [(i, t, None if i == 1 else "en", "s", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in cp.STAGES[:-1]:
        columns = kept.columns
        kept = cp.stored(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == columns
        ids.append(sorted((r.doc_id or 0) for r in kept.collect()))
    assert ids == [[0, 0, 0, 1, 2, 4, 5, 6, 6, 8], [0, 1, 4, 5, 6, 8], [0, 1, 5, 6, 8], [0, 1, 5, 6, 8]]
    clean = {r.doc_id: r for r in kept.collect()}
    assert clean[5].text == text(4) + " [assign]" and clean[5].n_chars == len(clean[5].text) and clean[1].text == text(2)
    packed = cp.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: sum(x.length for x in packed if x.doc_id == r.doc_id) for r in packed} == {
        r.doc_id: r.n_tokens for r in with_token_counts(kept).collect()}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert cp.run(spark, str(tmp_path)).collect() == []
