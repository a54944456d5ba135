"""Token totals after inserts, deletes and revisions against a recount of what is left."""

import os
from collections import defaultdict

import pytest

from tallyframe.llm import token_totals as tt
from tallyframe.llm.storage import new_folder

SCHEMA = "doc_id long, text string, source string, lang string, n_tokens string"


def recount(rows):
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        sums[r.source, r.lang][0] += 1
        sums[r.source, r.lang][1] += r.n_tokens
    return {k: tuple(v) for k, v in sums.items()}


def totals(ledger):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in ledger.totals().collect()}


def test_changes_equal_a_recount_and_batches_count_once(spark):
    docs = [(i, t, "ab"[i % 2], "en" if i % 3 else None, "x") for i, t in enumerate(["one two", None, "", "déjà vu " * 50, "<|endoftext|>", "x" * 5000])]
    first = tt.with_token_counts(spark.createDataFrame(docs, SCHEMA)).cache()
    ledger = tt.TokenLedger(spark, new_folder(spark, "ledger"))
    assert totals(ledger) == {}
    assert ledger.commit("day-1", tt.inserted(first)) and not ledger.commit("day-1", tt.inserted(first))
    assert totals(ledger) == recount(first.collect())
    longer = first.filter("doc_id = 0").withColumnRenamed("n_tokens", "old_tokens").selectExpr("*", "old_tokens + 7 AS n_tokens")
    ledger.commit("day-2", tt.deleted(first.filter("doc_id IN (1, 3, 5)")), tt.revised(longer))
    left = first.filter("doc_id IN (0, 2, 4)").selectExpr("source", "lang", "n_tokens + IF(doc_id = 0, 7, 0) AS n_tokens")
    assert totals(ledger) == recount(left.collect())


def test_broken_off_batch_does_not_count(spark):
    ledger = tt.TokenLedger(spark, new_folder(spark, "ledger"))
    rows = spark.createDataFrame([("a", "en", "t", 1, 5)], "source string, lang string, tokenizer string, documents long, tokens long")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{ledger.folder}/batch=b/attempt=1")
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert totals(ledger) == {}
    assert ledger.commit("b", rows) and totals(ledger) == {("a", "en"): (1, 5)}
    with pytest.raises(ValueError):
        ledger.commit("../b", rows)


def test_token_counts_round_trip(spark):
    texts = ["Hello world", "naïve   café\n\n", "12345 !!"]
    rows = tt.with_token_counts(spark.createDataFrame([(i, t, None, None, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    with open(f"{tt.os.environ['TOKENIZER_DIR']}/{tt.TOKENIZER}.tiktoken", "rb") as file:
        encoding = tt._encoding(file.read())
    for r, text in zip(rows, texts):
        assert encoding.decode(encoding.encode_ordinary(text)) == text and r.n_tokens == len(encoding.encode_ordinary(text))


def test_long_white_space_is_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{tt.TOKENIZER}.tiktoken"), "rb") as file:
        ranks = file.read()
    assert tt.count_tokens(" " * 5_000_000, ranks) > 1000
    plain = tt._encoding(ranks)
    for text in ("a" + " " * 150_000 + "b", "a" + "\n" * 150_000, " \n" * 60_000 + "\tb c" + " " * 100_000 + "d" * 100, "x " * 70_000):
        assert tt.count_tokens(text, ranks) == len(plain.encode_ordinary(text))
