"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserted, deleted and revised documents is reduced to signed sums and written
once under its name.  Totals are the sum over all finished batches, so nothing that was
counted before is read again, and a batch that is committed twice counts once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import new_folder, table

TOKENIZER = "byte_bpe_50k"
KEYS = ("source", "lang", "tokenizer")
#: Splits a text before its pieces become tokens, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space from this length on is counted by itself, as the pattern's look-ahead overflows the stack on a million.
LONG_GAP = 100_000
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(text: str, ranks: bytes) -> int:
    """The number of tokens of a text of any length."""
    encoding, total, start = _encoding(ranks), 0, 0
    for gap in _LONG_GAP.finditer(text) if len(text) >= LONG_GAP else ():
        # The last character of a gap belongs to what follows it.
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[start:gap.start()])) + len(_encoding(ranks, r"\s+").encode_ordinary(text[gap.start():end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def with_token_counts(docs: DataFrame, tokenizer_folder: str | None = None, tokenizer: str = TOKENIZER, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` under a byte-pair vocabulary and ``tokenizer``, its name.

    ``<tokenizer>.tiktoken`` is read from the folder, by default the one that ``TOKENIZER_DIR``
    names, and sent to all tasks.  Null and empty texts have no tokens; a text of any length is
    counted whole.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([count_tokens(t, ranks.value) if t else 0 for t in texts], np.int64)]

    counted = with_text_columns(docs, text_col, StructType([StructField("n_tokens", LongType())]), count)
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def inserted(docs: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return _changes(docs, F.lit(1), F.col("n_tokens"))


def deleted(docs: DataFrame) -> DataFrame:
    """Changes that take counted documents away."""
    return _changes(docs, F.lit(-1), -F.col("n_tokens"))


def revised(docs: DataFrame, old_tokens_col: str = "old_tokens") -> DataFrame:
    """Changes of documents that stay but whose count was ``old_tokens_col`` before."""
    return _changes(docs, F.lit(0), F.col("n_tokens") - F.coalesce(F.col(old_tokens_col), F.lit(0)))


def _changes(docs: DataFrame, documents: Column, tokens: Column) -> DataFrame:
    return docs.select(*KEYS, documents.cast("long").alias("documents"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


class TokenLedger:
    """Signed sums per batch in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _finished(self) -> dict[str, str]:
        """The first finished attempt of every batch; a broken-off one has no success mark."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.folder}/batch=*/attempt=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        attempts = sorted((mark.getModificationTime(), mark.getPath().getParent().toString()) for mark in found)
        return {path.rsplit("/", 2)[1].removeprefix("batch="): path for _, path in reversed(attempts)}

    def commit(self, batch: str, *changes: DataFrame) -> bool:
        """Add up the changes and write them under the batch's name; False if it was finished before.

        Null sources and languages are groups of their own.  Batch names consist of letters,
        digits, dots, dashes and underscores.
        """
        if not batch.replace("-", "").replace("_", "").replace(".", "").isalnum():
            raise ValueError(f"not a batch name: {batch!r}")
        if batch in self._finished():
            return False
        rows = changes[0]
        for more in changes[1:]:
            rows = rows.unionByName(more)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.folder}/batch={batch}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)`` over all finished batches; groups that became empty are gone."""
        finished = list(self._finished().values())
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        rows = self.spark.read.schema(schema).parquet(*finished) if finished else self.spark.createDataFrame([], schema)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 OR tokens != 0")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a ledger that all documents were added to."""
    ledger = TokenLedger(spark, new_folder(spark, "token-ledger"))
    ledger.commit("documents", inserted(with_token_counts(table(spark, folder, "documents").select("text", "source", "lang"))))
    return ledger.totals()
