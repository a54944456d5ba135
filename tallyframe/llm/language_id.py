"""Language identification with error-correcting output codes.

Each language has a codeword of plus and minus ones.  One binary classifier per position
tells, from byte trigrams, on which side of that position a text's language lies.  The
language whose codeword loses least against all answers wins, so a few wrong answers are
corrected; a small lead over the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.samples import bounded_sample
from tallyframe.llm.storage import table
from tallyframe.llm.text_arrays import joined
from tallyframe.session import ship_package

BUCKET_BITS = 15
#: Labelled documents to learn from, about.
MOST_LABELLED = 20_000
#: Added to a trigram's share of a text, so that unseen ones decide little.
SMOOTHING = 1e-5
#: Least score of a text that is not ambiguous.
CLEAR = 0.8
#: Trigrams looked up at once.
STRETCH = 1 << 18
UNKNOWN = "und"
#: Lower-case letters as they are, other ASCII as spaces, bytes of other letters as they are.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
for _code in range(ord("a"), ord("z") + 1):
    _LETTERS[_code] = _LETTERS[_code - 32] = _code


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # language x position, +1 or -1
    weights: np.ndarray  # bucket x position; answers are near +1 or -1 for a learned language


def codewords(languages: int) -> np.ndarray:
    """Rows of a Hadamard matrix: any two differ in half of its positions; constant positions go."""
    matrix = np.ones((1, 1))
    while len(matrix) < 2 * languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    rows = matrix[1:languages + 1]
    return rows[:, np.abs(rows.sum(0)) < languages] if languages > 1 else np.ones((languages, 1))


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for every byte with the two before it."""
    codes = np.append(np.uint32([32, 32]), _LETTERS[data])
    grams = (codes[:-2] * np.uint32(65_537) + codes[1:-1]) * np.uint32(257) + codes[2:]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _answers(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's trigrams, for every position."""
    out = np.zeros((len(texts), weights.shape[1]))
    for first, last, data, starts in joined(texts):
        grams = _trigrams(data)
        for at in range(0, len(grams), STRETCH):
            some = weights[grams[at:at + STRETCH]]
            here = np.flatnonzero((starts[1:] > at) & (starts[:-1] < at + len(some)))
            out[first + here] += np.add.reduceat(some, np.maximum(starts[here] - at, 0), axis=0)
        out[first:last] /= np.diff(starts)[:, None]
    return out


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows whose text and language are not null.

    Every text counts once, whatever its length, and every language as much as any other.
    Spark adds up at most one number per language and bucket.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    ship_package(labelled.sparkSession)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(1 << BUCKET_BITS)
                for _, _, data, starts in joined(list(texts)):
                    each = np.repeat(1 / np.diff(starts), np.diff(starts))
                    total += np.bincount(_trigrams(data), each, len(total))
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "share": total[used], "texts": 0})
                yield pd.DataFrame({"lang": [lang], "bucket": [-1], "share": [0.0], "texts": [len(texts)]})

    sums = (rows.mapInPandas(shares, "lang string, bucket int, share double, texts long")
            .groupBy("lang", "bucket").agg(F.sum("share").alias("share"), F.sum("texts").alias("texts")).toArrow().to_pandas())
    texts = sums[sums["bucket"] < 0].set_index("lang")["texts"].sort_index()
    languages = list(texts.index)
    seen = np.zeros((len(languages), 1 << BUCKET_BITS))
    used = sums[sums["bucket"] >= 0]
    seen[[languages.index(x) for x in used["lang"]], used["bucket"]] = used["share"]
    seen /= texts.to_numpy()[:, None]
    codes = codewords(len(languages))
    plus, minus = codes > 0, codes < 0
    weights = np.log((seen.T @ plus / np.maximum(plus.sum(0), 1) + SMOOTHING)
                     / (seen.T @ minus / np.maximum(minus.sum(0), 1) + SMOOTHING))
    weights[_trigrams(np.frombuffer(b"   ", np.uint8))[0]] = 0
    if len(languages) > 1:
        weights /= np.maximum((seen @ weights * codes).mean(0), 1e-9)  # a typical answer is 1
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify(rows: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if the
    model knows no language.  All rows and other columns stay.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("ambiguous", BooleanType())])
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a few numbers per bucket

    def decode(texts: list[str | None]) -> list[list]:
        languages, codes, weights = shared.value
        spoken = np.array([bool(languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
        if not spoken.any():
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        loss = np.logaddexp(0, -4 * _answers(texts, weights)[:, None, :] * codes).sum(2)
        fit = np.exp(loss.min(1)[:, None] - loss)
        score = np.where(spoken, 1 / fit.sum(1), 0)
        names = [languages[k] if s else UNKNOWN for k, s in zip(loss.argmin(1), spoken)]
        return [names, score, score < CLEAR]

    return with_text_columns(rows, text_col, added, decode)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.filter(~held_out & F.col("lang").isNotNull())
    model = fit(bounded_sample(labelled, "doc_id", MOST_LABELLED))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
