"""Expected quality grades from an ordinal cumulative-link regression on rated documents.

A text gets one latent score from weights shared by all grades; ordered thresholds cut the
score into grades.  So a rating says not only which grade a text has but also that it lies
above all lower ones, and the chance of at least a given grade comes from the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.samples import bounded_sample
from tallyframe.llm.storage import table
from tallyframe.llm.text_arrays import joined, mix, word_bounds, word_names
from tallyframe.session import ship_package

FEATURE_BITS = 17
#: Rated documents to learn from, about.
MOST_RATED = 15_000
STEPS, RATE, DECAY = 150, 0.05, 1e-4
#: Least association of a feature with the grades, in standard errors, for it to count; more than the last counts no further.
LEAST_ASSOCIATION, MOST_ASSOCIATION = 2.0, 20.0

#: Lower-case letters and bytes of other letters; all else separates.
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint8)
#: Punctuation and digits as they are, all digits alike; letters separate.
_SIGNS = np.array([32 if b >= 128 or chr(b).isalpha() else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


class GradeModel(NamedTuple):
    weights: np.ndarray  # per feature
    thresholds: np.ndarray  # between grades, increasing


def _features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: the first text, and each text's different features as (text in the run, feature).

    Features are the words, the runs of signs, and how far the words repeat at that length.
    """
    for first, last, data, text_starts in joined(texts):
        keys = []
        for table_of_bytes in (_LETTERS, _SIGNS):
            plain = table_of_bytes[data]
            begin, end = word_bounds(plain)
            text = np.searchsorted(text_starts, begin, "right") - 1
            keys.append(text << FEATURE_BITS | (word_names(plain, begin, end) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        words = np.bincount(keys[0] >> FEATURE_BITS, minlength=last - first)
        different = np.bincount(np.unique(keys[0]) >> FEATURE_BITS, minlength=last - first)
        some = np.flatnonzero(words)
        repeats = 20 * different[some] // words[some] + 32 * np.log2(words[some]).astype(np.int64)
        keys.append(some << FEATURE_BITS | (mix(repeats.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        keys = np.unique(np.concatenate(keys))
        yield first, keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _scores(text: np.ndarray, feature: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Sum of the weights over a text's features, by the logarithm of their number."""
    return np.bincount(text, weights[feature], texts) / _damping(np.bincount(text, minlength=texts))


def _damping(features: np.ndarray) -> np.ndarray:
    return np.log2(2 + features)


def _association(text: np.ndarray, feature: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How far the mean grade of texts with a feature lies from that of all, in standard errors."""
    apart = grades - grades.mean()
    sums = np.bincount(feature, apart[text], 1 << FEATURE_BITS)
    found = np.abs(sums) / np.sqrt(np.maximum(np.bincount(feature, minlength=len(sums)), 1)) / max(apart.std(), 1e-9)
    return np.where(found >= LEAST_ASSOCIATION, np.minimum(found, MOST_ASSOCIATION), 0)


def _below(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of each grade or a lower one, with 0 before the lowest and 1 at the highest."""
    inner = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
    return np.hstack([np.zeros((len(scores), 1)), inner, np.ones((len(scores), 1))])


def fit(rated: DataFrame, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Learn from rows with a grade from 0 up; the caller bounds their number.

    Spark turns texts into features; the driver holds those of the given rows only.  Rows
    with a null grade are left out.  Without rated rows every text has the lowest grade.
    """
    ship_package(rated.sparkSession)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grades = batch["grade"].to_numpy()
            for first, text, feature in _features(list(batch["text"])):
                cuts = np.flatnonzero(np.diff(text, prepend=-1))
                yield pd.DataFrame({"grade": grades[first + text[cuts]], "features": np.split(feature.astype(np.int32), cuts[1:]) if len(cuts) else []})

    rows = rated.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).dropna(subset=["grade"])
    seen = rows.mapInPandas(features, "grade int, features array<int>").toArrow()
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(seen):
        return GradeModel(weights, np.empty(0))
    grades = seen["grade"].to_numpy()
    found = seen["features"].combine_chunks()
    sizes = found.value_lengths().to_numpy()
    text, feature = np.repeat(np.arange(len(seen)), sizes), found.flatten().to_numpy()
    share = np.cumsum(np.bincount(grades, minlength=grades.max() + 1))[:-1] / len(grades)
    first_thresholds = np.log(np.maximum(share, 1e-6) / np.maximum(1 - share, 1e-6))
    thresholds = np.maximum.accumulate(first_thresholds)
    told = _association(text, feature, grades)  # what tells grades apart learns faster than what is merely rare
    damping = _damping(sizes)
    moments = np.zeros((2, len(weights) + len(thresholds)))
    for step in range(1, STEPS + 1):
        below = _below(_scores(text, feature, weights * told, len(seen)), thresholds)
        low, high = below[np.arange(len(seen)), grades], below[np.arange(len(seen)), grades + 1]
        chance = np.maximum(high - low, 1e-9)
        pull = (low + high - 1) / damping
        slope = np.zeros(len(thresholds) + 2)
        np.add.at(slope, grades + 1, high * (1 - high) / chance)
        np.add.at(slope, grades, -low * (1 - low) / chance)
        gain = np.append(np.bincount(feature, pull[text], len(weights)) * told, slope[1:-1]) / len(seen)
        gain[:len(weights)] -= DECAY * weights
        moments[0] += 0.1 * (gain - moments[0])
        moments[1] += 0.01 * (gain**2 - moments[1])
        move = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights += move[:len(weights)]
        thresholds = np.maximum.accumulate(thresholds + move[len(weights):])
    return GradeModel(weights * told, thresholds)


def grade(rows: DataFrame, model: GradeModel, least: int, text_col: str = "text") -> DataFrame:
    """``rows`` with ``expected_grade``, ``tail_probability`` of at least grade ``least``, and ``kept``.

    A text is kept if that probability is at least one half.  Null and blank texts have no
    features and get what the thresholds alone say.  All rows and other columns stay.
    """
    added = StructType([StructField("expected_grade", DoubleType()), StructField("tail_probability", DoubleType()),
                        StructField("kept", BooleanType())])
    shared = rows.sparkSession.sparkContext.broadcast(model)  # one weight per feature

    def rate(texts: list[str | None]) -> list[np.ndarray]:
        weights, thresholds = shared.value
        scores = np.zeros(len(texts))
        for first, text, feature in _features(texts):
            if len(text):
                found = _scores(text, feature, weights, int(text[-1]) + 1)
                scores[first:first + len(found)] = found
        above = 1 - _below(scores, thresholds)[:, 1:-1]
        tail = above[:, least - 1] if 0 < least <= len(thresholds) else np.full(len(texts), float(least <= 0))
        return [above.sum(1), tail, tail >= 0.5]

    return with_text_columns(rows, text_col, added, rate)


#: Of a rated document: 0 toxic, 1 poor, 2 good.
RATING = "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END"


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones; kept are those probably good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratings = table(spark, folder, "labels").selectExpr("doc_id", f"{RATING} AS grade").dropna()
    some = bounded_sample(ratings, "doc_id", MOST_RATED)  # so it can go to every task
    return grade(docs, fit(docs.join(F.broadcast(some), "doc_id")), least=2).drop("text")
