"""Group spelling variants: words one letter apart, and the common form of each rare one.

The search is asymmetric.  A word is cut into two disjoint chunks, its halves; the other word offers
its grams at the places where a chunk can have gone.  One inserted, deleted or replaced character
spoils one half only, so the other half is found, at its place or one further.  The spoilt half is
halved again in the same way, and its sound part joins the key.  Two words therefore meet only if
three quarters agree, which keeps the groups small, and each meeting is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.llm.storage import stored
from tallyframe.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
#: Shortest word looked at, fewest occurrences, and how much more often the form of a word must occur.
MIN_LENGTH, MIN_COUNT, RATIO = 7, 2, 10
#: Characters searched at once, and different words held before they are passed on.
SLICE, MOST_HELD = 1 << 20, 1 << 18
_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)``: how often each run of letters of ``min_length`` or more occurs, with A-Z in lower case.

    Null and empty texts have no words.  A text of any length is read in slices.
    """
    ship_package(docs.sparkSession)
    run, gap = re.compile(f"[{LETTERS}]{{{min_length},}}"), re.compile(f"[^{LETTERS}]")

    def flushed(counts: Counter) -> pa.RecordBatch:
        lower = Counter()
        for word, n in counts.items():
            lower[word.translate(_TO_LOWER)] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                text, start = text.as_py() or "", 0
                while start < len(text):
                    end = gap.search(text, start + SLICE)
                    end = end.start() if end else len(text)
                    counts.update(run.findall(text, start, end))
                    start = end
                if len(counts) > MOST_HELD:
                    yield flushed(counts)
        yield flushed(counts)

    rows = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: Column, longer: int) -> list[Column]:
    """What is left of a word around each quarter, if it is ``longer`` than its partner by an insertion there."""
    length = F.length(word) - longer
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(length / 4), half, half + F.floor((length - half) / 2), length]
    return [F.xxhash64(length, F.lit(i), F.substring(word, F.lit(1), a.cast("int")), F.substring(word, (b + longer + 1).cast("int"), F.length(word)))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that differ by one character, both ways round.

    Words must differ from one another and have four characters or more.
    """
    word = F.col("word")
    chunks = words.select("word", "n", F.explode(F.array(*_keys(word, 0))).alias("key"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(
        *[F.struct(F.lit(longer).alias("longer"), key.alias("key")) for longer in (0, 1) for key in _keys(word, longer)])).alias("gram"))
    met = chunks.join(grams.select("other", "other_n", "gram.*"), "key").filter("longer = 1 OR word < other")
    pairs = met.filter(F.levenshtein("word", "other", 1) == 1)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")
    # An insertion beside an equal letter is found at two places.
    return both.repartition("word").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame, most_steps: int) -> DataFrame:
    """Follow ``forms(word, form)`` to the last form of each word, doubling the steps in each round."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(most_steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(counts: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``counts(word, n)`` that occurs often enough.

    ``n_near`` counts the words one character away.  The most frequent of them (ties: the first in
    code-point order) is the ``form`` of the word if it occurs ``ratio`` times as often or more, and
    ``form_n`` says how often; otherwise both are null.  ``root`` is reached by going from form to form, and
    is the word itself where there is none.  An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = stored(counts.filter(F.col("n") >= min_count).select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "word-forms")
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = _roots(found.filter("form IS NOT NULL"), math.ceil(math.log(most, ratio)))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
