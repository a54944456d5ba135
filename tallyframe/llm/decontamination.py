"""Find passages of benchmark items in training texts, edited copies included.

Every word trigram of an item is a seed.  Where a text holds a seed, the surroundings are
aligned with the item word by word (Smith-Waterman), which allows for changed, missing and
added words.  The score is the share of the best possible one.  A copy is found as long as
three words in a row are intact anywhere in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import stored, table
from tallyframe.llm.text_arrays import joined, window_names, word_bounds, word_names
from tallyframe.session import ship_package

SEED_WORDS = 3
MATCH, CHANGE, GAP = 2, 1, 1
LEAST_SCORE = 0.5
#: Items looked for in one pass over the texts; more take more passes.
ITEMS_AT_ONCE = 20_000

#: Lower-case letters, digits and bytes of other letters; all else separates words.
_WORDS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 or chr(b).isdigit() else 32 for b in range(256)], np.uint8)


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray  # names of seeds, in order
    item: np.ndarray  # the item of each seed


def _words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The names of each text's words, without case and punctuation."""
    for _, _, data, text_starts in joined([t.lower() if t else t for t in texts]):
        plain = _WORDS[data]
        begin, end = word_bounds(plain)
        yield from np.split(word_names(plain, begin, end), np.searchsorted(begin, text_starts[1:-1]))


def _with_seeds(ids: list, texts: list[str]) -> Items:
    words = list(_words(texts))
    trigrams = [window_names(w, SEED_WORDS) for w in words]
    seeds = np.concatenate([*trigrams, np.empty(0, np.uint64)])
    item = np.repeat(np.arange(len(ids)), [len(t) for t in trigrams])
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, seeds[order], item[order])


def _equal(ordered: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal entries: places in ``names`` and in ``ordered``."""
    first = np.searchsorted(ordered, names)
    several = np.searchsorted(ordered, names, "right") - first
    at = np.repeat(np.arange(len(names)), several)
    return at, np.arange(len(at)) + np.repeat(first - np.cumsum(several) + several, several)


def _held(targets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The share of each target's words that occur in ``words``; no alignment scores more."""
    sizes = np.array([len(t) for t in targets])
    return np.add.reduceat(np.isin(np.concatenate(targets), words), np.cumsum(sizes) - sizes, dtype=np.int64) / sizes


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: share of a full match, and the end in ``words``."""
    steps = np.arange(len(words) + 1) * GAP
    above, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above - GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, MATCH, -CHANGE))
        above = np.maximum.accumulate(row + steps) - steps  # gaps along the row
        at = int(above.argmax())
        if above[at] > best:
            best, end = float(above[at]), at
    return best / (MATCH * len(item)), end


def _leaks(words: np.ndarray, items: Items, least_score: float) -> list[dict]:
    """The best passage per item that scores enough."""
    trigrams = window_names(words, SEED_WORDS)
    if not len(items.seeds) or not len(trigrams):
        return []
    hits = np.flatnonzero(items.seeds[np.minimum(np.searchsorted(items.seeds, trigrams), len(items.seeds) - 1)] == trigrams)
    if not len(hits):
        return []
    near = np.unique(items.item[_equal(items.seeds, np.unique(trigrams[hits]))[1]])
    near = near[_held([items.words[one] for one in near], words) >= least_score]
    hits = hits[np.argsort(trigrams[hits], kind="stable")]
    ordered, found = trigrams[hits], []
    for one in near:
        target = items.words[one]
        place, at = _equal(ordered, window_names(target, SEED_WORDS))
        own = np.unique(hits[at] - place)
        slack = int(MATCH * len(target) * (1 - least_score) / GAP) + 1  # more added words cost too much
        best = (0.0, 0, 0)
        for part in np.split(own, np.flatnonzero(np.diff(own) > slack) + 1):
            low, high = max(0, int(part[0]) - slack), min(len(words), int(part[-1]) + len(target) + slack)
            if _held([target], words[low:high])[0] < least_score:
                continue
            score, end = alignment(target, words[low:high])
            best = max(best, (score, low + end, max(low, low + end - len(target))))
        if best[0] >= least_score:
            found.append({"item_id": items.ids[one], "score": best[0], "start_word": best[2], "end_word": best[1]})
    return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items each text holds: ``(item_id, score, start_word, end_word)``.

    Words are compared without case and punctuation.  Null texts hold nothing, null items and
    items of fewer than three words are found nowhere.  Equal rows get equal leaks, and all rows and
    other columns of ``docs`` stay.  Items are read in blocks of ``ITEMS_AT_ONCE``.  Before a further
    block is shared, what the last one found is written and the block given up, so that one is in
    memory at a time.
    """
    ship_package(docs.sparkSession)
    leak = StructType([StructField("item_id", benchmark.schema[item_id_col].dataType), StructField("score", DoubleType()),
                       StructField("start_word", LongType()), StructField("end_word", LongType())])
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(ArrayType(leak)))
    lines = benchmark.select(item_id_col, item_text_col).dropna(subset=[item_text_col]).toLocalIterator()
    shared = None
    while block := list(islice(lines, ITEMS_AT_ONCE)):
        if shared:
            out = stored(out, "leaks-so-far")
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(_with_seeds([r[0] for r in block], [r[1] for r in block]))
        added = StructType([StructField("leaks of a block", ArrayType(leak))])
        out = with_text_columns(
            out.withColumn("text to search", F.col(f"`{text_col}`")), "text to search", added,
            lambda texts, shared=shared: [[_leaks(w, shared.value, least_score) for w in _words(texts)]])
        out = out.withColumn("leaks", F.concat("leaks", "`leaks of a block`")).drop("leaks of a block", "text to search")
    return out


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds a copy of."""
    found = with_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
