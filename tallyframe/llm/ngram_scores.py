"""Cross-entropy difference between a target and a background language model.

Both models are word bigram models of matched size over one shared vocabulary, smoothed
with the unigrams.  A document scores the mean over its words of the target's loss minus
the background's: the lower, the more it reads like the target.

Every word and bigram is counted under its own 64-bit name, in Spark tables that grow with
the texts.  Texts are kept in blocks of a few megabytes, and all possible names are dealt into
shares, in proportion to the number of blocks.  A block sends each share its names there, once and
packed together, with their counts, and gets back the totals of those that are known.  So
a word that all texts hold is counted once a block, not once an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import stored, table
from tallyframe.llm.text_arrays import GAP, joined, mix, word_bounds, word_names
from tallyframe.session import ship_package

#: Unseen words have the share of 2^16 occurrences together.
WORD_BITS = 16
#: Bytes of text in a block.
BLOCK = 1 << 23
#: Blocks for each share of the names; a share is summed in memory.
BLOCKS_A_SHARE = 2
#: Weight of a seen bigram against its word's overall share, in observations of the word before.
BACKOFF = 5.0
#: Occurrences in the background that make a word or bigram known.
LEAST_SEEN = 20
#: Kinds of names.
WORD, PAIR = range(2)
ADDED = StructType([StructField("n_scored", LongType()), StructField("loss_difference", DoubleType())])


class MatchedCounts(NamedTuple):
    """Word and bigram counts of the shared vocabulary, for texts of equal total length."""
    target: tuple[np.ndarray, np.ndarray]
    background: tuple[np.ndarray, np.ndarray]


def matched(target: tuple[np.ndarray, np.ndarray], background: tuple[np.ndarray, np.ndarray],
            sizes: tuple[int, int] | None = None, least_seen: int | None = None) -> MatchedCounts:
    """Share the vocabulary and the size between both models.

    What the background holds fewer than ``least_seen`` times (``LEAST_SEEN``) is unknown to both: a
    document would otherwise be recognised by the rare words it brought in itself.  The larger
    side is then scaled down, as a sample of the smaller's size would count.  ``sizes`` are
    the words of both sides, by default the sums of the given word counts.
    """
    known = [counts >= (LEAST_SEEN if least_seen is None else least_seen) for counts in background]
    sizes = np.maximum([target[0].sum(), background[0].sum()] if sizes is None else sizes, 1)
    scaled = [tuple(counts * k * scale for counts, k in zip(side, known))
              for side, scale in zip((target, background), sizes.min() / sizes)]
    return MatchedCounts(*scaled)


def _names(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: its bounds, names of words and of bigrams that end there, and each text's first word."""
    for first, last, data, text_starts in joined(texts, BLOCK):
        begin, end = word_bounds(data)
        names = word_names(data, begin, end)
        firsts = np.searchsorted(begin, text_starts)
        before = np.append(np.uint64(0), names)[:-1]
        yield first, last, names, mix(before * np.uint64(3) + names), firsts


def _packed(rows: DataFrame, text_col: str) -> DataFrame:
    """Compress the texts, so that moving and storing them costs less."""
    def compress(texts: list[str | None]) -> list[list[bytes | None]]:
        packer = zstandard.ZstdCompressor(3)
        return [[None if t is None else packer.compress(t.encode("utf-8", "surrogatepass")) for t in texts]]

    return with_text_columns(rows, text_col, StructType([StructField(text_col, BinaryType())]), compress)


def _block_numbers(packed: list[bytes | None]) -> list[list[int]]:
    """A number for every run of texts that together fill a block."""
    numbers, size, blocks = np.random.default_rng(), BLOCK, []
    for text in packed:
        own = len(GAP) + (zstandard.frame_content_size(text) if text else 0)
        if not blocks or size + own > BLOCK:
            number, size = int(numbers.integers(1 << 62)), 0
        blocks.append(number)
        size += own
    return [blocks]


def _plain_texts(column: pa.ChunkedArray | pa.Array) -> list[str | None]:
    unpacker = zstandard.ZstdDecompressor()
    return [None if t is None else unpacker.decompress(t).decode("utf-8", "surrogatepass") for t in column.to_pylist()]


def packed_counts(names: np.ndarray, target: np.ndarray, background: np.ndarray) -> bytes:
    """Sorted names and two counts of each, in about seven bytes a name.

    Names are kept as distances, and bytes of equal weight lie together, as the high ones are mostly zero.
    """
    numbers = np.array([np.diff(names, prepend=np.uint64(0)), target, background], np.uint64)
    return zstandard.ZstdCompressor(1).compress(numbers.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes())


def unpacked_counts(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All names, their two rows of counts, and how many names each part holds."""
    unpacker, parts = zstandard.ZstdDecompressor(), [np.empty((3, 0), np.uint64)]
    for data in packed:
        weights = np.frombuffer(unpacker.decompress(data), np.uint8).reshape(3, 8, -1)
        numbers = weights.transpose(0, 2, 1).copy().view(np.uint64)[..., 0]
        np.cumsum(numbers[0], out=numbers[0])
        parts.append(numbers)
    together = np.concatenate(parts, axis=1)
    return together[0], together[1:], [p.shape[1] for p in parts[1:]]


def _counter(text_col: str, shares: int):
    """Sends every share the names of a block with their occurrences in the target and the background."""
    borders = np.arange(1, shares, dtype=np.uint64) * np.uint64((1 << 64) // shares if shares > 1 else 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            roles = [batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("in target", "in background")]
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)).tolist()
            for low, high in zip(cuts, cuts[1:]):
                for first, last, words, pairs, firsts in _names(_plain_texts(batch[text_col][low:high])):
                    weights = [np.repeat(role[low + first:low + last], np.diff(firsts)) for role in roles]
                    inner = np.ones(len(words), bool)
                    inner[firsts[firsts < len(words)]] = False  # a text begins after nothing
                    for kind, names, chosen in ((WORD, words, slice(None)), (PAIR, pairs, inner)):
                        different, place = np.unique(names[chosen], return_inverse=True)
                        sums = [np.bincount(place, w[chosen], len(different)).astype(np.uint64) for w in weights]
                        ends = [0, *np.searchsorted(different, borders).tolist(), len(different)]
                        filled = [i for i in range(shares) if ends[i] < ends[i + 1]]
                        parts = [packed_counts(*(x[ends[i]:ends[i + 1]] for x in (different, *sums))) for i in filled]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([kind] * len(filled), pa.int8()), pa.array(filled, pa.int32()),
                             pa.array([int(blocks[low])] * len(filled), pa.int64()), pa.array(parts, pa.binary())],
                            names=["kind", "share", "block", "counts"])

    return count


def _totals(least_seen: int):
    """Sums up a share: tells each block the totals of its known names, and in a row without block those of all words."""
    def add_up(rows: pa.Table) -> pa.Table:
        names, counts, lengths = unpacked_counts(rows["counts"].to_pylist())
        different, place = np.unique(names, return_inverse=True)
        target, background = (np.bincount(place, c, len(different)).astype(np.int64) for c in counts)
        known = background >= least_seen
        blocks, parts, words = [], [], []
        for block, at in zip(rows["block"].to_pylist(), np.split(place, np.cumsum(lengths)[:-1])):
            at = at[known[at]]
            if len(at):
                blocks.append(block)
                parts.append(packed_counts(different[at], target[at], background[at]))
                words.append(None)
        if rows["kind"][0].as_py() == WORD:
            blocks.append(None)
            parts.append(None)
            words.append([int(x.sum()) for x in (target, background, target[known], background[known])])
        return pa.table([pa.array(blocks, pa.int64()), pa.array(parts, pa.binary()), pa.array(words, pa.list_(pa.int64()))],
                        names=["block", "counts", "words"])

    return add_up


def _log_probability(counts: tuple[np.ndarray, np.ndarray], total: float, firsts: np.ndarray) -> np.ndarray:
    """Of each word after the one before it, from the counts of the word and of both together."""
    seen, together = counts
    share = (seen + 1) / (total + (1 << WORD_BITS))
    before = np.append(0, seen)[:-1]
    inner = np.ones(len(seen), bool)
    inner[firsts[firsts < len(seen)]] = False
    return np.log((together * inner + BACKOFF * share) / (before * inner + BACKOFF))


def _scored(texts: DataFrame, text_col: str, keep_text: bool = True) -> DataFrame:
    """Score the rows ``to score`` by the packed texts ``in target`` and ``in background``; drops these three columns."""
    block = StructType([StructField("block of the text", LongType())])
    texts = stored(with_text_columns(texts, text_col, block, _block_numbers), "texts-in-blocks")
    shares = 1 + texts.select("block of the text").distinct().count() // BLOCKS_A_SHARE
    counts = texts.select(F.col("`block of the text`").alias("block"), f"`{text_col}`", "in target", "in background").mapInArrow(
        _counter(text_col, shares), "kind byte, share int, block long, counts binary")
    known = stored(counts.groupBy("kind", "share").applyInArrow(
        _totals(LEAST_SEEN), "block long, counts binary, words array<long>"), "known-ngrams")
    words = known.filter("block IS NULL").select(*[F.coalesce(F.sum(F.col("words")[i]), F.lit(0)) for i in range(4)]).first()
    sizes, least_seen = np.maximum(words[:2], 1), LEAST_SEEN
    totals = np.array(words[2:]) * (sizes.min() / sizes)
    asked = texts.filter("`to score`").drop("to score", "in target", "in background")
    kept = [StructField(f.name, StringType()) if f.name == text_col else f for f in asked.schema
            if f.name not in ("block of the text", *ADDED.names) and (keep_text or f.name != text_col)]

    def score(rows: pa.Table, vocabulary: pa.Table) -> pa.Table:
        names, sides, _ = unpacked_counts(vocabulary["counts"].to_pylist())
        ordered, first = np.unique(names, return_index=True)
        ordered = np.append(ordered, np.uint64(2**64 - 1))
        sides = [np.append(side[first].astype(np.int64), 0) for side in sides]
        texts = _plain_texts(rows[text_col])
        lengths, losses = np.zeros(len(rows), np.int64), np.full(len(rows), np.nan)
        for low, high, words, pairs, firsts in _names(texts):
            found = []
            for names in (words, pairs):
                at = np.searchsorted(ordered, names)
                found.append([side[at] * (ordered[at] == names) for side in sides])
            model = matched(*zip(*found), sizes, least_seen)
            gain = _log_probability(model.background, totals[1], firsts) - _log_probability(model.target, totals[0], firsts)
            sums = np.append(0, np.cumsum(gain))
            lengths[low:high] = np.diff(firsts)
            some = np.diff(firsts) > 0
            losses[low:high][some] = np.diff(sums[firsts])[some] / np.diff(firsts)[some]
        own = [pa.array(texts, pa.string()) if f.name == text_col else rows[f.name] for f in kept]
        return pa.table([*own, pa.array(lengths), pa.array(losses, from_pandas=True)], names=[*[f.name for f in kept], *ADDED.names])

    return asked.groupBy("block of the text").cogroup(
        known.filter("block IS NOT NULL").select(F.col("block").alias("block of the text"), "counts")
        .groupBy("block of the text")).applyInArrow(score, StructType([*kept, *ADDED]))


def _with_roles(texts: DataFrame, to_score: bool, in_target: bool, in_background: bool) -> DataFrame:
    return texts.withColumns({"to score": F.lit(to_score), "in target": F.lit(in_target), "in background": F.lit(in_background)})


def cross_entropy_difference(rows: DataFrame, target: DataFrame, background: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with ``n_scored`` words and ``loss_difference`` per word, target minus background.

    ``target`` and ``background`` hold texts in ``text_col``.  Texts without words, null ones
    included, have no loss difference (null).  All rows and other columns stay.
    """
    rows = rows.drop(*ADDED.names)
    texts = _with_roles(rows, True, False, False)
    for more, in_target in ((target, True), (background, False)):
        texts = texts.unionByName(_with_roles(more.select(text_col), False, in_target, not in_target), allowMissingColumns=True)
    return _scored(_packed(texts, text_col), text_col).select(*[f"`{c}`" for c in rows.columns], *ADDED.names)


def document_target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled good and not toxic, against all documents."""
    docs = _with_roles(table(spark, folder, "documents").select("doc_id", "text"), True, False, True).drop("in target")
    good = table(spark, folder, "labels").filter("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("in target")).distinct()
    # labels grow with the documents, so they are never broadcast
    marked = _packed(docs, "text").join(good.hint("merge"), "doc_id", "left").fillna(False, ["in target"])
    return _scored(marked, "text", keep_text=False)
