"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits.  Distances between unrelated fingerprints gather around 32, so
a tree over whole fingerprints could prune almost nothing.  The bits are therefore cut
into a few *views*: two fingerprints that differ in at most ``d`` bits differ in at most
``d // views`` bits of one view.  In each view a vantage-point tree splits the fingerprints
by their distance to one vantage point per level.  By the triangle bound, a partner lies
in the same branch or in one whose distances differ by no more than that small radius:
those are the boundary shards where a fingerprint is also asked for.  Every shard then
checks whole 64-bit distances, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.components import connected_components
from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import stored, table
from tallyframe.llm.text_arrays import mix

SHINGLE_WORDS, MAX_BITS, VIEWS, LEVELS = 4, 4, 3, 8
#: Shingle hashes and distance pairs held at once.
BLOCK, PAIRS = 1 << 16, 1 << 21


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 without words.

    A bit is set if more than half of the shingle hashes (XXH64, seed 42) have it.  A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    plain, width = b" ".join(words), min(shingle_words, len(words))
    bounds = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    total, counts = len(words) - width + 1, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(plain[s:e], 42) for s, e in bounds)
    for first in range(0, total, BLOCK):
        part = np.fromiter(hashes, "<u8", min(BLOCK, total - first))
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _view_masks(views: int) -> list[np.uint64]:
    cuts = [64 * k // views for k in range(views + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]


def branches(prints: np.ndarray, views: int, levels: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield ``(branch, fingerprint, home)``: where fingerprints live, and the boundary branches to ask in.

    A branch is named by the view and the distances to the vantage points on the way down.
    Of two fingerprints with different distances to the first vantage point, the nearer one
    asks; with equal distances both ask.
    """
    vantage = mix(np.arange(1, levels + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for view, mask in enumerate(_view_masks(views)):
        def distances(x: np.ndarray) -> np.ndarray:
            return np.bitwise_count((x[:, None] ^ vantage) & mask).astype(np.uint64)

        def branch(d: np.ndarray) -> np.ndarray:
            name = np.full(len(d), view + 1, np.uint64)
            for level in range(levels):
                name = name * np.uint64(67) + d[:, level]
            return mix(name)

        home = distances(prints)
        home_branch = branch(home)
        yield home_branch, prints, True
        bits = [np.uint64(1 << b) for b in range(64) if int(mask) >> b & 1]
        for radius in range(1, max_bits // views + 1):
            for flips in combinations(bits, radius):
                near = distances(prints ^ np.bitwise_or.reduce(flips))
                ask = near[:, 0] >= home[:, 0]
                there = branch(near[ask])
                other = there != home_branch[ask]
                yield there[other], prints[ask][other], False


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits`` of each other, at most one per fingerprint.

    A group grows from its first fingerprint; reached ones leave the rest, so a group of
    many near copies costs one pass and not all its pairs.
    """
    rest = np.unique(prints)
    while len(rest) > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            reached = np.zeros(len(rest), bool)
            step = max(1, PAIRS // len(rest))
            part, front = front[:step], front[step:]
            reached = (np.bitwise_count(part[:, None] ^ rest) <= max_bits).any(0)
            if reached.any():
                found, rest = rest[reached], rest[~reached]
                front = np.concatenate([front, found])
                yield np.full(len(found), root), found


def _shard_links(branch: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Exact links in whole branches; rows are sorted by branch, residents first."""
    first = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
    size = np.diff(np.append(first, len(branch)))
    residents = np.add.reduceat(home.astype(np.int64), first)
    crowded = residents * size > 4096
    for k in np.flatnonzero(crowded):
        yield from _forest(prints[first[k]:first[k] + size[k]], max_bits)
    few = np.flatnonzero(~crowded & (residents > 0) & (size > 1))
    for some in np.array_split(few, 1 + int((residents[few] * size[few]).sum()) // PAIRS):
        row = np.repeat(first[some], size[some]) + _counted(size[some])
        partners = np.repeat(residents[some], size[some])
        left = np.repeat(row, partners)
        right = np.repeat(np.repeat(first[some], size[some]), partners) + _counted(partners)
        a, b = prints[left], prints[right]
        near = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
        yield a[near], b[near]


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, views: int = VIEWS, levels: int = LEVELS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints (column ``print``, distinct) within ``max_bits`` bits."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for branch, own, home in branches(batch["print"].to_numpy().view(np.uint64), views, levels, max_bits):
                yield pd.DataFrame({"branch": branch.view(np.int64), "print": own.view(np.int64), "home": home})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
            columns = [np.concatenate(x) for x in zip(*parts)]
            if len(columns[0]):
                for a, b in _shard_links(*columns, max_bits):
                    if len(a):
                        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            if not len(batch):
                continue
            rows = (batch["branch"].to_numpy(), batch["print"].to_numpy().view(np.uint64), batch["home"].to_numpy(bool))
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last branch may go on
            if last or held and held[-1][0][-1] != rows[0][0]:
                yield from links([*held, tuple(x[:last] for x in rows)])
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield from links(held)

    routed = prints.select("print").mapInPandas(route, "branch long, print long, home boolean")
    sharded = routed.repartition("branch").sortWithinPartitions("branch", F.desc("home"))
    return sharded.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``(id_col, fingerprint, component_id)``.

    ``fingerprint`` is the SimHash as 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` differing bits, the document included.
    Null, empty and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated.  A null id keeps its row and is never the smallest, unless a
    component has no other.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    added = StructType([StructField("print", LongType())])

    def fingerprints(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    own = stored(with_text_columns(rows, "text", added, fingerprints).select("id", "print"), "fingerprints")
    prints = own.groupBy("print").agg(F.min("id").alias("least"))
    found = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "print")
    parts = prints.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = parts.groupBy("component").agg(F.min("least").alias("component_id"))
    named = parts.join(least, "component").select("print", "component_id")
    return own.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that remain when one document of each near-duplicate group stays: that of the smallest id.

    Repeated rows leave one.  Documents that share an id, or have none, are told apart by their
    texts; those without an id come after all others.  All columns stay.
    """
    id_, text = docs[f"`{id_col}`"], docs[f"`{text_col}`"]
    key = F.struct(id_.isNull().alias("unnamed"), F.coalesce(id_, F.xxhash64(text)).alias("id"), F.xxhash64(text).alias("text"))
    groups = near_duplicates(docs.select(key.alias("key of the row"), text.alias("text")), "key of the row", "text", shingle_words, max_bits)
    chosen = groups.select(F.col("component_id").alias("key of the row")).distinct()
    return (docs.withColumn("key of the row", key).join(chosen, "key of the row", "left_semi")
            .dropDuplicates(["key of the row"]).select(docs.columns))
