"""Pack documents into sequences of a fixed number of tokens, best fit first, without conflicts.

A document goes into the fullest open bin that still has room for it, unless that bin
already holds a copy of it or enough documents of its source; then the search goes on to
the next fuller bin.  Bins are kept by what is left in them, and which bins a source or a
group of copies is in is a bitmap over the bins, so one step of the search compares all
bins with the same room.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.near_duplicates import near_duplicates
from tallyframe.llm.storage import stored, table
from tallyframe.llm.token_totals import with_token_counts
from tallyframe.session import ship_package

CAPACITY, PER_SOURCE = 2048, 3
#: Documents packed together, about; more are dealt out over more groups.
GROUP = 20_000


class Bins:
    """Open bins of one group of documents."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.number = 0
        self.with_room = [0] * (capacity + 1)  # by tokens left: a bitmap of bins
        self.rooms = 0  # a bitmap of the tokens left in any bin
        self.of_source: dict = defaultdict(lambda: [0] * per_source)  # bins with one, two, ... of its documents
        self.of_copies: dict = defaultdict(int)

    def place(self, length: int, source, copies) -> int:
        """The tightest compatible bin, or a new one."""
        taken = (self.of_source[source][-1] if source is not None else 0) | (self.of_copies[copies] if copies is not None else 0)
        rooms, room = self.rooms >> length << length, self.capacity
        chosen = 0
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            chosen = self.with_room[room] & ~taken
            if chosen:
                break
            rooms &= rooms - 1
        if chosen:
            bit = chosen & -chosen
            self.with_room[room] ^= bit
            if not self.with_room[room]:
                self.rooms ^= 1 << room
        else:
            bit, room = 1 << self.number, self.capacity
            self.number += 1
        self.with_room[room - length] |= bit
        self.rooms |= 1 << room - length
        if source is not None:
            for k, bins in enumerate(self.of_source[source]):
                if not bins & bit:
                    self.of_source[source][k] |= bit
                    break
        if copies is not None:
            self.of_copies[copies] |= bit
        return bit.bit_length() - 1


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, id_col: str = "doc_id",
         tokens_col: str = "n_tokens", source_col: str = "source", copies_col: str = "copies") -> DataFrame:
    """Where each piece of each document goes: ``(id_col, start, length, bin_id)``, in tokens.

    A document longer than a bin fills whole bins of its own and its rest is packed.  No bin
    holds two documents with the same ``copies_col``, nor more than ``per_source`` with the same
    ``source_col``; a null there conflicts with nothing.  A document without tokens (null, zero or
    less) has one row of length zero and a null bin.  Repeated rows are packed each for itself.

    Documents are dealt at random into groups of bounded size that are packed apart, so no
    source or group of copies gathers in one task.  Documents of equal length are placed in an order
    that follows from their ids, so a repeated run gives the same bins.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(tokens_col, F.lit(0)), F.lit(0)).cast("long").alias("tokens"),
                       F.col(source_col).alias("source"), F.col(copies_col).alias("copies"), F.xxhash64(id_col).alias("tie"))
    groups = rows.count() // GROUP + 1
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id", "copies", "tokens"), F.lit(groups)))
    kind = rows.schema["id"]
    out = StructType([StructField(id_col, kind.dataType), *[StructField(c, LongType()) for c in ("start", "length", "bin_id")]])

    def pack_group(group: pa.Table) -> pa.Table:
        tokens = group["tokens"].to_numpy()
        sources, copies = group["source"].to_pylist(), group["copies"].to_pylist()
        order = np.lexsort([group["tie"].to_numpy(), np.array([hash_order(c) for c in copies]), -(tokens % capacity)])
        bins, placed = Bins(capacity, per_source), []
        first_bin = group["group"][0].as_py() << 32
        for i in order.tolist():
            whole, rest = divmod(int(tokens[i]), capacity)
            if not tokens[i]:
                placed.append((i, 0, 0, None))
            for k in range(whole):
                placed.append((i, k * capacity, capacity, first_bin + bins.place(capacity, None, None)))
            if rest:
                placed.append((i, whole * capacity, rest, first_bin + bins.place(rest, sources[i], copies[i])))
        rows, starts, lengths, numbers = zip(*placed)
        return pa.table([group["id"].take(pa.array(rows)), *[pa.array(x, pa.int64()) for x in (starts, lengths, numbers)]], names=out.names)

    return rows.groupBy("group").applyInArrow(pack_group, out)


def hash_order(value) -> int:
    """An order for ties that does not depend on how rows arrived."""
    return value if isinstance(value, int) else 0


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` of the library's tokenizer, and ``copies``, which texts share if only case and white
    space differ."""
    words = F.filter(F.split(F.lower(F.coalesce(docs[f"`{text_col}`"], F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    return with_token_counts(docs.withColumn("copies", F.xxhash64(words)), text_col=text_col).drop("tokenizer")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 2,048 tokens for all documents, apart from their near copies and mixed by source."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row"))
    groups = near_duplicates(docs, "row").select("row", F.col("component_id").alias("copies")).distinct()
    rows = with_token_counts(docs).select("row", "doc_id", "source", "n_tokens").join(groups, "row")
    return pack(stored(rows, "measured-documents"))
