"""The trie of shared conversation openings: which turns many conversations begin with.

Each conversation is a row of turn names, padded to equal width.  Conversations are dealt to
shards by ranges of their turns, so a shard holds neighbours of the trie:

1. In a shard, ``numpy.lexsort`` puts equal openings side by side.  A column's change mask, OR-ed
   with those before it, marks where each node starts, and ``reduceat`` sums up its rows.
2. Only openings of a shard's first and last conversation can go on in another shard.  These
   boundary nodes, about two for each turn of one conversation, are merged in trie order in one
   pass that holds a single branch.

Wide matrices are cut into bands of columns, and only conversations that go on enter the next
band, so a conversation of very many turns costs no more than its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.storage import stored
from tallyframe.session import ship_package

#: Columns of a matrix, and about how many turns and conversations a shard holds at most.
BAND, SHARD = 16, 1 << 19
#: Pads short conversations; sorts before every turn name.
END = np.iinfo(np.int64).min
NO_ENDS = hashlib.sha256().hexdigest()

_NODE = ("shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, parent_key binary")
_PARTIAL = _NODE + ", key binary, edge int, last_chars long, ends binary"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(schema: str, columns: dict) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], type=_ARROW[kind]) for name, kind in fields], names=[n for n, _ in fields])


def conversations(turns: DataFrame) -> DataFrame:
    """One row ``(conv_id, turns)`` for each conversation of a table ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, and ties by role and text, so repeated rows give repeated
    turns.  A null role or text is empty.  Rows without ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class _Nodes:
    """The trie of one shard; nodes are numbered by depth, then in the order of their turns."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, names: np.ndarray, chars: np.ndarray):
        begin = np.concatenate([[0], np.cumsum(lengths)])
        levels = [(np.array([-1]), np.array([len(ids)]), ids.min(keepdims=True), np.array([0]), np.array([0]))]
        self.bounds = [0, 1]
        self.end_node = np.zeros(len(ids), np.int64)
        rows, node = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for first in range(0, int(lengths.max()), BAND):
            left = lengths[rows] > first
            rows, node = rows[left], node[left]
            width = min(BAND, int(lengths[rows].max()) - first)
            matrix = np.full((width, len(rows)), END)
            for j in range(width):
                has = lengths[rows] > first + j
                matrix[j, has] = names[begin[rows[has]] + first + j]
            order = np.lexsort((*matrix[::-1], node))
            rows, node, matrix = rows[order], node[order], matrix[:, order]
            changes = np.ones(matrix.shape, bool)
            changes[:, 1:] = matrix[:, 1:] != matrix[:, :-1]
            changes[0, 1:] |= node[1:] != node[:-1]
            np.logical_or.accumulate(changes, axis=0, out=changes)
            for j, change in enumerate(changes):
                starts = np.flatnonzero(change)
                real = matrix[j, starts] != END
                numbers = np.where(real, self.bounds[-1] - 1 + np.cumsum(real), -1)
                at = starts[real]
                levels.append((node[at], np.diff(starts, append=len(rows))[real], np.minimum.reduceat(ids[rows], starts)[real],
                               chars[begin[rows[at]] + first + j], matrix[j, at]))
                self.bounds.append(self.bounds[-1] + len(at))
                node = numbers[np.cumsum(change) - 1]
                over = lengths[rows] == first + j + 1
                self.end_node[rows[over]] = node[over]
        self.parent, self.n_convs, self.conv_id, self.chars, self.name = (np.concatenate(c) for c in zip(*levels))
        self.depth = np.repeat(np.arange(len(levels)), np.diff(self.bounds))
        self.n_children = np.bincount(self.parent[1:], minlength=len(self.parent))

    def edges(self) -> tuple[list[int], list[int]]:
        """The nodes of the first conversation, and those of the last that are not among them."""
        ending = np.zeros(len(self.parent), bool)
        ending[self.end_node] = True
        first, last = [0], [0]
        while self.n_children[first[-1]] and not ending[first[-1]]:
            first.append(1 + int(np.searchsorted(self.parent[1:], first[-1])))
        while self.n_children[last[-1]]:
            last.append(int(np.searchsorted(self.parent[1:], last[-1], "right")))
        return first, [v for d, v in enumerate(last) if d >= len(first) or first[d] != v]

    def sums(self, own: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Sum ``own`` over each subtree; boundary nodes neither count themselves nor pass anything on."""
        total = np.where(edge, 0, own)
        for low, high in zip(self.bounds[-2:0:-1], self.bounds[:1:-1]):
            np.add.at(total, self.parent[low:high], np.where(edge[low:high], 0, total[low:high]))
        return total


def _shard_nodes(shard: int, ids: np.ndarray, lengths: np.ndarray, names: np.ndarray, chars: np.ndarray) -> Iterator[pa.RecordBatch]:
    nodes = _Nodes(ids, lengths, names, chars)
    count = len(nodes.parent)
    keys, edges = {}, np.full(count, -1)
    for which, branch in enumerate(nodes.edges()):
        for v in branch:
            above = keys.get(int(nodes.parent[v]), b"")
            keys[v] = hashlib.blake2b(above + int(nodes.name[v]).to_bytes(8, "little", signed=True), digest_size=16).digest()
            edges[v] = which
    edge = edges >= 0
    leaves = nodes.sums((nodes.n_children == 0).astype(np.int64), edge)
    saved = nodes.sums((nodes.n_convs - 1) * nodes.chars, edge)
    inner = nodes.n_children - np.bincount(nodes.parent[1:][edge[1:]], minlength=count)

    order = np.lexsort((ids, nodes.end_node))
    text, ends_at = list(map(str, ids[order].tolist())), nodes.end_node[order]
    starts = np.flatnonzero(np.diff(ends_at, prepend=-1))
    digests, pieces = [NO_ENDS] * count, {}
    for v, a, b in zip(ends_at[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ids)]):
        joined = ",".join(text[a:b]).encode()
        if edge[v]:
            pieces[v] = joined
        else:
            digests[v] = hashlib.sha256(joined).hexdigest()

    parents = nodes.parent.tolist()
    for low in range(0, count, 1 << 16):
        part = range(low, min(low + (1 << 16), count))
        at = slice(part.start, part.stop)
        above = [keys.get(parents[v]) for v in part]
        yield _batch(_PARTIAL, {
            "shard": np.full(len(part), shard), "depth": nodes.depth[at], "conv_id": nodes.conv_id[at],
            "parent_conv_id": [None if key or v == 0 else c for v, key, c in zip(part, above, nodes.conv_id[nodes.parent[at]].tolist())],
            "n_convs": nodes.n_convs[at], "n_children": inner[at], "n_leaves": leaves[at], "saved_tokens": saved[at],
            "ends_sha256": [None if edge[v] else digests[v] for v in part], "parent_key": above, "key": [keys.get(v) for v in part],
            "edge": edges[at], "last_chars": nodes.chars[at], "ends": [pieces.get(v) for v in part]})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge boundary nodes that come in trie order, holding one branch at a time."""
    branch, done = [], []

    def close(depth: int) -> None:
        while len(branch) > depth:
            node = branch.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["last_chars"]
            node["ends_sha256"] = node["digest"].hexdigest()
            if branch:
                branch[-1]["n_leaves"] += node["n_leaves"]
                branch[-1]["saved_tokens"] += node["saved_tokens"]
            done.append(node)

    def flushed() -> pa.RecordBatch:
        names = [f.split()[0] for f in _NODE.split(", ")]
        batch = _batch(_NODE, {name: [node[name] for node in done] for name in names})
        done.clear()
        return batch

    for batch in batches:
        for i in range(batch.num_rows):
            part = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            depth, ends = part["depth"], part.pop("ends")
            if len(branch) > depth and branch[depth]["key"] == part["key"]:
                node = branch[depth]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            else:
                close(depth)
                if branch:
                    branch[-1]["n_children"] += 1
                node = part | {"digest": hashlib.sha256(), "ended": False}
                branch.append(node)
            if ends:
                node["digest"].update(b"," + ends if node["ended"] else ends)
                node["ended"] = True
        if done:
            yield flushed()
    close(0)
    if done:
        yield flushed()


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations ``(conv_id long, turns array<struct<role, text>>)``.

    An opening of ``depth`` turns is a node; the root has none.  ``conv_id`` is the smallest conversation
    that begins so and names the node together with ``depth``; ``parent_conv_id`` does so for the node one
    turn shorter (root: null).  ``n_convs`` counts the conversations that begin so, ``n_children`` the
    different next turns.  Over the node and all below it, ``n_leaves`` counts openings that nothing
    continues, and ``saved_tokens`` adds up the characters of turns that need no second reading when each
    opening is read once.  ``ends_sha256`` is a digest of the conversations that end here: their ids,
    ascending and joined by commas, which may be too many for one value.

    Null or empty ``turns`` end at the root; a null role or text is empty.  Rows that repeat an id count
    as one more conversation each, and rows without an id are left out.  An empty table has no nodes.
    """
    spark = convs.sparkSession
    ship_package(spark)
    empty = F.lit("")

    def name(turn):
        value = F.xxhash64(F.coalesce(turn["role"], empty), F.coalesce(turn["text"], empty))
        return F.when(value == int(END), F.lit(0)).otherwise(value)

    turns = F.coalesce("turns", F.array().cast(convs.schema["turns"].dataType))
    rows = stored(convs.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.transform(turns, name).alias("path"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], empty))).alias("chars")), "turn-names")
    size = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD))

    def nodes_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            whole = pa.Table.from_batches(parts).combine_chunks()
            ids, path, chars = (whole.column(i).chunk(0) for i in range(3))
            yield from _shard_nodes(TaskContext.get().partitionId(), ids.to_numpy(), path.value_lengths().to_numpy().astype(np.int64),
                                    path.flatten().to_numpy(), chars.flatten().to_numpy().astype(np.int64))

    parts = stored(rows.repartitionByRange(shards, "path", "conv_id").mapInArrow(nodes_of_shard, _PARTIAL), "trie-parts")
    boundary, inside = parts.filter("edge >= 0"), parts.filter("edge < 0")
    names = [f.split()[0] for f in _NODE.split(", ")]
    in_order = boundary.repartition(1).sortWithinPartitions("shard", "edge", "depth")
    merged = in_order.mapInArrow(_merged, _NODE)
    least = boundary.groupBy("key").agg(F.min("conv_id").alias("least"))
    above = boundary.select("shard", "key").join(least, "key").withColumnRenamed("key", "parent_key")
    loose = inside.filter("parent_key IS NOT NULL").select(names).union(merged)
    named = loose.join(above, ["shard", "parent_key"], "left").withColumn("parent_conv_id", F.col("least"))
    columns = [n for n in names if n not in ("shard", "parent_key")]
    return inside.filter("parent_key IS NULL").select(columns).union(named.select(columns))
