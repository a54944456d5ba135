"""The prefix trie against a dictionary of every opening."""

import hashlib
import random

import pytest

from tallyframe.llm import prefix_trie
from tallyframe.llm.prefix_trie import conversations

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def plain_trie(convs):
    nodes, ends = {}, {}
    for conv, turns in convs:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends.setdefault(path, []).append(conv)
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(conv)
    children = {p: [] for p in nodes}
    for p in nodes:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(nodes, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(nodes[p]) - 1) * (len(p[-1][1]) if p else 0)
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in nodes.items())


def made_up_conversations(seed, count):
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant", None, "") for t in ("hello", "é" * 3, "", None)]
    convs = [(i, rng.choices(turns[:rng.choice([2, 5, 16])], k=rng.choice([0, 1, 2, 3, 6, 20]))) for i in range(count)]
    hot = rng.choices(turns, k=5)
    convs += [(i, hot + turns[:i % 3]) for i in range(count, 2 * count)]
    return [*convs, (-7, None), (10**12, turns[:3] * 40), (10**12 + 1, turns[:3] * 40 + turns[:1])]


@pytest.mark.parametrize("seed", range(4))
def test_trie_equals_a_dictionary_of_openings(spark, seed, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", (40, 100, 300, 1 << 19)[seed])
    convs = made_up_conversations(seed, 60)
    rows = prefix_trie.prefix_trie(spark.createDataFrame([(c, t, "x") for c, t in convs], SCHEMA).repartition(3))
    found = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows.collect()]
    assert sorted(found) == plain_trie(convs)


def test_turns_are_ordered_and_filled_up(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "user", "b"), (1, 2, "user", None), (None, 0, "user", "lost")]
    found = conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [(1, [("", "a"), ("user", "b"), ("user", "b"), ("user", "")])]


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
