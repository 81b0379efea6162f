"""The trie of conversation beginnings against one built with plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from trailscope.llm import prefix_trie

TURNS = "conv_id long, position int, role string, text string, score string"


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below, n = children[node], len(members[node])
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (n - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((members[node][0], len(node), parent, n, len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def found(spark, rows: list[tuple]) -> list[tuple]:
    nodes = prefix_trie.conversation_prefixes(spark.createDataFrame([(*row, "own") for row in rows], TURNS))
    return sorted((tuple(row)[1:] for row in nodes.collect()), key=str)


@pytest.mark.parametrize("shard", [4096, 5])
def test_random_conversations(spark, monkeypatch, shard):
    """Made-up turns of few kinds, so that many conversations share beginnings; small shards split shared nodes."""
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", shard)
    rng = random.Random(shard)
    conversations = {c * 7 - 30: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é😀"])) for _ in range(rng.randint(0, 5))) for c in range(80)}
    conversations |= {10_000 + c: (("user", "the same"),) * 2 for c in range(30)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None) for c in conversations]
    rng.shuffle(rows)
    assert found(spark, rows) == plain_trie(conversations)


def test_nulls_and_long_conversations(spark):
    """Null roles and texts count as empty, rows without a conversation are left out, depth has no limit."""
    rows = [(1, i, "user", "x" * (i % 3)) for i in range(5000)] + [(2, 0, None, None), (3, 0, "", ""), (None, 0, "user", "lost")]
    conversations = {1: tuple(("user", "x" * (i % 3)) for i in range(5000)), 2: (("", ""),), 3: (("", ""),)}
    assert found(spark, rows) == plain_trie(conversations)


def test_no_conversations(spark):
    assert found(spark, []) == []
