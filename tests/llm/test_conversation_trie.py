"""Shared beginnings are compared with a plain dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_trie
from tessera.llm.conversation_trie import TURN, ZFastTrie, fattest, shared_prefixes

SCHEMA = "conv long, turn long, role string, text string, least string, depth int"


def prefixes(conversations):
    """The expected rows, from each conversation's list of (role, text)."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        own, longer = members[prefix], children[prefix]
        leaves[prefix] = sum(map(leaves.get, longer)) if longer else 1
        saved[prefix] = sum(map(saved.get, longer)) + (len(own) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(prefix))
        rows.append((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(longer),
                     leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations):
    rows = [(number, None if i == 0 else i, role or None, text or None, "x", 1)
            for number, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(number,) for number in conversations], "conv long")
    found = shared_prefixes(spark.createDataFrame(rows, SCHEMA), "conv", "turn", "role", "text",
                            F.length(F.coalesce("text", F.lit(""))), ids)
    assert sorted(map(tuple, found.collect()), key=str) == prefixes(conversations)


@pytest.mark.parametrize("listed", [conversation_trie.LISTED, 3])
def test_beginnings_equal_brute_force(spark, monkeypatch, listed):
    monkeypatch.setattr(conversation_trie, "LISTED", listed)
    draw = random.Random(listed)
    # Made-up turns, few enough that conversations often begin alike.
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "bb", "ccc"]))
    found = {i * 7 - 300: [turn() for _ in range(draw.randint(0, 6))] for i in range(300)}
    # Copies of one conversation, continuations of it, turnless ones, and a long one with a shorter beginning.
    copied, long = [turn() for _ in range(3)], [turn() for _ in range(700)]
    found |= {10_000 + i: copied for i in range(200)} | {20_000 + i: copied + [turn()] for i in range(50)}
    found |= {30_000: [], 30_001: [], 30_002: long, 30_003: long[:650], 30_004: long + [turn()]}
    check(spark, found)


def test_copies_fill_several_tasks(spark):
    check(spark, {i: [("user", "hello"), ("assistant", "yes")] for i in range(400)})


def test_no_conversations_and_turns_without_one(spark):
    rows = spark.createDataFrame([(None, 1, "user", "hi", "x", 1)], SCHEMA)
    found = shared_prefixes(rows, "conv", "turn", "role", "text", F.lit(1))
    assert found.columns[:3] == ["conv", "depth", "parent_conv"] and found.collect() == []


def test_exit_nodes():
    assert [fattest(0, 5), fattest(4, 7), fattest(5, 6), fattest(0, 8)] == [4, 6, 6, 8]
    draw, trie, known = random.Random(2), ZFastTrie(), []
    for number in range(500):
        turns = b"".join(bytes([draw.randint(0, 1)]) * TURN for _ in range(draw.randint(0, 40)))
        node, depth = trie.exit_node(turns)
        assert depth == max((conversation_trie.shared_depth(other, turns) for other in known), default=0)
        assert turns.startswith(node.turns[:TURN * depth]) and depth <= node.depth
        trie.insert([(number, turns, [1] * (len(turns) // TURN))])
        known.append(turns)
