"""The prefix trie against one built from whole conversations in memory. All
turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablekit.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, path int, above string"


def brute_force(rows):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns, *_ in rows:
        if conv_id is not None:
            said = tuple((role or "", text or "") for role, text in turns or [])
            for depth in range(len(said) + 1):
                members[said[:depth]].append((conv_id, depth == len(said)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1]) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
    first = {node: min(members[node])[0] for node in members}
    for node, own in members.items():
        ends = ",".join(str(c) for c, last in sorted(own) if last)
        found.append((first[node], len(node), first[node[:-1]] if node else None, len(own),
                      len(children[node]), leaves[node], saved[node],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", "é" * 30), ("bot", "hi"), (None, None), ("", ""), ("user", "")]
    some = [(i, [rng.choice(turns) for _ in range(rng.randrange(6))], i, "x") for i in range(150)]
    # a third of all conversations are alike; one is long
    alike = [(200 + i, [turns[0], turns[2]], 0, None) for i in range(80)]
    return [*some, *alike, (300, turns * 60, 0, None), (301, None, 0, None), (None, turns, 0, None),
            (302, turns, 0, None), (302, turns, 0, None)]


@pytest.mark.parametrize("per_shard", [1000, 40, 3])
def test_trie_equals_brute_force(spark, rows, per_shard):
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), per_shard=per_shard)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)


def test_a_small_skeleton_changes_nothing(spark, rows):
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), per_shard=3, max_skeleton_bytes=300)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)


def test_no_conversations_make_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
