"""The trie against one built in plain Python, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablewright.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(conversations):
    members, kids = defaultdict(list), defaultdict(set)
    for conv_id, path in conversations.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                kids[path[: d - 1]].add(path[:d])
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids[node]),
            sum(not kids[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_matches_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(trie, "IDS_PER_BLOCK", 3)
    rng = random.Random(shards)
    conversations = {k: tuple((rng.choice("ua"), rng.choice(["", "x", "é", "long text"])) for _ in range(rng.randint(0, 4))) for k in range(120)}
    conversations |= {k: (("u", "same"), ("a", "same")) for k in range(200, 260)}  # a third are alike
    conversations |= {300: (("u", "same"),) * 90, -5: (("u", "same"),) * 91, 301: (("u", ""),), 302: (("", "u"),)}
    rows = [(k, None if t == 0 else t, r or None, x or None, 1) for k, path in conversations.items() for t, (r, x) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no id", 1)], SCHEMA)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    got = trie.prefix_trie(turns, ids, shards=shards)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
