"""The prefix trie against a plain dictionary of prefixes. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import prefix_trie as P


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, d == len(turns)))
    rows = []
    for node, found in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        rows.append((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found),
                     sum(other[:-1] == node for other in members if other), sum(other not in parents for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations):
    docs = spark.createDataFrame([(c, t, 7) for c, t in conversations],
                                 "conv_id bigint, turns array<struct<role:string,text:string>>, depth int")
    trie = P.prefix_trie(docs)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in trie.collect()), key=str) == expected(conversations)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, seed):
    monkeypatch.setattr(P, "SHARD_ROWS", 20)
    rng = np.random.default_rng(seed)
    conversations = [(c, [(str(rng.choice(["user", "bot"])), "é" * int(rng.integers(0, 3))) for _ in range(rng.integers(0, 6))])
                     for c in range(200)]
    # Many copies of one conversation, one inside another, odd values and a very long one.
    hot = [("user", "hello"), ("bot", "hi"), ("user", "bye")]
    conversations += [(c, hot) for c in range(300, 500)] + [(c, hot[:2]) for c in range(500, 520)]
    conversations += [(-5, []), (600, [(None, None), ("user", None)]), (601, [("", "")]), (700, hot + [("bot", "x")] * 200)]
    check(spark, conversations)


def test_few_and_no_conversations(spark):
    check(spark, [(3, [("user", "alone")])])
    check(spark, [(3, [])])
    docs = spark.createDataFrame([], "conv_id bigint, turns array<struct<role:string,text:string>>")
    assert P.prefix_trie(docs).collect() == []


def test_turns_are_put_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "bot", "b"), (1, None, None, "first"), (1, 1, "user", None), (2, 1, "user", "z"), (2, 1, "bot", "y")],
                                  "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in P.ordered_conversations(turns).collect()}
    assert found == {1: [("", "first"), ("user", ""), ("bot", "b")], 2: [("bot", "y"), ("user", "z")]}


def test_least_blocks_find_the_first_smaller_value():
    values = np.random.default_rng(2).integers(0, 1000, 5000).astype(np.int32)
    values[-1] = -1
    start = np.arange(5000)
    limit = values + 1 - np.random.default_rng(3).integers(0, 2, 5000)
    limit = np.maximum(limit, 0).astype(np.int32)
    found = P.LeastBlocks(values).first_below(start, limit)
    assert all(values[f] < m and not (values[s:f] < m).any() for s, f, m in zip(start, found, limit))
