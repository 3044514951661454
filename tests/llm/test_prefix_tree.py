"""The tree of conversation beginnings against a plain version with one set of members per beginning."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cardledger.llm.prefix_tree import conversation_turns, prefix_tree


def plain_tree(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        repeated = (len(own) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += repeated
            leaves[path[:depth]] += not children[path]
    return {(own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(path)).encode()).hexdigest())
            for path, own in members.items()}


@pytest.mark.parametrize("turns_per_task", [1_000_000, 500, 20])
def test_tree_equals_plain_version(spark, turns_per_task):
    # Made-up chats: few different turns, many copies, one chat saved after each of its 60 turns.
    pick = random.Random(8)
    turn = lambda: (pick.choice(["user", ""]), pick.choice(["hi", "ho", "é", "", "hi\n"]))
    chats = {conv: [turn() for _ in range(pick.randint(1, 6))] for conv in range(300)}
    long = [turn() for _ in range(60)]
    chats |= {500 + depth: long[:depth] for depth in range(1, 61)}
    chats |= {1000 + copy: chats[3] for copy in range(400)}
    rows = [(conv, None if place == 0 else place, role or None, text or None, "x")
            for conv, turns in chats.items() for place, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string")
    got = prefix_tree(conversation_turns(table), turns_per_task).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_tree(chats)


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], "conv_id bigint, turns array<struct<digest:string,chars:int>>")
    assert prefix_tree(nothing).count() == 0
    silent = spark.createDataFrame([(5, []), (3, [])], nothing.schema)
    assert [tuple(row)[:7] for row in prefix_tree(silent).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_turns_with_equal_numbers_have_one_order(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (None, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    assert {row["n_convs"] for row in prefix_tree(conversation_turns(table)).collect()} == {2}
