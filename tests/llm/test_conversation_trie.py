import hashlib
import random

import pytest

from matchday.llm.conversation_trie import Node, insert, prefix_trie, turns_of


def brute_force(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
            if depth:
                children.setdefault(turns[: depth - 1], set()).add(turns[:depth])
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, ())
        leaves = sum(totals[x][0] for x in below) if below else 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = leaves, own + sum(totals[x][1] for x in below)
    out = []
    for prefix, found in members.items():
        ends = ",".join(str(c) for c, n in sorted(found) if n == len(prefix))
        parent = min(members[prefix[:-1]])[0] if prefix else None
        out.append((min(found)[0], len(prefix), parent, len(found), len(children.get(prefix, ())), *totals[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_chats():
    """Conversations made up for the test, with shared openings and whole copies."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", "é?", "", None]))
    chats = [(k, [("system", "be kind")] * (k % 3 > 0) + [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for k in range(600)]
    copy = [("user", "good day"), ("assistant", "good day to you")]
    return chats + [(1000 + 7 * k, copy) for k in range(300)] + [(5000, copy * 700), (5001, copy * 699), (9, copy)]


SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


@pytest.mark.parametrize("block", [7, 20_000])
@pytest.mark.parametrize("partitions", [1, 13])
def test_equals_a_plain_trie(spark, block, partitions):
    chats = [x for x in made_up_chats() if x[0] < 5000] if block == 7 else made_up_chats()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie(spark.createDataFrame(chats, SCHEMA), block=block).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got), key=repr) == brute_force(chats)


def test_turns_are_ordered_and_rows_without_a_conversation_left_out(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (None, 1, "user", "x"), (2, 1, "b", "b"), (2, 1, "a", "b"), (2, 1, "a", "b")]
    got = turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {
        1: [(None, "a"), ("user", None), ("user", "c")], 2: [("a", "b"), ("a", "b"), ("b", "b")]
    }


@pytest.mark.parametrize("children", [4, 16, 17, 48, 49, 256])
def test_node_layouts(children):
    root, order = Node(b""), list(range(children))
    random.Random(1).shuffle(order)
    for k in order:
        insert(root, bytes([k]) * 16, k)
    assert [x.value for x in root.in_order()] == list(range(children))
    assert all(root.child(k).value == k for k in order) and (children == 256 or root.child(children) is None)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only = prefix_trie(spark.createDataFrame([(3, []), (4, [])], SCHEMA)).collect()
    assert [tuple(r) for r in only] == brute_force([(3, []), (4, [])])
