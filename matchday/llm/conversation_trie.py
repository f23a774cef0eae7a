"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every turn gets an id of 16 bytes from its role and text, so a conversation is a key of fixed-width
ids. Equal conversations are one key. Keys are sorted over all tasks, and each task files its own,
in blocks, in adaptive radix trees: a node's layout grows with its children, and bytes without a
branch are compressed into the node below. Only depths at the end of a turn give nodes of the
result.

A prefix can reach over the edge of a block. So each block knows the keys just before and behind
it: a prefix shared with the key before has been counted there, and the last key isn't a leaf if
the next one goes on from it. With that, all measures of such prefixes are sums over the blocks.
There are at most two of them per turn of depth and block; all others are finished in their task.

Defined cases: turns are in the order of their number, nulls first, and equal numbers in the order
of the turns' ids; repeated rows are turns of their own; a null role or text is empty; rows without
a conversation are left out; a table without rows gives no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import freeze

WIDTH = 16
#: Different conversations in one tree.
BLOCK = 20_000
#: Conversation ids whose list is put together at once.
IDS = 1 << 16
NO_ENDS = hashlib.sha256().hexdigest()


class Node:
    """A radix tree node below ``prefix``. Up to 16 children stand beside a list of their bytes, up
    to 48 are found through a table of 256 places, and more have one place for each byte."""

    __slots__ = ("prefix", "bytes", "children", "value")

    def __init__(self, prefix: bytes, value: int | None = None):
        self.prefix, self.value = prefix, value
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        if len(self.bytes) <= 16:
            place = self.bytes.find(byte)
            return self.children[place] if place >= 0 else None
        place = self.bytes[byte]
        return self.children[place - 1] if place else None

    def put(self, byte: int, node: Node) -> None:
        """Adds a child or replaces the one at this byte."""
        if self.bytes is None:
            self.children[byte] = node
            return
        table = len(self.bytes) == 256
        place = self.bytes[byte] - 1 if table else self.bytes.find(byte)
        if place >= 0:
            self.children[place] = node
        elif len(self.children) < 16:
            self.bytes.append(byte)
            self.children.append(node)
        elif len(self.children) < 48:
            if not table:
                places = bytearray(256)
                for k, b in enumerate(self.bytes):
                    places[b] = k + 1
                self.bytes = places
            self.children.append(node)
            self.bytes[byte] = len(self.children)
        else:
            every: list[Node | None] = [None] * 256
            for b, k in enumerate(self.bytes):
                if k:
                    every[b] = self.children[k - 1]
            every[byte] = node
            self.bytes, self.children = None, every

    def in_order(self) -> list[Node]:
        """The children by their bytes."""
        if self.bytes is None:
            return [x for x in self.children if x]
        if len(self.bytes) == 256:
            return [self.children[k - 1] for k in self.bytes if k]
        return [self.children[k] for k in sorted(range(len(self.bytes)), key=self.bytes.__getitem__)]


def insert(root: Node, key: bytes, value: int) -> None:
    above, node, at = None, root, 0
    while True:
        prefix = node.prefix
        if key.startswith(prefix, at):
            at += len(prefix)
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at:], value))
                return
            above, node = node, below
            continue
        same = next((k for k, (a, b) in enumerate(zip(prefix, key[at : at + len(prefix)])) if a != b), len(key) - at)
        upper = Node(prefix[:same])
        node.prefix = prefix[same:]
        upper.put(node.prefix[0], node)
        if at + same == len(key):
            upper.value = value
        else:
            upper.put(key[at + same], Node(key[at + same :], value))
        above.put(prefix[0], upper)
        return


def _shared(a: bytes | None, b: bytes | None) -> int:
    """Whole turns that two keys share, or -1 if one is missing."""
    if a is None or b is None:
        return -1
    turns, most = 0, min(len(a), len(b)) // WIDTH
    while turns < most and a[turns * WIDTH : turns * WIDTH + WIDTH] == b[turns * WIDTH : turns * WIDTH + WIDTH]:
        turns += 1
    return turns


class Subtree:
    """A radix tree node with what has been found below it. ``waiting`` are nodes of the result whose
    parent hasn't been reached yet."""

    __slots__ = ("node", "top", "bottom", "below", "low", "high", "first", "members", "children", "leaves", "saved", "waiting")

    def __init__(self, node: Node, top: int, rows: Sequence[dict]):
        self.node, self.top, self.bottom, self.below = node, top, max(top, 0) + len(node.prefix), iter(node.in_order())
        self.children = self.leaves = self.saved = self.members = 0
        self.low = self.high = node.value
        self.first, self.waiting = None, []
        if node.value is not None:
            self.first, self.members = rows[node.value]["first"], rows[node.value]["members"]

    def take(self, lower: Subtree) -> None:
        self.low = lower.low if self.low is None else self.low
        self.first = lower.first if self.first is None else min(self.first, lower.first)
        self.high, self.waiting = lower.high, self.waiting + lower.waiting if self.waiting else lower.waiting
        for x in ("members", "children", "leaves", "saved"):
            setattr(self, x, getattr(self, x) + getattr(lower, x))


def block_nodes(rows: Sequence[dict], before: bytes | None, after: bytes | None) -> list[tuple]:
    """The nodes of a block of sorted, different keys, between the keys ``before`` and ``after`` it:
    a name for the node and for its parent (only for those that another block may have too), the
    least conversation of the parent (only if it has no name) and of the node, and its measures."""
    root = Node(b"")
    for place, row in enumerate(rows):
        insert(root, row["key"], place)
    last, head, tail = len(rows) - 1, _shared(before, rows[0]["key"]), _shared(after, rows[-1]["key"])
    done: list[tuple] = []

    def close(tree: Subtree) -> None:
        """Finishes the turns that end within the bytes of this node, from the lowest up."""
        value = tree.node.value
        if value is not None and not tree.node.children:
            tree.leaves = int(not (value == last and after is not None and after.startswith(rows[last]["key"])))
        key, sizes = rows[tree.low]["key"], rows[tree.low]["sizes"]
        for depth in range(tree.bottom // WIDTH, tree.top // WIDTH, -1):
            counted = tree.low == 0 and depth <= head
            shared = counted or (tree.high == last and depth <= tail)
            name = hashlib.md5(key[: depth * WIDTH]).digest() if shared else None
            tree.saved += (tree.members - (not counted)) * (sizes[depth - 1] if depth else 0)
            done.extend((lower, name, None if shared else tree.first, *rest) for lower, *rest in tree.waiting)
            ends = rows[value]["ends"] if value is not None and depth * WIDTH == tree.bottom else None
            tree.waiting = [(name, tree.first, depth, tree.members, tree.children, tree.leaves, tree.saved, ends)]
            tree.children = int(not counted)

    # A chain of turns can be long, so there is no recursion.
    stack = [Subtree(root, -1, rows)]
    while stack:
        tree = stack[-1]
        lower = next(tree.below, None)
        if lower is not None:
            stack.append(Subtree(lower, tree.bottom, rows))
            continue
        stack.pop()
        close(tree)
        if stack:
            stack[-1].take(tree)
    return done + [(name, None, None, *rest) for name, *rest in tree.waiting]


_COLUMNS = {
    "node": pa.binary(), "parent": pa.binary(), "parent_conv_id": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
_TYPES = {pa.binary(): "binary", pa.int64(): "bigint", pa.string(): "string"}


def _filed(shards: DataFrame, block: int) -> DataFrame:
    """The nodes of every shard's trees. Rows without ``ends`` only tell a neighbour's key."""

    def nodes(rows: list[dict], before: bytes | None, after: bytes | None) -> Iterator[pa.RecordBatch]:
        found = block_nodes(rows, before, after) if rows else []
        for start in range(0, len(found), 10_000):
            columns = zip(*found[start : start + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _COLUMNS.values(), strict=True)], list(_COLUMNS))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, rows = None, None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["shard"] != shard:
                yield from nodes(rows, before, None)
                shard, before, rows = row["shard"], None, []
            if row["ends"] is None or len(rows) >= block:
                yield from nodes(rows, before, row["key"])
                before, rows = rows[-1]["key"] if rows else row["key"], []
            if row["ends"] is not None:
                rows.append(row)
        yield from nodes(rows, before, None)

    schema = ", ".join(f"{x} {_TYPES[t]}" for x, t in _COLUMNS.items())
    return shards.repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(work, schema)


def _ends(keys: DataFrame) -> DataFrame:
    """Per different key: its least conversation, their number, and the digest of the list of all.
    Lists are put together in lots of neighbouring ids, and the digest runs over one lot at a
    time, so a key that many conversations have is never held whole."""
    lots = keys.groupBy("same", F.floor(F.col("conv_id") / IDS).alias("lot")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    lots = lots.select("same", "lot", F.array_min("ids").alias("first"), F.size("ids").alias("members"), F.array_join("ids", ",").alias("ids"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["same", "first", "members", "ends"]
        same = first = digest = None
        members = 0
        for batch in batches:
            found = []
            for lot in batch.to_pylist():
                if lot["same"] != same:
                    if digest:
                        found.append((same, first, members, digest.hexdigest()))
                    same, first, members, digest = lot["same"], lot["first"], 0, hashlib.sha256()
                else:
                    digest.update(b",")
                members += lot["members"]
                digest.update(lot["ids"].encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (same, first, members, digest.hexdigest())], names)

    return lots.repartition("same").sortWithinPartitions("same", "lot").mapInArrow(work, "same string, first bigint, members bigint, ends string")


def turns_of(rows: DataFrame) -> DataFrame:
    """Conversations (``conv_id`` and ``turns``) from rows with one turn each (``conv_id``, ``turn``,
    ``role``, ``text``)."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.transform(turns, lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The trie of conversations with ``conv_id`` and ``turns``, a list of role and text.

    One row per prefix that some conversation begins with, the empty one included: ``conv_id``, the
    least of these conversations; ``depth`` in turns; ``parent_conv_id``, that of the prefix one turn
    shorter; ``n_convs``; ``n_children``; ``n_leaves``, the prefixes from here on that none continues;
    ``saved_tokens``, the characters that needn't be read again if every prefix from here on is read
    once; ``ends_sha256``, digest of the ids of those that are this prefix, in order."""

    def turn_id(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    keys = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.array_join(F.transform("turns", turn_id), "").alias("key"),
        F.transform("turns", lambda x: F.coalesce(F.length(x["text"]), F.lit(0))).alias("sizes"),
    )
    keys = freeze(keys.select("conv_id", F.md5("key").alias("same"), F.unhex("key").alias("key"), "sizes"), "trie")
    different = keys.groupBy("same").agg(F.any_value("key").alias("key"), F.any_value("sizes").alias("sizes")).join(_ends(keys), "same").drop("same")
    shards = freeze(different.repartitionByRange("key").withColumn("shard", F.spark_partition_id()), "trie")
    # One row per partition.
    edges = shards.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    order = Window.orderBy("shard")
    beside = edges.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    beside = beside.select("shard", F.explode(F.array("before", "after")).alias("key")).where("key is not null")
    nodes = freeze(_filed(shards.unionByName(beside, allowMissingColumns=True), block), "trie")
    totals = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = freeze(nodes.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *totals, F.max("ends_sha256").alias("ends_sha256")
    ), "trie")
    named = nodes.where("node is null").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    below = named.where("parent is not null").drop("parent_conv_id").join(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return named.where("parent is null").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
