"""Near-duplicate documents by a chosen-path similarity join.

A document's set is its distinct shingles of ``words`` words. Documents with equal sets are one
class from the start, so copies cost nothing. In each of several independent trees, classes are
branched by the least shingle under one hash function after the other: two classes with
similarity J stay together at each branching with probability J. A node with at most
``NODE`` classes is compared exhaustively; a larger one is branched on. Independent trees
repeat this, so that a pair at the threshold, even ``WHOLE`` branchings deep, meets in one of
them with a probability over 0.999.

Nodes that are still larger after ``WHOLE`` branchings are crowded. Branching them further finds
most of their links at little cost, but not all. So each crowded node is then compared whole:
it is dealt into shares, and every share meets every other one in a block of its own, except
where links found before have already joined all classes of both.

Within a node, bytes of the minwise values tell which links are likely, and these are
confirmed on the full sets. The pairs of few classes are gathered over all trees and tested
once. Where more classes are alike, their sets are brought to the node and links are only
tested between classes that no earlier link has joined, so that a large group never turns
into all its pairs. Components follow from the confirmed links.

A-Z equals a-z; words are separated by spaces and \\t \\n \\v \\f \\r. Defined cases: a text with
fewer words than a shingle has one, the whole sequence; a null text or one without words has
none and is linked with nothing; a null id is never the name of a component that has another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.repeats import KEYS, keyed
from matchday.llm.text import LOWER, NOT_SPACE, RunHashes, chunks, ranges, runs_of, whole_groups, word_hashes
from matchday.operators.graph import connected_components
from matchday.session import freeze

TREES, DEPTH = 12, 8
#: Branchings after which every node is compared whole, however large it is.
WHOLE = 4
#: Classes compared exhaustively.
NODE = 400
#: Classes of a node up to which its likely pairs are tested one by one.
FEW = 12
_FACTORS = np.random.default_rng(11).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each document, and where each document begins."""
    data = LOWER[data]
    starts, ends = runs_of(NOT_SPACE[data], offsets)
    first = np.searchsorted(starts, offsets)
    sizes = np.diff(first)
    count = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    begin = ranges(first[:-1], count)
    found = RunHashes(word_hashes(data, starts, ends)).of(begin, np.minimum(begin + words, first[1:][owner]))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per document: size and hash of its set, the paths it takes in every tree, and a byte of
    each minwise value."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            found, first = shingles(data, offsets, words)
            full = np.flatnonzero(np.diff(first))
            least = np.zeros((TREES * DEPTH, len(full)), np.uint64)
            for k, factor in enumerate(_FACTORS if len(full) else ()):
                least[k] = np.minimum.reduceat(found * factor, first[full])
            same, paths, bytes_ = np.zeros(len(first) - 1, np.uint64), np.zeros((len(first) - 1, TREES * DEPTH), np.uint64), np.zeros((len(first) - 1, TREES * DEPTH), np.uint8)
            same[full] = np.add.reduceat(found, first[full]) if len(full) else 0
            for tree in range(TREES):
                path = np.full(len(full), tree, np.uint64)
                for k in range(tree * DEPTH, tree * DEPTH + DEPTH):
                    path = (path ^ least[k]) * np.uint64(0x9E3779B97F4A7C15)
                    path ^= path >> np.uint64(29)
                    paths[full, k] = path
            bytes_[full] = (least >> np.uint64(37)).astype(np.uint8).T
            edges = pa.array(np.arange(len(first)) * TREES * DEPTH, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(x) for x in (*KEYS, "doc_id")), pa.array(np.diff(first)), pa.array(same.view(np.int64)), pa.ListArray.from_arrays(edges, pa.array(paths.view(np.int64).ravel())), pa.array([x.tobytes() for x in bytes_], pa.binary())],
                [*KEYS, "doc_id", "n_shingles", "class", "paths", "sketch"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(work, f"k1 bigint, k2 int, doc_id {kind}, n_shingles bigint, class bigint, paths array<bigint>, sketch binary")


def _least_equal(percent: int) -> int:
    """Equal sketch bytes that a pair at the threshold misses once in ten thousand times."""
    share = percent / 100
    return int(TREES * DEPTH * max(0.0, share - 3.7 * (share * (1 - share) / (TREES * DEPTH)) ** 0.5))


def _nodes(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes, their groups and sketches of a block of nodes, and where each node starts and
    its size."""
    node, classes, groups = (block.column(x).to_numpy() for x in ("node", "class", "group"))
    sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    return classes, groups, sketches, starts, np.diff(np.append(starts, len(node)))


def _alike(sketches: np.ndarray) -> np.ndarray:
    return np.stack([(sketches == x).sum(axis=1) for x in sketches])


def _likely(sketches: np.ndarray, groups: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal sketch bytes of all pairs, and which pairs of different groups have enough of them."""
    alike = _alike(sketches)
    return alike, np.triu((alike >= least) & (groups[:, None] != groups), 1)


def _compared(nodes: DataFrame, percent: int) -> DataFrame:
    """Rows (``a``, ``b``) for each likely pair of a node with few classes, and (``node``, ``a``)
    for each class that is likely linked within a larger node. Classes of one ``group`` are
    joined already."""
    least = _least_equal(percent)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "node", 20_000):
            classes, groups, sketches, starts, sizes = _nodes(block)
            two = starts[sizes == 2]
            two = two[((sketches[two] == sketches[two + 1]).sum(axis=1) >= least) & (groups[two] != groups[two + 1])]
            pairs, members = [np.stack([two, two + 1], axis=1)], [np.zeros(0, np.int64)]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                _, likely = _likely(sketches[start : start + size], groups[start : start + size], least)
                if size <= FEW:
                    pairs.append(start + np.argwhere(likely))
                else:
                    members.append(start + np.flatnonzero(likely.any(axis=0) | likely.any(axis=1)))
            pairs = np.unique(np.sort(classes[np.concatenate(pairs)], axis=1), axis=0)
            members = np.concatenate(members)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "a", "b"])
            yield pa.RecordBatch.from_arrays(
                [block.column("node").combine_chunks().take(pa.array(members)), pa.array(classes[members]), pa.nulls(len(members), pa.int64())], ["node", "a", "b"]
            )

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(work, "node bigint, a bigint, b bigint")


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """Branches the classes in every tree until their nodes are small, and compares all small nodes
    together. Also the crowded nodes (``node``, ``class``), if there are any."""
    crowded = None
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    full = classes.where("n_shingles > 0").select("class", "paths", "sketch")
    open_ = full.select("class", tree, F.get("paths", F.col("tree") * DEPTH).alias("node"))
    small = []
    for level in range(DEPTH):
        at = open_ if level == 0 else open_.withColumn("node", F.get("path", F.lit(level)))
        at = at.join(at.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")
        if level == 0:
            at = at.join(full, "class").withColumn("path", F.slice("paths", F.col("tree") * DEPTH + 1, F.lit(DEPTH)))
        # Only nodes that are branched on need the rest of their path.
        at = freeze(at.select("class", "tree", "node", "size", "sketch", F.when(F.col("size") > NODE, F.col("path")).alias("path")), "near")
        small.append(at.where(F.col("size") <= NODE))
        open_ = at.where(F.col("size") > NODE).drop("size")
        if open_.isEmpty():
            break
        if level == WHOLE - 1:
            crowded = open_.select("node", "class")
    star = None
    if level == DEPTH - 1:
        # Classes that share all branchings and are still many: each goes with the least of its
        # node, and with a share of the others that is small enough. That joins most of them.
        pivots = open_.groupBy("node").agg(F.min("class").alias("a"), F.count("*").alias("size"))
        open_ = open_.join(pivots, "node")
        shares = F.xxhash64("node", F.pmod(F.xxhash64("class", "tree"), F.ceil(F.col("size") * 2 / NODE)))
        star = open_.where("a < class").select(F.lit(None).cast("bigint").alias("node"), "a", F.col("class").alias("b"))
        small.append(open_.withColumn("node", shares))
    nodes = reduce(DataFrame.unionByName, (x.select("node", "class", F.col("class").alias("group"), "sketch") for x in small))
    found = _compared(nodes, percent)
    return found if star is None else found.unionByName(star), crowded


def _grouped(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes of crowded nodes with the group that links have joined them to, without the
    nodes that are one group."""
    known = groups.select(F.col("node").alias("class"), F.col("component").alias("group"))
    members = crowded.join(known, "class", "left").select("node", "class", F.coalesce("group", "class").alias("group"))
    apart = members.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return freeze(members.join(apart.select("node"), "node"), "near")


def _around_hubs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of the class with most links in a crowded node and each class not joined to it: one
    original can have many copies that are only alike to it."""
    ends = links.select(F.col("a").alias("class")).union(links.select("b")).groupBy("class").agg(F.count("*").alias("degree"))
    hubs = members.join(ends.where(F.col("degree") > FEW), "class").groupBy("node").agg(F.max(F.struct("degree", "class", "group")).alias("hub"))
    apart = members.join(hubs, "node").where(F.col("group") != F.col("hub.group"))
    return apart.select(F.lit(None).cast("bigint").alias("node"), F.col("hub.class").alias("a"), F.col("class").alias("b"))


def _blocks(members: DataFrame) -> DataFrame:
    """Every pair of shares of a crowded node as a ``node`` of its own. A group that fills a share
    has shares for itself, and these don't meet each other."""
    share = NODE // 2
    large = members.groupBy("node", "group").agg(F.count("*").alias("n")).where(F.col("n") >= share).select("node", "group", F.xxhash64("node", "group").alias("family"))
    dealt = members.join(large, ["node", "group"], "left").withColumn("family", F.coalesce("family", "node"))
    sizes = dealt.groupBy("node", "family").agg(F.ceil(F.count("*") / share).alias("shares"))
    lot = F.xxhash64("family", F.pmod(F.xxhash64("class", "node"), F.col("shares")))
    dealt = freeze(dealt.join(sizes, ["node", "family"]).select("node", "class", "group", "family", lot.alias("lot")), "near")
    lots = dealt.select("node", "family", "lot").distinct()
    pairs = lots.join(lots.toDF("node", "family2", "lot2"), "node").where(
        (F.col("lot") <= F.col("lot2")) & ((F.col("family") != F.col("family2")) | (F.col("family") == F.col("node")))
    )
    block = F.xxhash64("node", "lot", "lot2").alias("block")
    meets = pairs.select(block, F.explode(F.array_distinct(F.array("lot", "lot2"))).alias("lot"))
    return dealt.join(meets, "lot").select(F.col("block").alias("node"), "class", "group")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _spanning(sets: list[np.ndarray], groups: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that join all groups of a node which any confirmed links join."""
    alike, likely = _likely(sketches, groups, _least_equal(percent))
    rows, columns = np.nonzero(likely)
    order = np.argsort(-alike[rows, columns], kind="stable")
    group, links = groups.copy(), []
    for i, j in zip(rows[order].tolist(), columns[order].tolist(), strict=True):
        if group[i] != group[j] and _similar(sets[i], sets[j], percent):
            group[group == group[j]] = group[i]
            links.append((i, j))
    return links


def _possible(likely: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Without pairs whose sizes alone rule a link out."""
    likely, size = freeze(likely, "near"), classes.select("class", "n_shingles")
    pairs = likely.where("b is not null").select("a", "b").distinct().join(size.toDF("a", "m"), "a").join(size.toDF("b", "n"), "b")
    pairs = pairs.where(100 * F.least("m", "n") >= percent * F.greatest("m", "n")).select(F.lit(None).cast("bigint").alias("node"), "a", "b")
    return freeze(pairs.unionByName(likely.where("b is null")), "near")


def _full_sets(texts: DataFrame, classes: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each needed ``class``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            found, first = shingles(data, offsets, words)
            own = [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("class"), pa.array(own, pa.binary())], ["class", "set"])

    of = classes.join(needed.distinct(), "class").select("class", "at.k1", "at.k2")
    found = texts.select(*KEYS, "text").join(of, KEYS).select("class", "text").mapInArrow(work, "class bigint, set binary")
    return freeze(found.dropDuplicates(["class"]), "near")


def _confirmed(sets: DataFrame, sketches: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) whose full sets have ``100 * common >= percent * union``."""

    def pair_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(c)] for c in "xy")
            good = pa.array([_similar(a, b, percent) for a, b in zip(x, y, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(good)

    def node_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "node", 4 << 20, "set"):
            names, groups, marks, starts, sizes = _nodes(block)
            own = [np.frombuffer(v.as_buffer(), np.uint64) for v in block.column("set")]
            links = [np.zeros((0, 2), np.int64)]
            for a, n in zip(starts.tolist(), sizes.tolist(), strict=True):
                links.append(a + np.array(_spanning(own[a : a + n], groups[a : a + n], marks[a : a + n], percent), np.int64).reshape(-1, 2))
            found = names[np.concatenate(links)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    by_pair = likely.where("b is not null").select("a", "b").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    members = likely.where("b is null").select("node", F.col("a").alias("class"))
    by_node = members.join(sets, "class").join(sketches.select("class", "group", "sketch"), "class").select("node", "class", "group", "sketch", "set")
    by_node = by_node.repartition("node").sortWithinPartitions("node")
    return by_pair.mapInArrow(pair_links, "a bigint, b bigint").unionByName(by_node.mapInArrow(node_links, "a bigint, b bigint"))


def _groups(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    return connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links, which are few, have joined some of them."""
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = freeze(groups.unionByName(ends.join(groups, "node", "left_anti").withColumn("component", F.col("node"))), "near")
    between = links.join(groups.toDF("a", "src"), "a").join(groups.toDF("b", "dst"), "b")
    joined = _groups(between.select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct())
    return groups.join(joined.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 85
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the least id among all
    documents reachable over links, itself included) and ``kept`` (whether that is its own).
    Documents are linked if their sets have at least ``percent`` hundredths of their union in
    common."""
    texts = keyed(documents, id_column, text_column)
    signed = freeze(_signatures(texts, words), "near")
    full = signed.where("n_shingles > 0")
    heads = freeze(full.groupBy("class").agg(
        F.min("doc_id").alias("head"), F.min(F.struct(*KEYS)).alias("at"), F.max("n_shingles").alias("n_shingles")
    ), "near")
    classes = signed.join(heads.select("at.k1", "at.k2", "class"), [*KEYS, "class"]).select("class", "n_shingles", "paths", "sketch").dropDuplicates(["class"])
    classes = freeze(classes, "near")
    likely, crowded = _candidates(classes, percent)
    alone = classes.select("class", F.col("class").alias("group"), "sketch")
    likely = _possible(likely, heads, percent)
    needed = likely.select(F.col("a").alias("class")).unionByName(likely.where("b is not null").select(F.col("b").alias("class")))
    # Crowded nodes are looked at again further down; texts are moved only once for all.
    sets = _full_sets(texts, heads, needed if crowded is None else needed.unionByName(crowded.select("class")), words)
    links = freeze(_confirmed(sets, alone, likely, percent), "near")
    groups = _groups(links)
    if crowded is not None:
        members = _grouped(crowded, groups)
        for pairs in (lambda: _around_hubs(members, links), lambda: _compared(_blocks(members).join(classes.select("class", "sketch"), "class"), percent)):
            likely = _possible(pairs(), heads, percent)
            if not likely.isEmpty():
                joined = members.select("class", "group").distinct().join(classes.select("class", "sketch"), "class")
                more = freeze(_confirmed(sets, joined, likely, percent), "near")
                if not more.isEmpty():
                    groups = freeze(_merged(groups, more), "near")
                    members = _grouped(crowded, groups)
    named = groups.join(heads.select(F.col("class").alias("node"), "head"), "node")
    least = named.groupBy("component").agg(F.min("head").alias("least"))
    linked = named.join(least, "component").select(F.col("node").alias("class"), "least")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("least", "head"))
    return (
        signed.select("doc_id", "n_shingles", "class").join(heads.select("class", "head"), "class", "left").join(linked, "class", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )
