"""Where windows of a fixed length repeat anywhere in a corpus, without a row per window.

Every window of a document (so many consecutive bytes or words) is filed under the least
hash of the short grams in it, its anchor. Neighbouring windows mostly share their anchor,
so they travel together as one fragment; equal windows always have equal anchors. Only
fragments whose anchor occurs again can hold a repeated window; a count-min sketch drops
most others before anything is shuffled. Equal fragments are repeated as a whole, so single
windows are compared only where a copied passage begins, ends or was edited.

A document is known by two hashes of its id and text (``k1``, ``k2``), never null. Rows that
agree in both are equal documents, count as copies of each other and get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import RunHashes, chunks, ranges, sliding_min
from matchday.session import freeze

KEYS = ["k1", "k2"]
FRAGMENTS = "k1 bigint, k2 int, start int, stop int, anchor bigint, whole bigint, inner_repeat boolean"
#: Rows of the sketch, its cells in each row, and the cells that are added up together.
SKETCH_ROWS, CELL_BITS, BLOCK_BITS = 2, 26, 20

#: From the texts of a chunk (bytes, offsets) to one unsigned 64-bit value per unit and the
#: number of the first unit of each document.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``k1``, ``k2``, ``doc_id`` and ``text`` (null: empty)."""
    key, text = documents[id_column], F.coalesce(documents[text_column], F.lit(""))
    return documents.select(F.xxhash64(key, text).alias("k1"), F.hash(text, key).alias("k2"), key.alias("doc_id"), text.alias("text"))


def split(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last window start, anchor, hash of the whole and whether the anchor occurs
    twice, for each fragment of the documents that begin at ``first``."""
    starts = ranges(first[:-1], np.maximum(np.diff(first) - window + 1, 0))
    if not len(starts):
        return tuple(np.zeros(0, x) for x in (np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes = RunHashes(values)
    grams, width = hashes.every(gram), window - gram + 1
    least = sliding_min(grams, width)
    anchors = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    stops, anchors = starts[np.append(begin[1:], len(starts)) - 1], anchors[begin]
    starts = starts[begin]
    # A window can repeat inside its fragment only if the anchor does.
    edge = np.full(width - 1, np.iinfo(np.uint64).max)
    places = np.flatnonzero(grams == ~sliding_min(np.concatenate([edge, ~least, edge]), width))
    known, which = np.unique(grams[places], return_inverse=True)
    listed = np.sort((which << 32) | places)
    own = np.searchsorted(known, anchors) << 32
    inner = np.searchsorted(listed, own | (stops + width)) - np.searchsorted(listed, own | starts) > 1
    return starts, stops, anchors, hashes.of(starts, stops + window), inner


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    # The high bits of a least hash are mostly zero, so cells are numbered by the low ones.
    return ((anchors >> np.uint64(row * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.uint32)


def sketch_repeats(texts: DataFrame, units: Units, window: int, gram: int) -> np.ndarray:
    """A count-min sketch of all fragments by anchor: a bit for each cell counted twice or
    more, packed, for each of its rows.

    Tasks count their share; counts of equal cells are added up block by block. The result
    has a fixed size, so every task can hold it."""
    per_row = 1 << (CELL_BITS - BLOCK_BITS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, data, offsets in chunks(batches):
            _, _, anchors, _, inner = split(*units(data, offsets), window, gram)
            found += [anchors, anchors[inner]]  # a window may repeat inside one fragment
        anchors = np.concatenate(found) if found else np.zeros(0, np.uint64)
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(_cells(anchors, row), return_counts=True)
            cuts = np.searchsorted(cells, np.arange(per_row + 1, dtype=np.uint64) << BLOCK_BITS)
            for block in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[block], cuts[block + 1])
                yield pa.RecordBatch.from_pydict({"block": pa.array([row * per_row + block], pa.int32()), "cells": [cells[part].tobytes()], "twice": [np.packbits(counts[part] > 1).tobytes()]})

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, once, twice = None, None, None
        done = lambda: pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(twice).tobytes()]})
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if block is not None:
                        yield done()
                    block, once, twice = row["block"], np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
                cells = np.frombuffer(row["cells"], np.uint32) & np.uint32((1 << BLOCK_BITS) - 1)
                twice[cells] |= once[cells] | np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(cells)).astype(bool)
                once[cells] = True
        if block is not None:
            yield done()

    counted = texts.select("text").mapInArrow(count, "block int, cells binary, twice binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bits binary")
    bits = np.zeros((SKETCH_ROWS * per_row, 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in merged.collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def fragments(texts: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """The fragments whose anchor a count-min sketch estimates to occur twice or more, which
    is never less than the truth, so that no repeated window is missing."""
    sketch = texts.sparkSession.sparkContext.broadcast(sketch_repeats(texts, units, window, gram))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            values, first = units(data, offsets)
            found = split(values, first, window, gram)
            again = np.ones(len(found[0]), bool)
            for row, bits in enumerate(sketch.value):
                cells = _cells(found[2], row)
                again &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            starts, stops, anchors, whole, inner = (x[again] for x in found)
            at = np.searchsorted(first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("k1").take(pa.array(at)), rows.column("k2").take(pa.array(at)), pa.array(starts - first[at], pa.int32()), pa.array(stops - first[at], pa.int32()), pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(inner)],
                ["k1", "k2", "start", "stop", "anchor", "whole", "inner_repeat"],
            )

    return texts.select("k1", "k2", "text").mapInArrow(work, FRAGMENTS)


def repeated_windows(
    texts: DataFrame, units: Units, window: int, gram: int, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``k1``, ``k2`` and ``spans`` (first and last start of repeated windows) of every
    document that has one.

    ``compare`` gets the distinct fragments that need a look at single windows, as
    ``pieces`` beside the text they are in, and returns ``anchor``, ``whole``, ``low`` and
    ``high``: the repeated windows of each, counted from its first."""
    found = freeze(fragments(texts, units, window, gram), "repeats")
    groups = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"), F.max("inner_repeat").alias("inner")
    ).where("n > 1 or inner").select("anchor", (F.col("differ") | F.col("inner")).alias("open"))
    shared = freeze(found.join(groups, "anchor"), "repeats")
    open_ = shared.where("open")
    distinct = open_.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*KEYS, "start", "stop")).alias("at"))
    pieces = distinct.groupBy("at.k1", "at.k2").agg(
        F.collect_list(F.struct("at.start", "at.stop", "anchor", "whole", "copies")).alias("pieces")
    )
    # Rows of equal documents each bring the same pieces: their windows do repeat.
    partial = compare(texts.select(*KEYS, "text").join(pieces, KEYS))
    spans = shared.where("not open").select(*KEYS, "start", "stop").unionByName(
        open_.join(partial, ["anchor", "whole"]).select(*KEYS, (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("stop"))
    )
    return spans.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def compare_windows(pieces: DataFrame, units: Units, window: int) -> DataFrame:
    """The repeated windows of the ``pieces`` of each ``text``, found by counting a hash of
    every window together with its anchor."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            values, first = units(data, offsets)
            at, pieces = span_arrays(rows, "pieces")
            starts, stops = (pieces.field(x).to_numpy() for x in ("start", "stop"))
            lengths = stops - starts + 1
            of = np.repeat(np.arange(len(at)), lengths)
            places = ranges(first[at] + starts, lengths)
            pick = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [*(pieces.field(x).take(pick) for x in ("anchor", "whole", "copies")), pa.array(places - first[at][of] - starts[of], pa.int32()), pa.array(RunHashes(values).of(places, places + window).view(np.int64))],
                ["anchor", "whole", "copies", "low", "units"],
            )

    single = freeze(pieces.select("text", "pieces").mapInArrow(windows, "anchor bigint, whole bigint, copies bigint, low int, units bigint"), "repeats")
    repeated = single.groupBy("anchor", "units").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return single.join(repeated, ["anchor", "units"]).select("anchor", "whole", "low", F.col("low").alias("high"))


def span_arrays(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, pa.StructArray]:
    """Row number and values of the flattened lists of structs in a column; null is empty."""
    lists = rows.column(column)
    return pa.compute.list_parent_indices(lists).to_numpy(zero_copy_only=False), pa.compute.list_flatten(lists)
