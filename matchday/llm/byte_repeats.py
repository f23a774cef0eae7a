"""Suffix-array deduplication: remove byte strings that occur again in a corpus.

Copied passages are narrowed down first (:mod:`matchday.llm.repeats`): only windows near the
edge of a copy or an edit are left to sort. Their fragments are dealt to tasks by anchor, and
each task sorts them in blocks of bounded size by difference-cover construction. Positions
whose number modulo 31 is in the cover are ranked first. Then one bucket of suffixes, those
with the same leading bytes, is sorted at a time: by 32 bytes, and where these tie, by the
ranks of two cover positions at the same distance, which exist for any pair. Neighbours in
that order that agree in a whole window are repeats.

Anchors with very many different fragments, as a passage quoted in different contexts has
them, aren't gathered: their windows are counted by hash instead.

Defined cases: a null, empty or short text has no window and keeps all its bytes; overlapping
repeats inside one document count; of equal documents every one loses the repeated bytes, as
strings are judged on the input. What is left of a text may not be valid UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.repeats import KEYS, compare_windows, keyed, repeated_windows, span_arrays
from matchday.llm.text import byte_values, chunks, covered, ranges, runs_of, whole_groups
from matchday.session import freeze

#: Any two residues modulo 31 have a common distance to this set.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Bytes of the grams that serve as anchors.
GRAM = 32
#: Bytes of fragments sorted together, and suffixes sorted at once.
BLOCK_BYTES, BUCKET = 2 << 20, 1 << 18
#: Different fragments of one anchor that one task may gather.
CROWDED = 2000

_shift = np.zeros((PERIOD, PERIOD), np.int64)
for _a in range(PERIOD):
    for _b in range(PERIOD):
        _shift[_a, _b] = next(d for d in range(PERIOD) if (_a + d) % PERIOD in COVER and (_b + d) % PERIOD in COVER)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


class Block:
    """Bytes whose suffixes can be put in order, as far as ``depth`` bytes tell them apart."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        padded = np.concatenate([data, np.zeros(2 * depth + 4 * PERIOD, np.uint8)])
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
        self.eight = np.ascontiguousarray(eight).view(">u8")[:, 0].astype(np.uint64)
        cover = np.flatnonzero(np.isin(np.arange(PERIOD), COVER))
        places = (np.arange(0, len(data) + PERIOD, PERIOD)[:, None] + cover).ravel()
        self.ranks = np.zeros(len(padded) + depth + PERIOD, np.int64)
        order = self._by_bytes(places)
        new = np.any([self.eight[places[order][1:] + k] != self.eight[places[order][:-1] + k] for k in range(0, 32, 8)], axis=0)
        self.ranks[places[order]] = np.concatenate([[1], 1 + np.cumsum(new)])
        reach = PERIOD
        while reach < depth:
            both = (self.ranks[places] << 32) | self.ranks[np.minimum(places + reach, len(self.ranks) - 1)]
            self.ranks[places] = np.unique(both, return_inverse=True)[1] + 1
            reach *= 2

    def _by_bytes(self, places: np.ndarray) -> np.ndarray:
        return np.lexsort([self.eight[places + k] for k in (24, 16, 8, 0)])

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a comes after b, of pairs that agree in their first 32 bytes."""
        shift = _shift[a % PERIOD, b % PERIOD]
        return self.ranks[a + shift] > self.ranks[b + shift]

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the two strings of ``depth`` bytes are equal."""
        left = np.arange(len(a))
        for k in [*range(0, self.depth - 8, 8), self.depth - 8]:
            left = left[self.eight[a[left] + k] == self.eight[b[left] + k]]
        out = np.zeros(len(a), bool)
        out[left] = True
        return out

    def sorted_ties(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """The given suffixes, bucket by bucket; each yield is a table whose rows are tied
        suffixes in order, filled up with -1. Suffixes without a tie are left out."""
        lead = (self.eight[places] >> np.uint64(48)).astype(np.uint16)
        order = np.argsort(lead, kind="stable")
        places, cuts = places[order], np.flatnonzero(np.diff(lead[order])) + 1
        begin = 0
        while begin < len(places):
            far = np.searchsorted(cuts, begin + BUCKET)
            stop = int(cuts[far]) if far < len(cuts) else len(places)
            yield from self._bucket(places[begin:stop])
            begin = stop

    def _bucket(self, places: np.ndarray) -> Iterator[np.ndarray]:
        places = places[self._by_bytes(places)]
        new = np.any([self.eight[places[1:] + k] != self.eight[places[:-1] + k] for k in range(0, 32, 8)], axis=0)
        starts = np.flatnonzero(np.concatenate([[True], new]))
        sizes = np.diff(np.append(starts, len(places)))
        width = 2
        while (sizes >= 2).any():
            fit = (sizes > width // 2) & (sizes <= width) & (sizes >= 2)
            if fit.any():
                columns = np.arange(width)
                at = starts[fit][:, None] + columns
                ties = np.where(columns < sizes[fit][:, None], places[np.minimum(at, len(places) - 1)], -1)
                yield self._settled(ties)
            sizes = np.where(fit, 0, sizes)
            width *= 2

    def _settled(self, ties: np.ndarray) -> np.ndarray:
        """Each row in order, by a sorting network that compares all rows at once."""
        n, merged = ties.shape[1], 1
        while merged < n:
            step = merged
            while step:
                low = np.arange(n - step)
                low = low[((low - step % merged) % (2 * step) < step) & (low >= step % merged) & (low // (2 * merged) == (low + step) // (2 * merged))]
                a, b = ties[:, low], ties[:, low + step]
                swap = (b >= 0) & ((a < 0) | self.after(np.maximum(a, 0), np.maximum(b, 0)))
                ties[:, low], ties[:, low + step] = np.where(swap, b, a), np.where(swap, a, b)
                step //= 2
            merged *= 2
        return ties


def repeated_starts(data: np.ndarray, places: np.ndarray, copies: np.ndarray, window: int) -> np.ndarray:
    """Which of the strings of ``window`` bytes at ``places`` occur twice; each counts as
    often as ``copies`` says."""
    repeated = copies > 1
    block = Block(data, window)
    number = np.zeros(len(data) + 1, np.int64)
    number[places] = np.arange(len(places))
    for ties in block.sorted_ties(places):
        a, b = ties[:, :-1].ravel(), ties[:, 1:].ravel()
        pair = (a >= 0) & (b >= 0)
        a, b = a[pair], b[pair]
        same = block.same(a, b)
        repeated[number[a[same]]] = repeated[number[b[same]]] = True
    return repeated


def _strings(pieces: DataFrame, window: int) -> DataFrame:
    """The bytes of each piece, beside its anchor, hash and number of copies."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            at, found = span_arrays(rows, "pieces")
            starts, stops = (found.field(x).to_numpy() for x in ("start", "stop"))
            lengths = stops - starts + window
            edges = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            strings = data[ranges(offsets[at] + starts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [*(found.field(x) for x in ("anchor", "whole", "copies")), pa.Array.from_buffers(pa.binary(), len(at), [None, edges.buffers()[1], pa.py_buffer(strings)])],
                ["anchor", "whole", "copies", "bytes"],
            )

    return pieces.select("text", "pieces").mapInArrow(take, "anchor bigint, whole bigint, copies bigint, bytes binary")


def _sorted_repeats(strings: DataFrame, window: int) -> DataFrame:
    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "anchor", BLOCK_BYTES, "bytes"):
            strings = [x.as_py() for x in block.column("bytes")]
            edges = np.concatenate([[0], np.cumsum([len(x) for x in strings])]).astype(np.int64)
            count = np.diff(edges) - window + 1
            places = ranges(edges[:-1], count)
            copies = np.repeat(block.column("copies").to_numpy(), count)
            repeated = repeated_starts(np.frombuffer(b"".join(strings), np.uint8), places, copies, window)
            first = np.concatenate([[0], np.cumsum(count)])
            low, high = runs_of(repeated, first)
            of = np.searchsorted(first, low, "right") - 1
            pick = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [block.column("anchor").combine_chunks().take(pick), block.column("whole").combine_chunks().take(pick), pa.array(low - first[of], pa.int32()), pa.array(high - 1 - first[of], pa.int32())],
                ["anchor", "whole", "low", "high"],
            )

    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "anchor bigint, whole bigint, low int, high int")


def remove_repeated_bytes(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 200
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches), ``kept`` (the bytes left) and ``kept_sha256``. A byte goes if any
    string of ``window`` bytes over it also starts anywhere else."""
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} bytes")
    texts = keyed(documents, id_column, text_column)

    def compare(pieces: DataFrame) -> DataFrame:
        strings = freeze(_strings(pieces, window), "bytes")
        crowded = strings.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
        whole = F.struct(F.lit(0).alias("start"), (F.length("bytes") - window).alias("stop"), "anchor", "whole", "copies")
        single = strings.join(crowded, "anchor", "left_semi").select(F.col("bytes").alias("text"), F.array(whole).alias("pieces"))
        return _sorted_repeats(strings.join(crowded, "anchor", "left_anti"), window).unionByName(compare_windows(single, _units, window))

    spans = repeated_windows(texts, _units, window, GRAM, compare)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            at, found = span_arrays(rows, "spans")
            low, high = (found.field(x).to_numpy() for x in ("start", "stop"))
            gone = covered(offsets[at] + low, offsets[at] + high + window, len(data))
            number = np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
            left = data[~gone].tobytes()
            kept = [left[a:b] for a, b in zip(number[:-1], number[1:], strict=True)]
            spans = np.diff(np.searchsorted(runs_of(gone, offsets)[0], offsets))
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(number)), pa.array(spans), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return texts.join(spans, KEYS, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
