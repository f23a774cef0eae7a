"""Packing tokenised documents into sequences of a fixed length.

A document is its tokens and an end token. One that is longer than a sequence is cut into full
pieces behind a shorter first one; every other document stays whole. Pieces are packed by best
fit, longest first, in a hierarchy: each task packs the pieces of its own partition and closes
sequences that are nearly full; the others travel on as single items, and ever fewer tasks pack
these again. A sequence carries its members, at most one for each token, so no later join has to
find them. Only what is still open is moved.

A task packs about ``BLOCK`` items at once, and a round gets no fewer tasks than its items
need, so neither the corpus nor one long run of equal sizes meets in one task. Rounds end when
one task has seen all that was left, or when a round hardly saves a sequence: items of over half
a sequence never share one.

Defined cases: a null or empty text is its end token alone; rows that repeat an id are packed as
documents of their own; a table without rows gives none.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.byte_pairs import PATTERN
from matchday.llm.text import chunks, ranges
from matchday.session import freeze

CAPACITY = 2048
#: Items packed at once in a task.
BLOCK = 200_000
#: Partitions whose open sequences meet in the next round.
FAN_IN = 16
#: A sequence with fewer free places than this share of its length is closed.
CLOSED = 1 / 256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level vocabulary; names of special tokens are ordinary text."""
    import regex
    import tiktoken

    coding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return coding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a stretch of white space that is too long for the library's pattern search
            return np.array([x for part in regex.findall(PATTERN, text) for x in coding._encode_single_piece(part)], np.uint32)

    return encode


def token_pieces(
    documents: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end: int = 0, text_column: str = "text", keep_ids: bool = False
) -> DataFrame:
    """One row per piece: the documents' other columns, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` and, on request, the ``ids`` themselves."""
    added = "piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if keep_ids else "")
    names = [x.split()[0] for x in added.split(", ")]
    kept = [x for x in documents.columns if x not in (text_column, *names)]
    # A vocabulary file has a fixed size.
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(shared.value), np.array([end], "<u4").tobytes()
        for rows, _, _ in chunks(batches, text_column):
            coded = [encode(text or "").astype("<u4").tobytes() + last for text in rows.column(text_column).to_pylist()]
            sizes = np.array([len(ids) // 4 for ids in coded], np.int64)
            count = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), count)
            piece = ranges(np.zeros(len(sizes), np.int64), count)
            stop = sizes[owner] - (count[owner] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            parts = [memoryview(coded[o])[4 * a : 4 * b] for o, a, b in zip(owner.tolist(), start.tolist(), stop.tolist(), strict=True)]
            columns = [rows.column(x).take(pa.array(owner)) for x in kept]
            columns += [pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array([zlib.crc32(x) for x in parts], pa.int64())]
            if keep_ids:
                edges = np.concatenate([[0], np.cumsum(stop - start)])
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *names])

    schema = ", ".join([*(f"`{x}` {documents.schema[x].dataType.simpleString()}" for x in kept), added])
    return documents.select(*kept, text_column).mapInArrow(work, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the open bin that it fills best."""
    bins = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # one bit for each amount of room that some open bin has
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room, made = made, capacity, made + 1
        bins[item] = chosen
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def _merged(items: pa.Table, capacity: int) -> pa.Table:
    """The items (``size``, ``members``, ``offsets``) packed into fewer."""
    items = items.combine_chunks()
    sizes = items.column("size").to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.lexsort((-sizes, bins))
    first = np.flatnonzero(np.concatenate([[True], np.diff(bins[order]) != 0]))
    before = np.cumsum(sizes[order]) - sizes[order]
    shift = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
    members, offsets = (items.column(x).combine_chunks() for x in ("members", "offsets"))
    edges = np.asarray(members.offsets) - members.offsets[0].as_py()
    counts = np.diff(edges)[order]
    at = ranges(edges[:-1][order], counts)
    new_edges = pa.array(np.concatenate([[0], np.cumsum(counts)])[np.append(first, len(order))], pa.int32())
    placed = np.asarray(offsets.flatten())[at] + np.repeat(shift, counts)
    return pa.table({
        "size": np.add.reduceat(sizes[order], first),
        "members": pa.ListArray.from_arrays(new_edges, members.flatten().take(pa.array(at))),
        "offsets": pa.ListArray.from_arrays(new_edges, pa.array(placed)),
    })


def _packed(items: DataFrame, capacity: int, block: int) -> DataFrame:
    """Each partition's items packed, with those that are nearly full marked ``closed``."""
    full = capacity - int(capacity * CLOSED)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            if not held:
                return
            found = _merged(pa.concat_tables(held), capacity)
            closed = found.column("size").to_numpy() >= full
            held.clear()
            if not last:
                open_ = found.filter(pa.array(~closed))
                # Open sequences meet the next block, unless they would fill it on their own.
                if open_.num_rows < block // 2:
                    held.append(open_)
                    found, closed = found.filter(pa.array(closed)), closed[closed]
            yield from found.append_column("closed", pa.array(closed)).to_batches(10_000)

        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(x.num_rows for x in held) >= block:
                yield from pack(False)
        yield from pack(True)

    schema = ", ".join(f"{x} {items.schema[x].dataType.simpleString()}" for x in ("size", "members", "offsets"))
    return items.select("size", "members", "offsets").mapInArrow(work, schema + ", closed boolean")


def pack(items: DataFrame, size_column: str = "length", capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """The items with ``sequence_id`` and ``offset``, their place in that sequence. An item takes
    from one to ``capacity`` places."""
    kept = [x for x in items.columns if x not in ("sequence_id", "offset")]
    single = items.select(
        F.col(size_column).cast("bigint").alias("size"), F.array(F.struct(*kept)).alias("members"), F.array(F.lit(0).cast("bigint")).alias("offsets")
    )
    packed = freeze(_packed(single, capacity, block), "packing")
    tasks, before, sequences = packed.rdd.getNumPartitions(), None, None
    while True:
        open_ = packed.where("not closed")
        count = open_.count()
        last = tasks == 1 or count == 0 or (before is not None and count > 0.99 * before)
        done = packed if last else packed.where("closed")
        sequences = done if sequences is None else sequences.unionByName(done)
        if last:
            break
        tasks, before = max(-(-tasks // FAN_IN), -(-count // block)), count
        packed = freeze(_packed(open_.repartition(tasks), capacity, block), "packing")
    placed = sequences.withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", F.inline(F.arrays_zip("members", "offsets"))
    )
    return placed.select(*(F.col(f"members.`{x}`").alias(x) for x in kept), "sequence_id", F.col("offsets").alias("offset"))
