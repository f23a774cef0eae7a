"""Texts as NumPy arrays inside Spark tasks: byte buffers of Arrow batches, word spans,
and rolling hashes of runs of words or bytes.

Hashes are polynomial over 64-bit integers, so the hash of any run is a difference of two
prefix sums; all documents of a batch are hashed together without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once in a task; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes other than space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
#: One random 64-bit value for each byte.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``most`` bytes of text (or one row), each with
    its texts as one byte array and their offsets in it. A null text is empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            row = stop
    # Workers live on after a task, so they give back what it has freed.
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, most: int, size: str | None = None) -> Iterator[pa.Table]:
    """Rows sorted by an integer key, in blocks that never part a group: a block closes at the
    first end of a group at which it holds ``most`` rows, or bytes of the column ``size``."""
    held, total = [], 0
    for batch in batches:
        while batch.num_rows:
            keys = batch.column(key).to_numpy()
            if held and total >= most and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held).combine_chunks()
                held, total = [], 0
            sizes = np.cumsum(pc.binary_length(batch.column(size)).to_numpy()) if size else np.arange(1, len(keys) + 1)
            ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
            stop = int(ends[min(np.searchsorted(sizes[ends - 1], max(1, most - total)), len(ends) - 1)])
            held.append(batch.slice(0, stop))
            total += int(sizes[stop - 1])
            batch = batch.slice(stop)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags that don't cross an offset."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that their order is random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        step, back = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers, _inverses


class RunHashes:
    """Hashes of any run of ``values`` (unsigned 64-bit), from prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self.inverses = _grown(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` values from each position that has one."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunHashes(_BYTE_VALUES[data]).of(starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    reach, n = 1, len(values) - width + 1
    if n <= 0:
        return values[:0]
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n])


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one after the other."""
    lengths = np.asarray(lengths, np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
