"""Benchmark decontamination: find and cut test phrases that leaked into a corpus.

Every task indexes its share of the corpus, a few megabytes at a time, as an FM-index over
word ids: a suffix array gives the Burrows-Wheeler transform, a wavelet matrix answers how
often a word occurs before a position, and suffix positions are kept for every eighth
word. All test phrases are then searched backward at once, and the ones found are located
by walking to the next kept position. The corpus isn't shuffled.

A window is ``window`` consecutive words of a test item, or the whole item if it is shorter.
Words are runs of ASCII letters and digits and non-ASCII characters; A-Z equals a-z. Words
that no window has can't be part of an occurrence: they end up as breaks in the index, and
stretches between breaks that are shorter than every window are left out.

Defined cases: a null or empty text has no words and no hits; items without a word are
ignored; an empty item table finds nothing; equal items all count; repeated documents each
get their own row. An item id that is null is reported as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import ALPHANUMERIC, LOWER, chunks, covered, ranges, runs_of, word_hashes
from matchday.session import freeze

#: Bytes of test items searched in one pass over the corpus.
BLOCK_BYTES = 32 << 20
#: Every so many positions of the indexed words keep their place in the suffix array.
SAMPLE_EVERY = 8

FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = runs_of(ALPHANUMERIC[data], offsets)
    return starts, ends, word_hashes(LOWER[data], starts, ends)


@dataclass
class Phrases:
    """The distinct windows of a block of test items, as ids into their vocabulary."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items_of: dict[int, list[np.ndarray]]
    item_ids: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int) -> Phrases:
        encoded = [text.encode() for _, text in items]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
        starts, _, hashes = _words(data, offsets)
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        first = np.searchsorted(starts, offsets)
        found: dict[int, dict[tuple, set[int]]] = {}
        for k in range(len(items)):
            words = (ids[first[k] : first[k + 1]] + 1).tolist()
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(k)
        return cls(
            vocabulary,
            {size: np.array(list(x), np.int64) for size, x in found.items()},
            {size: [np.array(sorted(v)) for v in x.values()] for size, x in found.items()},
            [i or "" for i, _ in items],
        )


class WordIndex:
    """An FM-index of a sequence of word ids that ends with its only 0."""

    def __init__(self, words: np.ndarray, size: int):
        n = len(words)
        rank = words.astype(np.int64)
        order, reach = np.argsort(rank, kind="stable"), 0
        while True:  # prefix doubling: each round orders suffixes by twice as many words
            if reach:
                ahead = np.zeros(n, np.int64)
                ahead[: n - reach] = rank[reach:] + 1
                order = np.lexsort((ahead, rank))
                new = (rank[order[1:]] != rank[order[:-1]]) | (ahead[order[1:]] != ahead[order[:-1]])
            else:
                new = rank[order[1:]] != rank[order[:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(new)])
            if n == 0 or rank[order[-1]] == n - 1:
                break
            reach = 2 * reach or 1
        last = words[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=size))])
        self.kept = order % SAMPLE_EVERY == 0
        self.places = order[self.kept]
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        # The wavelet matrix: by bit, from the highest, how many ones come before each row.
        self.levels, self.last = [], last
        for bit in reversed(range(max(1, int(size).bit_length()))):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word precedes a suffix among the first ``rows`` suffixes."""
        low = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            up = (words >> bit) & 1 == 1
            low = np.where(up, zeros + ones[low], low - ones[low])
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
        return rows - low

    def step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[words] + self.rank(words, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the position of each occurrence."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept), np.int64)
        for k in reversed(range(phrases.shape[1])):
            words = phrases[which, k]
            low, high = self.step(words, low), self.step(words, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
        rows, walked = ranges(low, high - low), 0
        which = np.repeat(which, high - low)
        places = np.empty(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            done = self.kept[at]
            places[open_[done]] = self.places[self.kept_before[at[done]]] + walked
            open_ = open_[~done]
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            walked += 1
        return which, places


def _occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Start word, length and item of every occurrence of a window in the documents whose
    first words are ``first``."""
    none = np.zeros(0, np.int64)
    if not phrases.by_length or not len(hashes):
        return none, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == hashes
    starts, ends = runs_of(known, first)
    long = ends - starts >= min(phrases.by_length)
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none, none
    # Every stretch is followed by a break, the greatest id, and the last one by 0.
    where = ranges(starts, ends - starts + 1)
    words = at[np.minimum(where, len(at) - 1)] + 1
    words[np.cumsum(ends - starts + 1) - 1] = len(phrases.vocabulary) + 1
    words[-1] = 0
    index = WordIndex(words, len(phrases.vocabulary) + 2)
    found = []
    for size, windows in phrases.by_length.items():
        which, places = index.search(windows)
        items = [phrases.items_of[size][k] for k in which]
        counts = np.array([len(x) for x in items], np.int64)
        found.append((np.repeat(where[places], counts), np.full(counts.sum(), size), np.concatenate([none, *items])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(batches: Iterable[pa.RecordBatch], phrases: Phrases, text: str, schema: pa.Schema, cut: bool) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, text):
        starts, ends, hashes = _words(data, offsets)
        first = np.searchsorted(starts, offsets)
        at, sizes, items = _occurrences(hashes, first, phrases)
        hit = covered(at, at + sizes, len(starts))
        if cut:
            yield _without(rows, data, offsets, text, starts, ends, hit, first)
            continue
        documents = np.searchsorted(first, at, "right") - 1
        pairs = np.unique(np.stack([documents, items]), axis=1)
        by_document = np.searchsorted(pairs[0], np.arange(len(offsets)))
        named = [phrases.item_ids[k] for k in pairs[1]]
        from_, to = runs_of(hit, first)
        spans = np.searchsorted(from_, first)
        hits = np.concatenate([[0], np.cumsum(hit)])
        new = {
            "n_words": pa.array(np.diff(first)),
            "n_hit": pa.array(np.diff(hits[first])),
            "items": pa.ListArray.from_arrays(pa.array(by_document, pa.int32()), pa.array(named, pa.string())),
            "spans": pa.ListArray.from_arrays(
                pa.array(spans, pa.int32()),
                pa.StructArray.from_arrays([pa.array(x - np.repeat(first[:-1], np.diff(spans))) for x in (from_, to)], ["start", "end"]),
            ),
        }
        yield pa.RecordBatch.from_arrays([rows.column(0), *(new[x] for x in schema.names[1:])], schema=schema)


def _without(rows, data, offsets, text, starts, ends, hit, first) -> pa.RecordBatch:
    """The rows with every hit stretch of words, from its first to its last byte, cut."""
    from_, to = runs_of(hit, first)
    kept = ~covered(starts[from_], ends[to - 1], len(data)) if len(from_) else np.ones(len(data), bool)
    lengths = np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])
    column = rows.schema.get_field_index(text)
    edges = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
    texts = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, edges.buffers()[1], pa.py_buffer(data[kept].tobytes())])
    was = rows.column(column)
    texts = pa.compute.if_else(was.is_null(), None, texts.cast(was.type))
    return rows.set_column(column, rows.schema.field(column), texts)


def _blocks(items: DataFrame, item_id: str, text: str, window: int, most: int) -> Iterator[Phrases]:
    """The test items, read one block of bounded size after the other."""
    block, size = [], 0
    for row in items.select(items[item_id].cast("string"), items[text]).where(items[text].isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= most:
            yield Phrases.of(block, window)
            block, size = [], 0
    if block:
        yield Phrases.of(block, window)


def find_phrases(
    documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``items`` (ids of the items that occur, each once per item row) and ``spans``
    (maximal stretches of hit words, ends exclusive).

    Test items beyond ``block_bytes`` take one pass over the corpus per block; the passes'
    rows are then brought together by document."""
    texts = documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
    blocks = [x for x in _blocks(items, item_id_column, item_text_column, window, block_bytes)] or [Phrases.of([], window)]
    if len(blocks) > 1:
        # Ids can be null or repeat, so each row has a stored number that all passes see.
        texts = freeze(texts.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id")).alias("doc_id"), "text"), "phrases")
    schema = texts.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + ", " + FOUND
    arrow = _arrow_schema(texts)
    passes = [texts.mapInArrow(lambda rows, phrases=x: _search(rows, phrases, "text", arrow, False), schema) for x in blocks]
    if len(passes) == 1:
        return passes[0]
    together = passes[0]
    for one in passes[1:]:
        together = together.unionByName(one)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast("array<struct<start: bigint, end: bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return (
        together.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), merged.alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
        .select("doc_id.id", "n_words", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"]).alias("n_hit"), "items", "spans")
        .withColumnRenamed("id", "doc_id")
    )


def _arrow_schema(texts: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    found = to_arrow_schema(_parse_datatype_string(FOUND))
    return pa.schema([*to_arrow_schema(texts.select("doc_id").schema), *found])


def cut_phrases(
    documents: DataFrame, items: DataFrame, text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents, all columns kept, with every occurrence of a test phrase cut out of
    the text; what stands between and around the phrases stays as it was."""
    blocks = list(islice(_blocks(items, item_id_column, item_text_column, window, block_bytes), 2))
    if not blocks:
        return documents
    if len(blocks) == 1:
        return documents.mapInArrow(lambda rows: _search(rows, blocks[0], text_column, None, True), documents.schema)
    # All blocks are searched in the original texts, as a cut would hide phrases that overlap it.
    numbered = freeze(documents.withColumn("_row", F.monotonically_increasing_id()), "phrases")
    found = find_phrases(numbered, items, "_row", text_column, item_id_column, item_text_column, window, block_bytes)
    spans = found.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans"))
    names = documents.columns

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, text_column):
            starts, ends, _ = _words(data, offsets)
            first = np.searchsorted(starts, offsets)
            hits = rows.column("_spans")
            begin = np.repeat(first[:-1], pa.compute.list_value_length(hits).to_numpy())
            from_, to = (x.to_numpy() + begin for x in hits.flatten().flatten())
            yield _without(rows, data, offsets, text_column, starts, ends, covered(from_, to, len(starts)), first).select(names)

    return numbered.join(spans, "_row").mapInArrow(cut, documents.schema)
