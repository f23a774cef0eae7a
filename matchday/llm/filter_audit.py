"""How five quality filters interact: what each removes, alone and after the others, in every order.

The corpus becomes a sparse document-term matrix. A word's column is a 64-bit code from its
bytes; a dictionary over the whole corpus finds words that share a code and gives them codes of
their own, so that different words never count as one. Each task builds its documents' rows as
compressed sparse row (CSR) shards of about 2 MB of text. A row's sum is the number of words, its
nonzero entries are the distinct words. The other filters need the characters, which the shards
count in passing, and a digest of the text, under which copies meet.

Filters fail a document that has:
    A  under 200 words
    B  distinct words under half of its words
    C  capital letters A-Z over 3 of 100 characters
    D  any of # $ % & * |
    E  the text of a document with a smaller id

Words are separated by spaces and \\t \\n \\v \\f \\r and keep their case. Defined cases: a null text is
empty; empty texts are copies of each other; a null language is the empty part; a null id is
neither smaller nor larger than another, and rows that repeat an id and its text aren't copies of
each other; a document with several labels has each that any of them gives; a table without rows
gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import NOT_SPACE, chunks, runs_of, word_hashes
from matchday.session import freeze

FILTERS = "ABCDE"
#: A text that more than one in this many documents have is looked up in a broadcast table, which
#: so has no more rows than this.
COMMON = 10_000

_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"#$%&*|")] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where each document's words begin, each word's place in the chunk's dictionary, and that."""
    inside = NOT_SPACE[data]
    starts, ends = runs_of(inside, offsets)
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return np.searchsorted(starts, offsets), np.asarray(coded.indices), coded.dictionary


def _codes(words: pa.Array) -> np.ndarray:
    """An even code for each word; odd ones are for words that share theirs."""
    edges = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return (word_hashes(data, edges[:-1], edges[1:]) & ~np.uint64(1)).view(np.int64)


def dictionary(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Words (``word``, as bytes) and their ``code``; a word may be listed more than once."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches, text_column):
            words = _words(data, offsets)[2]
            yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(_codes(words))], ["word", "code"])

    return documents.select(text_column).mapInArrow(work, "word binary, code bigint")


def shared_codes(words: DataFrame) -> dict[bytes, int]:
    """Codes of their own for all words that share one: about one pair in 2**64 pairs of words."""
    # Digests of words are compared, so that the words themselves aren't shuffled.
    mark = F.xxhash64("word")
    shared = words.groupBy("code").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low < high").select("code")
    found = words.join(F.broadcast(shared), "code", "left_semi").select("word").distinct().collect()
    return {bytes(word): 2 * k + 1 for k, word in enumerate(sorted(row.word for row in found))}


def term_matrix(documents: DataFrame, shared: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """The document-term matrix in CSR shards, one row each. The entries of document ``i`` of a shard
    are those from ``indptr[i]`` to ``indptr[i + 1]`` of ``codes`` and ``counts``. Every other column
    of the documents is a list in the same order, as are ``n_chars``, ``n_capitals``, ``n_marks`` and
    ``digest`` of their texts."""
    added = {"indptr": "int", "codes": "bigint", "counts": "int", "n_chars": "bigint", "n_capitals": "bigint", "n_marks": "bigint", "digest": "binary"}
    kept = [x for x in documents.columns if x != text_column and x not in added]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, text_column):
            first, places, words = _words(data, offsets)
            codes = _codes(words)
            if shared:
                codes = np.array([shared.get(w, c) for w, c in zip(words.to_pylist(), codes.tolist(), strict=True)], np.int64)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            entries, counts = np.unique(owner * max(1, len(words)) + places, return_counts=True)
            row, place = np.divmod(entries, max(1, len(words)))
            raw = memoryview(data)
            digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            lists = [
                pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32()), pa.array(codes[place]), pa.array(counts, pa.int32()),
                pa.array(_sums((data & 0xC0) != 0x80, offsets)), pa.array(_sums(_CAPITAL[data], offsets)), pa.array(_sums(_MARK[data], offsets)),
                pa.array(digests, pa.binary()), *(rows.column(x) for x in kept),
            ]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], [*added, *kept])

    types = added | {x: documents.schema[x].dataType.simpleString() for x in kept}
    return documents.select(*kept, text_column).mapInArrow(work, ", ".join(f"`{x}` array<{kind}>" for x, kind in types.items()))


def document_rows(matrix: DataFrame) -> DataFrame:
    """One row per document of the shards, with ``n_words`` and ``n_distinct`` in place of its entries."""
    added = ["n_words", "n_distinct"]
    kept = [x for x in matrix.columns if x not in ("indptr", "codes", "counts", *added)]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                indptr, counts = (np.asarray(batch.column(x)[shard].values) for x in ("indptr", "counts"))
                sums = np.diff(np.concatenate([[0], np.cumsum(counts)])[indptr])
                columns = [pa.array(sums, pa.int64()), pa.array(np.diff(indptr), pa.int64()), *(batch.column(x)[shard].values for x in kept)]
                yield pa.RecordBatch.from_arrays(columns, [*added, *kept])

    types = ", ".join(f"`{x}` {matrix.schema[x].dataType.elementType.simpleString()}" for x in kept)
    return matrix.select("indptr", "counts", *kept).mapInArrow(work, f"n_words bigint, n_distinct bigint, {types}")


def _first_copies(rows: DataFrame) -> DataFrame:
    """The rows with ``first``, the least id of all documents with their text, if there are several."""
    copies = freeze(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "audit")
    common = F.col("n") * COMMON > rows.count()
    often = F.broadcast(copies.where(common).select("digest", "first"))
    rare = copies.where(~common).select("digest", "first")
    return rows.join(often, "digest").unionByName(rows.join(often, "digest", "left_anti").join(rare, "digest", "left"))


def failed_filters(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and the letters of all filters that the document fails, as ``failed``."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(part_column, F.lit("")).alias("part"), F.col(text_column).alias("text"))
    rows = freeze(document_rows(term_matrix(texts, shared_codes(dictionary(texts)))), "audit")
    fails = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("n_marks") > 0,
        "E": F.col("doc_id") > F.col("first"),
    }
    return _first_copies(rows).select("doc_id", "part", F.concat(*(F.when(fails[x], x).otherwise("") for x in FILTERS)).alias("failed"))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it. Documents with equal part, failed
    filters and labels are counted first, so the orders are worked out on a few rows."""
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    of = failed.join(marks, "doc_id", "left")
    alike = of.groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("n"))
    orders = F.explode(F.array(*(F.lit("".join(x)) for x in permutations(FILTERS)))).alias("filter_order")
    steps = alike.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).select(
        "*", F.expr("contains(failed, filter)").alias("fails"), F.expr("translate(failed, substring(filter_order, 1, step - 1), '') = failed").alias("left")
    )
    removed, n = F.col("fails") & F.col("left"), F.col("n")

    def total(condition, amount=n):
        return F.sum(F.when(condition, amount).otherwise(0)).cast("bigint")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("left") & ~F.col("fails")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails") & ~F.col("left")).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        # Of all orders, each filter that a document fails comes first among these equally often.
        total(F.col("fails"), n * F.expr("120 div length(failed)")).alias("shapley"),
    )
