"""Line deduplication: delete later copies of runs of lines that repeat in a corpus.

Every line with a word gets an id, and the runs of lines from each position are put into
groups of equal runs by distributed prefix doubling: two runs of 2k lines are equal if their
halves of k lines are. Each round names a group after its first position, which makes the
groups the intervals of a suffix array that share a prefix of that length, and drops every
position whose run occurs once, so that few lines take part after the first round.

A repeated run counts if it has ``min_words`` words. It is enough to look at the shortest such
run from each line, and the shortest one up to each line: together they cover exactly the
maximal repeated runs. All copies but the first (by document id, then line) are deleted.

Lines are compared without white space at either end; lines without a word never count and
go with the text around them. Defined cases: a null text stays null; an empty text has no
lines; null ids come first. Every row is a document of its own, also if its id or all of it
occurs again: of equal documents all but one lose their runs, under one id or several.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.repeats import KEYS, span_arrays
from matchday.llm.text import NOT_SPACE, chunks, covered, runs_of, word_hashes
from matchday.session import freeze

_LINE = np.ones(256, bool)
_LINE[0x0A] = False


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, number of words and hash of the lines that have a word, and the number of
    the first one of each document."""
    starts, ends = runs_of(_LINE[data], offsets)
    words, word_ends = runs_of(NOT_SPACE[data], offsets)
    first, last = np.searchsorted(words, starts), np.searchsorted(words, ends)
    some = last > first
    starts, ends, first, last = starts[some], ends[some], first[some], last[some]
    return starts, ends, last - first, word_hashes(data, words[first], word_ends[last - 1]), np.searchsorted(starts, offsets)


def _shortest(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the shortest runs with ``least`` words from and up to each line."""
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    document = np.searchsorted(first, line, "right") - 1
    ends = np.searchsorted(total, total[:-1] + least)
    begins = np.searchsorted(total, total[1:] - least, "right") - 1
    on, back = ends <= first[document + 1], (begins >= first[document]) & (total[1:] >= least)
    runs = np.concatenate([np.stack([line[on], (ends - line)[on]], 1), np.stack([begins[back], (line + 1 - begins)[back]], 1)])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def _numbered(documents: DataFrame, id_column: str, text_column: str, columns: list[str]) -> DataFrame:
    """``id``, ``text``, the other ``columns`` as ``row``, and a key of the row: ``k1`` orders
    rows of one id by content, ``k2`` tells equal rows apart.

    Only rows that share ``k1`` get numbers, and only these are stored, so that a number stays
    with its row when a task runs again."""
    key, text = documents[id_column], documents[text_column]
    named = documents.select(
        F.xxhash64(key, text).alias("k1"), key.alias("id"), text.alias("text"), F.struct(*[documents[x] for x in columns]).alias("row")
    )
    again = freeze(named.groupBy("k1").agg(F.count("*").alias("n")).where("n > 1").select("k1"), "lines")
    repeated = freeze(named.join(again, "k1", "left_semi").withColumn("k2", F.monotonically_increasing_id()), "lines")
    return named.join(again, "k1", "left_anti").withColumn("k2", F.lit(0).cast("bigint")).unionByName(repeated)


def repeated_runs(numbered: DataFrame, min_words: int) -> DataFrame:
    """``k1``, ``k2`` and ``spans`` (first and last line of later copies) by document."""
    texts = numbered.select(*KEYS, "id", "text")

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            _, _, words, hashes, first = _lines(data, offsets)
            starts, sizes = _shortest(words, first, min_words)
            longest = np.zeros(len(words), np.int64)
            np.maximum.at(longest, starts, sizes)
            document = np.searchsorted(first, np.arange(len(words)), "right") - 1
            edges = np.searchsorted(starts, np.arange(len(words) + 1))
            pick = pa.array(document)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(x).take(pick) for x in (*KEYS, "id")), pa.array(np.arange(len(words)) - first[document], pa.int32()), pa.array(hashes.view(np.int64)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sizes, pa.int32()))],
                [*KEYS, "id", "line", "name", "sizes"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    lines = freeze(texts.mapInArrow(runs, f"k1 bigint, k2 bigint, id {kind}, line int, name bigint, sizes array<int>"), "lines")
    position = F.struct("id", *KEYS, "line")
    # A line that occurs once can't be in a repeated run.
    groups = lines.groupBy("name").agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    named = freeze(lines.join(groups, "name").select(*KEYS, "id", "line", "sizes", F.xxhash64("first").alias("name"), "first"), "lines")
    length, found = 1, None
    while True:
        # Runs of up to twice the length are two overlapping named runs.
        ahead = named.select(*KEYS, F.col("line").alias("_line"), F.col("name").alias("_name"))
        sized = named.withColumn("size", F.explode("sizes")).where(f"size >= {length} and size < {2 * length}")
        sized = sized.withColumn("_line", (F.col("line") + F.col("size") - length)).join(ahead, [*KEYS, "_line"])
        equal = sized.groupBy("name", "_name", "size").agg(F.min(position).alias("head"), F.count("*").alias("n")).where("n > 1")
        later = sized.join(equal, ["name", "_name", "size"]).where(F.struct("id", *KEYS, "line") != F.col("head"))
        later = later.select(*KEYS, F.col("line").alias("start"), (F.col("line") + F.col("size")).alias("stop"))
        found = later if found is None else found.unionByName(later)
        longer = named.where(F.exists("sizes", lambda x: x >= 2 * length))
        if longer.isEmpty():
            return found.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        pairs = named.withColumn("_line", F.col("line") + length).join(ahead, [*KEYS, "_line"]).drop("_line")
        groups = pairs.groupBy("name", "_name").agg(F.min(position).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
        named = freeze(pairs.join(groups, ["name", "_name"]).select(*KEYS, "id", "line", "sizes", F.xxhash64("head", F.lit(length)).alias("name")), "lines")
        length *= 2


def delete_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 10, report: bool = False
) -> DataFrame:
    """The documents, all columns kept, without the later copies of repeated runs of lines.

    With ``report``, one row per document instead: ``doc_id``, ``n_lines`` (with a word),
    ``n_deleted`` and ``kept`` (the text left)."""
    columns = [id_column] if report else [x for x in documents.columns if x != text_column]
    numbered = _numbered(documents, id_column, text_column, columns)
    joined = numbered.join(repeated_runs(numbered, min_words), KEYS, "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            starts, ends, _, _, first = _lines(data, offsets)
            at, found = span_arrays(rows, "spans")
            low, high = (found.field(x).to_numpy() for x in ("start", "stop"))
            gone = covered(first[at] + low, first[at] + high, len(starts))
            # A line goes with its line break; the one after the last line left stays.
            after = np.minimum(ends[gone] + 1, offsets[np.searchsorted(offsets, starts[gone], "right")])
            kept = ~covered(starts[gone], after, len(data))
            number = np.concatenate([[0], np.cumsum(kept)])[offsets]
            left = data[kept].tobytes()
            texts = pa.array([left[a:b] for a, b in zip(number[:-1].tolist(), number[1:].tolist(), strict=True)], pa.binary()).cast(pa.string())
            texts = pa.compute.if_else(rows.column("text").is_null(), None, texts)
            lines = np.diff(first)
            deleted = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(lines), pa.array(deleted), texts], ["row", "n_lines", "n_deleted", "kept"])

    schema = f"row {joined.schema['row'].dataType.simpleString()}, n_lines bigint, n_deleted bigint, kept string"
    done = joined.select("text", "spans", "row").mapInArrow(cut, schema)
    if report:
        return done.select(F.col("row").getField(id_column).alias("doc_id"), "n_lines", "n_deleted", "kept")
    return done.select(*[(F.col("kept") if x == text_column else F.col("row").getField(x)).alias(x) for x in documents.columns])
