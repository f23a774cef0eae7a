"""Substring deduplication by words: remove passages that occur again in a corpus.

A first pass counts windows in a count-min sketch. Each task counts its own share, the
counts of equal cells are added up across tasks, and a window's estimate is the least of
its cells, which is never below its true count. The second pass groups exactly the windows
estimated to repeat, so none is lost. Windows are counted under their anchor (see
:mod:`matchday.llm.repeats`), which can only raise the estimate. The sketch has a fixed
size: in a corpus of very many gigabytes more windows pass it, and the result is the same.

Words are separated by spaces and \\t \\n \\v \\f \\r and compared as they are.

Defined cases: a null, empty or short text has no window and keeps all its words; a window
that repeats inside one document counts as repeated; of equal documents with a window every
one loses it, as windows are judged on the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.repeats import KEYS, compare_windows, keyed, repeated_windows, span_arrays
from matchday.llm.text import NOT_SPACE, chunks, covered, ranges, runs_of, word_hashes

#: Words in the grams that serve as anchors.
GRAM = 8


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = runs_of(NOT_SPACE[data], offsets)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one space) and ``kept_sha256`` (of that text in UTF-8). A word goes if any
    window of ``window`` words over it also starts anywhere else."""
    texts = keyed(documents, id_column, text_column)

    spans = repeated_windows(
        texts, _units, window, min(GRAM, window), lambda pieces: compare_windows(pieces, _units, window)
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            starts, ends = runs_of(NOT_SPACE[data], offsets)
            first = np.searchsorted(starts, offsets)
            at, found = span_arrays(rows, "spans")
            low, high = (found.field(x).to_numpy() for x in ("start", "stop"))
            kept = ~covered(first[at] + low, first[at] + high + window, len(starts))
            lengths = (ends - starts + 1)[kept]
            joined = np.append(data, np.uint8(0))[ranges(starts[kept], lengths)]
            edges = np.concatenate([[0], np.cumsum(lengths)])
            joined[edges[1:] - 1] = 0x20
            number = np.concatenate([[0], np.cumsum(kept)])[first]
            left = joined.tobytes()
            texts = [left[a : max(a, b - 1)] for a, b in zip(edges[number[:-1]].tolist(), edges[number[1:]].tolist(), strict=True)]
            words = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(words), pa.array(words - np.diff(number)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(x).hexdigest() for x in texts])],
                ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string, kept_sha256 string"
    return texts.join(spans, KEYS, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
