"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A text is split by a pattern, and each match is encoded on its own: starting from single
bytes, the leftmost of the adjacent pairs of least rank is merged until no pair has a rank.
Tasks do this for all their new words at once with a recursive DuckDB query over rows of
(word, position, token), joined with the table of merges; an ordered aggregation turns
tokens back into bytes. Words met lately keep their tokens, up to a fixed number of words.

A match of more than ``LONG_WORD`` bytes would take a round of the query per merge, so these
are merged with a heap instead, by the same rule.

Defined cases: a null or empty text has no tokens; special tokens in a text are ordinary
text; decoding gives back every byte of the text, and for a null list of tokens an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import chunks

#: How the vocabularies' own tokenizer splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 200
#: Words a worker remembers, and words merged in one query.
REMEMBERED, AT_ONCE = 400_000, 20_000
#: Bytes of text whose new words are gathered for a query.
GATHERED = 1 << 20

MERGE_SQL = """
WITH RECURSIVE step(round, word, pos, token) AS (
  SELECT 0, word, pos, token FROM words
  UNION ALL
  (WITH near AS MATERIALIZED (
    SELECT *, lag(pos) OVER w AS before, CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next
    FROM step WINDOW w AS (ORDER BY pos)
  ), best AS (
    SELECT word, min(merges.id::BIGINT << 32 | pos) AS pair
    FROM near JOIN merges ON merges.l = token AND merges.r = next GROUP BY word
  )
  SELECT round + 1, word, pos, CASE WHEN pos = (pair & 4294967295) THEN (pair >> 32)::INT ELSE token END
  FROM near JOIN best USING (word) WHERE before IS DISTINCT FROM (pair & 4294967295))
)
SELECT word, token
FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round)
ORDER BY pos
"""

DECODE_SQL = """
SELECT row, string_agg(bytes, '' ORDER BY pos) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a line ``<token in base 64> <rank>`` for each token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Words:
    """The tokens of words under one vocabulary, as a Python worker learns them."""

    _open: dict[str, Words] = {}

    @classmethod
    def of(cls, name: str, shared: Broadcast) -> Words:
        """The worker's instance for a vocabulary broadcast to it; the last one is kept."""
        if name not in cls._open:
            cls._open.clear()
            cls._open[name] = cls(shared.value)
        return cls._open[name]

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        # Words of the latest texts, and those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        merges = np.array(
            [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks],
            np.int32,
        ).reshape(-1, 3)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Workers live on between tasks, so the database gives freed memory back at once.
        self.db = duckdb.connect(config={
            "threads": 1, "memory_limit": "300MB", "allocator_flush_threshold": "1MB", "allocator_bulk_deallocation_flush_threshold": "1MB",
        })
        # Bytes travel as text of one character each.
        for name, table in (
            ("merges", pa.table(dict(zip(["l", "r", "id"], merges.T)))),
            ("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})),
        ):
            self.db.register("source", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
            self.db.unregister("source")

    def learn(self, words: set[str]) -> None:
        """Adds the ids of new words (little-endian, 32 bits each)."""
        short = []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                self.known[word] = np.array(self._merge_long(data), "<u4").tobytes()
            else:
                short.append((word, data))
        for begin in range(0, len(short), AT_ONCE):
            part = short[begin : begin + AT_ONCE]
            data = np.frombuffer(b"".join(x for _, x in part), np.uint8)
            sizes = [len(x) for _, x in part]
            self.db.register("words", pa.table({
                "word": np.repeat(np.arange(len(part), dtype=np.int32), sizes), "pos": np.arange(len(data), dtype=np.int32), "token": self.single[data],
            }))
            merged = self.db.execute(MERGE_SQL).fetchnumpy()
            self.db.unregister("words")
            ids, start = merged["token"].astype("<u4").tobytes(), 0
            for (word, _), stop in zip(part, (4 * np.cumsum(np.bincount(merged["word"]))).tolist()):
                self.known[word], start = ids[start:stop], stop

    def _merge_long(self, data: bytes) -> list[int]:
        n = len(data)
        after, before, size = list(range(1, n + 1)), list(range(-1, n - 1)), [1] * n
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else n
            if j < n and (rank := self.ranks.get(data[i : j + size[j]])) is not None:
                heapq.heappush(heap, (rank, i, size[i], size[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if size[i] != left or j >= n or size[j] != right:
                continue  # one of the two was merged meanwhile
            size[i], size[j], after[i] = left + right, 0, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[data[i : i + size[i]]] for i in range(n) if size[i]]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of rows with ``sizes`` tokens each, whose ids stand one after the other."""
        self.db.register("tokens", pa.table({"row": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(ids)), "id": ids.astype(np.int32)}))
        texts = [b""] * len(sizes)
        for row, text in self.db.execute(DECODE_SQL).fetchall():
            texts[row] = text.encode("latin-1")
        self.db.unregister("tokens")
        return texts

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(x) for x in texts]
        new = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
            new = set().union(*split)
        again = {w: self.older[w] for w in new if w in self.older}
        self.known |= again
        self.learn(new - again.keys())
        return [b"".join([self.known[w] for w in words]) for words in split]


def _shared(table: DataFrame, ranks: dict[bytes, int]) -> tuple[str, Broadcast]:
    """A vocabulary (a file of fixed size) sent to the workers, and a name for its contents."""
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest(), table.sparkSession.sparkContext.broadcast(ranks)


def encode(documents: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """All columns of the documents, with ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the bytes these ids stand for) added or replaced."""
    names = ["n_tokens", "ids", "decoded"]
    kept = documents.drop(*names)
    name, shared = _shared(documents, ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in chunks(batches, text_column, GATHERED):
            words = Words.of(name, shared)
            ids = words.encode([x or "" for x in rows.column(text_column).to_pylist()])
            decoded = words.decode(np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                [*rows.schema.names, *names],
            )

    schema = kept.withColumns({"n_tokens": F.lit(0).cast("bigint"), "ids": F.lit(b""), "decoded": F.lit(b"")}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(work, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """All columns, with ``text`` (the UTF-8 text of the ids, invalid bytes replaced) added or
    replaced."""
    kept = tokens.drop("text") if ids_column != "text" else tokens
    name, shared = _shared(tokens, ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, ids_column):
            texts = Words.of(name, shared).decode(np.frombuffer(data.tobytes(), "<u4"), np.diff(offsets) // 4)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([x.decode(errors="replace") for x in texts], pa.string())], [*rows.schema.names, "text"])

    schema = kept.withColumn("text", F.lit("").cast("string")).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(work, schema)
