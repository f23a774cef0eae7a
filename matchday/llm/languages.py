"""Language identification with a string kernel.

Two texts are as alike as the character n-grams present in both (a blended spectrum of
lengths, each n-gram counted once, normalised by length). A Nyström approximation expresses
this kernel by its values against a few hundred landmark texts, and one ridge regression
per language, one against the rest, is fitted on top. Texts are scored in batches: presence
rows times a weight matrix into which landmarks, whitening and regression are multiplied.

N-grams are hashed into a fixed number of columns and taken over the bytes of the lower-cased
text with runs of anything but letters as one space. Only text is an input of a prediction.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; a very long text
is read whole; with fewer than two languages among the training rows the one known language,
or ``und``, is predicted; languages that tie go to the first in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.text import chunks

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)
COLUMNS = 1 << 14
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows, each row marking the n-grams present in one text."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
    batch = pa.RecordBatch.from_arrays([letters], ["text"])
    done = 0
    for rows, data, offsets in chunks([batch]):
        for begin in range(0, rows.num_rows, 256):
            edges = offsets[begin : begin + 257]
            part = data[edges[0] : edges[-1]].astype(np.uint32)
            edges = edges - edges[0]
            owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            found = np.zeros((len(edges) - 1, COLUMNS), bool)
            for size in SIZES:
                n = max(0, len(part) - size + 1)
                code = np.full(n, size, np.uint32)
                for k in range(size):
                    code = (code ^ part[k : k + n]) * _FACTORS[k]
                    code ^= code >> np.uint32(15)
                whole = owner[:n] == owner[size - 1 : size - 1 + n]
                found[owner[:n][whole], code[whole] & np.uint32(COLUMNS - 1)] = True
            yield done, found
            done += len(edges) - 1


def _unit(found: np.ndarray) -> np.ndarray:
    """The rows as vectors of length one."""
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(axis=1), 1), dtype=np.float32)[:, None]


def _present(texts: DataFrame) -> DataFrame:
    """Languages with the n-grams present in each whole text, one bit for each column."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in chunks(batches):
            bits = [row.tobytes() for _, found in presence(rows.column("text")) for row in np.packbits(found, axis=1)]
            yield pa.RecordBatch.from_arrays([rows.column("language"), pa.array(bits, pa.binary())], ["language", "present"])

    return texts.select("language", "text").mapInArrow(work, "language string, present binary")


@dataclass
class LanguageModel:
    """Known languages and the weight of every n-gram column for each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, documents: DataFrame, text_column: str = "text", prefix: str = "") -> DataFrame:
        """All columns of the documents, with ``<prefix>lang_pred`` and ``<prefix>score`` (the
        share of the best language among all, from 0 to 1) added or replaced."""
        names = [f"{prefix}lang_pred", f"{prefix}score"]
        kept = documents.drop(*names)
        at = kept.columns.index(text_column)
        languages, weights = self.languages, self.weights

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, _, _ in chunks(batches, text_column):
                texts = pc.fill_null(rows.column(at), "")
                scores = np.zeros((len(texts), max(1, len(languages))), np.float32)
                for row, block in presence(texts) if languages else ():
                    scores[row : row + len(block)] = _unit(block) @ weights
                best = scores.argmax(axis=1)
                share = np.exp(8 * (scores - scores.max(axis=1, keepdims=True)))
                named = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(languages)
                labels = pa.array([*languages, UNKNOWN]).take(pa.array(np.where(named, best, len(languages))))
                share = np.where(named, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([*rows.columns, labels, pa.array(share, pa.float64())], [*rows.schema.names, *names])

        schema = kept.withColumns({names[0]: F.lit("").cast("string"), names[1]: F.lit(0.0)}).schema
        for field in schema:
            field.nullable = True
        return kept.mapInArrow(work, schema)


def fit(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang", order: Column | None = None,
    per_language: int = 600, landmarks: int = 300, ridge: float = 1e-2,
) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language: those first in ``order``
    (by default the order of a hash of the text). Rows without a text or language don't count.

    Whole texts are turned into marks of their n-grams by Spark tasks. Only these reach the driver,
    2 KB for each text of the sample."""
    text, language = documents[text_column], documents[language_column].cast("string")
    order = F.xxhash64(text) if order is None else order
    usable = documents.where(text.rlike(r"\p{L}") & language.isNotNull())
    usable = usable.select(language.alias("language"), text.alias("text"), order.alias("order"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("order")).alias("place")
    # Each language's last place is found without moving texts, so that the task that ranks them
    # gets those of the sample only, however many partitions they come from.
    first = usable.select("language", "order", place).where(F.col("place") <= per_language)
    last = first.groupBy("language").agg(F.max("order").alias("last"))
    # One row per language, as in the model.
    sampled = usable.join(F.broadcast(last), "language").where(F.coalesce(F.col("order") <= F.col("last"), F.lit(True)))
    ranked = sampled.select("language", "text", place)
    sample = _present(ranked.where(F.col("place") <= per_language)).collect()
    rows = sorted((r.language, bytes(r.present)) for r in sample)
    languages = sorted({x for x, _ in rows})
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((COLUMNS, len(languages)), np.float32))

    def grams(chosen: Iterable[int]) -> np.ndarray:
        return _unit(np.unpackbits(np.array([np.frombuffer(rows[k][1], np.uint8) for k in chosen]), axis=1))

    marks = grams(np.random.default_rng(7).permutation(len(rows))[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    project = marks.T @ (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
    # Only the kernel's few coordinates of the training texts are kept, not their n-grams.
    features = np.concatenate([grams(range(k, min(k + 256, len(rows)))) @ project for k in range(0, len(rows), 256)]).astype(np.float64)
    targets = np.array([[1.0 if x == y else -1.0 for y in languages] for x, _ in rows])
    # Every language weighs as much as any other, however many texts it has.
    weight = 1 / np.maximum((targets > 0).sum(axis=0), 1)[np.argmax(targets, axis=1)]
    gram = features.T @ (features * weight[:, None])
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), features.T @ (targets * weight[:, None]))
    return LanguageModel(languages, project @ solved.astype(np.float32))
