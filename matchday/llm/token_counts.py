"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton over the vocabulary lists all pieces that end at each character of
a word, and dynamic programming carries only the best score and its number of pieces. Ties
follow the public tokenizers: of equal scores the piece that begins first wins, a character
without a piece of its own costs the least score less 10, and stands for its bytes if the
vocabulary has byte pieces, else for one unknown token per stretch.

A space begins a new word and belongs to it as U+2581; the text starts with one. Words a
worker has met keep their count, up to a fixed number of words. Defined cases: a null or empty
text has no tokens; a very long word takes time in proportion to its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import chunks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file; byte pieces are written ``<0x41>``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k))]
    return [(model.id_to_piece(k), model.get_score(k)) for k in kept]


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Counter:
    """Counts the pieces of words, for one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.bytes = any(p == "<0x00>" for p, _ in pieces)
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        n = len(word)
        if self.single.issuperset(word):
            # Each character ends a piece. The automaton lists those that begin first first.
            scores, counts, last = [0.0] * (n + 1), [0] * (n + 1), 0
            for end, (size, score) in self.pieces.iter(word):
                start, end = end + 1 - size, end + 1
                score += scores[start]
                if end != last or score > scores[end]:
                    scores[end], counts[end], last = score, counts[start] + 1, end
            return counts[n]
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, piece in self.pieces.iter(word):
            ending[end + 1].append(piece)
        # Score, pieces, and whether the last one is unknown, of the best way to each place.
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for end in range(1, n + 1):
            top = None
            for size, score in sorted(ending[end], reverse=True):
                before = best[end - size]
                if top is None or score + before[0] > top[0]:
                    top = score + before[0], before[1] + 1, False
            letter = word[end - 1]
            if letter not in self.single:
                score, count, unknown = best[end - 1]
                if top is None or self.unknown + score > top[0]:
                    top = self.unknown + score, count + (len(letter.encode()) if self.bytes else not unknown), True
            best.append(top)
        return best[n][1]

    def text(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        new = {x for x in words if x not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self.word(SPACE + word)
        return sum(map(self.known.__getitem__, words))


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]], text_column: str = "text") -> DataFrame:
    """All columns of the documents, with ``n_tokens`` added or replaced."""
    kept = documents.drop("n_tokens")
    # A vocabulary file has a fixed size.
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for rows, _, _ in chunks(batches, text_column):
            counts = [counter.text(x or "") for x in rows.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(counts, pa.int64())], [*rows.schema.names, "n_tokens"])

    return kept.mapInArrow(work, kept.withColumn("n_tokens", F.lit(None).cast("bigint")).schema)
