import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from matchday.llm.token_counts import Counter, count_tokens, default_pieces, read_pieces


def library(pieces, byte_fallback):
    own = Tokenizer(models.Unigram([("<unk>", min(s for _, s in pieces)), *pieces], unk_id=0, byte_fallback=byte_fallback))
    own.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return own


def texts():
    rng = random.Random(9)
    odd = ["a", " a", "  a  b ", "▁x", "日本語 🙂🙂x", "tab\tand\nline", "z" * 3000, "don't STOP", "ßß ​"]
    return odd + ["".join(rng.choices("aeiou thn'sé ñ\n12,.!日🙂", k=rng.choice([3, 40, 700]))) for _ in range(200)]


def test_counts_equal_the_public_library(spark):
    pieces = read_pieces(default_pieces())
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    all_texts = texts() + [r.text for r in spark.read.parquet(path).where("text <> ''").select("text").collect()]
    docs = spark.createDataFrame([*enumerate(all_texts), (-1, None), (-2, "")], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    own = library(pieces, True)
    assert got == {-1: 0, -2: 0} | {k: len(own.encode(x).ids) for k, x in enumerate(all_texts)}


def test_ties_and_unknown_characters():
    # Scores made up so that many ways to split a word tie.
    pieces = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -2.0)]
    own, counter = library(pieces, False), Counter(pieces)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("abab xy", k=rng.randint(1, 12)))
        assert counter.text(text) == len(own.encode(text).ids), text


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, n_tokens string")
    assert [r.n_tokens for r in count_tokens(docs, [("▁a", 0.0)]).collect()] == [1]
    assert count_tokens(docs.limit(0), [("a", 0.0)]).collect() == []
