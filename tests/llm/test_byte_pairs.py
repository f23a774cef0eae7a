import os
import random

import numpy as np
import pytest
import tiktoken

from matchday.llm import byte_pairs
from matchday.llm.byte_pairs import PATTERN, Words, decode, default_ranks, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_ranks())


def odd_texts():
    rng = random.Random(4)
    letters = "aeiou thn'sé ñ\n\t 12,.!日本語🙂 ​<|>ß"
    texts = [None, "", " ", "  \n\n a", "don't we'll I'D", "<|endoftext|>", "a" * 5000, "thequick" * 600, " " * 3000, "日本" * 700]
    texts += ["".join(rng.choices(letters, k=rng.choice([3, 40, 900]))) for _ in range(300)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20000)))
    return texts


def test_ids_equal_the_public_library(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    texts += [r.text for r in spark.read.parquet(path).select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    coded = encode(docs, ranks)
    for row in coded.collect():
        want = library.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert bytes(row.decoded) == (row.text or "").encode()
    back = {r.doc_id: r.text for r in decode(coded.select("doc_id", "ids"), ranks).collect()}
    assert back == {k: x or "" for k, x in enumerate(texts)}


def test_empty_table_and_clashing_columns(spark, ranks):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, n_tokens int")
    assert [r.n_tokens for r in encode(docs, ranks).collect()] == [2]
    assert encode(docs.limit(0), ranks).collect() == []


def test_bytes_are_decoded_from_the_ids(spark, ranks):
    wrong = {b" they" if token == b" the" else b" the" if token == b" they" else token: rank for token, rank in ranks.items()}
    coded = encode(spark.createDataFrame([(1, "see the cat")], "doc_id long, text string"), ranks)
    assert [r.text for r in decode(coded, wrong).collect()] == ["see they cat"]
    twice = ranks | {b" the": ranks[b" they"]}
    assert [bytes(r.decoded) for r in encode(coded.select("doc_id", "text"), twice).collect()] != [b"see the cat"]


def test_common_words_outlast_the_rare_ones(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 60)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    words, learned = Words(ranks), []
    learn = words.learn
    monkeypatch.setattr(words, "learn", lambda new: (learned.extend(new), learn(new)))
    for k in range(20):
        text = "qzcommonzq" + "".join(f" xq{chr(97 + k)}{chr(97 + i)}zj" for i in range(20))
        assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)
        assert len(words.known) + len(words.older) <= 60
    assert learned.count("qzcommonzq") == 1 and len(learned) == 401
