import os
import random
import zlib

import numpy as np
import pytest

from matchday.llm import packing
from matchday.llm.byte_pairs import read_ranks


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def words(rng, n):
    return " ".join(rng.choice(["the", "Größe", "x1", "naïve,", "\n\nNew", "it's", "100", "日本語", "  wide", "a<|endoftext|>b"]) for _ in range(n))


def texts():
    rng = random.Random(4)
    return [None, "", " ", "\n", *(words(rng, rng.choice([1, 9, 80, 700])) for _ in range(60)), words(rng, 9000), "no_space" * 3000, " " * 600_000 + "x"]


def test_every_piece_holds_its_tokens(spark, tokenizer):
    rows = [(k, text, "clash") for k, text in enumerate(texts())] + [(3, "again", "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(4)
    got = packing.pack(packing.token_pieces(docs, read_ranks(packing.default_ranks()), keep_ids=True)).collect()
    wanted = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        wanted += [(doc_id, k, a, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids) for r in got), key=repr) == sorted(wanted, key=repr)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    check_places(got, 2048)


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("block", [50, 200_000])
def test_few_sequences(spark, block):
    rng = random.Random(1)
    sizes = [min(100, int(rng.paretovariate(0.9) * 6)) for _ in range(5000)]
    items = spark.createDataFrame([(k, x) for k, x in enumerate(sizes)], "item long, length long").repartition(40)
    got = packing.pack(items, capacity=100, block=block).collect()
    assert sorted((r.item, r.length) for r in got) == list(enumerate(sizes))
    assert check_places(got, 100) <= 1.01 * max(sum(sizes) / 100, sum(x > 50 for x in sizes)) + 1


def test_items_that_never_share(spark):
    items = spark.range(3000).selectExpr("id as item", "60 as length").repartition(7)
    assert check_places(packing.pack(items, capacity=100).collect(), 100) == 3000


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit(np.array([60, 70, 30, 40, 100]), 100)
    assert bins[1] == bins[2] and bins[0] == bins[3] and len(set(bins.tolist())) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, size int")
    assert packing.pack(packing.token_pieces(docs, read_ranks(packing.default_ranks()))).collect() == []


def test_tokens_equal_another_library(tokenizer):
    """Letters, marks and white space in all mixtures, against the same vocabulary as merges."""
    rng, encode = random.Random(9), packing.encoder(read_ranks(packing.default_ranks()))
    letters = [chr(k) for k in (*range(9, 14), *range(32, 127), *range(0xA0, 0x250), *range(0x4E00, 0x4E20), 0x2167, 0x1F600)] + [" "] * 60 + list("etaoins") * 9
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 60)))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
