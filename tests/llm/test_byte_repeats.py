import random
from collections import Counter

import numpy as np

from matchday.llm import byte_repeats
from matchday.llm.byte_repeats import remove_repeated_bytes, repeated_starts


def brute_force(documents, window):
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), t in zip(documents, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - window + 1):
            if counts[t[i : i + window]] > 1:
                gone[i : i + window] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def test_suffix_order_finds_repeats_in_any_text():
    rng = np.random.default_rng(1)
    for letters, size in ((2, 3000), (1, 700), (4, 5000), (26, 4000)):
        data = rng.integers(97, 97 + letters, size, dtype=np.uint8)
        data[-900:-500] = data[300:700] if size > 1500 else data[-900:-500][: len(data[-900:-500])]
        text = data.tobytes()
        for window in (40, 64, 200):
            places = np.arange(len(data) - window + 1)
            counts = Counter(text[i : i + window] for i in places)
            want = [counts[text[i : i + window]] > 1 for i in places]
            assert repeated_starts(data, places, np.ones(len(places), int), window).tolist() == want


def corpus():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "é", "Zürich", "a", "on", "x1", "Y"]) + rng.choice(["", "s", "!", "q"])
    passages = [" ".join(word() for _ in range(rng.randint(10, 120))) for _ in range(6)]
    documents = []
    for k in range(80):
        text = " ".join(word() for _ in range(rng.choice([0, 3, 40, 200])))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(passages) + text[at:]
        documents.append((k, text))
    documents += [(200, None), (201, ""), (202, "same " * 200), (203, documents[5][1]), (5, documents[5][1]), (None, "a b")]
    return [*documents, (204, "".join(chr(rng.randint(97, 122)) for _ in range(60000)))]


def test_equals_a_brute_force_count(spark, monkeypatch):
    documents = corpus()
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    for crowded in (byte_repeats.CROWDED, 3):
        monkeypatch.setattr(byte_repeats, "CROWDED", crowded)
        got = remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert sorted(((*r[:4], bytes(r[4])) for r in got), key=repr) == brute_force(documents, 200)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string, bytes int")).collect() == []
