import random
from collections import Counter

from matchday.llm.passages import remove_repeated_passages


def brute_force(documents, window):
    split = [((text or "").encode().split()) for _, text in documents]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(documents, split):
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        out.append((doc_id, len(w), len(gone), kept))
    return sorted(out, key=repr)


def corpus():
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "é", "Zürich", "a", "on", "x1", "Y"]) + rng.choice(["", "s", "!", "q"])
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(8)]
    documents = []
    for k in range(120):
        w = [word() for _ in range(rng.choice([0, 3, 11, 60]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(w))
            w[at:at] = rng.choice(passages)[rng.choice([0, 0, 2]):]
        documents.append((k, rng.choice([" ", "\n", " \t"]).join(w)))
    documents += [(200, None), (201, ""), (202, "same " * 50), (203, documents[5][1]), (5, documents[5][1]), (5, documents[5][1]), (None, "a b")]
    documents += [(204, " ".join(f"w{i % 9}" for i in range(90))), (205, "long " + " ".join(f"n{i}" for i in range(5000)))]
    return documents


def test_equals_a_brute_force_count(spark):
    documents = corpus()
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    for window in (12, 35):
        got = remove_repeated_passages(docs, window=window).select("doc_id", "n_words", "n_removed", "kept").collect()
        assert sorted(map(tuple, got), key=repr) == brute_force(documents, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, spans int, k1 int")
    assert remove_repeated_passages(docs).collect() == []
