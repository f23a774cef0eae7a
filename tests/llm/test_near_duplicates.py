import random
from itertools import combinations

from matchday.llm import near_duplicates as near


def sets_of(text):
    words = (text or "").lower().split()  # the test's letters are ASCII
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(documents):
    sets = [(doc_id, sets_of(text)) for doc_id, text in documents]
    component = {doc_id: doc_id for doc_id, _ in sets}
    changed = True
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return {doc_id: (len(s), component[doc_id], component[doc_id] == doc_id) for doc_id, s in sets}


def corpus():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    documents = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([60, 150, 400]))]
        for _ in range(rng.choice([1, 2, 6, 20])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            documents.append(" ".join(copy))
    documents += [None, "", "  ", "two words", "Two  WORDS", "two", "a b c d e", "same " * 40, "same " * 90, "long " + " ".join(word() for _ in range(30000))]
    rng.shuffle(documents)
    return list(enumerate(documents))


def components(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}


def test_components_equal_a_brute_force_join(spark):
    documents = corpus()
    assert components(spark, documents) == brute_force(documents)


def test_recall_when_nodes_are_branched_deeply(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE", 5)
    documents = corpus()
    got, want = components(spark, documents), brute_force(documents)
    assert sum(got[k] == want[k] for k in want) >= 0.97 * len(want)


def changed(words, places, word):
    return [word if k in places else x for k, x in enumerate(words)]


def test_many_copies_that_are_only_alike_to_one_original(spark):
    # Three words changed, five or more apart: 0.88 alike to the original, below 0.85 to each other.
    original = [f"w{k}" for k in range(244)]
    places = random.Random(3).sample(list(combinations(range(5, 240, 5), 3)), 2500)
    documents = [" ".join(original), *(" ".join(changed(original, p, f"x{k}")) for k, p in enumerate(places))]
    got = components(spark, list(enumerate(documents)))
    assert {component for _, component, _ in got.values()} == {0}


def test_pairs_of_copies_within_a_crowd_of_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE", 40)
    rng = random.Random(4)
    form = [f"w{k}" for k in range(300)]
    documents = []
    for k in range(300):
        filled = changed(form, rng.sample(range(10, 295, 10), 4), f"x{k}")
        documents += [" ".join(filled), " ".join(changed(filled, rng.sample(range(5, 295, 10), 4), f"y{k}"))]
    documents = list(enumerate(documents))
    assert components(spark, documents) == brute_force(documents)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert got == {(None, 2, 4, False), (4, 2, 4, True), (None, 0, None, True)}
    assert near.near_duplicates(docs.limit(0)).collect() == []
