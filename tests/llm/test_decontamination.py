import random
import re

from matchday.llm.decontamination import cut_phrases, find_phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def brute_force(documents, items, window):
    out = {}
    for doc_id, text in documents:
        w, hit, found = words(text), set(), []
        for item_id, phrase in items:
            p = words(phrase)
            size, before = min(window, len(p)), len(found)
            for i in range(len(p) - size + 1 if size else 0):
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == p[i : i + size]:
                        hit.update(range(at, at + size))
                        if len(found) == before:
                            found.append(item_id)
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


def made_up_tables():
    rng = random.Random(5)
    alphabet = ["a", "B", "é", "c3", "dd", "E", "ñ"]
    items = [(f"i{k}", " ".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 12])))) for k in range(12)]
    items += [("none", None), ("twice", items[3][1]), ("marks", "..., !")]
    documents = [(k, ", ".join(rng.choices([*alphabet, "other"], k=rng.choice([0, 2, 9, 60])))) for k in range(80)]
    documents += [(100, None), (101, ""), (102, items[7][1].upper()), (103, "x " * 3000 + (items[8][1] or "") + " x" * 3000)]
    return documents, items


def test_hits_equal_a_brute_force_search(spark):
    documents, items = made_up_tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for window, block in ((4, 1 << 20), (10, 40)):
        got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in find_phrases(docs, bench, window=window, block_bytes=block).collect()}
        assert got == brute_force(documents, items, window)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 7)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in find_phrases(docs, none).collect()] == [(1, 3, 0)]
    assert find_phrases(docs.limit(0), none).collect() == []
    assert cut_phrases(docs, none).collect() == docs.collect()


def test_cutting_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame(
        [(1, "Start. One two, three four! End é.", 9), (2, None, None), (3, "nothing here", 1)], "doc_id long, text string, n_hit int"
    )
    bench = spark.createDataFrame([("i", "one TWO three four")], "item_id string, text string")
    assert [tuple(r) for r in cut_phrases(docs, bench).orderBy("doc_id").collect()] == [
        (1, "Start. ! End é.", 9), (2, None, None), (3, "nothing here", 1)
    ]


def test_several_blocks_of_items_give_the_results_of_one(spark):
    docs = spark.createDataFrame([(1, "x a b c d e f y"), (1, "a b c z"), (None, "d e f"), (None, "z"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d"), ("j", "c d e f"), ("k", "a b c"), ("l", "d e f")], "item_id string, text string").coalesce(1)
    found, left = [], []
    for size in (1000, 1):
        rows = find_phrases(docs, items, window=3, block_bytes=size).collect()
        found.append(sorted(str((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.spans)) for r in rows))
        left.append(sorted(str(tuple(r)) for r in cut_phrases(docs, items, window=3, block_bytes=size).collect()))
    assert found[0] == found[1]
    assert left[0] == left[1]
