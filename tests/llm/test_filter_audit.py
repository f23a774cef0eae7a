import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from matchday.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def corpus():
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "Of", "é", "Zürich", "a", "NATO", "x1", "tea"]) + rng.choice(["", "s", "!", str(rng.randint(0, 400))])
    rows = []
    for k in range(300):
        text = rng.choice([" ", "\n", "\t\x0b "]).join(word() for _ in range(rng.choice([0, 5, 150, 199, 200, 400])))
        rows.append((k, text + rng.choice(["", "", " $5", "|"]), rng.choice(["en", "de", None, ""])))
    rows += [(300 + k, rows[rng.randint(0, 40)][1], rng.choice(["en", "de"])) for k in range(100)]
    rows += [(500, None, "en"), (501, None, None), (502, "", "fr"), (503, "word " * 30_000, "en"), (None, "no id", "en"), (None, "no id", "en"), (7, rows[7][1], "en")]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 520, 3)] + [(3, 1, 0), (3, 0, 1), (None, 1, 1)]
    return rows, labels


def fails(rows):
    first = {}
    for k, text, _ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    for k, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield k, part or "", {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": k is not None and k > first[text],
        }


def brute_force(rows, labels):
    good, toxic = {k for k, q, _ in labels if q == 1 and k is not None}, {k for k, _, t in labels if t == 1 and k is not None}
    out, shapley = {}, {}
    for k, part, failed in fails(rows):
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = out.setdefault((part, "".join(order), step), dict.fromkeys(COLUMNS, 0))
                removed = failed[letter] and not gone
                row["redundant"] += failed[letter] and gone
                row["unique_fails"] += failed[letter] and sum(failed.values()) == 1
                row["removed"] += removed
                row["good_lost"] += removed and k in good
                row["toxic_lost"] += removed and k in toxic
                gone = gone or failed[letter]
                row["kept"] += not gone
                shapley[part, letter] = shapley.get((part, letter), 0) + removed
    for (part, order, step), row in out.items():
        row["shapley"] = shapley[part, order[step - 1]]
    return {key: tuple(row.values()) for key, row in out.items()}


def test_equals_applying_every_order(spark):
    rows, labels = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("digest", F.lit("clash")).repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failed_filters(docs), marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in got} == brute_force(rows, labels)
    assert len(got) == 4 * 600


def test_words_that_share_a_code_get_their_own(spark):
    words = spark.createDataFrame([(b"one", 4), (b"two", 4), (b"two", 4), (b"three", 6)], "word binary, code long")
    shared = filter_audit.shared_codes(words)
    assert sorted(shared) == [b"one", b"two"] and sorted(shared.values()) == [1, 3]
    docs = spark.createDataFrame([(1, "one two two three")], "doc_id long, text string")
    shard = filter_audit.term_matrix(docs, shared).first()
    entries = dict(zip(shard.codes, shard.counts))
    assert shard.indptr == [0, 3] and entries[1] == 1 and entries[3] == 2 and sum(entries.values()) == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(docs), labels).collect() == []
