import random
import re
from collections import Counter

from pyspark.sql import functions as F

from matchday.llm.quality_rules import RULES, judge

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = SPACE.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def texts():
    rng = random.Random(3)
    parts = ["the", "of", "é", "🙂", "a", "#x", "1", "|", "\n", "\n\n", "\t", "line one\nline one\n", " ", "word"]
    out = [None, "", " \n ", "one", "a b", "a b c", "a a a a", "x\n" * 60, "the cat sat on " * 30, "w " * 20000]
    return out + [rng.choice([" ", "  "]).join(rng.choices(parts, k=rng.choice([3, 30, 300]))) for _ in range(120)]


def test_counts_equal_plain_python(spark):
    documents = list(enumerate(texts()))
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n_words", F.lit("other"))
    for row in judge(docs).collect():
        want = counts(documents[row.doc_id][1])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_verdict_doesnt_depend_on_the_order(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    one = {r.doc_id: r.kept for r in judge(docs).collect()}
    every = {r.doc_id: r.ok for r in judge(docs.withColumn("words", F.lit(0)), rules={}).withColumn(
        "words", F.filter(F.split("text", "[ \t\n\x0b\x0c\r]+"), lambda x: x != "")
    ).withColumn("ok", F.col("kept") & ~F.greatest(*map(F.expr, RULES.values()))).collect()}
    assert one == every
    assert judge(docs.limit(0)).collect() == []
