import random

from matchday.llm.line_runs import delete_repeated_lines


def brute_force(documents, least):
    """Deletes every run of lines with ``least`` words that an earlier position has too."""
    texts = [[x for x in (t or "").split("\n")] for _, t in sorted(documents)]
    lines = [[(k, x.split()) for k, x in enumerate(t) if x.split()] for t in texts]
    seen, out = {}, {}
    for d, own in enumerate(lines):
        for i in range(len(own)):
            words, run = 0, []
            for j in range(i, len(own)):
                run.append(" ".join(own[j][1]))
                words += len(own[j][1])
                if words >= least:
                    seen.setdefault(tuple(run), (d, i))
    for d, own in enumerate(lines):
        gone = set()
        for i in range(len(own)):
            words, run = 0, []
            for j in range(i, len(own)):
                run.append(" ".join(own[j][1]))
                words += len(own[j][1])
                if words >= least and seen[tuple(run)] != (d, i):
                    gone.update(range(i, j + 1))
        out[sorted(documents)[d][0]] = (len(own), len(gone), [" ".join(own[i][1]) for i in range(len(own)) if i not in gone])
    return out


def corpus():
    rng = random.Random(8)
    pool = [" ".join(rng.choices(["a", "bb", "é", "d"], k=rng.randint(1, 6))) + f" {k}" for k in range(30)]
    runs = [rng.choices(pool, k=rng.randint(1, 7)) for _ in range(6)]
    documents = []
    for k in range(90):
        lines = []
        for _ in range(rng.randint(0, 5)):
            lines += rng.choice([rng.choice(runs), [f"own {k} {rng.random()}"], ["", "  "], [rng.choice(pool)]])
        documents.append((k, "\n".join(lines)))
    return [*documents, (100, "\n"), (101, documents[3][1]), (102, "same line here\n" * 40), (103, "word " * 20000)]


def test_equals_a_brute_force_search(spark):
    documents = corpus()
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    for least in (1, 10):
        got = delete_repeated_lines(docs, min_words=least, report=True).collect()
        lines = lambda t: [" ".join(x.split()) for x in t.split("\n") if x.split()]
        assert {r.doc_id: (r.n_lines, r.n_deleted, lines(r.kept)) for r in got} == brute_force(documents, least)


def test_other_text_and_columns_stay(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"{line}\nb", 5), (2, f" x\n\n{line}\ny\n", 6), (3, None, 7), (None, "", 8), (4, line, None)], "doc_id long, text string, spans int"
    )
    got = {r.doc_id: (r.text, r.spans) for r in delete_repeated_lines(docs).collect()}
    assert got == {1: (f"{line}\nb", 5), 2: (" x\n\ny\n", 6), 3: (None, 7), None: ("", 8), 4: ("", None)}
    assert delete_repeated_lines(docs.limit(0)).collect() == []


def test_equal_rows_under_one_id_are_copies(spark):
    text = "\n".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(7, text, k) for k in range(1000)] + [(8, text, 0), (7, None, 0), (7, "", 0)], "doc_id long, text string, n int").repartition(3)
    out = delete_repeated_lines(docs).collect()
    assert len(out) == 1003 and sorted(r.text for r in out if r.text) == [text]
    assert sorted(r.n for r in out if r.doc_id == 7 and r.text is not None)[-1] == 999
