"""Nearest rows against plain Python, on rows built here."""

import random

from matchday.operators import neighbours


def test_nearest_rows_equal_a_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    monkeypatch.setattr(neighbours, "AT_ONCE", 7)
    rng = random.Random(3)
    rows = {k * 3 - 50: [rng.randint(-4, 4) for _ in range(3)] for k in range(150)}  # few values, so many ties
    got = neighbours.nearest_rows(spark.createDataFrame(list(rows.items()), "id bigint, measures array<int>"), 4).collect()
    want = set()
    for k, x in rows.items():
        near = sorted((sum((a - b) ** 2 for a, b in zip(x, y, strict=True)), other) for other, y in rows.items() if other != k)
        want |= {(k, rank, other, distance) for rank, (distance, other) in enumerate(near[:4], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_fewer_rows_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [1, 4])], "id bigint, measures array<int>")
    assert sorted(tuple(r) for r in neighbours.nearest_rows(rows, 5).collect()) == [(1, 1, 2, 4), (2, 1, 1, 4)]
    assert neighbours.nearest_rows(rows.limit(1), 5).collect() == [] == neighbours.nearest_rows(rows.limit(0), 5).collect()


def test_rows_are_not_copied_for_every_block(spark):
    rows = spark.createDataFrame([(k, [k, 1]) for k in range(20)], "id bigint, measures array<int>")
    plan = neighbours.nearest_rows(rows, 5)._jdf.queryExecution().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan
