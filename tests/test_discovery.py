import random
from itertools import combinations

import pytest

from matchday.operators import discovery
from matchday.operators.discovery import discover_keys, discover_references
from matchday.operators.nearest import link_nearest, pairs_within
from matchday.plans.recovery import fantasy_match_recovery


def minimal_keys(columns, rows, most):
    rows, keys = set(rows), []
    for size in range(1, most + 1):
        for chosen in combinations(range(len(columns)), size):
            values = {tuple(r[c] for c in chosen) for r in rows}
            if not any(None in v for v in values) and len(values) == len(rows) and not any(set(k) <= set(chosen) for k in keys):
                keys.append(chosen)
    return sorted([columns[c] for c in k] for k in keys) if rows else []


@pytest.mark.parametrize("seed", range(4))
def test_all_minimal_keys(spark, seed):
    rng = random.Random(seed)
    rows = [(k % 40, k // 40, rng.randint(0, 30), rng.choice(["a", "A", "a "]), rng.randint(0, 9), rng.choice([1, None]) if k == 3 else k, k * 7 % 90 // 2)
            for k in range([0, 1, 90, 600][seed])]
    columns = ["a", "b", "c.d", "e", "f", "g", "h"]
    table = spark.createDataFrame(rows + rows[:20], "a int, b int, `c.d` int, e string, f long, g int, h int")
    for most in (2, 3):
        assert sorted(discover_keys(table, most)) == minimal_keys(columns, rows, most)


def test_only_sets_without_repeats_in_a_slice_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE", 1)
    monkeypatch.setattr(discovery, "SLICE", 200)
    counted, count = [], discovery._distinct_values
    monkeypatch.setattr(discovery, "_distinct_values", lambda rows, sets: counted.extend(sets) or count(rows, sets))
    rng = random.Random(9)
    rows = [(rng.randrange(60), rng.randrange(60), k % 40, k // 40) for k in range(1600)]
    assert sorted(discover_keys(spark.createDataFrame(rows, "a int, b int, c int, d int"), 2)) == minimal_keys("abcd", rows, 2) == [["c", "d"]]
    assert [s for s in counted if len(s) == 2] == [(2, 3)]


def test_references_count_shared_values(spark):
    people = spark.createDataFrame([(1, "01", 2.0), (2, "2", 2.0), (3, None, 1.0)], "id int, code string, share double")
    visits = spark.createDataFrame([("2", 1), ("9", 1), ("x", None), ("2", 1)], "place string, person long")
    got = {tuple(r) for r in discover_references({"people": people, "visits": visits}).collect()}
    assert got == {
        ("people", "code", "people", "id", 2, 1, False), ("people", "code", "visits", "place", 2, 1, False), ("people", "id", "visits", "place", 3, 1, False),
        ("visits", "place", "people", "id", 3, 1, False), ("visits", "person", "people", "id", 1, 1, True),
    }


def one_by_one(rows, events, most):
    pairs = sorted((abs(t - u), r, e) for r, k, t in rows for e, j, u in events if j == k and abs(t - u) <= most)
    taken_rows, taken_events, links = set(), set(), []
    for gap, r, e in pairs:
        if r not in taken_rows and e not in taken_events:
            taken_rows.add(r), taken_events.add(e), links.append((gap, r, e))
    return sorted(links)


def test_nearest_free_event(spark):
    rng = random.Random(5)
    # One key has half of all rows, and many gaps are equal.
    rows = [(k, rng.choice([0, 0, 1, 2]), rng.randint(-300, 300)) for k in range(150)]
    events = [(k, rng.choice([0, 0, 1, 3]), rng.randint(-30, 30) * 10) for k in range(140)]
    for most in (7, 60):
        pairs = pairs_within(spark.createDataFrame(rows, "row int, key int, t int"), spark.createDataFrame(events, "event int, key int, u int"), "key", "t", "u", most)
        assert sorted(map(tuple, link_nearest(pairs, ["row"], ["event"]).collect())) == one_by_one(rows, events, most)


def test_moved_matches_are_recovered(spark):
    day = 24 * 3600
    fixtures = spark.createDataFrame(
        [(1, 100 * day, 1), (1, 101 * day, 2), (2, 103 * day, 1), (3, 120 * day, 1)], "fixture_id long, event_timestamp long, fetched_at long"
    ).selectExpr("fixture_id", "event_timestamp", "timestamp_seconds(fetched_at) as fetched_at")
    stats = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (1, 8)], "fixture_id long, player_id long")
    id_map = spark.createDataFrame([(7, 70), (8, None)], "player_original_id long, fantasy_id long")
    fantasy = spark.createDataFrame(
        [(10, "A_70", "1970-04-11T00:00:00Z"),  # day 100: the match has moved to day 101
         (11, "A_70", "1970-04-11T00:00:00Z"),  # the same row again
         (12, "A_70", "1970-04-14T00:00:00Z"),  # day 103: matched
         (13, "A_70", "1970-04-13T00:00:00Z"),  # day 102: its nearest matches are held or taken
         (14, "B", "1970-04-13T00:00:00Z"), (15, "C_80", "1970-04-13T00:00:00Z")],
        "id long, name string, kickoff_time string",
    )
    got = fantasy_match_recovery(fantasy, stats, fixtures, id_map).collect()
    assert sorted(map(tuple, got), key=repr) == [(10, 70, 1, 7, day), (13, 70, None, None, None), (15, 80, None, None, None)]
