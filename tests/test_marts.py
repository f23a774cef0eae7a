import threading

from matchday.plans import marts
from matchday.plans.marts import publish_league_marts


def test_publishing_one_league_leaves_the_others(spark, tmp_path):
    def tables(leagues, events):
        return {
            "dim_fixtures": spark.createDataFrame(leagues, "fixture_id bigint, league_id bigint"),
            "dim_squads": spark.createDataFrame([(5, 1), (5, 1)], "team_id bigint, league_id bigint"),
            "dim_players": spark.createDataFrame([(70, 5), (71, 6), (72, None)], "player_id bigint, player_current_team_id bigint"),
            "fact_match_events": spark.createDataFrame(events, "event_id int, fixture_id bigint"),
        }

    def contents(name):
        return sorted((r.mart or 0, r[0]) for r in spark.read.parquet(f"{tmp_path}/{name}").collect())

    first = tables([(10, 1), (20, 2)], [(1, 10), (2, 10), (3, 20), (4, 99)])
    got = {(r.league_id, r.table_name): r.row_count for r in publish_league_marts(spark, first, str(tmp_path)).collect()}
    assert got == {(1, "dim_fixtures"): 1, (2, "dim_fixtures"): 1, (1, "dim_squads"): 2, (1, "dim_players"): 1,
                   (None, "dim_players"): 2, (1, "fact_match_events"): 2, (2, "fact_match_events"): 1,
                   (None, "fact_match_events"): 1}
    assert contents("fact_match_events") == [(0, 4), (1, 1), (1, 2), (2, 3)]

    # League 2 lost its event and league 1 changed, but only league 2 is published.
    second = tables([(10, 1), (20, 2)], [(8, 10), (9, 98)])
    got = publish_league_marts(spark, second, str(tmp_path), [2]).collect()
    assert [tuple(r) for r in got] == [(2, "dim_fixtures", 1)]
    assert contents("fact_match_events") == [(0, 4), (1, 1), (1, 2)]
    publish_league_marts(spark, second, str(tmp_path), [None])
    assert contents("fact_match_events") == [(0, 9), (1, 1), (1, 2)]


def test_a_league_without_rows_first(spark, tmp_path):
    tables = {"dim_fixtures": spark.createDataFrame([(10, 1)], "fixture_id bigint, league_id bigint")}
    assert publish_league_marts(spark, tables, str(tmp_path), [2]).collect() == []
    assert [tuple(r) for r in publish_league_marts(spark, tables, str(tmp_path)).collect()] == [(1, "dim_fixtures", 1)]


def test_tables_are_published_side_by_side(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    found = marts.with_league

    def meet(table, tables):
        both.wait()  # fails unless a second table is under way
        return found(table, tables)

    monkeypatch.setattr(marts, "with_league", meet)
    tables = {name: spark.createDataFrame([(10, 1)], "fixture_id bigint, league_id bigint") for name in ("a", "b")}
    got = publish_league_marts(spark, tables, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(1, "a", 1), (1, "b", 1)]
