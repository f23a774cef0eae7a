"""Landing files, CSV folders, API document staging and JDBC round trips."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchday.sources import api_documents as api
from matchday.sources.csv_folder import read_checked_csv_folder, read_csv_folder, write_csv_per_value
from matchday.sources.landing import read_positional_json, write_positional_json
from matchday.schemas import ddl_to_schema

SCHEMA = "k bigint, t string, n int"


def _round_trip(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="landing-", dir=_scratch())
    write_positional_json(df, path, {"request_key": F.col("k")}, {"n": F.col("n")}, files=3)
    back = read_positional_json(spark, path, ddl_to_schema(SCHEMA))
    return sorted(map(tuple, back.collect()), key=repr), sorted(map(tuple, df.collect()), key=repr)


def _scratch():
    d = os.path.join(tempfile.gettempdir(), "matchday-test-scratch")
    os.makedirs(d, exist_ok=True)
    return d


def test_positional_json_back_to_back_arrays(spark):
    path = tempfile.mkdtemp(prefix="landing-", dir=_scratch())
    with open(os.path.join(path, "part.txt"), "w") as fh:
        fh.write('[1,"a][b",null][2,"c",3.0]\n')
    back = read_positional_json(spark, path, ddl_to_schema(SCHEMA))
    assert sorted(map(tuple, back.collect())) == [(1, "a][b", None), (2, "c", 3)]


text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), text,
                                                        st.sampled_from(['"]', '[', '\\', '\n', 'é', '][']))),
                min_size=1, max_size=8))
def test_positional_json_round_trip_is_identity(spark, items):
    rows = [(k, t, i) for i, (k, t) in enumerate(items)]
    got, expected = _round_trip(spark, rows)
    assert got == expected


def test_csv_folder_round_trip_keeps_text_and_lineage(spark):
    # Made-up names with accents, apostrophes and decomposed Unicode.
    rows = [(1, "Zoë_O'Neil_3", "1"), (2, "José_Luz_4", "1"), (3, "Ana_Reyes", "2"), (4, None, "2")]
    df = spark.createDataFrame(rows, "id bigint, name string, round string")
    path = tempfile.mkdtemp(prefix="csv-", dir=_scratch())
    path = write_csv_per_value(df, path, "round")
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == ["gw1.csv", "gw2.csv"]
    back = read_csv_folder(spark, path, ddl_to_schema("id bigint, name string, round string"))
    got = sorted((r.source_file, r.id, r.name, r.round) for r in back.collect())
    assert got == [("gw1.csv", 1, "Zoë_O'Neil_3", "1"), ("gw1.csv", 2, "José_Luz_4", "1"),
                   ("gw2.csv", 3, "Ana_Reyes", "2"), ("gw2.csv", 4, None, "2")]


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "response_id bigint, endpoint string, league_id bigint, fixture_id bigint, fetched_at timestamp, "
              "http_status int, body string")


def test_lineups_split_into_starters_and_substitutes(spark):
    import datetime as dt
    import json

    # Made-up lineups: team names, coach and player names are invented for the test.
    def team(tid, n0):
        players = [{"team_id": tid, "player_id": n0 + i, "player": f"P. N{i}", "number": i, "pos": "M"} for i in range(18)]
        return {"coach": "C. Oach", "coach_id": 7, "formation": "4-4-2", "startXI": players[:11],
                "substitutes": players[11:]}

    body = json.dumps({"api": {"results": 2, "lineUps": {"North FC": team(1, 100), "east-mere": team(2, 200)}}})
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "lineups", 9, 5, t, 200, body), (2, "lineups", 9, 5, t, 429, '{"message":"x"}'),
            (3, "lineups", 9, 5, t, 200, body[:50])]
    staged = api.stage_lineup_players(_responses(spark, rows))
    got = staged.docs.groupBy("lineup_type").count().collect()
    assert {r.lineup_type: r["count"] for r in got} == {"StartingXI": 22, "Sub": 14}
    assert {(r.response_id, r.reason) for r in staged.quarantine.collect()} == {(2, "http_status"), (3, "unparsable")}


def test_statistics_gate_quarantines_sparse_documents(spark):
    import datetime as dt
    import json

    from matchday.schemas import MATCH_STATISTICS

    full = {s: {"home": 1, "away": 2} for s in MATCH_STATISTICS}
    sparse = {s: {"home": None, "away": None} for s in MATCH_STATISTICS}
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "statistics", 9, 5, t, 200, json.dumps({"api": {"statistics": full}})),
            (2, "statistics", 9, 6, t, 200, json.dumps({"api": {"statistics": sparse}}))]
    staged = api.stage_match_statistics(_responses(spark, rows))
    assert [r.fixture_id for r in staged.docs.collect()] == [5]
    q = staged.quarantine.collect()
    assert [(r.fixture_id, r.reason) for r in q] == [(6, "completeness")] and q[0].missing_pct == 97.0


def test_jdbc_round_trip_with_embedded_derby(spark):
    from matchday.sources.jdbc import read_jdbc, write_jdbc

    db = os.path.join(tempfile.mkdtemp(prefix="derby-", dir=_scratch()), "wh")
    url = f"jdbc:derby:{db};create=true"
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.5)], "id bigint, s string, d double")
    write_jdbc(df, url, "T1", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc(spark, url, "T1", partition_column="ID", lower=1, upper=3, num_partitions=2,
                     properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_feeds_stored_as_folders_of_part_files(spark, sf001):
    from matchday.sources.feeds import Feeds

    folder = tempfile.mkdtemp(prefix="feeds-", dir=_scratch())
    spark.read.parquet(os.path.join(sf001, "fixtures.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "fixtures"))
    a = Feeds(spark, folder).fixtures
    b = Feeds(spark, sf001).fixtures
    assert a.schema == b.schema and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_season_files_take_the_requested_team_and_the_declared_types(spark, tmp_path):
    from matchday.schemas import schema
    from matchday.sources.season_files import stage_player_season_files

    folder = tmp_path / "2023" / "players"
    folder.mkdir(parents=True)
    (folder / "33.json").write_text(
        '{"shots": {"on": 2, "total": 5}, "team_id": 0, "player_id": 7, "player_name": " Ana ", "rating": 6.5}\n'
        '{"player_id": 7, "team_id": 0}\n{"player_id": 7, "team_id": 0}\n')
    (folder / "-4.json").write_text('{"penalty": {"saved": 1}, "player_id": 8}\n')
    got = stage_player_season_files(spark, "{root}/{season}/players/*.json", root=str(tmp_path), season=2023)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schema("player_season_stats")]
    rows = sorted((r.team_id, r.player_id, r.player_name, r.shots_total, r.shots_on, r.penalty_saved) for r in
                  got.where("player_name is not null or penalty_saved is not null").collect())
    assert rows == [(-4, 8, None, None, None, 1), (33, 7, " Ana ", 5, 2, None)] and got.count() == 4


def test_malformed_csv_lines_are_kept_apart(spark):
    path = tempfile.mkdtemp(prefix="csv-", dir=_scratch())
    # Lines damaged on purpose for the test: too short, too long, no number, a quote left open.
    files = {"gw1.csv": ['1,"Reyes, Ana",a', "2,short", "3,long,b,c", "4,Zoë,"], "gw2.csv": ["five,Li,a", '6,"open,b', "7,after,c"], "gw3.csv": []}
    for name, lines in files.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.write("\n".join(["id,name,round", *lines]) + "\n")
    rows, rejected = read_checked_csv_folder(spark, path, ddl_to_schema("id bigint, name string, round string"))
    assert sorted(map(tuple, rows.collect())) == [
        ("gw1.csv", 1, "Reyes, Ana", "a"), ("gw1.csv", 4, "Zoë", None), ("gw2.csv", 7, "after", "c")]
    assert sorted(map(tuple, rejected.collect())) == [
        ("gw1.csv", "2,short"), ("gw1.csv", "3,long,b,c"), ("gw2.csv", '6,"open,b'), ("gw2.csv", "five,Li,a")]
    assert (rows.count(), rejected.count()) == (3, 4)
