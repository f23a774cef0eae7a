import bisect
import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq

from matchday.operators.sketches import merge_groups, sketch_groups
from matchday.plans import history
from matchday.sources.feeds import Feeds, read_files


def test_periods_from_sketches_are_close_to_all_rows_and_old_files_stay_unread(spark, sf001, monkeypatch):
    landing, root = tempfile.mkdtemp(prefix="statistics-"), tempfile.mkdtemp(prefix="sketches-")
    os.symlink(os.path.join(sf001, "fixtures.parquet"), os.path.join(landing, "fixtures.parquet"))
    os.mkdir(os.path.join(landing, "player_match_stats"))
    table = pq.read_table(os.path.join(sf001, "player_match_stats.parquet"))
    half, read = len(table) // 2, []
    monkeypatch.setattr(history, "read_files", lambda s, feed, paths: read.append([os.path.basename(p) for p in paths]) or read_files(s, feed, paths))
    for i, rows in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(rows, os.path.join(landing, "player_match_stats", f"part-{i}.parquet"))
        sketches = history.extend_sketches(spark, Feeds(spark, landing), root)
    sketches = history.extend_sketches(spark, Feeds(spark, landing), root)
    assert read == [["part-0.parquet"], ["part-1.parquet"]]

    league = {r.fixture_id: r.league_id for r in Feeds(spark, sf001).fixtures.select("fixture_id", "league_id").distinct().collect()}
    values, players = defaultdict(list), defaultdict(set)
    for r in table.select(["fixture_id", "player_id", "updateAt", "minutes_played"]).to_pylist():
        key = league.get(r["fixture_id"]), dt.datetime.fromtimestamp(r["updateAt"], dt.UTC).year
        players[key].add(r["player_id"])
        values[key].append(r["minutes_played"])
    found = history.statistics_by_period(sketches, "year").where("column_name = 'minutes_played'").collect()
    assert {(r.league_id, r.period_start.year) for r in found} == set(values)
    for r in found:
        key = r.league_id, r.period_start.year
        rows = sorted(values[key])
        assert r.n == len(rows) and (r.min, r.max) == (rows[0], rows[-1])
        assert abs(r.players - len(players[key])) <= 0.05 * len(players[key])
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert bisect.bisect_left(rows, v) - 0.01 * len(rows) - 1 <= q * len(rows) <= bisect.bisect_right(rows, v) + 0.01 * len(rows) + 1

    os.utime(os.path.join(landing, "player_match_stats", "part-0.parquet"), (1, 1))
    again = history.statistics_by_period(history.extend_sketches(spark, Feeds(spark, landing), root), "year")
    assert read[-1] == ["part-0.parquet", "part-1.parquet"]
    assert sum(r.n for r in again.where("column_name = 'minutes_played'").collect()) == len(table)


def test_groups_without_members_or_values(spark):
    rows = spark.createDataFrame([(1, None, None), (1, None, None), (2, 7, 3), (None, 7, 5)], "g int, who int, x int")
    merged = merge_groups(sketch_groups(rows, ["g"], "who", ["x"]), ["g"], ["x"])
    assert sorted(map(tuple, merged.collect()), key=repr) == [
        (1, "x", 0, 0, None, None, None, None, None), (2, "x", 1, 1, 3.0, 3.0, 3.0, 3.0, 3.0), (None, "x", 1, 1, 5.0, 5.0, 5.0, 5.0, 5.0)]
    assert merge_groups(sketch_groups(rows.limit(0), ["g"], "who", ["x"]), ["g"], ["x"]).count() == 0
