"""Jobs without an SQL statement of their result, checked against brute-force
versions, exact round trips and restarts."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchday import jobs
from matchday.plans import identity, results
from matchday.plans.matches import played_matches
from matchday.streaming import jobs as streams


def _scratch(prefix):
    base = os.path.join(tempfile.gettempdir(), "matchday-test-scratch")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=prefix, dir=base)


def test_elo_matches_a_sequential_loop(spark, sf001):
    from matchday.sources.feeds import Feeds

    fx = Feeds(spark, sf001).fixtures
    got = {(r.league_id, r.team_id): (r.rating, r.matches) for r in results.team_elo_ratings(fx).collect()}
    games = sorted(
        (r.league_id, r.event_timestamp, r.fixture_id, r.homeTeam_team_id, r.awayTeam_team_id, r.goalsHomeTeam,
         r.goalsAwayTeam) for r in played_matches(fx).collect()
    )
    ratings, count = {}, Counter()
    for lg, _, _, h, a, gh, ga in games:
        rh, ra = ratings.get((lg, h), 1500.0), ratings.get((lg, a), 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if gh > ga else 0.5 if gh == ga else 0.0
        ratings[(lg, h)], ratings[(lg, a)] = rh + 20 * (s - e), ra - 20 * (s - e)
        count[(lg, h)] += 1
        count[(lg, a)] += 1
    assert set(got) == set(ratings)
    for k, (rating, n) in got.items():
        assert rating == pytest.approx(ratings[k]) and n == count[k]


def test_crosswalk_keeps_every_ambiguous_combination(spark):
    # Made-up identities: one lineup player, two rating ids and two fantasy ids share a key.
    lineup = spark.createDataFrame([(1, "A. Reyes"), (2, "Solo")], "player_id bigint, player string")
    ratings = spark.createDataFrame([(10, "Ana Reyes"), (11, "Alba Reyes"), (10, "Ana Reyes")], "Player_id bigint, Name string")
    fantasy = spark.createDataFrame([("Ana_Reyes_42",), ("Ana_Reyes_42",), ("Abel_Reyes_43",)], "name string")
    out = identity.crosswalk_candidates(lineup, ratings, fantasy).collect()
    pairs = Counter((r.lineup_player_id, r.fifa_id, r.fantasy_id) for r in out)
    assert pairs == Counter({(1, 10, 42): 1, (1, 10, 43): 1, (1, 11, 42): 1, (1, 11, 43): 1, (2, None, None): 1})


def test_identity_clusters_match_union_find(spark, sf001):
    got = jobs.player_identity_clusters(spark, sf001).collect()
    from matchday.sources import api_documents as api
    from matchday.sources.feeds import Feeds

    f = Feeds(spark, sf001)
    lineup = api.stage_lineup_players(f.api_responses).docs
    cands = identity.crosswalk_candidates(lineup, f.game_ratings, f.fantasy_gameweeks).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)

    for r in f.player_id_map.collect():
        ids = [f"match:{r.player_original_id}", f"fifa:{r.fifa_id}" if r.fifa_id is not None else None,
               f"fantasy:{r.fantasy_id}" if r.fantasy_id is not None else None]
        for x in ids:
            if x:
                find(x)
        union(ids[0], ids[1])
        union(ids[0], ids[2])
        union(ids[1], ids[2])
    fifa_per_key, fantasy_per_key = {}, {}
    for c in cands:
        if c.fifa_id is not None:
            fifa_per_key.setdefault(c.lineup_key, set()).add(c.fifa_id)
        if c.fantasy_id is not None:
            fantasy_per_key.setdefault(c.lineup_key, set()).add(c.fantasy_id)
    for c in cands:
        if c.lineup_player_id is None:
            continue
        find(f"match:{c.lineup_player_id}")
        if len(fifa_per_key.get(c.lineup_key, ())) == 1 and c.fifa_id is not None:
            union(f"match:{c.lineup_player_id}", f"fifa:{c.fifa_id}")
        if len(fantasy_per_key.get(c.lineup_key, ())) == 1 and c.fantasy_id is not None:
            union(f"match:{c.lineup_player_id}", f"fantasy:{c.fantasy_id}")
    for r in f.game_ratings.select("Player_id").collect():
        find(f"fifa:{r.Player_id}")
    for r in f.fantasy_gameweeks.select(F.regexp_extract("name", "_([0-9]+)$", 1).alias("i")).collect():
        if r.i:
            find(f"fantasy:{int(r.i)}")
    groups = Counter(find(x) for x in parent)
    got_map = {r.node: (r.cluster, r.cluster_size) for r in got}
    assert set(got_map) == set(parent)
    for node in parent:
        assert got_map[node] == (find(node), groups[find(node)])


def _split_feed(src_file, dest_dir, column, pieces=3):
    table = pq.read_table(src_file)
    os.makedirs(dest_dir, exist_ok=True)
    values = table.column(column).to_pylist()
    order = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i]))
    size = -(-len(order) // pieces)
    paths = []
    for p in range(pieces):
        idx = order[p * size:(p + 1) * size]
        # Later fetches land first: arrival order differs from fetch order.
        path = os.path.join(dest_dir, f"part-{pieces - p:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def test_fixture_stream_upsert_survives_restart_and_replay(spark, sf001):
    src = _scratch("stream-fixtures-")
    paths = _split_feed(os.path.join(sf001, "fixtures.parquet"), src, "fetched_at")
    expected = jobs.upsert_fixtures_latest(spark, sf001)
    first = streams.stream_fixtures_upsert(spark, src, files_per_batch=1)
    again = streams.stream_fixtures_upsert(spark, src, files_per_batch=1)
    shutil.copy(paths[0], os.path.join(src, "part-replayed.parquet"))
    replayed = streams.stream_fixtures_upsert(spark, src, files_per_batch=1)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(first) == rows(expected) == rows(again) == rows(replayed)


def test_event_stream_appends_each_event_once(spark, sf001):
    from matchday.sources.feeds import Feeds

    src = _scratch("stream-events-")
    paths = _split_feed(os.path.join(sf001, "match_events.parquet"), src, "fetched_at")
    fixtures = Feeds(spark, sf001).fixtures
    streams.stream_match_events(spark, src, fixtures, files_per_batch=1)
    shutil.copy(paths[1], os.path.join(src, "part-replayed.parquet"))
    out = streams.stream_match_events(spark, src, fixtures, files_per_batch=1)
    distinct = Feeds(spark, sf001).match_events.distinct().count()
    assert out.count() == distinct
    assert out.distinct().count() == distinct


def test_late_events_are_compared_with_their_own_weeks_only(spark):
    import datetime as dt

    from matchday.schemas import schema

    # Events made up for the test: one each in three weeks, then a late batch for the first week.
    def event(minute, day):
        row = dict.fromkeys(schema("match_events").names)
        return row | {"fixture_id": 1, "team_id": 2, "elapsed": minute, "type": "Goal", "detail": "Penalty",
                      "fetched_at": day and dt.datetime(2024, 1, day)}

    fixtures = spark.createDataFrame([], schema("fixtures"))
    src = _scratch("stream-weeks-")
    for rows in ([event(5, 1), event(5, 9), event(5, 17), event(7, None)], [event(5, 1), event(6, 1), event(6, 1), event(7, None)]):
        spark.createDataFrame(rows, schema("match_events")).coalesce(1).write.mode("append").parquet(src)
        out = streams.stream_match_events(spark, src, fixtures)
    assert sorted((r.event_match_minute, r.fetched_at and r.fetched_at.day or 0) for r in out.collect()) == [
        (5, 1), (5, 9), (5, 17), (6, 1), (7, 0)]
    target = streams.stream_location(spark, "match_events_by_week", f"{src}|None")[1]
    weeks = {r[0] for r in streams.stored_rows(spark, target, streams.EVENT_STREAM_COLUMNS).select("_week").collect()}
    late = streams.stored_rows(spark, target, streams.EVENT_STREAM_COLUMNS, [min(weeks - {-1})], but=1)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert len(weeks) == 4 and late.count() == 1
    assert "_week" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_live_scores_and_sessions_streams(spark, sf001):
    from matchday.sources.feeds import Feeds

    src = _scratch("stream-goals-")
    _split_feed(os.path.join(sf001, "match_events.parquet"), src, "fetched_at")
    scores = streams.stream_live_scores(spark, src, Feeds(spark, sf001).fixtures, files_per_batch=1)
    assert scores.count() == played_matches(Feeds(spark, sf001).fixtures).count()
    assert scores.where("agrees").count() > 0.5 * scores.count()
    logs = _scratch("stream-log-")
    _split_feed(os.path.join(sf001, "play_log.parquet"), logs, "ts")
    sessions = streams.stream_play_sessions(spark, logs, files_per_batch=1)
    log = Feeds(spark, sf001).play_log
    expected = log.groupBy("sessionid").agg(
        F.max("userid").alias("userid"), F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("page") == "NextSong").alias("plays"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(F.col("page") == "NextSong", F.col("length"))).cast("decimal(28,6)").alias("listened"))
    assert sorted(map(tuple, sessions.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_refresh_twice_gives_identical_tables(spark, sf001):
    from matchday.plans import warehouse
    from matchday.session import table_path

    first = {r.table_name: (r.row_count, r.key_count) for r in jobs.refresh_warehouse(spark, sf001).collect()}
    snap = {n: sorted(map(tuple, spark.read.parquet(table_path(spark, "warehouse", n)).collect()), key=repr)
            for n in warehouse.TABLES}
    second = {r.table_name: (r.row_count, r.key_count) for r in jobs.refresh_warehouse(spark, sf001).collect()}
    assert first == second and set(first) == set(warehouse.TABLE_JOBS.values())
    for n in warehouse.TABLES:
        assert sorted(map(tuple, spark.read.parquet(table_path(spark, "warehouse", n)).collect()), key=repr) == snap[n]


def test_landing_round_trip_loses_nothing(spark, sf001):
    from matchday.sources.feeds import Feeds

    back = jobs.landing_json_round_trip(spark, sf001)
    events = Feeds(spark, sf001).match_events
    assert back.schema == events.schema
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_gameweek_csv_folder_equals_feed_columns(spark, sf001):
    from matchday.sources.feeds import Feeds

    back = jobs.gameweek_csv_folder_ingest(spark, sf001).drop("source_file")
    cols = ["id", "name", "round", "kickoff_time", "minutes", "total_points", "element"]
    feed = Feeds(spark, sf001).fantasy_gameweeks.select(
        *[F.when(F.col(c) != "", F.col(c)) if c != "id" else F.col(c) for c in cols]
    ).toDF(*cols)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_truncation_is_idempotent_on_events(spark, sf001):
    from matchday.operators.relational import truncate_text

    once = jobs.truncate_long_text(spark, sf001, width=64)
    twice, _ = truncate_text(once, 64)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_forecast_beats_the_recent_average_on_held_out_gameweeks(spark, sf001):
    from matchday.plans import forecast
    from matchday.sources.feeds import Feeds

    f = Feeds(spark, sf001)
    result = forecast.fantasy_points_forecast(f.fantasy_gameweeks, f.player_id_map, f.player_match_stats, f.fixtures)
    h = result.holdout.first()
    assert h.rows > 100 and h.model_rmse < h.baseline_rmse
    fc = result.forecasts
    assert fc.count() == fc.select("fantasy_id").distinct().count() > 0
    assert fc.where("forecast_points < 0 or forecast_points is null").count() == 0


def test_user_history_merge_equals_full_history(spark, sf001):
    from matchday.plans import activity
    from matchday.sources.feeds import Feeds

    log = Feeds(spark, sf001).play_log.where(F.col("userid").isNotNull())
    cut = log.select(F.percentile_approx("ts", 0.5)).first()[0]
    early = log.where(F.col("ts") <= cut)
    late = log.where(F.col("ts") > cut)
    merged = activity.merge_user_history(activity.dim_users_history(early), late)
    full = activity.dim_users_history(log)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_user_history_job_is_stable_across_runs(spark, sf001):
    first = sorted(map(tuple, jobs.dim_users_history(spark, sf001).collect()), key=repr)
    second = sorted(map(tuple, jobs.dim_users_history(spark, sf001).collect()), key=repr)
    assert first == second and len(first) > 0


def test_live_scores_count_each_goal_once_across_batches(spark, sf001):
    from matchday.sources.feeds import Feeds

    src = _scratch("stream-goals-replay-")
    paths = _split_feed(os.path.join(sf001, "match_events.parquet"), src, "fetched_at")
    shutil.copy(paths[0], os.path.join(src, "part-replayed.parquet"))
    f = Feeds(spark, sf001)
    got = {r.fixture_id: (r.home_goals, r.away_goals) for r in
           streams.stream_live_scores(spark, src, f.fixtures, files_per_batch=1).collect()}
    goals = f.match_events.where(
        (F.col("type") == "Goal") & F.col("detail").isin("Normal Goal", "Penalty", "Own Goal")).distinct()
    played = played_matches(f.fixtures)
    expected = played.join(goals, "fixture_id", "left").groupBy("fixture_id").agg(
        F.count_if(F.col("team_id") == F.col("homeTeam_team_id")).alias("h"),
        F.count_if(F.col("team_id") == F.col("awayTeam_team_id")).alias("a"))
    assert got == {r.fixture_id: (r.h, r.a) for r in expected.collect()}


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_time_columns_do_not_depend_on_session_time_zone(spark, sf001, zone):
    from matchday.plans import activity, dimensions, facts
    from matchday.sources.feeds import Feeds

    f = Feeds(spark, sf001)

    def snapshot():
        out = {}
        for name, df in (("fixtures", dimensions.dim_fixtures(f.fixtures)),
                         ("rounds", dimensions.dim_rounds(f.fixtures)),
                         ("events", facts.fact_match_events(f.match_events, f.fixtures)),
                         ("time", activity.dim_time(activity.fact_plays(f.play_log, f.song_catalog)))):
            out[name] = sorted(map(tuple, df.collect()), key=repr)
        return out

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = snapshot()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_played_match_hands_out_two_or_three_points(spark, sf001):
    from matchday.plans import dimensions
    from matchday.sources.feeds import Feeds

    fx = dimensions.dim_fixtures(Feeds(spark, sf001).fixtures)
    totals = fx.where("fixture_result is not null").select(
        (F.col("fixture_homeTeam_points") + F.col("fixture_awayTeam_points")).alias("t"))
    assert {r.t for r in totals.distinct().collect()} <= {2, 3}
    table = jobs.team_points_table(spark, sf001).agg(F.sum("points"), F.sum("drawn"), F.sum("played")).first()
    decided = (table[2] - table[1]) / 2
    assert table[0] == 3 * decided + table[1]


def test_command_line_runs_a_job(spark, sf001, tmp_path, capsys):
    from matchday.__main__ import available_jobs, main

    assert "refresh_warehouse" in available_jobs()
    out = tmp_path / "table"
    assert main(["team_points_table", sf001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == jobs.team_points_table(spark, sf001).count()


def test_hourly_counts_emit_closed_hours_once_with_batch_counts(spark, sf001):
    from matchday.plans.matches import current_fixtures
    from matchday.sources.feeds import Feeds

    src = _scratch("stream-hours-")
    table = pq.read_table(os.path.join(sf001, "match_events.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: table.column("fetched_at")[i].as_py())
    size = -(-len(order) // 4)
    for p in range(4):
        # Files land in fetch order, so nothing is later than the lateness limit.
        pq.write_table(table.take(order[p * size:(p + 1) * size]), os.path.join(src, f"part-{p:03d}.parquet"))
    f = Feeds(spark, sf001)
    got = streams.stream_event_counts_watermarked(spark, src, f.fixtures, lateness="2 hours", files_per_batch=1)
    rows = got.collect()
    keys = [(r.hour_start, r.league_id) for r in rows]
    assert len(keys) == len(set(keys)) and rows
    leagues = current_fixtures(f.fixtures, "league_id").select("fixture_id", "league_id")
    expected = f.match_events.join(leagues, "fixture_id", "left").groupBy(
        F.window("fetched_at", "1 hour").start.alias("hour_start"), "league_id").count()
    want = {(r.hour_start, r.league_id): r["count"] for r in expected.collect()}
    for r in rows:
        assert want[(r.hour_start, r.league_id)] == r.events
    latest = max(v.as_py() for v in table.column("fetched_at"))
    closed = {k for k in want if k[0] + dt.timedelta(hours=1) <= (latest - dt.timedelta(hours=2)).replace(tzinfo=None)}
    emitted = set(keys)
    # Nothing is emitted before the watermark passes its hour, and the hours it has
    # passed (all but those closed only by the last batch) are emitted.
    assert emitted <= closed
    assert len(emitted) >= 0.9 * len(closed)


def test_command_line_load_time_reaches_written_tables(spark, sf001, tmp_path):
    from matchday.__main__ import main
    from matchday.session import table_path

    assert main(["refresh_warehouse", sf001, "--load-time", "2024-07-01 06:00:00", "--output", str(tmp_path / "r")]) == 0
    stamps = spark.read.parquet(table_path(spark, "warehouse", "dimLeague")).select("last_data_update").distinct()
    assert [r[0] for r in stamps.collect()] == [dt.datetime(2024, 7, 1, 6, 0)]
    jobs.refresh_warehouse(spark, sf001)


def test_event_keys_tell_microseconds_apart(spark):
    from matchday.streaming.jobs import _row_key

    at = dt.datetime(2024, 1, 1, 12, 0, 0, 1)
    rows = spark.createDataFrame([(1, at), (1, at + dt.timedelta(microseconds=1)), (1, at)], "id int, fetched_at timestamp")
    assert rows.select(_row_key(rows)).distinct().count() == 2


def test_table_jobs_take_the_season(spark, sf001):
    from matchday.schemas import Season

    league = jobs.dim_league(spark, sf001, Season(load_time="2025-02-03 04:05:06"))
    assert {r.last_data_update for r in league.collect()} == {dt.datetime(2025, 2, 3, 4, 5, 6)}


def test_upsert_runs_again_on_the_same_target(spark, sf001):
    first = sorted(map(repr, jobs.upsert_fixtures_latest(spark, sf001).collect()))
    assert first == sorted(map(repr, jobs.upsert_fixtures_latest(spark, sf001).collect()))
