"""Hand-worked cases for the per-appearance and season player facts, on rows built
here (ids, names and numbers are made up for the test)."""

import datetime as dt

from matchday.plans import facts
from matchday.schemas import schema

KICK = 1704110400  # 2024-01-01 12:00 UTC


def _rows(spark, feed, rows):
    """A feed table from partial rows: missing columns are null."""
    s = schema(feed)
    full = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(full, s)


def _fixture(fid, **kw):
    base = {"fixture_id": fid, "league_id": 1, "league_name": "Test League", "event_timestamp": KICK,
            "homeTeam_team_id": 10, "awayTeam_team_id": 20, "statusShort": "FT", "status": "Match Finished",
            "goalsHomeTeam": 1, "goalsAwayTeam": 0, "fetched_at": dt.datetime(2024, 1, 2),
            "event_date": "2024-01-01T12:00:00+00:00", "homeTeam_team_name": "H", "awayTeam_team_name": "A"}
    base.update(kw)
    return base


def test_match_player_fact_roster_and_fantasy_cases(spark):
    fixtures = _rows(spark, "fixtures", [_fixture(100), _fixture(101, event_timestamp=KICK + 86400)])
    squads = _rows(spark, "squad_players", [
        {"player_id": 1, "team_id": 10}, {"player_id": 1, "team_id": 30},  # listed in two squads
        {"player_id": 2, "team_id": 10},  # never appears
    ])
    stats = _rows(spark, "player_match_stats", [
        {"fixture_id": 100, "player_id": 1, "team_id": 10, "updateAt": 5, "offsides": None, "rating": "7.5",
         "minutes_played": 90, "captain": False, "substitute": False},
        {"fixture_id": 101, "player_id": 1, "team_id": 10, "updateAt": 5, "offsides": 2, "rating": "–",
         "minutes_played": 90, "captain": False, "substitute": False},
        {"fixture_id": 100, "player_id": 9, "team_id": 10, "updateAt": 5, "minutes_played": 10,
         "captain": False, "substitute": True},  # not in any squad
    ])
    id_map = _rows(spark, "player_id_map", [{"player_original_id": 1, "fantasy_id": 501},
                                            {"player_original_id": 2, "fantasy_id": 502}])
    fantasy = _rows(spark, "fantasy_gameweeks", [
        {"id": 1, "name": "Ana_Reyes_501", "kickoff_time": "2024-01-01T12:00:00Z", "total_points": "6",
         "threat": "12.7", "selected": 100, "element": "501", "fixture": "1", "round": "1", "was_home": "True"},
        # The same row delivered again under a new id.
        {"id": 3, "name": "Ana_Reyes_501", "kickoff_time": "2024-01-01T12:00:00Z", "total_points": "6",
         "threat": "12.7", "selected": 100, "element": "501", "fixture": "1", "round": "1", "was_home": "True"},
        # One second off the real kick-off of match 101: it must not attach.
        {"id": 2, "name": "Ana_Reyes_501", "kickoff_time": "2024-01-02T12:00:01Z", "total_points": "2",
         "selected": 100, "element": "501", "fixture": "2", "round": "2", "was_home": "False"},
    ])
    out = facts.fact_match_players(squads, stats, fixtures, id_map, fantasy).collect()
    by = {}
    for r in out:
        by.setdefault((r.player_id, r.fixture_id), []).append(r)
    assert sorted(len(v) for v in by.values()) == [1, 1, 1]
    assert set(by) == {(1, 100), (1, 101), (2, None)}
    never = by[(2, None)][0]
    assert never.team_id is None and never.player_fixture_offsides == 0
    first = by[(1, 100)][0]
    assert first.player_fixture_fantasy_total_points == 6 and first.player_fixture_fantasy_threat_rating == 12
    assert float(first.player_fixture_rating) == 7.5 and first.player_fixture_offsides == 0
    second = by[(1, 101)][0]
    assert second.player_fixture_fantasy_total_points is None and second.player_fixture_rating is None
    assert sorted(r.fixture_gameweek_player_stat_id for r in out) == list(range(1, 4))


def test_season_player_fact_keeps_league_stats_only(spark):
    fixtures = _rows(spark, "fixtures", [_fixture(100)])
    squads = _rows(spark, "squad_players", [{"player_id": 1, "team_id": 10}, {"player_id": 2, "team_id": 10}])
    season = _rows(spark, "player_season_stats", [
        {"player_id": 1, "team_id": 10, "league": "Test League", "games_appearances": 30, "goals_total": 4},
        {"player_id": 1, "team_id": 10, "league": "Test League", "games_appearances": 30, "goals_total": 4},
        {"player_id": 2, "team_id": 10, "league": "National Cup", "games_appearances": 3},  # cup only
    ])
    ratings = _rows(spark, "game_ratings", [{"Player_id": 77, "Name": "A. Reyes", "Overall": 80, "LS": "78+2",
                                             "Crossing": "65"}])
    id_map = _rows(spark, "player_id_map", [{"player_original_id": 1, "fifa_id": 77}])
    fantasy = _rows(spark, "fantasy_season", [])
    out = facts.fact_season_players(squads, season, id_map, ratings, fantasy, fixtures).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.player_id, r.team_id, r.league_id, r.season_games_appearances) == (1, 10, 1, 30)
    assert (r.fifa_Overall, r.fifa_LS_rating, r.fifa_Crossing_rating) == (80, 78, 65)
    assert r.season_player_metrics_id == 1


def test_season_players_of_equally_named_leagues_stay_apart(spark):
    fixtures = _rows(spark, "fixtures", [_fixture(100), _fixture(200, league_id=2, homeTeam_team_id=30, awayTeam_team_id=40)])
    squads = _rows(spark, "squad_players", [{"player_id": k, "team_id": k * 10} for k in (1, 3, 5)])
    season = _rows(spark, "player_season_stats", [{"player_id": k, "team_id": k * 10, "league": "Test League"} for k in (1, 3, 5)])
    none = [_rows(spark, x, []) for x in ("player_id_map", "game_ratings", "fantasy_season")]
    out = facts.fact_season_players(squads, season, *none, fixtures).collect()
    assert {r.player_id: r.league_id for r in out} == {1: 1, 3: 2, 5: 1}  # team 50 plays in neither
