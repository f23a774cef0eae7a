"""Fact builders of the football warehouse: season team metrics, season player
metrics, per-match team statistics, per-match player statistics and match events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import (
    base_rating,
    epoch_to_timestamp,
    event_clock,
    iso_to_timestamp,
    lenient_decimal,
    lenient_int,
    local_clock,
    suffix_id,
)
from matchday.operators.keys import with_surrogate_key
from matchday.operators.relational import left_join_sparse, load_time_literal
from matchday.plans.matches import current_fixtures
from matchday.plans.players import current_player_match_stats, distinct_events
from matchday.schemas import MATCH_STATISTICS, RATING_POSITIONS, RATING_SKILLS, TEXT_STATISTICS, Season, statistic_stem
from matchday.sources.api_documents import RECORD_FIELDS


def _stamp(df: DataFrame, season: Season) -> DataFrame:
    return df.withColumn("last_data_update", load_time_literal(season.load_time))


_SEASON_TEAM_FIELDS = [
    ("draws", "draw"), ("goalsAgainst", "goalsAgainst"), ("goalsFor", "goalsFor"), ("lose", "lose"),
    ("matchesPlayed", "matchsPlayed"), ("wins", "win"),
]


def fact_season_teams(standings: DataFrame, season: Season = Season()) -> DataFrame:
    """Overall, home and away played, won, drawn, lost and goals, goal difference and
    points per team, copied from the provider standings (a points deduction stays)."""
    assert {y for _, y in _SEASON_TEAM_FIELDS} == set(RECORD_FIELDS)
    copied = [
        F.col(f"{src}_{y}").alias(f"{dst}_{x}")
        for dst, src in (("overall", "all"), ("away", "away"), ("home", "home"))
        for x, y in _SEASON_TEAM_FIELDS
    ]
    rows = standings.select("team_id", "league_id", *copied, "goalsDiff", "lastUpdate", "points")
    keyed = with_surrogate_key(rows, "season_teams_metrics_id", ["league_id", "team_id"])
    return _stamp(keyed, season)


def _stat_columns() -> list[tuple[str, bool]]:
    cols = []
    for stat in MATCH_STATISTICS:
        for side in ("away", "home"):
            cols.append((f"{statistic_stem(stat)}_{side}", stat in TEXT_STATISTICS))
    return sorted(cols)


def fact_match_teams(match_statistics: DataFrame, fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """16 home/away statistic pairs per match with both team ids. Missing counts
    mean zero (pass percentage becomes the text '0'); possession stays null."""
    teams = current_fixtures(fixtures, "awayTeam_team_id", "homeTeam_team_id").select(
        "fixture_id", "awayTeam_team_id", "homeTeam_team_id")
    joined = match_statistics.join(teams, "fixture_id", "left")
    stats = []
    for name, is_text in _stat_columns():
        if name.startswith("Ball_Possession"):
            stats.append(F.col(name))
        elif is_text:
            stats.append(F.coalesce(F.col(name), F.lit("0")).alias(name))
        else:
            stats.append(F.coalesce(F.col(name), F.lit(0)).alias(name))
    rows = joined.select("fixture_id", "awayTeam_team_id", "homeTeam_team_id", *stats)
    keyed = with_surrogate_key(rows, "fixture_gameweek_team_stat_id", ["fixture_id"])
    return _stamp(keyed, season)


def fact_match_events(match_events: DataFrame, fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """Each distinct event with assist, detail, type, minute, stoppage minute, the
    shown kick-off time and the event's clock time (kick-off + minutes, one hour
    later), keyed densely by match and event time."""
    kick = current_fixtures(fixtures, "event_timestamp").select("fixture_id", F.col("event_timestamp").alias("kickoff"))
    ev = distinct_events(match_events).join(kick, "fixture_id", "left")
    rows = ev.select(
        "fixture_id", "player_id", "team_id", F.col("assist_id").alias("assist_player_id"),
        F.col("detail").alias("event_detail"), F.col("elapsed").alias("event_match_minute"),
        F.col("elapsed_plus").alias("event_match_minute_plus"),
        event_clock("kickoff", "elapsed", "elapsed_plus").alias("event_timestamp"),
        local_clock("kickoff", 1).alias("fixture_timestamp"),
        F.col("type").alias("event_type"),
    )
    keyed = with_surrogate_key(rows, "event_id", ["fixture_id", "event_timestamp"], dtype="int")
    return _stamp(keyed, season)


# Season player stats copied into the season fact as season_<name>.
SEASON_MEASURES = (
    "captain cards_red cards_yellow cards_yellowred dribbles_attempts dribbles_success duels_total duels_won "
    "fouls_committed fouls_drawn games_appearances games_lineups games_minutes_played goals_assists "
    "goals_conceded goals_total injured passes_accuracy passes_key passes_total penalty_committed "
    "penalty_missed penalty_saved penalty_success penalty_won rating shots_on shots_total substitutes_bench "
    "substitutes_in substitutes_out tackles_blocks tackles_interceptions tackles_total"
).split()


def fact_season_players(squads: DataFrame, season_stats: DataFrame, id_map: DataFrame, ratings: DataFrame,
                        fantasy_season: DataFrame, fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """Per squad player with league (not cup) season stats: 34 season measures, the
    headline, position and skill ratings of the ratings provider and the fantasy
    season measures, keyed densely by player, team and league.

    Keeping only league stats is written as an inner join with the leagues of the
    fixtures (a left join filtered on its right side would mean the same); the league
    is the one of that name in which the row's team plays. For a team without a match in
    any of them it is the one of least id.
    """
    matches = current_fixtures(fixtures, "league_name", "league_id", "homeTeam_team_id", "awayTeam_team_id")
    leagues = matches.groupBy("league_name").agg(F.min("league_id").alias("any_league"))
    playing = matches.select("league_name", "league_id", F.explode(F.array("homeTeam_team_id", "awayTeam_team_id")).alias("team_id"))
    playing = playing.groupBy("league_name", "team_id").agg(F.min("league_id").alias("own_league"))
    # Rows equal in (league, player, team) are copies, so projecting before removing
    # repeats gives the same rows while shuffling only the needed columns.
    stats = season_stats.select("player_id", "team_id", "league", *SEASON_MEASURES).distinct().join(
        leagues, F.col("league") == F.col("league_name")
    ).join(playing, ["league_name", "team_id"], "left").select("player_id", "team_id", F.coalesce("own_league", "any_league").alias("league_id"), *[F.col(c).alias(f"season_{c}") for c in SEASON_MEASURES])
    players = squads.select("player_id").distinct()
    rated = ratings.select(
        F.col("Player_id").alias("fifa_id"),
        F.col("Overall").alias("fifa_Overall"), F.col("Potential").alias("fifa_Potential"),
        F.col("Value").alias("fifa_Value"), F.col("Wage").alias("fifa_Wage"),
        lenient_int("Weak_Foot").alias("fifa_Weak_Foot_rating"),
        lenient_int("Skill_Moves").alias("fifa_Skill_Moves_rating"),
        "Work_Rate",
        *[base_rating(c).alias(f"fifa_{c}_rating") for c in RATING_POSITIONS],
        *[lenient_int(c).alias(f"fifa_{c}_rating") for c in RATING_SKILLS],
    ).distinct()
    fantasy = fantasy_season.select(
        F.col("player_id").alias("fantasy_id"),
        F.col("total_points").try_cast("int").alias("fantasy_total_points"),
        F.col("creativity").alias("fantasy_creativity_rating"),
        F.col("influence").alias("fantasy_influence_rating"),
        F.col("threat").alias("fantasy_threat_rating"),
        F.col("bonus").try_cast("int").alias("fantasy_bonus_rating"),
        F.col("bps").try_cast("int").alias("fantasy_bps_rating"),
        F.col("selected_by_percent").alias("fantasy_selected_by_percent"),
    )
    m = id_map.select(F.col("player_original_id").alias("player_id"), "fifa_id", "fantasy_id")
    listed = players.join(stats, "player_id").join(m, "player_id", "left")
    # The ratings are the widest part, so they come last.
    found = left_join_sparse(left_join_sparse(listed, fantasy, ["fantasy_id"], ["player_id", "team_id"]), rated, ["fifa_id"], ["player_id", "team_id"])
    rows = found.select(
        *(c for df in (listed, rated, fantasy) for c in df.columns if c not in ("fifa_id", "fantasy_id"))
    ).distinct()
    keyed = with_surrogate_key(rows, "season_player_metrics_id", ["player_id", "team_id", "league_id"])
    return _stamp(keyed, season)


# Per-match provider columns copied as player_fixture_<name>.
MATCH_MEASURES = (
    "captain cards_red cards_yellow dribbles_attempts dribbles_past dribbles_success duels_total duels_won "
    "event_id fouls_committed fouls_drawn goals_assists goals_conceded goals_total minutes_played offsides "
    "passes_accuracy passes_key passes_total penalty_committed penalty_missed penalty_saved penalty_success "
    "penalty_won rating shots_on shots_total substitute tackles_blocks tackles_interceptions tackles_total"
).split()

# What the per-match fact needs of a statistics row, as the feed names it.
MATCH_COLUMNS = ["fixture_id", "player_id", "team_id", "updateAt", *("fous_drawn" if m == "fouls_drawn" else m for m in MATCH_MEASURES)]

# Fantasy gameweek columns of the per-match fact: output name -> (source, kind).
FANTASY_MATCH_MEASURES = {
    "player_fixture_attempted_passes": ("attempted_passes", "int"),
    "player_fixture_big_chances_created": ("big_chances_created", "int"),
    "player_fixture_big_chances_missed": ("big_chances_missed", "int"),
    "player_fixture_fantasy_bonus": ("bonus", "int"),
    "player_fixture_fantasy_bps": ("bps", "int"),
    "player_fixture_clean_sheets": ("clean_sheets", "int"),
    "player_fixture_clearances_blocks_interceptions": ("clearances_blocks_interceptions", "int"),
    "player_fixture_completed_passes": ("completed_passes", "int"),
    "player_fixture_fantasy_creativity_rating": ("creativity", "decimal"),
    "player_fixture_errors_leading_to_goal": ("errors_leading_to_goal", "int"),
    "player_fixture_errors_leading_to_goal_attempt": ("errors_leading_to_goal_attempt", "int"),
    "player_fixture_fantasy_influence_rating": ("influence", "decimal"),
    "player_fixture_open_play_crosses": ("open_play_crosses", "int"),
    "player_fixture_own_goals": ("own_goals", "int"),
    "player_fixture_recoveries": ("recoveries", "int"),
    "player_fixture_saves": ("saves", "int"),
    "player_fixture_selected": ("selected", "bigint"),
    "player_fixture_tackled": ("tackled", "int"),
    "player_fixture_target_missed": ("target_missed", "int"),
    "player_fixture_fantasy_threat_rating": ("threat", "int"),
    "player_fixture_fantasy_total_points": ("total_points", "int"),
    "player_fixture_fantasy_transfers_in": ("transfers_in", "bigint"),
    "player_fixture_fantasy_transfers_out": ("transfers_out", "bigint"),
    "player_fixture_fantasy_value": ("value", "int"),
}


_NO_MATCH = -(1 << 63)


def fact_match_players(squads: DataFrame, player_match_stats: DataFrame, fixtures: DataFrame, id_map: DataFrame,
                       fantasy_gameweeks: DataFrame, season: Season = Season()) -> DataFrame:
    """One row per squad player and appearance: the provider's match statistics and the
    fantasy gameweek measures of the same player and kick-off. A player listed in several
    squads, or a fantasy row delivered again under a new id, adds no row.

    Starts from squads, so a squad player who never appears keeps one row with null
    match and zero offsides, and statistics of non-squad players are dropped. Fantasy
    rows attach through the id map and the exact kick-off instant (the fantasy
    kick-off text against the fixture's epoch seconds). Kick-offs and fantasy rows are
    looked up for the ids of appearances alone; the statistics join them last, so these
    wide rows move only once before they are sorted.
    """
    stats = player_match_stats.withColumnRenamed("fous_drawn", "fouls_drawn").select(
        "player_id", "team_id", "updateAt", *MATCH_MEASURES,
        # A match that isn't known is still the same match on both sides of a join.
        F.coalesce("fixture_id", F.lit(_NO_MATCH)).alias("fixture_id"),
    )
    kick = current_fixtures(fixtures, "event_timestamp").select("fixture_id", "event_timestamp")
    fantasy = fantasy_gameweeks.select(
        suffix_id("name").alias("fantasy_id"),
        iso_to_timestamp("kickoff_time").alias("kick_ntz"),
        *[
            (F.col(src) if src == "selected" else lenient_decimal(src) if kind == "decimal" else
             lenient_int(src) if kind == "int" else F.col(src).try_cast("decimal(38,6)").try_cast("bigint")).alias(out)
            for out, (src, kind) in FANTASY_MATCH_MEASURES.items()
        ],
    )
    fantasy = fantasy.groupBy("fantasy_id", "kick_ntz").agg(F.max(F.struct(*FANTASY_MATCH_MEASURES)).alias("_row"))
    fantasy = fantasy.select("fantasy_id", "kick_ntz", "_row.*")
    roster = squads.select("player_id").distinct().join(
        id_map.select(F.col("player_original_id").alias("player_id"), "fantasy_id"), "player_id", "left"
    )
    measures = []
    for m in MATCH_MEASURES:
        c = F.col(m)
        if m == "rating":
            c = lenient_decimal(F.nullif(F.col("rating"), F.lit("–")))
        elif m == "offsides":
            c = F.coalesce(F.col("offsides"), F.lit(0))
        measures.append(c.alias(f"player_fixture_{m}"))
    appearances = roster.join(stats.select("player_id", "fixture_id").distinct(), "player_id", "left")
    appearances = appearances.join(kick, "fixture_id", "left").withColumn("kick_ntz", epoch_to_timestamp("event_timestamp"))
    attached = left_join_sparse(appearances, fantasy, ["fantasy_id", "kick_ntz"], ["player_id", "fixture_id"])
    joined = attached.join(current_player_match_stats(stats), ["fixture_id", "player_id"], "left")
    rows = joined.select(
        "player_id", F.nullif("fixture_id", F.lit(_NO_MATCH)).alias("fixture_id"), "team_id", *measures, F.col("updateAt").alias("updateAt_api"),
        *FANTASY_MATCH_MEASURES.keys(),
    )
    keyed = with_surrogate_key(rows, "fixture_gameweek_player_stat_id", ["player_id", "fixture_id"])
    return _stamp(keyed, season)


def _key_sql(order: list[str], rest: list[str], name: str, kind: str = "BIGINT") -> str:
    cols = ", ".join(f"{c} NULLS FIRST" for c in [*order, *rest])
    return f"row_number() OVER (ORDER BY {cols})::{kind} AS {name}"


def _fact_season_teams_sql() -> str:
    from matchday.plans.dimensions import LOAD_TIME_SQL, _standings_sql

    copied = [
        f"{src}_{y} AS {dst}_{x}"
        for dst, src in (("overall", "all"), ("away", "away"), ("home", "home"))
        for x, y in _SEASON_TEAM_FIELDS
    ]
    names = [c.split(" AS ")[1] for c in copied]
    return f"""
WITH {_standings_sql()},
rows AS (SELECT team_id, league_id, {', '.join(copied)}, goalsDiff, lastUpdate, points FROM standings)
SELECT {_key_sql(['league_id', 'team_id'], [*names, 'goalsDiff', 'lastUpdate', 'points'],
                 'season_teams_metrics_id')}, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""


FACT_SEASON_TEAMS_SQL = _fact_season_teams_sql()


def _fact_match_teams_sql() -> str:
    from matchday.plans.dimensions import LOAD_TIME_SQL
    from matchday.plans.matches import CURRENT_FIXTURES_SQL
    from matchday.sources.api_documents import STAGE_MATCH_STATISTICS_SQL

    stats = []
    for name, is_text in _stat_columns():
        if name.startswith("Ball_Possession"):
            stats.append(name)
        elif is_text:
            stats.append(f"coalesce({name}, '0') AS {name}")
        else:
            stats.append(f"coalesce({name}, 0) AS {name}")
    names = [s.split(" AS ")[-1] for s in stats]
    return f"""
WITH {CURRENT_FIXTURES_SQL}, stats AS ({STAGE_MATCH_STATISTICS_SQL}),
rows AS (
  SELECT s.fixture_id, f.awayTeam_team_id, f.homeTeam_team_id, {', '.join('s.' + x if ' AS ' not in x else x for x in stats)}
  FROM stats s LEFT JOIN current_fixtures f USING (fixture_id)
)
SELECT {_key_sql(['fixture_id'], ['awayTeam_team_id', 'homeTeam_team_id', *names],
                 'fixture_gameweek_team_stat_id')}, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""


FACT_MATCH_TEAMS_SQL = _fact_match_teams_sql()


def _fact_match_events_sql() -> str:
    from matchday.plans.dimensions import LOAD_TIME_SQL
    from matchday.plans.matches import CURRENT_FIXTURES_SQL

    rest = ["player_id", "team_id", "assist_player_id", "event_detail", "event_match_minute",
            "event_match_minute_plus", "fixture_timestamp", "event_type"]
    return f"""
WITH {CURRENT_FIXTURES_SQL},
ev AS (SELECT DISTINCT * FROM match_events),
rows AS (
  SELECT e.fixture_id, e.player_id, e.team_id, e.assist_id AS assist_player_id, e.detail AS event_detail,
         e.elapsed AS event_match_minute, e.elapsed_plus AS event_match_minute_plus,
         make_timestamp((f.event_timestamp + 60 * (e.elapsed + coalesce(e.elapsed_plus, 0)) + 3600) * 1000000)
           AS event_timestamp,
         make_timestamp((f.event_timestamp + 3600) * 1000000) AS fixture_timestamp, e.type AS event_type
  FROM ev e LEFT JOIN current_fixtures f USING (fixture_id)
)
SELECT {_key_sql(['fixture_id', 'event_timestamp'], rest, 'event_id', 'INTEGER')},
       fixture_id, player_id, team_id, assist_player_id, event_detail, event_match_minute, event_match_minute_plus,
       event_timestamp, fixture_timestamp, event_type, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""


FACT_MATCH_EVENTS_SQL = _fact_match_events_sql()
