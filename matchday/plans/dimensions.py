"""Dimension builders of the football warehouse.

Each builder is a pure function of staging DataFrames. Generated keys are dense
(1..n) in the stated order with the remaining columns breaking ties; every table ends
in the run's load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import epoch_to_date, lenient_int, local_clock, match_outcome, year_to_date
from matchday.operators.keys import with_surrogate_key
from matchday.operators.relational import left_join_sparse, load_time_literal
from matchday.plans.matches import CURRENT_FIXTURES_SQL, current_fixtures
from matchday.schemas import Season

LOAD_TIME_SQL = "TIMESTAMP '2024-06-01 00:00:00'"


def _stamp(df: DataFrame, season: Season) -> DataFrame:
    return df.withColumn("last_data_update", load_time_literal(season.load_time))


def league_names(fixtures: DataFrame) -> DataFrame:
    """One name per league among current fixtures (smallest by binary order)."""
    return current_fixtures(fixtures, "league_id", "league_name").groupBy("league_id").agg(
        F.min("league_name").alias("league_name"))


def dim_league(fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """One row per league seen in current fixtures: its name and the season label."""
    names = league_names(fixtures)
    return _stamp(
        names.select("league_id", F.concat_ws(" ", "league_name", F.lit(season.label)).alias("league_description")),
        season,
    )


DIM_LEAGUE_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}
SELECT league_id, min(league_name) || ' 2023-24' AS league_description, {LOAD_TIME_SQL} AS last_data_update
FROM current_fixtures GROUP BY league_id
"""


def dim_teams(team_profiles: DataFrame, fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """Distinct team rows from the teams documents with founding date, national flag,
    venue fields and the league's name; the short code is dropped."""
    rows = team_profiles.join(league_names(fixtures), "league_id", "left").select(
        "team_id",
        F.col("country").alias("team_country"),
        year_to_date("founded").alias("team_founded_date"),
        F.col("is_national").alias("is_national_team"),
        F.col("logo").alias("team_logo"),
        F.col("name").alias("team_name"),
        F.col("venue_address").alias("team_venue_address"),
        F.col("venue_capacity").alias("team_venue_capacity"),
        F.col("venue_city").alias("team_venue_city"),
        F.col("venue_name").alias("team_venue_name"),
        F.col("venue_surface").alias("team_venue_surface"),
        "league_name",
        "league_id",
    )
    return _stamp(rows.distinct(), season)


def dim_players(squads: DataFrame, id_map: DataFrame, ratings: DataFrame, season: Season = Season()) -> DataFrame:
    """Distinct squad biographies with shirt number, preferred foot and reputation
    from the ratings provider through the id map. Ratings are deduplicated before the
    join so repeated export rows cannot multiply squad rows."""
    rated = ratings.select(
        F.col("Player_id").alias("fifa_id"), "Preferred_Foot",
        lenient_int("Internation_Reputation").alias("International_Reputation"),
    ).distinct()
    mapped = squads.join(id_map.select(F.col("player_original_id").alias("player_id"), "fifa_id"), "player_id", "left")
    mapped = left_join_sparse(mapped, rated, ["fifa_id"], ["player_id", "team_id"])
    rows = mapped.select(
        "player_id",
        F.col("age").alias("player_age"),
        F.col("birth_country").alias("player_birth_country"),
        F.col("birth_place").alias("player_birth_place"),
        F.col("firstname").alias("player_firstname"),
        F.col("height").alias("player_height"),
        F.col("lastname").alias("player_lastname"),
        F.col("nationality").alias("player_nationality"),
        lenient_int("number").alias("player_current_squad_number"),
        F.col("player_name").alias("player_full_name"),
        F.col("position").alias("player_current_position"),
        F.col("weight").alias("player_weight"),
        F.col("team_id").alias("player_current_team_id"),
        "Preferred_Foot",
        "International_Reputation",
    )
    return _stamp(rows.distinct(), season)


DIM_PLAYERS_SQL = f"""
SELECT DISTINCT s.player_id, s.age AS player_age, s.birth_country AS player_birth_country,
       s.birth_place AS player_birth_place, s.firstname AS player_firstname, s.height AS player_height,
       s.lastname AS player_lastname, s.nationality AS player_nationality,
       TRY_CAST(trunc(TRY_CAST(s.number AS DECIMAL(38,6))) AS INTEGER) AS player_current_squad_number,
       s.player_name AS player_full_name, s.position AS player_current_position, s.weight AS player_weight,
       s.team_id AS player_current_team_id, r.Preferred_Foot,
       TRY_CAST(trunc(TRY_CAST(r.Internation_Reputation AS DECIMAL(38,6))) AS INTEGER) AS International_Reputation,
       {LOAD_TIME_SQL} AS last_data_update
FROM squad_players s
LEFT JOIN player_id_map m ON s.player_id = m.player_original_id
LEFT JOIN game_ratings r ON m.fifa_id = r.Player_id
"""


def dim_standings(standings: DataFrame, season: Season = Season()) -> DataFrame:
    """Provider rank, form, update text and rank status (from description) per team
    at the final gameweek, keyed densely by league, rank and team."""
    rows = standings.select(
        F.col("description").alias("rank_status"),
        F.col("forme").alias("form"),
        F.col("lastUpdate").alias("lastUpdate_api"),
        "rank", "team_id", "league_id",
        F.lit(season.gameweek).cast("int").alias("gameweek"),
    )
    keyed = with_surrogate_key(rows, "standing_key", ["league_id", "rank", "team_id"])
    return _stamp(keyed, season)


def dim_fixtures(fixtures: DataFrame, season: Season = Season(), zone: str | None = None) -> DataFrame:
    """One row per current fixture: UTC match date, kick-off and half starts shown one
    hour later (or in ``zone``), scores, referee, round, status, venue, result and
    points for each side."""
    cur = current_fixtures(fixtures)
    result, home_pts, away_pts = match_outcome("goalsHomeTeam", "goalsAwayTeam")
    rows = cur.select(
        "fixture_id", "awayTeam_team_id", "elapsed",
        epoch_to_date("event_timestamp").alias("event_date"),
        local_clock("event_timestamp", 1, zone).alias("event_timestamp"),
        local_clock("firstHalfStart", 1, zone).alias("firstHalfStart"),
        "homeTeam_team_id", "league_id", "goalsAwayTeam", "goalsHomeTeam", "score_fulltime", "score_halftime",
        local_clock("secondHalfStart", 1, zone).alias("secondHalfStart"),
        "referee",
        F.col("round").alias("fixture_round"),
        F.col("status").alias("fixture_status"),
        F.col("statusShort").alias("fixture_statusShort"),
        F.col("venue").alias("fixture_venue"),
        result.alias("fixture_result"),
        away_pts.alias("fixture_awayTeam_points"),
        home_pts.alias("fixture_homeTeam_points"),
    )
    return _stamp(rows, season)


def _ntz_sql(col: str, hours: int = 1) -> str:
    return f"make_timestamp(({col} + {hours * 3600})::BIGINT * 1000000)"


DIM_FIXTURES_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}
SELECT fixture_id, awayTeam_team_id, elapsed, make_timestamp(event_timestamp * 1000000)::DATE AS event_date,
       {_ntz_sql('event_timestamp')} AS event_timestamp, {_ntz_sql('firstHalfStart')} AS firstHalfStart,
       homeTeam_team_id, league_id, goalsAwayTeam, goalsHomeTeam, score_fulltime, score_halftime,
       {_ntz_sql('secondHalfStart')} AS secondHalfStart, referee, round AS fixture_round, status AS fixture_status,
       statusShort AS fixture_statusShort, venue AS fixture_venue,
       CASE WHEN goalsHomeTeam > goalsAwayTeam THEN 'HOME WIN' WHEN goalsHomeTeam = goalsAwayTeam THEN 'DRAW'
            WHEN goalsHomeTeam < goalsAwayTeam THEN 'AWAY WIN' END AS fixture_result,
       CASE WHEN goalsHomeTeam > goalsAwayTeam THEN 0 WHEN goalsHomeTeam = goalsAwayTeam THEN 1
            WHEN goalsHomeTeam < goalsAwayTeam THEN 3 END AS fixture_awayTeam_points,
       CASE WHEN goalsHomeTeam > goalsAwayTeam THEN 3 WHEN goalsHomeTeam = goalsAwayTeam THEN 1
            WHEN goalsHomeTeam < goalsAwayTeam THEN 0 END AS fixture_homeTeam_points,
       {LOAD_TIME_SQL} AS last_data_update
FROM current_fixtures
"""


def dim_rounds(fixtures: DataFrame, season: Season = Season()) -> DataFrame:
    """First and last UTC match date of every round label in each league (null
    label included, with null dates), keyed densely by start date, league and label."""
    cur = current_fixtures(fixtures, "league_id", "round", "event_timestamp").select(
        "league_id", "round", epoch_to_date("event_timestamp").alias("d"))
    agg = cur.groupBy("league_id", "round").agg(F.min("d").alias("start"), F.max("d").alias("end"))
    rows = agg.select(
        F.col("round").alias("fixture_round_description"),
        F.when(F.col("round").isNotNull(), F.col("start")).alias("gameweek_start_date"),
        F.when(F.col("round").isNotNull(), F.col("end")).alias("gameweek_end_date"),
        "league_id",
    )
    keyed = with_surrogate_key(
        rows, "gameweek_round_id", ["gameweek_start_date", "league_id", "fixture_round_description"]
    )
    return _stamp(keyed, season)


DIM_ROUNDS_SQL = f"""
WITH {CURRENT_FIXTURES_SQL},
agg AS (
  SELECT league_id, round, min(make_timestamp(event_timestamp * 1000000)::DATE) AS s,
         max(make_timestamp(event_timestamp * 1000000)::DATE) AS e
  FROM current_fixtures GROUP BY league_id, round
),
rows AS (
  SELECT round AS fixture_round_description, CASE WHEN round IS NOT NULL THEN s END AS gameweek_start_date,
         CASE WHEN round IS NOT NULL THEN e END AS gameweek_end_date, league_id FROM agg
)
SELECT row_number() OVER (ORDER BY gameweek_start_date NULLS FIRST, league_id NULLS FIRST,
                          fixture_round_description NULLS FIRST, gameweek_end_date NULLS FIRST)::BIGINT
         AS gameweek_round_id, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""


def team_leagues(team_profiles: DataFrame) -> DataFrame:
    """One league per team: the smallest league whose teams document lists it."""
    return team_profiles.groupBy("team_id").agg(F.min("league_id").alias("league_id"))


def dim_squads(squads: DataFrame, team_profiles: DataFrame, season: Season = Season()) -> DataFrame:
    """Every squad listing (repeats kept) with integer shirt number and the team's
    league, keyed densely by team and player."""
    rows = squads.join(team_leagues(team_profiles), "team_id", "left").select(
        lenient_int("number").alias("player_squad_number"), "player_id", "team_id", "league_id"
    )
    keyed = with_surrogate_key(rows, "squad_submit_id", ["team_id", "player_id"])
    return _stamp(keyed, season)


def team_names(team_profiles: DataFrame) -> DataFrame:
    """One profile name per team (smallest if several)."""
    return team_profiles.groupBy("team_id").agg(F.min("name").alias("team_name"))


def dim_lineup_desc(fixtures: DataFrame, team_profiles: DataFrame, lineup_teams: DataFrame,
                    season: Season = Season()) -> DataFrame:
    """Per current match, each side's profile name, formation and coach. Lineups
    attach by match and the exact profile name; a differently spelled lineup key
    leaves that side empty but keeps the match."""
    cur = current_fixtures(fixtures, "homeTeam_team_id", "awayTeam_team_id").select(
        "fixture_id", "homeTeam_team_id", "awayTeam_team_id")
    names = team_names(team_profiles)
    lineups = lineup_teams.select("fixture_id", "team_name", "formation", "coach_id", "coach")

    def side(df: DataFrame, role: str) -> DataFrame:
        named = df.join(
            names.select(F.col("team_id").alias(f"{role}Team_team_id"), F.col("team_name").alias(f"{role}_team_name")),
            f"{role}Team_team_id", "left",
        )
        lu = lineups.select(
            "fixture_id", F.col("team_name").alias(f"{role}_team_name"),
            F.col("formation").alias(f"{role}_team_formation"), F.col("coach_id").alias(f"{role}_team_coach_id"),
            F.col("coach").alias(f"{role}_team_coach"),
        )
        return named.join(lu, ["fixture_id", f"{role}_team_name"], "left")

    rows = side(side(cur, "home"), "away").select(
        "fixture_id", "home_team_name", "home_team_formation", "home_team_coach_id", "home_team_coach",
        "away_team_name", "away_team_formation", "away_team_coach_id", "away_team_coach",
    ).distinct()
    keyed = with_surrogate_key(rows, "fixture_lineup_desc_id", ["fixture_id"], dtype="int")
    return _stamp(keyed, season)


def dim_lineup_players(lineup_players: DataFrame, season: Season = Season()) -> DataFrame:
    """Per match and listed player: number, position, team and starter/substitute,
    keyed densely by match, team and player; names dropped."""
    rows = lineup_players.select(
        "fixture_id", "player_id", F.col("number").alias("player_number"), F.col("pos").alias("player_pos"),
        F.col("team_id").alias("player_team_id"), "lineup_type",
    )
    keyed = with_surrogate_key(rows, "fixture_lineup_id", ["fixture_id", "player_team_id", "player_id"], dtype="int")
    return _stamp(keyed, season)


def _key_sql(order: list[str], rest: list[str], name: str, kind: str = "BIGINT") -> str:
    cols = ", ".join(f"{c} NULLS FIRST" for c in [*order, *rest])
    return f"row_number() OVER (ORDER BY {cols})::{kind} AS {name}"


def _profiles_sql() -> str:
    from matchday.sources.api_documents import STAGE_TEAM_PROFILES_SQL

    return f"profiles AS ({STAGE_TEAM_PROFILES_SQL})"


DIM_TEAMS_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {_profiles_sql()},
names AS (SELECT league_id, min(league_name) AS league_name FROM current_fixtures GROUP BY league_id)
SELECT DISTINCT p.team_id, p.country AS team_country, make_date(p.founded, 1, 1) AS team_founded_date,
       p.is_national AS is_national_team, p.logo AS team_logo, p.name AS team_name,
       p.venue_address AS team_venue_address, p.venue_capacity AS team_venue_capacity,
       p.venue_city AS team_venue_city, p.venue_name AS team_venue_name, p.venue_surface AS team_venue_surface,
       n.league_name, p.league_id, {LOAD_TIME_SQL} AS last_data_update
FROM profiles p LEFT JOIN names n USING (league_id)
"""


def _standings_sql() -> str:
    from matchday.sources.api_documents import STAGE_STANDINGS_SQL

    return f"standings AS ({STAGE_STANDINGS_SQL})"


DIM_STANDINGS_SQL = f"""
WITH {_standings_sql()},
rows AS (SELECT description AS rank_status, forme AS form, lastUpdate AS lastUpdate_api, rank, team_id, league_id,
                38 AS gameweek FROM standings)
SELECT {_key_sql(['league_id', 'rank', 'team_id'], ['rank_status', 'form', 'lastUpdate_api', 'gameweek'],
                 'standing_key')}, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""

DIM_SQUADS_SQL = f"""
WITH {_profiles_sql()},
leagues AS (SELECT team_id, min(league_id) AS league_id FROM profiles GROUP BY team_id),
rows AS (
  SELECT TRY_CAST(trunc(TRY_CAST(s.number AS DECIMAL(38,6))) AS INTEGER) AS player_squad_number, s.player_id,
         s.team_id, l.league_id
  FROM squad_players s LEFT JOIN leagues l USING (team_id)
)
SELECT {_key_sql(['team_id', 'player_id'], ['player_squad_number', 'league_id'], 'squad_submit_id')}, *,
       {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""


def _lineup_sql(name: str) -> str:
    from matchday.sources import api_documents as api

    return f"{name} AS ({api.STAGE_LINEUP_TEAMS_SQL if name == 'lineup_teams' else api.STAGE_LINEUP_PLAYERS_SQL})"


DIM_LINEUP_DESC_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {_profiles_sql()}, {_lineup_sql('lineup_teams')},
names AS (SELECT team_id, min(name) AS team_name FROM profiles GROUP BY team_id),
rows AS (
  SELECT DISTINCT f.fixture_id, hn.team_name AS home_team_name, h.formation AS home_team_formation,
         h.coach_id AS home_team_coach_id, h.coach AS home_team_coach, an.team_name AS away_team_name,
         a.formation AS away_team_formation, a.coach_id AS away_team_coach_id, a.coach AS away_team_coach
  FROM current_fixtures f
  LEFT JOIN names hn ON hn.team_id = f.homeTeam_team_id
  LEFT JOIN lineup_teams h ON h.fixture_id = f.fixture_id AND h.team_name = hn.team_name
  LEFT JOIN names an ON an.team_id = f.awayTeam_team_id
  LEFT JOIN lineup_teams a ON a.fixture_id = f.fixture_id AND a.team_name = an.team_name
)
SELECT {_key_sql(['fixture_id'], ['home_team_name', 'home_team_formation', 'home_team_coach_id', 'home_team_coach',
                                  'away_team_name', 'away_team_formation', 'away_team_coach_id', 'away_team_coach'],
                 'fixture_lineup_desc_id', 'INTEGER')}, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""

DIM_LINEUP_PLAYERS_SQL = f"""
WITH {_lineup_sql('lineup_players')},
rows AS (SELECT fixture_id, player_id, number AS player_number, pos AS player_pos, team_id AS player_team_id,
                lineup_type FROM lineup_players)
SELECT {_key_sql(['fixture_id', 'player_team_id', 'player_id'], ['player_number', 'player_pos', 'lineup_type'],
                 'fixture_lineup_id', 'INTEGER')}, *, {LOAD_TIME_SQL} AS last_data_update
FROM rows
"""
