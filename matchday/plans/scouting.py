"""What coaches and scouts ask: which formations beat which, and who could replace a player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.columns import lenient_int
from matchday.operators.neighbours import nearest_rows
from matchday.plans.matches import played_matches, team_sides
from matchday.schemas import RATING_SKILLS
from matchday.sources.api_documents import LINEUP_TEAMS_SQL_CTE


def formation_matchups(lineups: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Results and goals for every pair of formations that met, from the side of the first.

    ``lineups`` has the ``formation`` and ``team_id`` of each side of a match. Every match counts
    once from each side; matches without both formations are left out."""
    sides = team_sides(played_matches(fixtures))
    known = lineups.where("formation is not null").groupBy("fixture_id", "team_id").agg(F.min("formation").alias("formation"))
    # A match's two sides come together in one row, so lineups are joined only once.
    shown = sides.join(known, ["fixture_id", "team_id"]).select(
        "fixture_id", "is_home", F.struct("formation", "goals_for", "goals_against").alias("side")
    )
    met = shown.groupBy("fixture_id").agg(
        F.max(F.when(F.col("is_home"), F.col("side"))).alias("home"), F.max(F.when(~F.col("is_home"), F.col("side"))).alias("away")
    ).where("home is not null and away is not null")
    view = lambda a, b: F.struct(
        F.col(f"{a}.formation").alias("formation"), F.col(f"{b}.formation").alias("opponent_formation"),
        F.col(f"{a}.goals_for").alias("scored"), F.col(f"{a}.goals_against").alias("conceded"),
    )
    return met.select(F.inline(F.array(view("home", "away"), view("away", "home")))).groupBy("formation", "opponent_formation").agg(
        F.count("*").alias("matches"), F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"), F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
    )


def similar_players(ratings: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` players most alike in all 34 skills, for every player whose skills are known."""
    skills = F.array(*[lenient_int(c) for c in RATING_SKILLS])
    players = ratings.select(F.col("Player_id").alias("id"), skills.alias("measures")).where(~F.exists("measures", F.isnull))
    return nearest_rows(players.dropDuplicates(["id"]), count).select(
        F.col("id").alias("Player_id"), "rank", F.col("other").alias("similar_player_id"), "distance"
    )


FORMATION_MATCHUPS_SQL = f"""
WITH {LINEUP_TEAMS_SQL_CTE},
sides AS (
  SELECT fixture_id, e.value.formation AS formation,
         list_transform(list_concat(e.value.startXI, e.value.substitutes), lambda p: p.team_id) AS ids
  FROM teams WHERE e.value.formation IS NOT NULL
),
played AS (
  SELECT * FROM (SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC) = 1)
  WHERE statusShort = 'FT' AND goalsHomeTeam IS NOT NULL AND goalsAwayTeam IS NOT NULL
),
met AS (
  SELECT h.formation AS home, a.formation AS away, goalsHomeTeam AS hg, goalsAwayTeam AS ag
  FROM played JOIN sides h ON h.fixture_id = played.fixture_id AND list_contains(h.ids, homeTeam_team_id)
  JOIN sides a ON a.fixture_id = played.fixture_id AND list_contains(a.ids, awayTeam_team_id)
),
views AS (
  SELECT home AS formation, away AS opponent_formation, hg AS scored, ag AS conceded FROM met
  UNION ALL SELECT away, home, ag, hg FROM met
)
SELECT formation, opponent_formation, count(*) AS matches, count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
FROM views GROUP BY ALL
"""

SIMILAR_PLAYERS_SQL = f"""
WITH players AS (
  SELECT DISTINCT Player_id, [{', '.join(f'trunc(TRY_CAST({c} AS DECIMAL(38,10)))::BIGINT' for c in RATING_SKILLS)}] AS skills FROM game_ratings
),
known AS (SELECT * FROM players WHERE len(list_filter(skills, lambda x: x IS NULL)) = 0),
pairs AS (
  SELECT a.Player_id, b.Player_id AS similar_player_id,
         list_sum(list_transform(list_zip(a.skills, b.skills), lambda z: (z[1] - z[2]) * (z[1] - z[2])))::BIGINT AS distance
  FROM known a JOIN known b ON a.Player_id <> b.Player_id
)
SELECT Player_id, row_number() OVER (PARTITION BY Player_id ORDER BY distance, similar_player_id)::INT AS rank, similar_player_id, distance
FROM pairs QUALIFY rank <= 5
"""
