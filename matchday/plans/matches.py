"""Current fixtures, played matches and the per-team view of a match.

Every fixture is fetched several times (a not-started fetch, the result, late
corrections). The current row of a match is its latest fetch; a played match is a
current row with status FT and both scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.relational import latest_per_key


def _needed(columns: tuple[str, ...], extra: tuple[str, ...] = ()) -> list[str]:
    return list(dict.fromkeys(["fixture_id", "fetched_at", *extra, *columns]))


def current_fixtures(fixtures: DataFrame, *columns: str) -> DataFrame:
    """Per fixture_id, the row with the greatest fetched_at (copies collapse).

    Naming the ``columns`` a job needs keeps column pruning: rows that tie on
    (fixture_id, fetched_at) are copies, so the latest row over those columns equals
    the latest full row restricted to them, and the scan reads only them."""
    df = fixtures.select(*_needed(columns)) if columns else fixtures
    return latest_per_key(df, ["fixture_id"], ["fetched_at"])


PLAYED_COLUMNS = (
    "league_id", "event_timestamp", "homeTeam_team_id", "awayTeam_team_id", "goalsHomeTeam", "goalsAwayTeam",
)


def played_matches(fixtures: DataFrame, *columns: str) -> DataFrame:
    """Current rows with status FT and both goal counts known (with ``columns``, only
    those plus the match's league, kick-off, teams and goals)."""
    # The status as a boolean keeps the rows at fixed width, which spares a sort.
    final = (F.col("statusShort") == "FT").alias("_final")
    cur = latest_per_key(fixtures.select(*_needed(columns, PLAYED_COLUMNS), final), ["fixture_id"], ["fetched_at"])
    return cur.where(
        F.col("_final") & F.col("goalsHomeTeam").isNotNull() & F.col("goalsAwayTeam").isNotNull()
    ).drop("_final")


def team_sides(played: DataFrame) -> DataFrame:
    """Two rows per match, one from each team's side: league_id, fixture_id,
    event_timestamp, team_id, opponent_id, is_home, goals_for, goals_against."""
    home = F.struct(
        F.col("homeTeam_team_id").alias("team_id"), F.col("awayTeam_team_id").alias("opponent_id"),
        F.lit(True).alias("is_home"), F.col("goalsHomeTeam").alias("goals_for"),
        F.col("goalsAwayTeam").alias("goals_against"),
    )
    away = F.struct(
        F.col("awayTeam_team_id").alias("team_id"), F.col("homeTeam_team_id").alias("opponent_id"),
        F.lit(False).alias("is_home"), F.col("goalsAwayTeam").alias("goals_for"),
        F.col("goalsHomeTeam").alias("goals_against"),
    )
    return played.select("league_id", "fixture_id", "event_timestamp", F.inline(F.array(home, away)))


# DuckDB reference SQL shared by the result queries below.
CURRENT_FIXTURES_SQL = """
current_fixtures AS (
  SELECT * FROM fixtures
  QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC) = 1
)"""
PLAYED_MATCHES_SQL = CURRENT_FIXTURES_SQL + """,
played AS (
  SELECT * FROM current_fixtures
  WHERE statusShort = 'FT' AND goalsHomeTeam IS NOT NULL AND goalsAwayTeam IS NOT NULL
),
sides AS (
  SELECT league_id, fixture_id, event_timestamp, homeTeam_team_id AS team_id, awayTeam_team_id AS opponent_id,
         goalsHomeTeam AS gf, goalsAwayTeam AS ga FROM played
  UNION ALL
  SELECT league_id, fixture_id, event_timestamp, awayTeam_team_id, homeTeam_team_id,
         goalsAwayTeam, goalsHomeTeam FROM played
)"""
