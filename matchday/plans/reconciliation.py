"""Cross-checks between feeds: provider standings against results, provider season
totals against match statistics, lineups against appearances, and a cheap distinct
count of players per league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import epoch_to_date
from matchday.plans.matches import CURRENT_FIXTURES_SQL, PLAYED_MATCHES_SQL, current_fixtures, played_matches, team_sides
from matchday.plans.players import CURRENT_STATS_SQL, current_player_match_stats


def _agrees(*pairs) -> F.Column:
    cond = None
    for a, b in pairs:
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def standings_reconciliation(standings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per provider standings row: played, points and goal difference as the provider
    gives them and as computed from played matches of that league and team up to the
    provider's update date (UTC kick-off date); ``agrees`` when all three match."""
    won = F.count_if(F.col("goals_for") > F.col("goals_against"))
    drawn = F.count_if(F.col("goals_for") == F.col("goals_against"))
    # Totals per day first: the join sees one row per team and match day, however much a club plays.
    days = team_sides(played_matches(fixtures)).groupBy(
        F.col("league_id").alias("l"), F.col("team_id").alias("t"), epoch_to_date("event_timestamp").alias("d")
    ).agg(F.count(F.lit(1)).alias("played"), (F.lit(3) * won + drawn).alias("points"),
          F.sum(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"))
    prov = standings.select(
        "league_id", "team_id", F.col("all_matchsPlayed").alias("provider_played"),
        F.col("points").alias("provider_points"), F.col("goalsDiff").alias("provider_goal_diff"),
        F.col("lastUpdate").try_cast("date").alias("upto"),
    )
    joined = prov.join(
        days, (F.col("league_id") == F.col("l")) & (F.col("team_id") == F.col("t")) & (F.col("d") <= F.col("upto")), "left"
    )
    agg = joined.groupBy("league_id", "team_id", "provider_played", "provider_points", "provider_goal_diff").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"computed_{c}") for c in ("played", "points", "goal_diff")]
    )
    return agg.select(
        "league_id", "team_id", "provider_played", "computed_played", "provider_points", "computed_points",
        "provider_goal_diff", "computed_goal_diff",
        _agrees(("provider_played", "computed_played"), ("provider_points", "computed_points"),
                ("provider_goal_diff", "computed_goal_diff")).alias("agrees"),
    )


def standings_reconciliation_sql() -> str:
    from matchday.sources.api_documents import STAGE_STANDINGS_SQL

    return f"""
WITH {PLAYED_MATCHES_SQL}, standings AS ({STAGE_STANDINGS_SQL}),
j AS (
  SELECT s.league_id, s.team_id, s.all_matchsPlayed AS provider_played, s.points AS provider_points,
         s.goalsDiff AS provider_goal_diff, x.gf, x.ga, x.fixture_id
  FROM standings s LEFT JOIN sides x ON x.league_id = s.league_id AND x.team_id = s.team_id
    AND make_timestamp(x.event_timestamp * 1000000)::DATE <= TRY_CAST(s.lastUpdate AS DATE)
),
a AS (
  SELECT league_id, team_id, provider_played, count(fixture_id)::BIGINT AS computed_played, provider_points,
         (3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga))::BIGINT AS computed_points,
         provider_goal_diff, coalesce(sum(gf - ga), 0)::BIGINT AS computed_goal_diff
  FROM j GROUP BY league_id, team_id, provider_played, provider_points, provider_goal_diff
)
SELECT *, coalesce(provider_played = computed_played AND provider_points = computed_points
                   AND provider_goal_diff = computed_goal_diff, false) AS agrees
FROM a
"""


STANDINGS_RECONCILIATION_SQL = standings_reconciliation_sql()


def season_stats_reconciliation(season_stats: DataFrame, player_match_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per provider season row of a league seen in the fixtures: appearances, minutes
    and goals as the provider totals them and as summed from current match
    statistics of FT matches in that league (by name) and team."""
    final = current_fixtures(fixtures, "statusShort", "league_name").where(F.col("statusShort") == "FT").select(
        "fixture_id", "league_name")
    stats = current_player_match_stats(
        player_match_stats.select("fixture_id", "player_id", "team_id", "updateAt", "minutes_played", "goals_total")
    )
    match_side = stats.join(final, "fixture_id").groupBy("player_id", "team_id", "league_name").agg(
        F.count(F.lit(1)).alias("match_appearances"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("match_minutes"),
        F.coalesce(F.sum("goals_total"), F.lit(0)).cast("bigint").alias("match_goals"),
    ).withColumnRenamed("league_name", "league")
    leagues = fixtures.select(F.col("league_name").alias("league")).distinct()
    season = season_stats.select(
        "player_id", "team_id", "league", F.col("games_appearances").alias("season_appearances"),
        F.col("games_minutes_played").alias("season_minutes"), F.col("goals_total").alias("season_goals"),
    ).distinct().join(leagues, "league", "left_semi")
    rows = season.join(match_side, ["player_id", "team_id", "league"], "left").select(
        "player_id", "team_id", "league", "season_appearances",
        F.coalesce("match_appearances", F.lit(0)).alias("match_appearances"), "season_minutes",
        F.coalesce("match_minutes", F.lit(0)).alias("match_minutes"), "season_goals",
        F.coalesce("match_goals", F.lit(0)).alias("match_goals"),
    )
    return rows.withColumn(
        "agrees",
        _agrees(("season_appearances", "match_appearances"), ("season_minutes", "match_minutes"),
                ("season_goals", "match_goals")),
    )


SEASON_STATS_RECONCILIATION_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {CURRENT_STATS_SQL},
m AS (
  SELECT s.player_id, s.team_id, f.league_name AS league, count(*)::BIGINT AS match_appearances,
         coalesce(sum(s.minutes_played), 0)::BIGINT AS match_minutes, coalesce(sum(s.goals_total), 0)::BIGINT AS match_goals
  FROM current_stats s JOIN current_fixtures f USING (fixture_id) WHERE f.statusShort = 'FT' GROUP BY ALL
),
p AS (
  SELECT DISTINCT player_id, team_id, league, games_appearances AS season_appearances,
         games_minutes_played AS season_minutes, goals_total AS season_goals
  FROM player_season_stats WHERE league IN (SELECT league_name FROM fixtures)
),
r AS (
  SELECT p.player_id, p.team_id, p.league, p.season_appearances, coalesce(m.match_appearances, 0) AS match_appearances,
         p.season_minutes, coalesce(m.match_minutes, 0) AS match_minutes, p.season_goals,
         coalesce(m.match_goals, 0) AS match_goals
  FROM p LEFT JOIN m USING (player_id, team_id, league)
)
SELECT *, coalesce(season_appearances = match_appearances AND season_minutes = match_minutes
                   AND season_goals = match_goals, false) AS agrees
FROM r
"""


def lineup_appearance_consistency(lineup_players: DataFrame, lineup_teams: DataFrame,
                                  player_match_stats: DataFrame) -> DataFrame:
    """Starters without a statistics row, and statistics rows of a match that has a
    lineups document for players in none of its lineup rows."""
    lineup = lineup_players.select("fixture_id", "player_id", "lineup_type").distinct()
    stats = player_match_stats.select("fixture_id", "player_id").distinct()
    starters = lineup.where(F.col("lineup_type") == "StartingXI").select("fixture_id", "player_id").distinct()
    no_stats = starters.join(
        stats, (starters.fixture_id == stats.fixture_id) & (starters.player_id == stats.player_id), "left_anti"
    ).withColumn("issue", F.lit("starter_without_stats"))
    documented = lineup_teams.select("fixture_id").distinct()
    listed = lineup.select("fixture_id", "player_id").distinct()
    no_lineup = stats.join(documented, "fixture_id", "left_semi").join(
        listed, ["fixture_id", "player_id"], "left_anti"
    ).withColumn("issue", F.lit("stats_without_lineup"))
    return no_stats.unionByName(no_lineup)


def lineup_appearance_consistency_sql() -> str:
    from matchday.sources.api_documents import STAGE_LINEUP_PLAYERS_SQL, STAGE_LINEUP_TEAMS_SQL

    return f"""
WITH lp AS ({STAGE_LINEUP_PLAYERS_SQL}), lt AS ({STAGE_LINEUP_TEAMS_SQL}),
stats AS (SELECT DISTINCT fixture_id, player_id FROM player_match_stats)
SELECT DISTINCT fixture_id, player_id, 'starter_without_stats' AS issue FROM lp l
WHERE lineup_type = 'StartingXI'
  AND NOT EXISTS (SELECT 1 FROM stats s WHERE s.fixture_id = l.fixture_id AND s.player_id = l.player_id)
UNION ALL
SELECT fixture_id, player_id, 'stats_without_lineup' FROM stats s
WHERE fixture_id IN (SELECT fixture_id FROM lt)
  AND NOT EXISTS (SELECT 1 FROM lp l WHERE l.fixture_id = s.fixture_id AND l.player_id = s.player_id)
"""


LINEUP_APPEARANCE_CONSISTENCY_SQL = lineup_appearance_consistency_sql()


def approx_distinct_players(player_match_stats: DataFrame, fixtures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per league (HyperLogLog++ sketches merged across
    partitions; ``rsd`` is the relative standard deviation). Rows of matches without
    a fixture row form the null league."""
    leagues = current_fixtures(fixtures, "league_id").select("fixture_id", "league_id")
    rows = player_match_stats.select("fixture_id", "player_id").join(leagues, "fixture_id", "left")
    return rows.groupBy("league_id").agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players"))
