"""Tables computed from match results: points table, league table, form, head to
head, home advantage, Elo ratings, a team's fixture list and result latency."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.quantiles import exact_quantiles
from matchday.plans.matches import (
    CURRENT_FIXTURES_SQL,
    PLAYED_MATCHES_SQL,
    current_fixtures,
    played_matches,
    team_sides,
)


def _points_aggregates():
    won = F.count_if(F.col("goals_for") > F.col("goals_against"))
    drawn = F.count_if(F.col("goals_for") == F.col("goals_against"))
    return [
        F.count(F.lit(1)).alias("played"),
        won.alias("won"),
        drawn.alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    ]


def team_points_table(fixtures: DataFrame) -> DataFrame:
    """Per league and team: played, won, drawn, lost, goals for and against, goal
    difference and points (3 per win, 1 per draw) over played matches."""
    agg = team_sides(played_matches(fixtures, "league_id")).groupBy("league_id", "team_id").agg(*_points_aggregates())
    return agg.select(
        "league_id", "team_id", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        (F.lit(3) * F.col("won") + F.col("drawn")).alias("points"),
    )


TEAM_POINTS_TABLE_SQL = f"""
WITH {PLAYED_MATCHES_SQL}
SELECT league_id, team_id, count(*)::BIGINT AS played,
       count(*) FILTER (WHERE gf > ga)::BIGINT AS won,
       count(*) FILTER (WHERE gf = ga)::BIGINT AS drawn,
       count(*) FILTER (WHERE gf < ga)::BIGINT AS lost,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       (sum(gf) - sum(ga))::BIGINT AS goal_diff,
       (3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga))::BIGINT AS points
FROM sides GROUP BY league_id, team_id
"""


def league_table_from_results(fixtures: DataFrame) -> DataFrame:
    """The points table with each team's position in its league: points, goal
    difference and goals for descending, team id ascending. The window runs over the
    aggregated table (one row per team), partitioned by league."""
    table = team_points_table(fixtures)
    order = Window.partitionBy("league_id").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team_id").asc()
    )
    return table.select(
        "league_id", "team_id", F.row_number().over(order).cast("int").alias("position"),
        "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
    )


LEAGUE_TABLE_FROM_RESULTS_SQL = f"""
WITH t AS ({TEAM_POINTS_TABLE_SQL})
SELECT league_id, team_id,
       row_number() OVER (PARTITION BY league_id ORDER BY points DESC, goal_diff DESC, goals_for DESC, team_id)::INT
         AS position,
       played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM t
"""


def team_form_last5(fixtures: DataFrame) -> DataFrame:
    """Per league and team, the letters W/D/L of its last five played matches, most
    recent first, the latest match id and the points of those five.

    ``row_number() <= 5`` lets Spark keep only five rows per team before the
    shuffle (a partial window group limit), so a team with very many matches does not
    overload one task.
    """
    sides = team_sides(played_matches(fixtures, "league_id")).withColumn(
        "letter",
        F.when(F.col("goals_for") > F.col("goals_against"), "W")
        .when(F.col("goals_for") == F.col("goals_against"), "D")
        .otherwise("L"),
    )
    recent = Window.partitionBy("league_id", "team_id").orderBy(
        F.col("event_timestamp").desc(), F.col("fixture_id").desc()
    )
    last5 = sides.withColumn("n", F.row_number().over(recent)).where(F.col("n") <= 5)
    grouped = last5.groupBy("league_id", "team_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "letter", "fixture_id"))).alias("games")
    )
    return grouped.select(
        "league_id", "team_id",
        F.array_join(F.transform("games", lambda g: g["letter"]), "").alias("form"),
        F.col("games")[0]["fixture_id"].alias("last_match_id"),
        F.aggregate(
            "games", F.lit(0),
            lambda acc, g: acc + F.when(g["letter"] == "W", 3).when(g["letter"] == "D", 1).otherwise(0),
        ).cast("int").alias("points_last5"),
    )


TEAM_FORM_LAST5_SQL = f"""
WITH {PLAYED_MATCHES_SQL},
ranked AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter,
         row_number() OVER (PARTITION BY league_id, team_id ORDER BY event_timestamp DESC, fixture_id DESC) AS n
  FROM sides
)
SELECT league_id, team_id, string_agg(letter, '' ORDER BY n) AS form,
       arg_min(fixture_id, n) AS last_match_id,
       sum(CASE letter WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END)::INT AS points_last5
FROM ranked WHERE n <= 5 GROUP BY league_id, team_id
"""


def head_to_head(fixtures: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met (team_a < team_b): matches, wins of each,
    draws and goals of each, over all leagues and both venues."""
    p = played_matches(fixtures)
    home_is_a = F.col("homeTeam_team_id") < F.col("awayTeam_team_id")
    a_goals = F.when(home_is_a, F.col("goalsHomeTeam")).otherwise(F.col("goalsAwayTeam"))
    b_goals = F.when(home_is_a, F.col("goalsAwayTeam")).otherwise(F.col("goalsHomeTeam"))
    pairs = p.select(
        F.least("homeTeam_team_id", "awayTeam_team_id").alias("team_a"),
        F.greatest("homeTeam_team_id", "awayTeam_team_id").alias("team_b"),
        a_goals.alias("ga"), b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


HEAD_TO_HEAD_SQL = f"""
WITH {PLAYED_MATCHES_SQL},
pairs AS (
  SELECT least(homeTeam_team_id, awayTeam_team_id) AS team_a, greatest(homeTeam_team_id, awayTeam_team_id) AS team_b,
         CASE WHEN homeTeam_team_id < awayTeam_team_id THEN goalsHomeTeam ELSE goalsAwayTeam END AS ga,
         CASE WHEN homeTeam_team_id < awayTeam_team_id THEN goalsAwayTeam ELSE goalsHomeTeam END AS gb
  FROM played
)
SELECT team_a, team_b, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE ga > gb)::BIGINT AS team_a_wins,
       count(*) FILTER (WHERE ga < gb)::BIGINT AS team_b_wins,
       count(*) FILTER (WHERE ga = gb)::BIGINT AS draws,
       sum(ga)::BIGINT AS team_a_goals, sum(gb)::BIGINT AS team_b_goals
FROM pairs GROUP BY team_a, team_b
"""


def home_advantage_by_league(fixtures: DataFrame) -> DataFrame:
    """Per league: matches, home wins, draws, away wins, home-win share and average
    goals per side."""
    p = played_matches(fixtures)
    agg = p.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goalsHomeTeam") > F.col("goalsAwayTeam")).alias("home_wins"),
        F.count_if(F.col("goalsHomeTeam") == F.col("goalsAwayTeam")).alias("draws"),
        F.count_if(F.col("goalsHomeTeam") < F.col("goalsAwayTeam")).alias("away_wins"),
        F.avg(F.col("goalsHomeTeam").cast("double")).alias("avg_home_goals"),
        F.avg(F.col("goalsAwayTeam").cast("double")).alias("avg_away_goals"),
    )
    return agg.select(
        "league_id", "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / F.col("matches")).cast("double").alias("home_win_share"),
        "avg_home_goals", "avg_away_goals",
    )


HOME_ADVANTAGE_BY_LEAGUE_SQL = f"""
WITH {PLAYED_MATCHES_SQL}
SELECT league_id, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE goalsHomeTeam > goalsAwayTeam)::BIGINT AS home_wins,
       count(*) FILTER (WHERE goalsHomeTeam = goalsAwayTeam)::BIGINT AS draws,
       count(*) FILTER (WHERE goalsHomeTeam < goalsAwayTeam)::BIGINT AS away_wins,
       (count(*) FILTER (WHERE goalsHomeTeam > goalsAwayTeam))::DOUBLE / count(*) AS home_win_share,
       avg(goalsHomeTeam)::DOUBLE AS avg_home_goals, avg(goalsAwayTeam)::DOUBLE AS avg_away_goals
FROM played GROUP BY league_id
"""


def team_fixtures_preview(fixtures: DataFrame, team_id: int = 2000000033, n: int = 10) -> DataFrame:
    """The first ``n`` current matches of one team, home or away, in kick-off order.

    The filter reaches the Parquet scan and the ordered limit is a top-n per partition,
    so only ``n`` rows ever leave a task.
    """
    mine = current_fixtures(
        fixtures, "league_id", "event_timestamp", "homeTeam_team_id", "awayTeam_team_id", "goalsHomeTeam",
        "goalsAwayTeam", "statusShort",
    ).where(
        (F.col("homeTeam_team_id") == F.lit(team_id)) | (F.col("awayTeam_team_id") == F.lit(team_id))
    )
    first = mine.orderBy("event_timestamp", "fixture_id").limit(n)
    order = Window.orderBy("event_timestamp", "fixture_id")
    return first.select(
        F.row_number().over(order).cast("int").alias("position"), "fixture_id", "league_id", "event_timestamp",
        "homeTeam_team_id", "awayTeam_team_id", "goalsHomeTeam", "goalsAwayTeam", "statusShort",
    )


TEAM_FIXTURES_PREVIEW_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}
SELECT row_number() OVER (ORDER BY event_timestamp, fixture_id)::INT AS position, fixture_id, league_id,
       event_timestamp, homeTeam_team_id, awayTeam_team_id, goalsHomeTeam, goalsAwayTeam, statusShort
FROM current_fixtures
WHERE homeTeam_team_id = 2000000033 OR awayTeam_team_id = 2000000033
ORDER BY event_timestamp, fixture_id LIMIT 10
"""


def fixture_fetch_latency(fixtures: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per league: how many hours after kick-off the fetch that produced each match's
    final FT row landed (min, interpolated median, max) and how many were late."""
    final = current_fixtures(fixtures, "league_id", "statusShort", "event_timestamp").where(
        F.col("statusShort") == "FT")
    delay = (F.unix_micros("fetched_at") / F.lit(1_000_000) - F.col("event_timestamp")) / F.lit(3600.0)
    d = final.select("league_id", delay.cast("double").alias("delay_hours"))
    agg = d.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("delay_hours").alias("min_delay"),
        F.max("delay_hours").alias("max_delay"),
        F.count_if(F.col("delay_hours") > F.lit(late_hours)).alias("late_matches"),
    )
    # The exact median is found without gathering a league's delays in one task.
    median = exact_quantiles(d, "league_id", "delay_hours", [0.5]).select(
        "league_id", F.col("quantile").alias("median_delay"))
    return agg.join(median, "league_id", "left").select(
        "league_id", "matches", "min_delay", "median_delay", "max_delay", "late_matches")


FIXTURE_FETCH_LATENCY_SQL = f"""
WITH {CURRENT_FIXTURES_SQL},
d AS (
  SELECT league_id, (epoch(fetched_at) - event_timestamp) / 3600.0 AS delay_hours
  FROM current_fixtures WHERE statusShort = 'FT'
)
SELECT league_id, count(*)::BIGINT AS matches, min(delay_hours)::DOUBLE AS min_delay,
       quantile_cont(delay_hours, 0.5)::DOUBLE AS median_delay, max(delay_hours)::DOUBLE AS max_delay,
       count(*) FILTER (WHERE delay_hours > 72)::BIGINT AS late_matches
FROM d GROUP BY league_id
"""


ELO_SCHEMA = "league_id bigint, team_id bigint, rating double, matches bigint"


def _elo_scan(start: float, factor: float):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by league, kick-off and match id. Only the ratings of the
        # current league are held, so memory is bounded by that league's team count.
        league = None
        ratings: dict[int, float] = {}
        played: dict[int, int] = {}

        def flush():
            if league is None:
                return None
            return pd.DataFrame(
                {
                    "league_id": [league] * len(ratings),
                    "team_id": list(ratings.keys()),
                    "rating": list(ratings.values()),
                    "matches": [played[t] for t in ratings],
                }
            )

        for batch in batches:
            out = []
            for lg, h, a, gh, ga in zip(
                batch["league_id"].tolist(), batch["homeTeam_team_id"].tolist(), batch["awayTeam_team_id"].tolist(),
                batch["goalsHomeTeam"].tolist(), batch["goalsAwayTeam"].tolist(),
            ):
                if lg != league:
                    done = flush()
                    if done is not None:
                        out.append(done)
                    league, ratings, played = lg, {}, {}
                rh, ra = ratings.get(h, start), ratings.get(a, start)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                score = 1.0 if gh > ga else (0.5 if gh == ga else 0.0)
                change = factor * (score - expected)
                ratings[h], ratings[a] = rh + change, ra - change
                played[h] = played.get(h, 0) + 1
                played[a] = played.get(a, 0) + 1
            if out:
                yield pd.concat(out, ignore_index=True)
        done = flush()
        if done is not None:
            yield done

    return scan


def team_elo_ratings(fixtures: DataFrame, start: float = 1500.0, factor: float = 20.0) -> DataFrame:
    """Per league, logistic (Elo) ratings updated match by match in kick-off order;
    one row per team with its final rating and matches played.

    The update is sequential within a league, so matches are hash-partitioned by
    league, sorted within partitions and scanned by a streaming ``mapInPandas`` that
    holds only one league's ratings at a time.
    """
    p = played_matches(fixtures, "league_id").select(
        "league_id", "event_timestamp", "fixture_id", "homeTeam_team_id", "awayTeam_team_id",
        "goalsHomeTeam", "goalsAwayTeam",
    )
    ordered = p.repartition("league_id").sortWithinPartitions("league_id", "event_timestamp", "fixture_id")
    return ordered.mapInPandas(_elo_scan(start, factor), ELO_SCHEMA)


def points_progression(fixtures: DataFrame) -> DataFrame:
    """Team momentum through a season: per league, team and round label, the round's
    played matches, points and goal difference and the running totals after it.

    Rounds are ordered by the number at the end of their label ('Regular Season - 12'
    -> 12), then by label; matches with no round label are left out. Results are
    aggregated per team and round before the running window, which therefore sees one
    row per team and round however many matches a club plays.
    """
    p = played_matches(fixtures, "league_id", "round").where(F.col("round").isNotNull())
    sides = team_sides(p).join(p.select("fixture_id", "round"), "fixture_id")
    per_round = sides.groupBy("league_id", "team_id", "round").agg(
        F.count(F.lit(1)).alias("played"),
        (F.lit(3) * F.count_if(F.col("goals_for") > F.col("goals_against"))
         + F.count_if(F.col("goals_for") == F.col("goals_against"))).alias("points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("bigint").alias("goal_diff"),
    ).withColumn("round_number", F.regexp_extract("round", r"([0-9]+)\s*$", 1).try_cast("int"))
    running = Window.partitionBy("league_id", "team_id").orderBy(
        F.col("round_number").asc_nulls_last(), F.col("round")
    ).rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        "league_id", "team_id", "round", "round_number", "played", "points", "goal_diff",
        F.sum("played").over(running).cast("bigint").alias("cum_played"),
        F.sum("points").over(running).cast("bigint").alias("cum_points"),
        F.sum("goal_diff").over(running).cast("bigint").alias("cum_goal_diff"),
    )


POINTS_PROGRESSION_SQL = f"""
WITH {PLAYED_MATCHES_SQL},
per_round AS (
  SELECT s.league_id, s.team_id, p.round, count(*)::BIGINT AS played,
         (3 * count(*) FILTER (WHERE s.gf > s.ga) + count(*) FILTER (WHERE s.gf = s.ga))::BIGINT AS points,
         sum(s.gf - s.ga)::BIGINT AS goal_diff,
         TRY_CAST(regexp_extract(p.round, '([0-9]+)\\s*$', 1) AS INTEGER) AS round_number
  FROM sides s JOIN played p USING (fixture_id)
  WHERE p.round IS NOT NULL
  GROUP BY s.league_id, s.team_id, p.round
)
SELECT league_id, team_id, round, round_number, played, points, goal_diff,
       sum(played) OVER w::BIGINT AS cum_played, sum(points) OVER w::BIGINT AS cum_points,
       sum(goal_diff) OVER w::BIGINT AS cum_goal_diff
FROM per_round
WINDOW w AS (PARTITION BY league_id, team_id ORDER BY round_number NULLS LAST, round
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
