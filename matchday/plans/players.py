"""Player and event analytics: scorers, per-90 output, goal timing, referees, team
style, rolling ratings, clean sheets and appearance streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.keys import sequence_within_groups
from matchday.operators.relational import latest_per_key
from matchday.plans.matches import CURRENT_FIXTURES_SQL, PLAYED_MATCHES_SQL, current_fixtures, played_matches


def current_player_match_stats(player_match_stats: DataFrame) -> DataFrame:
    """Per (fixture_id, player_id), the statistics row with the greatest updateAt;
    all columns unchanged."""
    return latest_per_key(player_match_stats, ["fixture_id", "player_id"], ["updateAt"])


CURRENT_STATS_SQL = """
current_stats AS (
  SELECT * FROM player_match_stats
  QUALIFY row_number() OVER (PARTITION BY fixture_id, player_id ORDER BY updateAt DESC) = 1
)"""
CURRENT_PLAYER_MATCH_STATS_SQL = f"WITH {CURRENT_STATS_SQL} SELECT * FROM current_stats"

GOAL_DETAILS = ("Normal Goal", "Penalty")


def distinct_events(match_events: DataFrame) -> DataFrame:
    """Match events with exact repeat rows counted once."""
    return match_events.distinct()


def _fixture_league(fixtures: DataFrame) -> DataFrame:
    return current_fixtures(fixtures, "league_id").select("fixture_id", "league_id")


def top_scorers(match_events: DataFrame, fixtures: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` scorers per league (own goals and missed penalties excluded), ties
    at the last place all kept. rank = 1 + players in the league with more goals."""
    goals = distinct_events(
        match_events.where(
            (F.col("type") == "Goal") & F.col("detail").isin(*GOAL_DETAILS) & F.col("player_id").isNotNull()
        )
    )
    per_player = goals.join(_fixture_league(fixtures), "fixture_id").groupBy("league_id", "player_id").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(F.col("detail") == "Penalty").alias("penalties")
    )
    order = Window.partitionBy("league_id").orderBy(F.col("goals").desc())
    ranked = per_player.withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("league_id", "player_id", "goals", "penalties", "rank")


TOP_SCORERS_SQL = f"""
WITH {CURRENT_FIXTURES_SQL},
goals AS (
  SELECT DISTINCT * FROM match_events
  WHERE type = 'Goal' AND detail IN ('Normal Goal', 'Penalty') AND player_id IS NOT NULL
),
per_player AS (
  SELECT f.league_id, g.player_id, count(*)::BIGINT AS goals,
         count(*) FILTER (WHERE g.detail = 'Penalty')::BIGINT AS penalties
  FROM goals g JOIN current_fixtures f USING (fixture_id) GROUP BY f.league_id, g.player_id
),
ranked AS (SELECT *, rank() OVER (PARTITION BY league_id ORDER BY goals DESC)::INT AS rank FROM per_player)
SELECT league_id, player_id, goals, penalties, rank FROM ranked WHERE rank <= 10
"""


def player_contributions_per90(player_match_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per player, team and league over played matches: appearances, minutes, goals,
    assists and (goals + assists) per 90 minutes (null when no minutes)."""
    stats = current_player_match_stats(
        player_match_stats.select("fixture_id", "player_id", "team_id", "updateAt", "minutes_played",
                                  "goals_total", "goals_assists")
    )
    played = played_matches(fixtures, "league_id").select("fixture_id", "league_id")
    agg = stats.join(played, "fixture_id").groupBy("player_id", "team_id", "league_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce(F.sum("goals_total"), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.sum("goals_assists"), F.lit(0)).cast("bigint").alias("assists"),
    )
    per90 = F.when(
        F.col("minutes") != 0, (F.col("goals") + F.col("assists")).cast("double") * 90.0 / F.col("minutes")
    )
    return agg.withColumn("per90", per90)


PLAYER_CONTRIBUTIONS_PER90_SQL = f"""
WITH {PLAYED_MATCHES_SQL}, {CURRENT_STATS_SQL},
agg AS (
  SELECT s.player_id, s.team_id, p.league_id, count(*)::BIGINT AS appearances,
         coalesce(sum(s.minutes_played), 0)::BIGINT AS minutes,
         coalesce(sum(s.goals_total), 0)::BIGINT AS goals,
         coalesce(sum(s.goals_assists), 0)::BIGINT AS assists
  FROM current_stats s JOIN played p USING (fixture_id)
  GROUP BY s.player_id, s.team_id, p.league_id
)
SELECT *, CASE WHEN minutes <> 0 THEN (goals + assists) * 90.0 / minutes END::DOUBLE AS per90 FROM agg
"""


def goal_timing_distribution(match_events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Goals (own goals included) per league in each 15-minute period; stoppage time
    counts in its half's last period. share = goals / all such goals in the league."""
    goals = distinct_events(
        match_events.where(
            (F.col("type") == "Goal")
            & F.col("detail").isin("Normal Goal", "Penalty", "Own Goal")
            & F.col("elapsed").isNotNull()
        )
    )
    periods = goals.join(_fixture_league(fixtures), "fixture_id").select(
        "league_id", F.least(F.ceil(F.col("elapsed") / F.lit(15.0)), F.lit(6)).cast("int").alias("period")
    )
    agg = periods.groupBy("league_id", "period").agg(F.count(F.lit(1)).alias("goals"))
    total = F.sum("goals").over(Window.partitionBy("league_id"))
    return agg.withColumn("share", (F.col("goals") / total).cast("double"))


GOAL_TIMING_DISTRIBUTION_SQL = f"""
WITH {CURRENT_FIXTURES_SQL},
goals AS (
  SELECT DISTINCT * FROM match_events
  WHERE type = 'Goal' AND detail IN ('Normal Goal', 'Penalty', 'Own Goal') AND elapsed IS NOT NULL
),
agg AS (
  SELECT f.league_id, least(ceil(g.elapsed / 15.0), 6)::INT AS period, count(*)::BIGINT AS goals
  FROM goals g JOIN current_fixtures f USING (fixture_id) GROUP BY ALL
)
SELECT league_id, period, goals, (goals / sum(goals) OVER (PARTITION BY league_id))::DOUBLE AS share FROM agg
"""


def referee_card_rates(fixtures: DataFrame, match_events: DataFrame) -> DataFrame:
    """Per referee (text as written, null excluded): played matches, yellow and red
    cards in them and cards per match."""
    matches = played_matches(fixtures, "referee").where(F.col("referee").isNotNull()).select("fixture_id", "referee")
    cards = distinct_events(
        match_events.where((F.col("type") == "Card") & F.col("detail").isin("Yellow Card", "Red Card"))
    )
    per_match = cards.groupBy("fixture_id").agg(
        F.count_if(F.col("detail") == "Yellow Card").alias("y"), F.count_if(F.col("detail") == "Red Card").alias("r")
    )
    agg = matches.join(per_match, "fixture_id", "left").groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("yellow_cards"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("red_cards"),
    )
    return agg.withColumn(
        "cards_per_match", ((F.col("yellow_cards") + F.col("red_cards")) / F.col("matches")).cast("double")
    )


REFEREE_CARD_RATES_SQL = f"""
WITH {PLAYED_MATCHES_SQL},
cards AS (
  SELECT DISTINCT * FROM match_events WHERE type = 'Card' AND detail IN ('Yellow Card', 'Red Card')
),
per_match AS (
  SELECT fixture_id, count(*) FILTER (WHERE detail = 'Yellow Card') AS y,
         count(*) FILTER (WHERE detail = 'Red Card') AS r
  FROM cards GROUP BY fixture_id
),
agg AS (
  SELECT p.referee, count(*)::BIGINT AS matches, coalesce(sum(c.y), 0)::BIGINT AS yellow_cards,
         coalesce(sum(c.r), 0)::BIGINT AS red_cards
  FROM played p LEFT JOIN per_match c USING (fixture_id) WHERE p.referee IS NOT NULL GROUP BY p.referee
)
SELECT *, ((yellow_cards + red_cards) / matches)::DOUBLE AS cards_per_match FROM agg
"""


def _number(text_col: str):
    return F.regexp_replace(F.col(text_col), "%", "").try_cast("double")


def team_style_profile(match_statistics: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per team, averages per match of possession, passes, pass accuracy, shots and
    corners from the staged match statistics (one sample per side of each match)."""
    teams = current_fixtures(fixtures, "homeTeam_team_id", "awayTeam_team_id").select(
        "fixture_id", "homeTeam_team_id", "awayTeam_team_id")
    joined = match_statistics.join(teams, "fixture_id")

    def side(prefix: str, team_col: str):
        return F.struct(
            F.col(team_col).alias("team_id"),
            _number(f"Ball_Possession_{prefix}").alias("possession"),
            F.col(f"Total_Passes_{prefix}").cast("double").alias("passes"),
            _number(f"Passes_Percent_{prefix}").alias("pass_pct"),
            F.col(f"Total_Shots_{prefix}").cast("double").alias("shots"),
            F.col(f"Corner_Kicks_{prefix}").cast("double").alias("corners"),
        )

    samples = joined.select(F.inline(F.array(side("home", "homeTeam_team_id"), side("away", "awayTeam_team_id"))))
    return samples.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("possession").alias("avg_possession"),
        F.avg("passes").alias("avg_passes"),
        F.avg("pass_pct").alias("avg_pass_pct"),
        F.avg("shots").alias("avg_shots"),
        F.avg("corners").alias("avg_corners"),
    )


def player_rolling_form(player_match_stats: DataFrame, fixtures: DataFrame, window: int = 5) -> DataFrame:
    """Per rated appearance, the player's average rating over it and the previous
    ``window - 1`` rated appearances (kick-off order, all teams and leagues)."""
    stats = current_player_match_stats(
        player_match_stats.select("fixture_id", "player_id", "updateAt", "rating")
    ).withColumn("rating", F.col("rating").try_cast("decimal(18,6)")).where(F.col("rating").isNotNull())
    kickoff = current_fixtures(fixtures, "event_timestamp").select("fixture_id", "event_timestamp").where(
        F.col("event_timestamp").isNotNull()
    )
    rows = stats.join(kickoff, "fixture_id")
    w = Window.partitionBy("player_id").orderBy("event_timestamp", "fixture_id").rowsBetween(-(window - 1), 0)
    return rows.select(
        "player_id", "fixture_id", "rating",
        F.count(F.lit(1)).over(w).cast("int").alias("window_size"),
        F.avg(F.col("rating").cast("double")).over(w).alias("rolling_rating"),
    )


PLAYER_ROLLING_FORM_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {CURRENT_STATS_SQL},
rated AS (
  SELECT s.player_id, s.fixture_id, TRY_CAST(s.rating AS DECIMAL(18,6)) AS rating, f.event_timestamp
  FROM current_stats s JOIN current_fixtures f USING (fixture_id)
  WHERE TRY_CAST(s.rating AS DECIMAL(18,6)) IS NOT NULL AND f.event_timestamp IS NOT NULL
)
SELECT player_id, fixture_id, rating,
       count(*) OVER w::INT AS window_size, avg(rating::DOUBLE) OVER w AS rolling_rating
FROM rated
WINDOW w AS (PARTITION BY player_id ORDER BY event_timestamp, fixture_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def goalkeeper_clean_sheets(player_match_stats: DataFrame, fixtures: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Per goalkeeper and team over played matches: appearances, minutes and clean
    sheets (at least ``min_minutes`` played and the opponent scored nothing)."""
    keepers = current_player_match_stats(
        player_match_stats.select("fixture_id", "player_id", "team_id", "updateAt", "position", "minutes_played")
    ).where(F.col("position") == "G")
    played = played_matches(fixtures, "homeTeam_team_id").select(
        "fixture_id", "homeTeam_team_id", "goalsHomeTeam", "goalsAwayTeam")
    rows = keepers.join(played, "fixture_id")
    conceded = F.when(F.col("team_id") == F.col("homeTeam_team_id"), F.col("goalsAwayTeam")).otherwise(
        F.col("goalsHomeTeam")
    )
    return rows.groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("minutes"),
        F.count_if((F.col("minutes_played") >= min_minutes) & (conceded == 0)).alias("clean_sheets"),
    )


GOALKEEPER_CLEAN_SHEETS_SQL = f"""
WITH {PLAYED_MATCHES_SQL}, {CURRENT_STATS_SQL}
SELECT s.player_id, s.team_id, count(*)::BIGINT AS appearances,
       coalesce(sum(s.minutes_played), 0)::BIGINT AS minutes,
       count(*) FILTER (WHERE s.minutes_played >= 60 AND
         (CASE WHEN s.team_id = p.homeTeam_team_id THEN p.goalsAwayTeam ELSE p.goalsHomeTeam END) = 0)::BIGINT
         AS clean_sheets
FROM current_stats s JOIN played p USING (fixture_id)
WHERE s.position = 'G'
GROUP BY s.player_id, s.team_id
"""


def player_appearance_streaks(player_match_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per player and team: appearances in the team's played matches, the longest run
    of consecutive team matches with an appearance, and the match ending the earliest
    such run.

    Gaps and islands: each team match gets its sequence number within the team; a
    player's run is a group of appearances whose sequence number minus its own
    appearance index is constant.
    """
    played = played_matches(fixtures, "event_timestamp")
    sides = played.select(
        "fixture_id", "event_timestamp",
        F.explode(F.array("homeTeam_team_id", "awayTeam_team_id")).alias("team_id"),
    )
    # A club may play a large share of all matches: its sequence is built from weekly
    # buckets rather than one window over all its matches.
    seq = sequence_within_groups(
        sides, "seq", ["team_id"], ["event_timestamp", "fixture_id"],
        F.floor(F.coalesce(F.col("event_timestamp"), F.lit(-1)) / F.lit(7 * 86400)),
    )
    appeared = player_match_stats.select("fixture_id", "player_id", "team_id").where(
        F.col("player_id").isNotNull()
    ).distinct()
    rows = appeared.join(seq, ["fixture_id", "team_id"])
    idx = F.row_number().over(Window.partitionBy("player_id", "team_id").orderBy("seq"))
    islands = rows.withColumn("island", F.col("seq") - idx).groupBy("player_id", "team_id", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("seq").alias("first_seq"),
        F.max_by("fixture_id", "seq").alias("end_fixture"),
    )
    return islands.groupBy("player_id", "team_id").agg(
        F.sum("length").cast("bigint").alias("appearances"),
        F.max("length").cast("bigint").alias("longest_streak"),
        F.max_by("end_fixture", F.struct(F.col("length"), -F.col("first_seq"))).alias("streak_end_fixture"),
    )


PLAYER_APPEARANCE_STREAKS_SQL = f"""
WITH {PLAYED_MATCHES_SQL},
seq AS (
  SELECT fixture_id, team_id,
         row_number() OVER (PARTITION BY team_id ORDER BY event_timestamp, fixture_id) AS seq
  FROM (SELECT fixture_id, event_timestamp, homeTeam_team_id AS team_id FROM played
        UNION ALL SELECT fixture_id, event_timestamp, awayTeam_team_id FROM played)
),
rows AS (
  SELECT a.player_id, a.team_id, s.seq, s.fixture_id
  FROM (SELECT DISTINCT fixture_id, player_id, team_id FROM player_match_stats WHERE player_id IS NOT NULL) a
  JOIN seq s ON a.fixture_id = s.fixture_id AND a.team_id = s.team_id
),
islands AS (
  SELECT player_id, team_id, island, count(*) AS length, min(seq) AS first_seq, arg_max(fixture_id, seq) AS end_fixture
  FROM (SELECT *, seq - row_number() OVER (PARTITION BY player_id, team_id ORDER BY seq) AS island FROM rows)
  GROUP BY ALL
)
SELECT player_id, team_id, sum(length)::BIGINT AS appearances, max(length)::BIGINT AS longest_streak,
       arg_max(end_fixture, length * 1000000000 - first_seq) AS streak_end_fixture
FROM islands GROUP BY player_id, team_id
"""


def _team_style_sql() -> str:
    from matchday.sources.api_documents import STAGE_MATCH_STATISTICS_SQL

    def side(prefix: str, team: str) -> str:
        def num(c: str) -> str:
            return f"TRY_CAST(replace({c}_{prefix}, '%', '') AS DOUBLE)"

        return (f"SELECT f.{team} AS team_id, {num('Ball_Possession')} AS possession, "
                f"Total_Passes_{prefix}::DOUBLE AS passes, {num('Passes_Percent')} AS pass_pct, "
                f"Total_Shots_{prefix}::DOUBLE AS shots, Corner_Kicks_{prefix}::DOUBLE AS corners "
                f"FROM stats s JOIN current_fixtures f USING (fixture_id)")

    return f"""
WITH {CURRENT_FIXTURES_SQL}, stats AS ({STAGE_MATCH_STATISTICS_SQL}),
samples AS ({side('home', 'homeTeam_team_id')} UNION ALL {side('away', 'awayTeam_team_id')})
SELECT team_id, count(*)::BIGINT AS matches, avg(possession) AS avg_possession, avg(passes) AS avg_passes,
       avg(pass_pct) AS avg_pass_pct, avg(shots) AS avg_shots, avg(corners) AS avg_corners
FROM samples GROUP BY team_id
"""


TEAM_STYLE_PROFILE_SQL = _team_style_sql()
