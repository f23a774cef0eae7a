"""Player statistics of any period from daily sketches, which each run extends by the statistics
files that are new. Files already summed up aren't read again."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.sketches import merge_groups, sketch_groups
from matchday.plans.matches import current_fixtures
from matchday.sources import versions
from matchday.sources.feeds import Feeds, feed_path, read_files

FEED = "player_match_stats"
SKETCHES = "daily_sketches"
MEASURES = (
    "minutes_played", "rating", "shots_total", "shots_on", "goals_total", "goals_conceded", "goals_assists", "passes_total", "passes_key",
    "tackles_total", "tackles_interceptions", "duels_total", "duels_won", "dribbles_attempts", "dribbles_success", "fouls_committed",
)


def daily_sketches(player_match_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Sketches per league and day of delivery (UTC). A statistic delivered again counts again;
    rows of unknown matches are in the null league."""
    leagues = current_fixtures(fixtures, "league_id").select("fixture_id", "league_id")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("updateAt") / 86400).cast("int"))
    rows = player_match_stats.withColumn("rating", F.expr("try_cast(rating AS double)")).withColumn("day", day)
    return sketch_groups(rows.join(leagues, "fixture_id", "left"), ["league_id", "day"], "player_id", MEASURES)


def extend_sketches(spark: SparkSession, feeds: Feeds, root: str) -> DataFrame:
    """Adds the sketches of new statistics files to those below ``root`` and returns all of them.
    What has been summed up can't be taken out again, so a file that has changed or gone makes the
    run start over from all files."""
    last = versions.last_version(spark, root)
    files = versions.files_below(spark, feed_path(spark, feeds.folder, FEED))
    known = last.files.get(FEED, {})
    kept = last.tables.get(SKETCHES)
    if any(files.get(path) != seen for path, seen in known.items()):
        known, kept = {}, None
    new = sorted(files.keys() - known.keys())
    if new or kept is None:
        sketches = daily_sketches(read_files(spark, FEED, new), feeds.fixtures)
        run = last.number + 1
        added = versions.write_parts(sketches, versions.new_folder(root), F.lit(run).cast("bigint"))
        kept = versions.replaced(kept, added, [run])
        versions.publish(spark, root, replace(last, tables={SKETCHES: kept}, files={FEED: files}))
    return versions.read_table(spark, kept)


def statistics_by_period(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Per league, period (``week``, ``month``, ``quarter`` or ``year``) and measure: how many
    players had statistics, and how the measure's values are spread."""
    start = F.trunc("day", period).alias("period_start")
    found = merge_groups(sketches.withColumn("period_start", start), ["league_id", "period_start"], MEASURES)
    return found.withColumnRenamed("members", "players")
