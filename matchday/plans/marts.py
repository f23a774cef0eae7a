"""The finished warehouse split by league, so that one league's tables can be read or
refreshed without touching the others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import path_exists

MARTS = "league_id bigint, table_name string, row_count bigint"


def with_league(table: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Adds ``mart``, the league that each row belongs to: its own, else that of its match,
    else that of its player's current team. It is null where none is known."""
    if "league_id" in table.columns:
        return table.withColumn("mart", F.col("league_id"))
    key, source, other = (
        ("fixture_id", "dim_fixtures", "fixture_id") if "fixture_id" in table.columns
        else ("player_current_team_id", "dim_squads", "team_id")
    )
    leagues = tables[source].groupBy(F.col(other).alias("_key")).agg(F.min("league_id").alias("mart"))
    return table.join(leagues, table[key] == leagues["_key"], "left").drop("_key")


def publish_league_marts(spark: SparkSession, tables: Mapping[str, DataFrame], target: str,
                         leagues: Sequence[int | None] | None = None) -> DataFrame:
    """Write each table's rows apart per league below ``target``, all columns unchanged, and
    return the rows of each published league and table.

    ``leagues`` names the ones to publish (None stands for rows without a league); the
    contents of the others stay as they are. A large league is written by several tasks."""
    def published(column: Column) -> Column:
        if leagues is None:
            return F.lit(True)
        return F.when(column.isNull(), None in leagues).otherwise(column.isin([x for x in leagues if x is not None]))

    def publish(name: str) -> list[tuple]:
        table, path = tables[name], f"{target}/{name}"
        rows = with_league(table, tables).where(published(F.col("mart")))

        def written() -> DataFrame:
            # A folder without rows tells no schema.
            return spark.read.schema(rows.schema).parquet(path).select(F.col("mart").cast("bigint").alias("mart"))

        known = path_exists(spark, path)
        before = {r["mart"] for r in written().where(published(F.col("mart"))).distinct().collect()} if known else set()
        rows.hint("rebalance", "mart").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "mart").parquet(path)
        # A new folder holds just these rows; counting them there needs no second look at their leagues.
        now = {r["mart"]: r["count"] for r in (rows if known else written()).groupBy("mart").count().collect()}
        for gone in before - set(now):
            folder = "__HIVE_DEFAULT_PARTITION__" if gone is None else gone
            table.limit(0).write.mode("overwrite").parquet(f"{path}/mart={folder}")
        return [(league, name, n) for league, n in now.items()]

    # The tables don't depend on each other, and moving a table's folders into place keeps no task busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = [row for found in pool.map(publish, tables) for row in found]
    return spark.createDataFrame(counts, MARTS)
