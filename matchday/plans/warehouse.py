"""Warehouse runs: full refresh of the fourteen tables, the quality report over
them, and keyed upserts of fixture fetches.

Tables are plain Parquet folders. Overwrites are per table, so a rerun (or a rerun
after a stop part-way) rewrites every table with the same rows. Upserts write a new
snapshot folder per merge and only a snapshot with Spark's ``_SUCCESS`` marker is
ever read, so a merge that dies half-way leaves the previous snapshot in force.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.quality import REPORT, Check, judge, measure, measures_of
from matchday.operators.relational import latest_per_key
from matchday.schemas import Season
from matchday.session import frozen_scope
from matchday.sources.tables import write_table

TABLES = [
    "dimLeague", "dimTeams", "dimPlayers", "dimStandings", "dimFixtures", "dimRounds", "dimSquads",
    "dimGameweekLineupDesc", "dimGameweekLineupPlayers", "factSeasonMetricsTeams", "factSeasonMetricsPlayers",
    "factGameweekMetricsTeams", "factGameweekMetricsPlayers", "factFixtureEvents",
]

# The job that builds each table; reports name tables by their job.
TABLE_JOBS = {
    "dimLeague": "dim_league", "dimTeams": "dim_teams", "dimPlayers": "dim_players", "dimStandings": "dim_standings",
    "dimFixtures": "dim_fixtures", "dimRounds": "dim_rounds", "dimSquads": "dim_squads",
    "dimGameweekLineupDesc": "dim_lineup_desc", "dimGameweekLineupPlayers": "dim_lineup_players",
    "factSeasonMetricsTeams": "fact_season_teams", "factSeasonMetricsPlayers": "fact_season_players",
    "factGameweekMetricsTeams": "fact_match_teams", "factGameweekMetricsPlayers": "fact_match_players",
    "factFixtureEvents": "fact_match_events",
}


def default_checks(first_columns: Mapping[str, str], listed_players: int) -> list[Check]:
    """For each table: its first column must have no nulls, and a different value in every
    row. ``dim_players`` holds a player of two squads twice, so there the distinct
    players must be as many as the squads list."""
    out = []
    for table, key in first_columns.items():
        out.append(Check(f"{table}_key_unique", table, key, "row_count", "distinct_count") if table != "dim_players"
                   else Check("dim_players_complete", table, key, "distinct_count", listed_players))
        out.append(Check(f"{table}_key_not_null", table, key, "null_count", 0))
    return out


def write_tables(spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], target: str,
                 null_token: str | None, parallel: int = 4) -> dict[str, str]:
    """Build and write every table (replacing earlier contents); returns the paths.

    The tables do not depend on each other, so up to ``parallel`` of them are built
    and written as concurrent Spark jobs; the scheduler interleaves their tasks, which
    keeps executors busy while a small table's job waits on its last task. Tables
    frozen while building one table are removed once it is written."""

    def one(name: str) -> tuple[str, str]:
        with frozen_scope(spark):
            return name, write_table(builders[name](), f"{target}/{name}", mode="overwrite", null_token=null_token)

    if parallel <= 1:
        return dict(one(n) for n in builders)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = dict(pool.map(one, list(builders)))
    return {n: done[n] for n in builders}


SIZES = "table_name string, row_count bigint, key_count bigint"


def written_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The tables at ``paths``, named by the job that builds each."""
    return {TABLE_JOBS.get(name, name): spark.read.parquet(path) for name, path in paths.items()}


def size_measures(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    return [(name, template, df.columns[0]) for name, df in tables.items() for template in ("row_count", "distinct_count")]


def size_rows(tables: Mapping[str, DataFrame], measured: Mapping[tuple[str, str, str], int]) -> list[tuple]:
    """Per table: rows, and distinct non-null values of its first column."""
    return [(name, measured[name, "row_count", df.columns[0]], measured[name, "distinct_count", df.columns[0]])
            for name, df in tables.items()]


def refresh_warehouse(spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], target: str,
                      listed_players: int, season: Season = Season(), checks: Sequence[Check] | None = None,
                      ) -> tuple[DataFrame, list[dict]]:
    """Full refresh: write every table with one load time (null text becomes the
    season's null token, unless that is None), then read each written table once for its size
    and its checks (the default ones unless given). Returns (sizes, check report); the
    report is also written beside the tables."""
    tables = written_tables(spark, write_tables(spark, builders, target, season.null_token))
    if checks is None:
        checks = default_checks({n: t.columns[0] for n, t in tables.items()}, listed_players)
    measured = measure(tables, {*size_measures(tables), *measures_of(checks)})
    report = judge(checks, measured)
    write_table(spark.createDataFrame(report, REPORT), f"{target}/_quality_report", mode="overwrite")
    return spark.createDataFrame(size_rows(tables, measured), SIZES), report


# --- Keyed upsert of fixture fetches -------------------------------------------


def _snapshots(spark: SparkSession, target: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest complete snapshot of an upserted table, or None."""
    snaps = _snapshots(spark, target)
    return spark.read.parquet(f"{target}/snapshot={snaps[-1]}") if snaps else None


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keyed upsert: per key the row with the greatest ``order_by`` among the target
    and the batch. Idempotent and order-independent: re-applying a batch, or applying
    batches in another order, gives the same target."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, keys, order_by)


def upsert(spark: SparkSession, target: str, batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Merge ``batch`` into the table at ``target`` and write the result as the next
    snapshot; returns the new snapshot."""
    snaps = _snapshots(spark, target)
    current = spark.read.parquet(f"{target}/snapshot={snaps[-1]}") if snaps else None
    merged = merge_latest(current, batch, keys, order_by)
    nxt = (snaps[-1] + 1) if snaps else 0
    path = f"{target}/snapshot={nxt}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_snapshot(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    snaps = _snapshots(spark, target)
    path = f"{target}/snapshot={(snaps[-1] + 1) if snaps else 0}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
