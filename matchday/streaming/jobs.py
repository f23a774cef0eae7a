"""Streaming jobs over feed files.

Every job reads its feed with ``readStream`` and the declared schema, processes what
is available (``availableNow``; a deployment would use a processing-time trigger), and
writes in ``foreachBatch``:

* upserts merge each batch into the latest snapshot of the target (idempotent: a
  replayed batch merges to the same rows);
* appends write each batch into its own ``batch=<id>`` folder with overwrite, after an
  anti-join with earlier batches, so a replay rewrites the same folder instead of
  appending twice. Batches are kept in parts by week of fetching, which exact repeats
  share even when their match has moved, and only the weeks of a batch's rows are read;
* running aggregates store each batch's partial aggregate in its own folder and
  combine the partials when read, so no unbounded state is kept between batches;
  only the hourly counts keep Spark state, bounded by the watermark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import event_clock
from matchday.plans.matches import current_fixtures, played_matches
from matchday.plans.warehouse import read_current, upsert
from matchday.schemas import schema
from matchday.session import checkpoint_dir, table_path


def stream_location(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Checkpoint and target folders of one stream over one source (the source path
    is part of the name, so a different source never resumes another's progress)."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/streams/{name}-{tag}", table_path(spark, "streams", f"{name}-{tag}")


def read_feed_stream(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None,
                     pattern: str | None = None) -> DataFrame:
    """Files landing in the folder ``source`` (optionally only names matching
    ``pattern``) as a stream with the feed's declared schema."""
    reader = spark.readStream.schema(schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_fixtures_upsert(spark: SparkSession, source: str, files_per_batch: int | None = None,
                           pattern: str | None = None) -> DataFrame:
    """Keep, per match, the latest fetch of every fixture row that has landed; returns
    the target after all available files are processed."""
    ckpt, target = stream_location(spark, "fixtures_upsert", f"{source}|{pattern}")
    stream = read_feed_stream(spark, source, "fixtures", files_per_batch, pattern)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, target, batch, ["fixture_id"], ["fetched_at"])

    _run(stream.writeStream.foreachBatch(merge), ckpt)
    out = read_current(spark, target)
    return out if out is not None else spark.createDataFrame([], schema("fixtures"))


def _row_key(df: DataFrame) -> F.Column:
    # Identity of a whole row (nulls included) for duplicate checks across batches; JSON would
    # keep only milliseconds by default.
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact), 256)


def _batch_folders(spark: SparkSession, target: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]


#: What a stored row adds to its job's columns: its identity, and where it is kept.
STORED = "_key string, _week int, batch bigint"
WEEK = 7 * 24 * 3600


def _with_identity(batch: DataFrame) -> DataFrame:
    """The distinct rows of a batch with their identity and week of fetching (-1 for none)."""
    week = F.coalesce(F.floor(F.unix_seconds("fetched_at") / WEEK), F.lit(-1)).cast("int")
    return batch.distinct().withColumn("_key", _row_key(batch)).withColumn("_week", week)


def stored_rows(spark: SparkSession, target: str, columns: str, weeks: list[int] | None = None,
                but: int | None = None) -> DataFrame:
    """Rows of the finished batches below ``target`` (without batch ``but``), read from the
    folders of the given weeks only."""
    folders = [p for p in _batch_folders(spark, target) if not p.rstrip("/").endswith(f"batch={but}")]
    declared = f"{columns}, {STORED}"
    if not folders:
        return spark.createDataFrame([], declared)
    rows = spark.read.schema(declared).option("basePath", target).parquet(*folders)
    return rows if weeks is None else rows.where(F.col("_week").isin(weeks))


def _unseen(rows: DataFrame, target: str, columns: str, batch_id: int) -> DataFrame:
    """Rows that no earlier batch has stored. Their weeks are a short list however many rows
    come; within a week, files are sorted by match, so row-group statistics prune further."""
    weeks = sorted(r[0] for r in rows.select("_week").distinct().collect())
    earlier = stored_rows(rows.sparkSession, target, columns, weeks, but=batch_id)
    matches = rows.select("fixture_id").distinct()
    return rows.join(earlier.join(matches, "fixture_id", "left_semi").select("_week", "_key"), ["_week", "_key"], "left_anti")


def _store(rows: DataFrame, target: str, batch_id: int) -> None:
    # Rebalancing gives small weeks one file and splits large ones.
    by_week = rows.hint("rebalance", "_week").sortWithinPartitions("_week", "fixture_id")
    by_week.write.mode("overwrite").partitionBy("_week").parquet(f"{target}/batch={batch_id}")


EVENT_STREAM_COLUMNS = (
    "fixture_id bigint, team_id bigint, player_id bigint, assist_player_id bigint, event_type string, "
    "event_detail string, event_match_minute int, event_match_minute_plus int, event_timestamp timestamp_ntz, "
    "fetched_at timestamp"
)


def stream_match_events(spark: SparkSession, source: str, fixtures: DataFrame,
                        files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Append each new distinct event, stamped with its clock time, to the event fact;
    rows already appended by an earlier batch (exact repeats) are skipped, however
    late they arrive."""
    ckpt, target = stream_location(spark, "match_events_by_week", f"{source}|{pattern}")
    kick = current_fixtures(fixtures, "event_timestamp").select("fixture_id", F.col("event_timestamp").alias("kickoff"))
    stream = read_feed_stream(spark, source, "match_events", files_per_batch, pattern)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = _unseen(_with_identity(batch), target, EVENT_STREAM_COLUMNS, batch_id)
        out = rows.join(kick, "fixture_id", "left").select(
            "_key", "_week", "fixture_id", "team_id", "player_id", F.col("assist_id").alias("assist_player_id"),
            F.col("type").alias("event_type"), F.col("detail").alias("event_detail"),
            F.col("elapsed").alias("event_match_minute"), F.col("elapsed_plus").alias("event_match_minute_plus"),
            event_clock("kickoff", "elapsed", "elapsed_plus").alias("event_timestamp"), "fetched_at",
        )
        _store(out, target, batch_id)

    _run(stream.writeStream.foreachBatch(append), ckpt)
    return stored_rows(spark, target, EVENT_STREAM_COLUMNS).drop("_key", "_week", "batch")


GOALS = ("Normal Goal", "Penalty", "Own Goal")
GOAL_COLUMNS = "fixture_id bigint, team_id bigint"


def stream_live_scores(spark: SparkSession, source: str, fixtures: DataFrame,
                       files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Running goal count per match and credited team from streamed goal events
    (exact repeats once, even across batches), checked at the end against each played
    match's score. Each batch stores its new distinct goals; the score is their count."""
    events = read_feed_stream(spark, source, "match_events", files_per_batch, pattern)
    goals = events.where((F.col("type") == "Goal") & F.col("detail").isin(*GOALS))

    ckpt, target = stream_location(spark, "live_scores_by_week", f"{source}|{pattern}")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = _unseen(_with_identity(batch), target, GOAL_COLUMNS, batch_id)
        _store(rows.select("_key", "_week", "fixture_id", "team_id"), target, batch_id)

    _run(goals.writeStream.foreachBatch(append), ckpt)
    tally = stored_rows(spark, target, GOAL_COLUMNS).groupBy("fixture_id", "team_id").agg(F.count(F.lit(1)).alias("goals"))
    played = played_matches(fixtures, "league_id").select(
        "fixture_id", "homeTeam_team_id", "awayTeam_team_id", F.col("goalsHomeTeam").alias("goals_home"),
        F.col("goalsAwayTeam").alias("goals_away"),
    )
    per_match = played.join(tally, "fixture_id", "left").groupBy(
        "fixture_id", "goals_home", "goals_away"
    ).agg(
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("homeTeam_team_id"), F.col("goals"))), F.lit(0))
        .cast("bigint").alias("home_goals"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("awayTeam_team_id"), F.col("goals"))), F.lit(0))
        .cast("bigint").alias("away_goals"),
    )
    return per_match.select(
        "fixture_id", "home_goals", "away_goals", "goals_home", "goals_away",
        F.coalesce((F.col("home_goals") == F.col("goals_home")) & (F.col("away_goals") == F.col("goals_away")),
                   F.lit(False)).alias("agrees"),
    )


def stream_play_sessions(spark: SparkSession, source: str, files_per_batch: int | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Session summaries kept up to date as page hits stream in: user, hits, song
    plays, first and last hit and seconds listened. Each batch stores its partial
    aggregates per session; the summary combines them, so no session state is held
    in memory between batches however long the history grows."""
    log = read_feed_stream(spark, source, "play_log", files_per_batch, pattern)
    play = F.col("page") == "NextSong"

    ckpt, target = stream_location(spark, "play_sessions", f"{source}|{pattern}")

    def store(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("sessionid").agg(
            F.max("userid").alias("userid"),
            F.count(F.lit(1)).alias("hits"),
            F.count_if(play).alias("plays"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(F.when(play, F.col("length"))).cast("decimal(28,6)").alias("listened"),
        )
        partial.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(log.writeStream.foreachBatch(store), ckpt)
    folders = _batch_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], "sessionid bigint, userid bigint, hits bigint, plays bigint, first_ts bigint, "
                                         "last_ts bigint, listened decimal(28,6)")
    stored = spark.read.parquet(*folders)
    return stored.groupBy("sessionid").agg(
        F.max("userid").alias("userid"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("listened").cast("decimal(28,6)").alias("listened"),
    )


def stream_event_counts_watermarked(spark: SparkSession, source: str, fixtures: DataFrame,
                                    lateness: str = "2 hours", files_per_batch: int | None = None,
                                    pattern: str | None = None) -> DataFrame:
    """Hourly counts of arriving match events (by fetch time) per league. Each hour is
    emitted once the watermark (latest fetch time seen minus ``lateness``) passes its
    end; events later than that are dropped by design of the lateness limit."""
    ckpt, target = stream_location(spark, "event_counts", f"{source}|{pattern}")
    leagues = current_fixtures(fixtures, "league_id").select("fixture_id", "league_id")
    events = read_feed_stream(spark, source, "match_events", files_per_batch, pattern)
    counted = (
        events.withWatermark("fetched_at", lateness)
        .join(leagues, "fixture_id", "left")
        .groupBy(F.window("fetched_at", "1 hour"), "league_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "league_id", "events")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(counted.writeStream.outputMode("append").foreachBatch(append), ckpt)
    folders = _batch_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], "hour_start timestamp, hour_end timestamp, league_id bigint, events bigint")
    return spark.read.parquet(*folders)
