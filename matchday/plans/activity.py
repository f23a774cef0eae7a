"""Star schema of a music-play activity log: song plays, users, songs, artists and
calendar time, plus a slowly changing history of users' subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import date_parts, epoch_ms_to_timestamp, hash_key

PLAY_PAGE = "NextSong"


def song_plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY_PAGE)


def fact_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each NextSong hit with a hashed play id (session and start time), start time,
    user, level, location, agent and the catalog's song and artist ids when title,
    artist name and length all match exactly (one row per matching catalog row)."""
    plays = song_plays(log).withColumn("start_time", epoch_ms_to_timestamp("ts"))
    songs = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"),
        "song_id", "artist_id",
    )
    joined = plays.join(songs, ["song", "artist", "length"], "left")
    return joined.select(
        hash_key(F.col("sessionid"), F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")).alias("playid"),
        "start_time", "userid", "level", "song_id", "artist_id", "sessionid", "location",
        F.col("useragent").alias("user_agent"),
    )


FACT_PLAYS_SQL = """
WITH plays AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log WHERE page = 'NextSong')
SELECT md5(sessionid::VARCHAR || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid, start_time, userid, level,
       c.song_id, c.artist_id, sessionid, location, useragent AS user_agent
FROM plays p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct (user id, names, gender, level) among song plays; a user who changed
    level appears once per level."""
    return song_plays(log).select("userid", "firstname", "lastname", "gender", "level").distinct()


DIM_USERS_SQL = "SELECT DISTINCT userid, firstname, lastname, gender, level FROM play_log WHERE page = 'NextSong'"


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song id, title, artist id, year and duration."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist id, name, location and coordinates; an artist whose location
    text differs between songs has one row per variant."""
    return catalog.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()


DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
"""


def dim_time(plays: DataFrame) -> DataFrame:
    """Calendar parts of every play's start time; one row per play."""
    parts = date_parts("start_time")
    return plays.select("start_time", *[c.cast("int").alias(k) for k, c in parts.items()])


DIM_TIME_SQL = f"""
WITH f AS ({FACT_PLAYS_SQL})
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, weekofyear(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM f
"""


def dim_users_history(log: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """One row per period in which a user kept the same level: level, valid_from (ts
    of its first row), valid_to (first ts of the next period, null for the current
    one), is_current, and the names and gender of the period's last row.

    A heavy user's hits are not sorted in one task: runs are first found inside each
    (user, day) bucket, then stitched across buckets with a window over one summary
    row per user and day.
    """
    rows = log.where(F.col("userid").isNotNull()).select(
        "userid", "ts", "level", "firstname", "lastname", "gender",
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("bucket"),
    )
    local = Window.partitionBy("userid", "bucket").orderBy("ts", "level")
    prev = F.lag("level").over(local)
    starts = rows.withColumn("start", (prev.isNull() | (prev != F.col("level"))).cast("int"))
    starts = starts.withColumn("local_run", F.sum("start").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = starts.groupBy("userid", "bucket").agg(
        F.min_by("level", F.struct("ts", "level")).alias("first_level"),
        F.max_by("level", F.struct("ts", "level")).alias("last_level"),
        F.max("local_run").alias("runs"),
    )
    over_user = Window.partitionBy("userid").orderBy("bucket")
    cont = (F.lag("last_level").over(over_user) == F.col("first_level")).cast("int")
    buckets = buckets.withColumn("cont", F.coalesce(cont, F.lit(0)))
    buckets = buckets.withColumn(
        "before", F.coalesce(F.sum(F.col("runs") - F.col("cont")).over(over_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = starts.join(buckets.select("userid", "bucket", "cont", "before"), ["userid", "bucket"])
    numbered = numbered.withColumn("run", F.col("before") + F.col("local_run") - F.col("cont"))
    periods = numbered.groupBy("userid", "run").agg(
        F.min("ts").alias("valid_from"),
        F.first("level").alias("level"),
        F.max_by(F.struct("firstname", "lastname", "gender"), F.struct("ts", "level")).alias("last"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("userid").orderBy("run"))
    return periods.select(
        "userid", "level", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        "last.firstname", "last.lastname", "last.gender",
    )


DIM_USERS_HISTORY_SQL = """
WITH r AS (
  SELECT *, CASE WHEN lag(level) OVER w IS NULL OR lag(level) OVER w <> level THEN 1 ELSE 0 END AS start
  FROM play_log WHERE userid IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY ts, level)
),
n AS (SELECT *, sum(start) OVER (PARTITION BY userid ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS run FROM r),
p AS (
  SELECT userid, run, min(ts) AS valid_from, any_value(level) AS level,
         arg_max(firstname, (ts, level)) AS firstname, arg_max(lastname, (ts, level)) AS lastname,
         arg_max(gender, (ts, level)) AS gender
  FROM n GROUP BY userid, run
)
SELECT userid, level, valid_from, lead(valid_from) OVER (PARTITION BY userid ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY userid ORDER BY run) IS NULL AS is_current, firstname, lastname, gender
FROM p
"""


def merge_user_history(history: DataFrame, new_log: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Fold newly arrived log rows into an existing user-level history.

    Closed periods stay as they are. Each user's current period is turned back into
    one seed row (its start, level and the names of its last row) and re-derived
    together with the user's new rows: a continuing level extends it, a change closes
    it at the new period's first hit. New rows must be later than the hits already
    folded into the history (the log is appended in time order)."""
    current = history.where(F.col("is_current"))
    seeds = current.select(
        "userid", F.col("valid_from").alias("ts"), "level", "firstname", "lastname", "gender",
    )
    fresh = new_log.where(F.col("userid").isNotNull()).select(
        "userid", "ts", "level", "firstname", "lastname", "gender"
    )
    rebuilt = dim_users_history(seeds.unionByName(fresh), bucket_ms)
    closed = history.where(~F.col("is_current"))
    return closed.unionByName(rebuilt)
