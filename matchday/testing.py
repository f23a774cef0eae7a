"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables (used by the test suite)."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

FEED_TABLES = [
    "fixtures", "match_events", "player_match_stats", "api_responses", "squad_players",
    "player_season_stats", "game_ratings", "fantasy_gameweeks", "fantasy_season", "player_id_map",
    "song_catalog", "play_log", "squad_responses",
]


def duckdb_rows(sql: str, feeds_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(feeds_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, sql: str, feeds_dir: str, digits: int = 6) -> tuple[bool, str]:
    """Multiset comparison of a Spark DataFrame with the SQL's result, by column
    position after checking the column names agree."""
    cols, expected = duckdb_rows(sql, feeds_dir)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    return False, f"spark rows={len(got)} sql rows={len(expected)}; missing={missing}; extra={extra}"
