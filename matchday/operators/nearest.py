"""Linking rows to the nearest event of their key in time, each event once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import freeze


def pairs_within(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, most: int) -> DataFrame:
    """Every row with every event of its key that is at most ``most`` seconds away, and the ``gap``.

    Times fall into buckets of that length, and a row is only compared with its own bucket and
    those beside it, so a key with very many events never meets itself whole."""
    bucket = F.floor(F.col(row_time) / most)
    near = rows.select("*", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_bucket"))
    at = events.withColumn("_bucket", F.floor(F.col(event_time) / most))
    pairs = near.join(at, [key, "_bucket"]).withColumn("gap", F.abs(F.col(row_time) - F.col(event_time)))
    return pairs.where(F.col("gap") <= most).drop("_bucket")


def link_nearest(pairs: DataFrame, row_key: Sequence[str], event_key: Sequence[str]) -> DataFrame:
    """Goes through the pairs by gap, row and event, and links each whose row and event are both
    still free.

    That is done for all keys at once: a pair that comes first among those of its row and among
    those of its event is linked whatever the others do. These links are taken together, the pairs
    that share a row or event with them dropped, and the same is done with the rest until there is
    none. Links are few steps away from each other in practice, so rounds are few."""
    columns = ["gap", *row_key, *event_key]
    order = F.struct(*columns)
    left, links = freeze(pairs.select(*columns).distinct(), "nearest"), None
    while True:
        by_row = left.groupBy(*row_key).agg(F.min(order).alias("_row_first"))
        by_event = left.groupBy(*event_key).agg(F.min(order).alias("_event_first"))
        first = left.join(by_row, [*row_key]).join(by_event, [*event_key]).where((order == F.col("_row_first")) & (order == F.col("_event_first")))
        found = freeze(first.select(*columns), "nearest")
        links = found if links is None else links.unionByName(found)
        left = freeze(left.join(found, [*row_key], "left_anti").join(found, [*event_key], "left_anti"), "nearest")
        if left.isEmpty():
            return links
