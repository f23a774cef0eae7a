"""Dense generated keys (1..n) in a stated order, without a single-partition window.

A global ``row_number`` would pull the whole table into one task. Instead the table is
range-sorted across partitions, each row gets ``monotonically_increasing_id`` (partition
index in the high bits, position in the low bits), and the sorted result is written
as a Parquet table in the shared checkpoint folder, so a recomputation after a lost
executor cannot reshuffle rows between partitions. The per-partition row counts (one row per
partition, so their size is bounded by the partition count) are turned into offsets
and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import freeze

_LOW_BITS = (1 << 33) - 1


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    dtype: str = "bigint",
) -> DataFrame:
    """Add ``name`` numbering rows ``start..`` densely by ``order_by`` ascending
    (nulls first), the remaining columns breaking ties. The key is the first column.
    """
    rest = [c for c in df.columns if c not in order_by]
    total_order = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    ordered = df.orderBy(*total_order).withColumn("_mid", F.monotonically_increasing_id())
    frozen = freeze(ordered, "keys")
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    numbered = frozen.join(F.broadcast(offsets), part == F.col("_part"))
    key = (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)).cast(dtype)
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])


def sequence_within_groups(df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[str],
                           bucket: F.Column) -> DataFrame:
    """Number the rows of each group 1..n in ``order_by`` order without putting a
    whole group in one task.

    ``bucket`` must be a coarse, order-preserving function of the ordering (for
    example the week of a kick-off). Rows are numbered within (group, bucket); the
    per-(group, bucket) counts, one row per bucket, give each bucket's offset through
    a running sum over the group's buckets; the sequence is offset plus local number.
    A group holding a third of all rows is thus split over as many tasks as it has
    buckets.
    """
    group_by, order_by = list(group_by), list(order_by)
    with_bucket = df.withColumn("_bucket", bucket)
    local = with_bucket.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_by, "_bucket").orderBy(*order_by))
    )
    counts = with_bucket.groupBy(*group_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_by, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*group_by, "_bucket"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )
