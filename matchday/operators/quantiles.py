"""Exact quantiles with linear interpolation, without holding a group in one task.

Values are first counted per distinct value (a partial aggregate), the (group, value,
count) rows are range-sorted across partitions and frozen, and each partition's
counts per group give the rank offsets (a small table: partitions x groups). Every
distinct value then knows the ranks it covers, and only the few ranks a quantile
needs are looked up, with a broadcast of those targets (two per quantile and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import freeze


def exact_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """``(group, q, quantile)``: for each group and q, the value at position
    q x (n - 1) of the group's ascending non-null values, interpolating linearly
    between neighbours. Groups with no values give no rows."""
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counted.orderBy(group, value).withColumn("_part", F.spark_partition_id())
    frozen = freeze(ordered, "quantiles")
    per_part = frozen.groupBy(group, "_part").agg(F.sum("_n").alias("_pn"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(group, "_part", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = frozen.join(F.broadcast(offsets), [group, "_part"]).withColumn(
        "_start", F.col("_off") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    )
    totals = per_part.groupBy(group).agg(F.sum("_pn").alias("_total"))
    targets = totals.select(
        F.col(group).alias("_g"), F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"), "_total"
    ).withColumn("_pos", F.col("q") * (F.col("_total") - 1))
    targets = targets.select(
        "_g", "q", "_pos", F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_rank")
    )
    hits = ranked.join(
        F.broadcast(targets),
        F.col(group).eqNullSafe(F.col("_g")) & (F.col("_rank") >= F.col("_start"))
        & (F.col("_rank") < F.col("_start") + F.col("_n")),
    ).select(F.col("_g").alias(group), "q", "_pos", "_rank", F.col(value).cast("double").alias("_v"))
    picked = hits.groupBy(group, "q", "_pos").agg(
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi")
    )
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(group, "q", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("quantile"))
