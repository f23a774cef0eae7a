"""Summaries of groups of rows that can be merged: distinct members and quantiles of any union of
groups come from their sketches, without the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the buckets that count distinct members: a standard error of 1.3 percent.
BUCKETS = 13
#: Size of the quantile sketches: ranks are within 0.7 percent of the rows, with 99 percent probability.
ITEMS = 400
QUARTILES = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}


def sketch_groups(rows: DataFrame, by: Sequence[str], member: str, measures: Sequence[str]) -> DataFrame:
    """One row per group: a sketch of its distinct members and, per measure, one of its values.
    Nulls are left out of both. Groups are summed up before the shuffle, however large they are."""
    values = [F.kll_sketch_agg_double(F.col(m).cast("double"), ITEMS).alias(m) for m in measures]
    return rows.groupBy(*by).agg(F.hll_sketch_agg(member, BUCKETS).alias("members"), *values)


def merge_groups(sketches: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per wider group and measure: distinct members of the group, and number, least and
    greatest value (exact) and quartiles of the measure; null where it has no value."""
    merged = sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"), *[F.kll_merge_agg_double(m, ITEMS).alias(m) for m in measures]
    )
    each = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("sketch")) for m in measures])
    n = F.kll_sketch_get_n_double("sketch")
    found = [F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()]
    return merged.select(*by, "members", F.inline(each)).select(*by, "column_name", "members", n.alias("n"), *found)
