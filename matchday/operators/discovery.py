"""Finding keys and references in tables that declare none."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from matchday.session import freeze

#: Rows per column that are compared with each other before any set of columns is counted.
SAMPLE = 400
#: Sets of columns counted in one pass.
BATCH = 60
#: About how many values of a set are looked through for a repeated one before all are counted.
SLICE = 50_000


def _agreed(rows: DataFrame) -> np.ndarray:
    """For pairs of sampled rows, the columns in which both agree (one bit each). No set of these
    columns is a key. Rows are sampled by the hash of each column in turn, so that many share its
    value and the pairs agree in much."""
    codes = freeze(rows.select(F.array(*(F.xxhash64(F.col(f"`{c}`")) for c in rows.columns)).alias("codes")), "keys")
    bits, masks = np.left_shift(np.int64(1), np.arange(len(rows.columns))), set()
    for column in range(len(rows.columns)):
        sample = codes.orderBy(F.get("codes", F.lit(column)), F.xxhash64("codes")).limit(SAMPLE).collect()
        found = np.array([r[0] for r in sample], np.int64)
        for k in range(len(found) - 1):
            masks.update(np.unique((found[k + 1 :] == found[k]) @ bits).tolist())
    return np.array(sorted(masks), np.int64)


def _value_counts(rows: DataFrame, sets: list[tuple[int, ...]], slices: int = 1) -> DataFrame:
    """How often each value of each set of columns occurs. Two hashes stand for the values, so
    that a row is a few bytes per set. With ``slices``, only the values of one slice are counted,
    with all their rows."""
    marks = []
    for k, chosen in enumerate(sets):
        values = [F.col(f"`{rows.columns[c]}`") for c in chosen]
        marks.append(F.struct(F.lit(k).alias("set"), F.xxhash64(*values).alias("a"), F.hash(*values).alias("b")))
    found = rows.select(F.inline(F.array(*marks)))
    if slices > 1:
        found = found.where(F.pmod("a", F.lit(slices)) == 0)
    return found.groupBy("set", "a", "b").count()


def _distinct_values(rows: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """The number of different values of each set of columns."""
    return {sets[k]: distinct for k, distinct in _value_counts(rows, sets).groupBy("set").count().collect()}


def _without_repeats(rows: DataFrame, sets: list[tuple[int, ...]], slices: int) -> list[tuple[int, ...]]:
    """The sets of columns that have no repeated value in a slice of their values. The others are
    no keys, and only a slice of the rows is shuffled to tell."""
    repeated = {r[0] for r in _value_counts(rows, sets, slices).where("count > 1").select("set").distinct().collect()}
    return [chosen for k, chosen in enumerate(sets) if k not in repeated]


def discover_keys(table: DataFrame, most: int = 3) -> list[list[str]]:
    """Every smallest set of up to ``most`` columns, none with a null, that tells all distinct rows
    of the table apart.

    Sets are searched by size. Those that hold a smaller key are left out, as are those that two
    rows of a small sample agree in, those whose columns have too few values to tell all rows
    apart, and in a large table those with a repeated value in a slice of their values. The sets
    that remain are counted together, over all rows."""
    if not table.columns:
        return []
    rows = freeze(table.distinct(), "keys")
    sizes = rows.agg(F.count("*"), *(F.count(F.col(f"`{c}`")) for c in rows.columns)).first()
    total = sizes[0]
    columns = [c for c, filled in zip(rows.columns, sizes[1:], strict=True) if filled == total]
    if total == 0 or not columns:
        return []
    if total == 1:
        return [[c] for c in columns]
    rows = rows.select(*(F.col(f"`{c}`") for c in columns))
    agreed = _agreed(rows)
    values: dict[int, int] = {}
    keys: list[tuple[int, ...]] = []
    for size in range(1, most + 1):
        open_ = []
        for chosen in combinations(range(len(columns)), size):
            mask = sum(1 << k for k in chosen)
            too_few = size > 1 and np.prod([float(values[k]) for k in chosen]) < total
            if too_few or any(set(key) <= set(chosen) for key in keys) or (size > 1 and ((agreed & mask) == mask).any()):
                continue
            open_.append(chosen)
        slices = total // SLICE
        if size > 1 and slices > 1:
            open_ = [x for start in range(0, len(open_), BATCH) for x in _without_repeats(rows, open_[start : start + BATCH], slices)]
        for start in range(0, len(open_), BATCH):
            for chosen, distinct in _distinct_values(rows, open_[start : start + BATCH]).items():
                if size == 1:
                    values[chosen[0]] = distinct
                if distinct == total:
                    keys.append(chosen)
    return [[columns[c] for c in key] for key in keys]


def discover_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which integer and text columns share values with the first column of a table, and how many of
    theirs it holds. Values are compared as text.

    Each table is read once into distinct pairs of column and value. A value then names the columns
    it occurs in, at most all there are; values that occur in the same columns are counted
    together, and only these few counts are spread over pairs of columns."""
    names, keys, found = [], [], None
    for table, rows in tables.items():
        fields = [f for f in rows.schema if isinstance(f.dataType, (IntegralType, StringType))]
        cells = []
        for f in fields:
            if f.name == rows.columns[0]:
                keys.append(len(names))
            cells.append(F.struct(F.lit(len(names)).alias("place"), F.col(f"`{f.name}`").cast("string").alias("value")))
            names.append((table, f.name))
        if cells:
            own = rows.select(F.inline(F.array(*cells))).where("value is not null").distinct()
            found = own if found is None else found.unionByName(own)
    spark = next(iter(tables.values())).sparkSession
    schema = "child_table string, child_column string, parent_table string, parent_column string, child_values bigint, found_values bigint, complete boolean"
    if found is None:
        return spark.createDataFrame([], schema)
    together = found.groupBy("value").agg(F.sort_array(F.collect_list("place")).alias("places")).groupBy("places").agg(F.count("*").alias("n"))
    together = freeze(together, "references")
    sizes = together.select(F.explode("places").alias("child"), "n").groupBy("child").agg(F.sum("n").alias("child_values"))
    parents = F.array_intersect("places", F.array(*map(F.lit, keys)))
    pairs = together.select("places", "n", F.explode(parents).alias("parent")).select("n", "parent", F.explode("places").alias("child"))
    shared = pairs.where("child != parent").groupBy("child", "parent").agg(F.sum("n").alias("found_values")).join(sizes, "child")
    named = F.array(*(F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names))

    def of(place: str, part: str):
        return F.get(named, F.col(place))[part]

    return shared.select(
        of("child", "table").alias("child_table"), of("child", "column").alias("child_column"), of("parent", "table").alias("parent_table"),
        of("parent", "column").alias("parent_column"), "child_values", "found_values", (F.col("child_values") == F.col("found_values")).alias("complete"),
    )
