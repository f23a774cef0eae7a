"""Row selection, projection and finishing steps.

``latest_per_key`` is the workhorse: every feed is fetched repeatedly, and most jobs
start from the latest fetch of each key. It is one aggregation with ``max_by``, so the
map side keeps one row per key before the shuffle; a key holding a third of all rows
costs no more than any other key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampType,
)


FIXED_WIDTH = (BooleanType, IntegerType, LongType, DoubleType, DateType, TimestampType)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Rows that tie on the whole tuple must be copies of each other (the feeds promise
    that), so the pick is deterministic. Column order is preserved.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = [df.schema[c].dataType for c in order_by]
    if ordered in ([LongType()], [TimestampType()]) and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in others):
        # Spark combines values of fixed width in a hash table; a struct makes it sort all rows.
        last = F.col(order_by[0])
        last = F.unix_micros(last) if ordered == [TimestampType()] else last
        last = F.coalesce(last, F.lit(-(1 << 63)))
        return df.groupBy(*keys).agg(*[F.max_by(c, last).alias(c) for c in others]).select(*df.columns)
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order_by])).alias("_latest")
    )
    return picked.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in df.columns])


def left_join_sparse(left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]) -> DataFrame:
    """Left join for keys that many rows of ``left`` lack. Such rows match nothing, but a plain
    join sends all rows of equal key to one task, also those whose key is null; here they are
    dealt out by ``spread_by``."""
    keys = list(keys)
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()

    def slot(columns: Iterable[Column]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(4096))

    # Equal values hash alike only if they have one type.
    same = [F.col(k).cast(left.schema[k].dataType) for k in keys]
    dealt = left.withColumn("_slot", F.when(known, slot(F.col(k) for k in keys)).otherwise(slot(F.col(c) for c in spread_by)))
    return dealt.join(right.withColumn("_slot", slot(same)), [*keys, "_slot"], "left").drop("_slot")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; nulls compare equal."""
    return df.distinct()


def load_time_literal(at: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for the run's load time, independent of time zone."""
    text = at if isinstance(at, str) else at.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def fill_null_text(df: DataFrame, token: str | None = "NULL") -> DataFrame:
    """Null strings become ``token``; other types stay null. ``None`` turns it off."""
    if token is None:
        return df
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill(token, subset=strings) if strings else df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Declared names, order and types: a projection of casts driven by the schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tagged_union(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union-all by column name, labelling each branch with its key."""
    out = None
    for label, frame in frames.items():
        labelled = frame.withColumn(tag, F.lit(label))
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one frame")
    return out


def truncate_text(df: DataFrame, width: int, columns: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cut string values to their first ``width`` characters (code points).

    Returns the cut table (same columns, same rows) and a one-pass count of the values
    cut per column. Applying it twice equals applying it once.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if columns is not None:
        strings = [c for c in strings if c in set(columns)]
    cut = df.select(*[F.substring(F.col(c), 1, width).alias(c) if c in strings else F.col(c) for c in df.columns])
    counts = df.agg(*[F.count_if(F.char_length(F.col(c)) > width).alias(c) for c in strings]) if strings else None
    if counts is None:
        report = df.sparkSession.createDataFrame([], "column_name string, values_cut bigint")
    else:
        report = counts.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values_cut")) for c in strings]))
        )
    return cut, report


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become ``parent<sep>child`` columns, recursively, in one
    projection; arrays and maps stay whole."""

    def walk(dtype: StructType, path: list[str]) -> list[Column]:
        out = []
        for field in dtype.fields:
            here = [*path, field.name]
            if isinstance(field.dataType, StructType):
                out += walk(field.dataType, here)
            else:
                ref = F.col(here[0])
                for part in here[1:]:
                    ref = ref.getField(part)
                out.append(ref.alias(sep.join(here)))
        return out

    return df.select(*walk(df.schema, []))


def tag_request_key(df: DataFrame, name: str, value) -> DataFrame:
    """Stamp the request key on every row, replacing a payload column of that name."""
    return df.withColumn(name, value if isinstance(value, Column) else F.lit(value))


def literal_table(spark, **values) -> DataFrame:
    """One row of literal values with no input table."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def sql_transform(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Spark SQL over named DataFrames: ``{name}`` in the query refers to the
    DataFrame passed as ``name``."""
    return spark.sql(query, **tables)
