"""Profiles of any table: column summary, numeric statistics, missing values,
duplicates and null patterns. Each profile is one aggregation pass over the table
(partial aggregates on the map side), then an unpivot of a one-row result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from matchday.operators.quantiles import exact_quantiles


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, Spark SQL type name and non-null count."""
    agg = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return _unpivot(
        agg,
        [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)
        ],
    )


def profile_numeric(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per numeric column over its non-null values: count, mean, sample standard
    deviation, minimum, quartiles and maximum, as doubles.

    Exact quartiles interpolate linearly at position q x (n - 1); they are computed
    by :func:`exact_quantiles` over the unpivoted values, so no column's values are
    held by one task. With ``approximate=True`` they come from ``percentile_approx``
    (a value of the column whose rank is within n / accuracy of the exact rank) in the
    same single pass as the other statistics.
    """
    cols = _numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n bigint, mean double, stddev double, min double, p25 double, p50 double, "
                "p75 double, max double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        if approximate:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n")]
        if not approximate:
            fields += [F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev")]
        fields += [F.col(f"min{i}").alias("min")]
        if approximate:
            fields += [F.col(f"q{i}")[k].cast("double").alias(p) for k, p in enumerate(["p25", "p50", "p75"])]
        fields += [F.col(f"max{i}").alias("max")]
        rows.append(F.struct(*fields))
    summary = _unpivot(one, rows)
    if approximate:
        return summary.select("column_name", "n", "min", "p25", "p50", "p75", "max")
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])))
    q = exact_quantiles(values, "column_name", "v", [0.25, 0.5, 0.75])
    quartiles = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == F.lit(v), F.col("quantile"))).alias(p)
          for v, p in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Per column: percent of rows where the value is null (or NaN); 0 for an empty
    table. Read in ascending order to rank columns by completeness."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])

    def pct(i: int) -> Column:
        return F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col(f"m{i}") / F.col("_rows"))

    return _unpivot(agg, [F.struct(F.lit(c).alias("column_name"), pct(i).cast("double").alias("missing_pct"))
                          for i, c in enumerate(df.columns)])


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and their difference. The distinct count is
    a grouped count, so a row repeated a million times collapses on the map side."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def share_in_percent(part: Column, whole: Column) -> Column:
    """round(part / whole, 3) x 100, half up, in integers so that it is rounded only once;
    null for an empty whole."""
    part, whole = part.cast("decimal(30,0)"), whole.cast("decimal(30,0)")
    thousandths = F.floor((F.lit(2000) * part + whole - (F.lit(2000) * part + whole) % (F.lit(2) * whole)) / (F.lit(2) * whole))
    return F.when(whole > 0, thousandths.cast("double") / 10)


def missing_overall(df: DataFrame) -> DataFrame:
    """Cells, missing cells and round(missing / cells, 3) x 100 (half away from zero
    at the third decimal); null for a table with no cells."""
    n = len(df.columns)
    nulls = F.size(F.filter(F.array(*[_is_missing(df, c) for c in df.columns]), lambda x: x))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("missing"))
    cells = (F.col("rows") * F.lit(n)).cast("bigint")
    return agg.select(cells.alias("cells"), "missing", share_in_percent(F.col("missing"), cells).alias("missing_pct"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count of rows per pattern of missing columns: one character per column in
    declared order, '1' where missing."""
    pattern = F.concat(*[F.when(_is_missing(df, c), "1").otherwise("0") for c in df.columns])
    agg = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("row_count"))
    return agg.withColumn("null_columns", F.length(F.regexp_replace("pattern", "0", "")).cast("int"))


def profile_columns_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type, count(\"{c}\")::BIGINT AS non_null "
             f"FROM {table}" for i, (c, t) in enumerate(columns)]
    return "\nUNION ALL\n".join(parts)


def profile_numeric_sql(table: str, numeric: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(\"{c}\")::BIGINT AS n, avg(\"{c}\")::DOUBLE AS mean, "
        f"stddev_samp(\"{c}\")::DOUBLE AS stddev, min(\"{c}\")::DOUBLE AS min, "
        f"quantile_cont(\"{c}\", 0.25)::DOUBLE AS p25, quantile_cont(\"{c}\", 0.5)::DOUBLE AS p50, "
        f"quantile_cont(\"{c}\", 0.75)::DOUBLE AS p75, max(\"{c}\")::DOUBLE AS max FROM {table}"
        for c in numeric
    ]
    return "\nUNION ALL\n".join(parts)


def missing_by_column_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE "
             f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END::DOUBLE AS missing_pct FROM {table}"
             for c in columns]
    return "\nUNION ALL\n".join(parts)


def duplicate_count_sql(table: str) -> str:
    return (f"SELECT (SELECT count(*) FROM {table})::BIGINT AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS distinct_rows, "
            f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT "
            f"AS duplicates")


def missing_overall_sql(table: str, columns: list[str]) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in columns)
    n = len(columns)
    return (f"SELECT (count(*) * {n})::BIGINT AS cells, ({nulls})::BIGINT AS missing, "
            f"CASE WHEN count(*) > 0 THEN round(({nulls})::DECIMAL(38,0) / (count(*) * {n}), 3) * 100 END::DOUBLE "
            f"AS missing_pct FROM {table}")


def missing_patterns_sql(table: str, columns: list[str]) -> str:
    pattern = " || ".join(f"CASE WHEN \"{c}\" IS NULL THEN '1' ELSE '0' END" for c in columns)
    return (f"SELECT pattern, count(*)::BIGINT AS row_count, "
            f"length(replace(pattern, '0', ''))::INT AS null_columns "
            f"FROM (SELECT {pattern} AS pattern FROM {table}) GROUP BY pattern")
