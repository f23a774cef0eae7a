"""Data-quality checks: completeness gate per batch, null counts, key audits,
reference audits, table sizes and a configurable check runner that reports every
check before failing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.profiling import _is_missing, share_in_percent


@dataclass
class GateResult:
    summary: DataFrame  # batch key, rows, missing_pct, accepted
    accepted: DataFrame  # rows of accepted batches, unchanged
    quarantined: DataFrame  # rows of the other batches, unchanged


def completeness_gate(df: DataFrame, batch_key: str, max_pct: float = 50.0) -> GateResult:
    """Accept or quarantine each batch by its share of missing cells:
    round(null cells / (rows x columns), 3) x 100, the key column included; a batch
    is accepted when the share is at most ``max_pct``. The decision is one grouped
    aggregate; rows are routed by a join with the (small per-batch) decision."""
    n = len(df.columns)
    nulls = F.size(F.filter(F.array(*[_is_missing(df, c) for c in df.columns]), lambda x: x))
    per = df.groupBy(batch_key).agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("_nulls"))
    pct = share_in_percent(F.col("_nulls"), F.col("rows") * F.lit(n))
    summary = per.select(batch_key, "rows", pct.alias("missing_pct")).withColumn(
        "accepted", F.col("missing_pct") <= F.lit(max_pct)
    )
    decision = summary.select(batch_key, "accepted")
    routed = df.join(decision, df[batch_key].eqNullSafe(decision[batch_key]), "left").drop(decision[batch_key])
    accepted = routed.where(F.col("accepted")).select(*df.columns)
    quarantined = routed.where(~F.col("accepted")).select(*df.columns)
    return GateResult(summary, accepted, quarantined)


def completeness_gate_sql(table: str, key: str, columns: list[str], max_pct: float = 50.0) -> str:
    nulls = " + ".join(f"(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END)" for c in columns)
    return f"""
WITH per AS (SELECT {key}, count(*)::BIGINT AS rows, sum({nulls}) AS nulls FROM {table} GROUP BY {key})
SELECT {key}, rows, (round(nulls::DECIMAL(38,0) / (rows * {len(columns)}), 3) * 100)::DOUBLE AS missing_pct,
       round(nulls::DECIMAL(38,0) / (rows * {len(columns)}), 3) * 100 <= {max_pct} AS accepted
FROM per
"""


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per listed column (all columns by default)."""
    cols = list(columns) if columns is not None else df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)
    ])))


def check_not_null_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count FROM {table}"
        for c in columns
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on two or more rows, plus the null keys (any key column
    null) as one group; no rows means the key holds. Counting is a partial
    aggregate, so a hot key is combined on the map side."""
    keys = list(keys)
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    norm = df.select(*[F.when(~any_null, F.col(k)).alias(k) for k in keys], any_null.alias("_null"))
    counts = norm.groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("_null")).select(*keys, "row_count")


def check_primary_key_sql(table: str, key: str) -> str:
    return (f"SELECT {key}, count(*)::BIGINT AS row_count FROM {table} GROUP BY {key} "
            f"HAVING count(*) > 1 OR {key} IS NULL")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child values with no parent row, and how many child rows hold
    each. The child is aggregated per value before the anti-join."""
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    return per_value.join(parents, column, "left_anti")


def check_foreign_key_sql(child: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT {column}, count(*)::BIGINT AS row_count FROM {child} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {column}")


def table_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, its first column's name, distinct non-null values of that
    column and rows where it is null. One aggregate per table, unioned."""
    out = None
    for name, df in tables.items():
        key = df.columns[0]
        one = df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", F.lit(key).alias("key_column"), "distinct_keys",
                 "null_keys")
        out = one if out is None else out.unionByName(one)
    if out is None:
        raise ValueError("no tables given")
    return out


def table_key_counts_sql(tables: Mapping[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, '{k}' AS key_column, "
        f"count(DISTINCT \"{k}\")::BIGINT AS distinct_keys, count(*) FILTER (WHERE \"{k}\" IS NULL)::BIGINT AS null_keys "
        f"FROM {t}"
        for t, k in tables.items()
    )


@dataclass(frozen=True)
class Check:
    """One scalar check: ``template`` over a table (and column) compared with an
    expected value (a number, or another check's template name on the same column)."""

    label: str
    table_name: str
    column_name: str
    template: str  # distinct_count | null_count | row_count
    expected: int | str


TEMPLATES = {
    "distinct_count": lambda c: F.count_distinct(F.col(c)),
    "null_count": lambda c: F.count_if(F.col(c).isNull()),
    "row_count": lambda c: F.count(F.lit(1)),
}


class ChecksFailed(AssertionError):
    """Raised after the report is complete when any check failed."""

    def __init__(self, report: list):
        self.report = report
        failed = [r["label"] for r in report if not r["passed"]]
        super().__init__(f"{len(failed)} check(s) failed: {', '.join(failed)}")


def measure(tables: Mapping[str, DataFrame], wanted: Iterable[tuple[str, str, str]]) -> dict[tuple[str, str, str], int]:
    """The value of every (table, template, column), with one aggregate per table. The result
    has one entry for each that was asked for, whatever the size of the tables."""
    wanted = sorted(set(wanted))
    parts = None
    for table in dict.fromkeys(t for t, _, _ in wanted):
        mine = [(template, column) for t, template, column in wanted if t == table]
        one = tables[table].agg(F.array(*[TEMPLATES[t](c).cast("bigint") for t, c in mine]).alias("found"))
        one = one.select(F.lit(table).alias("table_name"), "found")
        parts = one if parts is None else parts.unionByName(one)
    found = {r["table_name"]: iter(r["found"]) for r in parts.collect()} if parts is not None else {}
    return {key: next(found[key[0]]) for key in wanted}


REPORT = ("label string, table_name string, column_name string, template string, actual bigint, expected bigint, "
          "passed boolean")


def measures_of(checks: Sequence[Check]) -> set[tuple[str, str, str]]:
    """What has to be measured for these checks."""
    found = {(c.table_name, c.template, c.column_name) for c in checks}
    return found | {(c.table_name, c.expected, c.column_name) for c in checks if isinstance(c.expected, str)}


def judge(checks: Sequence[Check], measured: Mapping[tuple[str, str, str], int]) -> list[dict]:
    """Every check with its actual and expected value and whether they agree."""
    rows = []
    for c in checks:
        actual = measured[c.table_name, c.template, c.column_name]
        expected = measured[c.table_name, c.expected, c.column_name] if isinstance(c.expected, str) else c.expected
        rows.append({"label": c.label, "table_name": c.table_name, "column_name": c.column_name, "template": c.template,
                     "actual": actual, "expected": expected, "passed": actual == expected})
    return rows


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Judge all checks, then raise :class:`ChecksFailed` with the whole report if any
    failed; otherwise return the report."""
    rows = judge(checks, measure(tables, measures_of(checks)))
    if not all(r["passed"] for r in rows):
        raise ChecksFailed(rows)
    return spark.createDataFrame(rows, REPORT)
