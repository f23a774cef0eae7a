"""Relational warehouses over JDBC: parallel reads by a numeric column's range and
writes by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Whole-table read; with a partition column and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Write by column name (``overwrite`` replaces the table, ``append`` adds)."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
