"""Writing and reading finished tables (Parquet, replacing earlier contents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators.relational import fill_null_text
from matchday.session import frozen_scope, table_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", null_token: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``; ``overwrite`` replaces earlier contents so a rerun
    gives the same table, ``append`` adds to it. Null strings become ``null_token``
    when one is given."""
    writer = fill_null_text(df, null_token).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_table(spark: SparkSession, df: DataFrame, name: str, *, area: str = "warehouse",
               null_token: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` in the session's warehouse folder and return the
    written table. Intermediate tables frozen while building it are removed once it
    is written."""
    path = table_path(spark, area, name)
    with frozen_scope(spark):
        write_table(df, path, mode=mode, null_token=null_token)
    return spark.read.parquet(path)


def read_named_json(spark: SparkSession, path_template: str, schema, **params) -> DataFrame:
    """JSON objects matched to columns by name, from a path filled in with run
    parameters (for example ``.../{season}/{endpoint}/*.json``)."""
    return spark.read.schema(schema).json(path_template.format(**params))
