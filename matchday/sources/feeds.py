"""Feed tables in a folder: one Parquet table per feed, stored as ``<name>.parquet``
(a file or a folder of part files) or as a folder ``<name>``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schemas import FEEDS, schema


def feed_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` (a file or a folder of files), else ``<folder>/<name>``."""
    base = folder.rstrip("/")
    jvm = spark.sparkContext._jvm
    candidate = jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    fs = candidate.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{base}/{name}.parquet" if fs.exists(candidate) else f"{base}/{name}"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed with its declared column order and types."""
    return read_files(spark, name, [feed_path(spark, folder, name)])


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Some files or folders of a feed, with its declared column order and types.

    The projection is a plain select of the declared columns, so Catalyst still
    prunes unused columns and pushes filters into the Parquet scan.
    """
    declared = schema(name)
    df = spark.read.parquet(*paths) if paths else spark.createDataFrame([], declared)
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
    )


class Feeds:
    """Lazy accessors for the feed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return list(FEEDS)
