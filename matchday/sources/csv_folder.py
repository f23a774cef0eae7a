"""Folders of CSV files: one file per gameweek with a header line each, read as
one typed table with the source file of every row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday.session import freeze


def write_csv_per_value(df: DataFrame, path: str, column: str, prefix: str = "gw") -> str:
    """Write one UTF-8 CSV file per value of ``column`` into a new folder below ``path`` as
    ``<prefix><value>.csv``, each with one header line, and return that folder. Nulls are
    empty fields; spaces around a text stay. Files of earlier runs aren't touched.

    Spark writes a folder per value; each holds a single file
    because rows are first clustered by the value. The file names are then set with
    the Hadoop file system API, so the writer works on any cluster storage.
    """
    path = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    staging = f"{path}/_parts"
    # The value is copied into a separate folder column so the files keep ``column``.
    (df.withColumn("_value", F.col(column)).repartition("_value").write.mode("overwrite").partitionBy("_value")
       .option("header", True).option("emptyValue", "").option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(hpath(staging)):
        name = folder.getPath().getName()
        if not name.startswith("_value="):
            continue
        value = name.split("=", 1)[1]
        parts = [s.getPath() for s in fs.listStatus(folder.getPath()) if s.getPath().getName().startswith("part-")]
        for i, part in enumerate(sorted(parts, key=lambda p: p.getName())):
            suffix = "" if i == 0 else f"_{i}"
            target = hpath(f"{path}/{prefix}{value}{suffix}.csv")
            if not fs.rename(part, target):
                raise OSError(f"{part} could not be renamed to {target}")
    fs.delete(hpath(staging), True)
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: StructType, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under ``path`` with the declared schema, skipping each file's
    header; empty fields are null and invalid bytes never fail the load. Adds
    ``source_file`` (file name only)."""
    df = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
          .option("multiLine", True).option("encoding", "UTF-8").option("pathGlobFilter", pattern).csv(path))
    return df.select(F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1).alias("source_file"), *schema.names)


def read_checked_csv_folder(spark: SparkSession, path: str, schema: StructType, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The rows of every CSV file under ``path``, and apart from them the lines that don't fit the
    schema: with too few or too many fields, a quote that isn't closed, or a value that isn't of its
    column's type.

    Rows are as :func:`read_csv_folder` gives them; rejected lines have ``source_file`` and ``line``,
    the text as it stands in the file. A line is a row here, so that a stray quote can't swallow the
    lines after it. The files are read once, into a table that both results read."""
    declared = StructType([*schema.fields]).add("_line", "string")
    # Without all its columns, the reader would not notice a wrong number of fields.
    rows = (spark.read.schema(declared).option("header", True).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line")
            .option("columnPruning", False).option("encoding", "UTF-8").option("pathGlobFilter", pattern).csv(path))
    read = freeze(rows.select(F.col("_metadata.file_name").alias("source_file"), *declared.names), "csv")
    return read.where("_line IS NULL").drop("_line"), read.where("_line IS NOT NULL").select("source_file", F.col("_line").alias("line"))
