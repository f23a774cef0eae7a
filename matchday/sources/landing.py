"""Positional JSON landing files: each row is one nameless JSON array of its values
in declared column order (null as JSON null, timestamps as ISO text), one array per
line, in folders by fetch date and files grouped by request key.

Reading splits the text back into arrays even when several arrays sit back to back on
one line, without being fooled by brackets inside strings: a regular expression that
skips over quoted strings finds the end of each array, a comma is put after each,
and the line is parsed as one JSON array of arrays of strings. Element i is then cast
to the type of column i, strictly, so a malformed value fails the load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

# The end of one JSON array: quoted strings (with escapes) or runs of characters that
# are not quotes or closing brackets, then the closing bracket.
ARRAY_END = r'("(?:[^"\\]++|\\.)*+"|[^"\]]++)*+\]'


def _as_json_value(df: DataFrame, name: str) -> F.Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, TimestampType):
        c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    elif isinstance(dt, TimestampNTZType):
        c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return c


def to_positional_json(df: DataFrame) -> F.Column:
    """One JSON array of the row's values in column order."""
    return F.to_json(F.array(*[_as_json_value(df, c).cast("variant") for c in df.columns]))


def write_positional_json(df: DataFrame, path: str, folder_by: Mapping[str, F.Column],
                          file_by: Mapping[str, F.Column] | None = None, files: int | None = None) -> str:
    """Write rows as positional JSON lines (all of ``df``'s columns), replacing earlier
    contents: one folder per value of ``folder_by`` (for example the fetch date) and,
    inside it, files holding contiguous ranges of ``file_by`` (for example the match
    id), rows sorted by it.

    A file per match per day would be the provider's own layout, but it makes the
    number of files grow with matches x days; range-partitioning bounds the files per
    folder by ``files`` (default: the shuffle partition count) while keeping each
    match's rows together in one file.
    """
    file_by = dict(file_by or {})
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*folder_by, *file_by]
    lines = df.select(*[c.alias(k) for k, c in {**folder_by, **file_by}.items()], to_positional_json(df).alias("value"))
    lines = lines.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    lines.drop(*file_by).write.mode("overwrite").partitionBy(*folder_by).text(path)
    return path


def read_positional_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read positional JSON files (one or several arrays per line) with the declared
    schema, element i to column i."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    wrapped = F.concat(F.lit("["), F.regexp_replace(F.col("value"), ARRAY_END, "$0,"), F.lit("null]"))
    arrays = text.select(F.explode(F.from_json(wrapped, "array<array<string>>")).alias("a")).where(
        F.col("a").isNotNull()
    )
    cols = []
    for i, f in enumerate(schema.fields):
        v = F.get(F.col("a"), i)
        if isinstance(f.dataType, StringType):
            cols.append(v.alias(f.name))
        elif isinstance(f.dataType, TimestampType):
            cols.append(F.to_timestamp(v).alias(f.name))
        elif f.dataType.typeName() in ("integer", "long", "short", "byte"):
            # Integers may arrive as 2.0; read through a decimal, strictly.
            cols.append(v.cast("decimal(38,6)").cast(f.dataType).alias(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return arrays.select(*cols)
