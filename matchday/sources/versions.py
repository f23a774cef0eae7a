"""Tables that are published together, as numbered versions behind one pointer.

A version names, for each table, the folders its rows are in. It becomes visible when its file
appears among the others, whole and under the next free number, so readers find all tables of
one version or all of another. Folders are never changed after that: a new version has new
folders for what it replaces and names the old ones for the rest. A run that stops on the way
leaves folders that no version names.

A table can be kept in parts, by ranges of an id, to replace only some of them. A generated key
then has gaps or repeats where parts meet; it is closed up on reading, from the number of rows
of each part, as the parts are in the order of the key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: The part of rows without an id; it comes first, as nulls do in a generated key's order.
NO_ID = -(1 << 40)


@dataclass(frozen=True)
class Part:
    """Where some rows of a table are, how many, how many values their first column has, and the
    least generated key among them."""

    path: str
    rows: int
    keys: int
    first: int | None = None


@dataclass(frozen=True)
class Table:
    schema: str
    parts: Mapping[int, Part]
    key: str | None = None

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts.values())

    @property
    def keys(self) -> int:
        return sum(p.keys for p in self.parts.values())


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    #: Per feed, the files that the version holds, with their size and time.
    files: Mapping[str, Mapping[str, list[int]]] = field(default_factory=dict)


def part_of(column: str, span: int) -> Column:
    """The part of a row: ranges of ``span`` neighbouring ids."""
    return F.coalesce(F.floor(F.col(column) / span), F.lit(NO_ID)).cast("bigint")


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_below(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Every data file at or below a path, with its size and time of change."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return {}
    found, listed = {}, fs.listFiles(hpath, True)
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found


def last_version(spark: SparkSession, root: str) -> Version:
    """The version that readers see: the published one with the highest number."""
    hpath, fs = _file_system(spark, f"{root}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
    if not numbers:
        return Version()
    text = spark.read.text(f"{root}/versions/{max(numbers)}.json", wholetext=True).first()[0]
    found = json.loads(text)
    tables = {
        name: Table(t["schema"], {int(k): Part(**p) for k, p in t["parts"].items()}, t["key"]) for name, t in found["tables"].items()
    }
    return Version(found["number"], tables, found["files"])


def publish(spark: SparkSession, root: str, version: Version) -> Version:
    """Makes a version the one that readers see. It must follow the last one: if another run has
    published meanwhile, this one fails."""
    version = replace(version, number=version.number + 1)
    target, fs = _file_system(spark, f"{root}/versions/{version.number}.json")
    draft, _ = _file_system(spark, f"{root}/versions/.{version.number}-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(draft, False)
    try:
        out.write(json.dumps(asdict(version)).encode())
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise RuntimeError(f"version {version.number} of {root} has been published by another run")
    return version


def new_folder(root: str) -> str:
    """Where a run writes the parts of its version."""
    return f"{root}/data/{uuid.uuid4().hex}"


def write_whole(df: DataFrame, path: str) -> Table:
    """Writes a table that is always replaced whole."""
    df.write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.parquet(path)
    rows, keys = written.agg(F.count("*"), F.count_distinct(F.col(df.columns[0]))).first()
    return Table(df.schema.json(), {0: Part(path, rows, keys)})


def write_parts(df: DataFrame, path: str, part: Column, key: str | None = None, dealt: bool = False) -> Table:
    """Writes the rows apart by ``part``. ``key`` is a generated key that follows the parts' order.
    ``dealt`` tells that the rows of a part are in few tasks already."""
    rows = df.withColumn("_part", part)
    placed = rows.withColumn("part", F.col("_part"))
    # Rows of a part meet in few files; a large part is split over several tasks.
    (placed if dealt else placed.hint("rebalance", "part")).write.mode("errorifexists").partitionBy("part").parquet(path)
    found = {}
    if any(files_below(df.sparkSession, path)):
        written = df.sparkSession.read.schema(rows.schema).parquet(path)
        first = F.min(key) if key else F.lit(None)
        for r in written.groupBy("_part").agg(F.count("*"), F.count_distinct(F.col(df.columns[0])), first.alias("first")).collect():
            found[r[0]] = Part(f"{path}/part={r[0]}", r[1], r[2], r[3])
    return Table(df.schema.json(), found, key)


def replaced(old: Table | None, new: Table, parts: Iterable[int] | None) -> Table:
    """The table with ``parts`` (all, if None) as in ``new`` and the others as in ``old``."""
    if old is None or parts is None:
        return new
    gone = set(parts)
    return replace(new, parts={k: p for k, p in old.parts.items() if k not in gone} | dict(new.parts))


def read_table(spark: SparkSession, table: Table, parts: Iterable[int] | None = None) -> DataFrame:
    """The rows of a published table, or of some of its parts."""
    schema = StructType.fromJson(json.loads(table.schema))
    wanted = set(table.parts) if parts is None else set(parts) & set(table.parts)
    paths = [table.parts[k].path for k in sorted(wanted)]
    if not paths:
        return spark.createDataFrame([], schema)
    if table.key is None:
        return spark.read.schema(schema).parquet(*paths)
    shifts, before = [], 0
    for k, part in sorted(table.parts.items()):
        shifts.append((k, before + 1 - part.first))
        before += part.rows
    rows = spark.read.schema(StructType([*schema.fields]).add("_part", LongType())).parquet(*paths)
    # One row per part.
    rows = rows.join(F.broadcast(spark.createDataFrame(shifts, "_part bigint, _shift bigint")), "_part")
    closed = (F.col(table.key) + F.col("_shift")).cast(schema[table.key].dataType).alias(table.key)
    return rows.select(*(closed if x == table.key else F.col(x) for x in schema.names))
