"""Session-level settings: the shared checkpoint folder and the warehouse location.

The checkpoint folder is the one the cluster names in ``spark.checkpoint.dir``; jobs
invent a machine-local folder only for a local-mode session that names none. Written tables go under
``spark.matchday.warehouse.dir`` when it is set, else under the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.matchday.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # A single-machine session has no shared folder to name; its own scratch
        # folder is reachable by every task.
        conf = tempfile.mkdtemp(prefix="matchday-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of written tables."""
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/matchday-warehouse"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([warehouse_dir(spark), *parts])


_scope = threading.local()


def freeze_path(df: DataFrame, label: str = "frozen") -> tuple[DataFrame, str]:
    """As :func:`freeze`, also returning the folder written."""
    base = checkpoint_dir(df.sparkSession).rstrip("/")
    path = f"{base}/matchday-{label}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    made = getattr(_scope, "paths", None)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.parquet(path), path


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    return a DataFrame reading it: the lineage is cut (a lost executor re-reads the
    files instead of recomputing, possibly differently partitioned, upstream stages)
    and the write is columnar, unlike the row serialisation of ``checkpoint()``."""
    return freeze_path(df, label)[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` that Spark has written to the end."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    below = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(p for p in below if path_exists(spark, f"{p}/_SUCCESS"))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def frozen_scope(spark: SparkSession):
    """Within the block, tables frozen by this thread are recorded; when the block
    ends (its results written elsewhere) they are deleted. The block gets the list of
    their folders, and may take out what is to stay."""
    outer = getattr(_scope, "paths", None)
    _scope.paths = []
    try:
        yield _scope.paths
    finally:
        made, _scope.paths = _scope.paths, outer
        for path in made:
            remove_path(spark, path)


def freeze_result(spark: SparkSession, build: Callable[[], DataFrame], label: str = "frozen") -> DataFrame:
    """Materialise the table that ``build`` returns, and delete every other table frozen
    on the way to it."""
    with frozen_scope(spark) as made:
        result, path = freeze_path(build(), label)
        made.remove(path)
    outer = getattr(_scope, "paths", None)
    if outer is not None:
        outer.append(path)
    return result
