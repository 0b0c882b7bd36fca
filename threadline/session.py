"""Session construction and shared scratch storage.

Intermediate tables (threading rounds, stored generator replies, stream state)
go under the folder the cluster names in ``spark.checkpoint.dir`` so that they
survive the loss of an executor. A folder is only chosen here when the
session has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "threadline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; one is created only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="threadline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """An OS path for Python file access to ``path``.

    Python workers read and write such folders directly (the reply cache of
    generation, the ordered export files of incremental loads), so the
    folder must be mounted at the same place on every executor. Plain paths
    and ``file:`` URIs qualify; other schemes are refused.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not a mounted folder that Python workers can open")
    return path


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers need not import it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of it.

    This materializes the result once and cuts the lineage, so iterative jobs
    keep a short plan and a lost executor only costs the current step. The
    shuffle files of the write have served then and are dropped at once; Spark
    would keep them until the driver's next garbage collection. Message texts
    take about half the space with Zstandard that they take with the default.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one job, each removed once it has served.

    A table written under a name replaces the one written under it before, as
    the rounds of an iteration do. Only folders that this object made itself
    are ever removed, through Spark's own file access, so any storage works.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[str, str] = {}

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """``table`` written and read back; what was written as ``name`` before is gone afterwards."""
        path = scratch_path(self._spark, name)
        written = stage(table, path)
        self.remove(name)
        self._folders[name] = path
        return written

    def remove(self, *names: str) -> None:
        """Remove the tables written under these names; nothing may read them any more."""
        for name in names:
            if name in self._folders:
                folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
                folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
