"""Session helpers: durable checkpoint folder, scratch output folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a private temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Iterative jobs call this each round so the plan stays the same size, and jobs that
    number rows call it so the numbering cannot change when a lost task is recomputed.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing a checkpoint re-runs the plan, which would otherwise run twice.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def persist_partitioned(df: DataFrame) -> DataFrame:
    """Cache ``df`` so that later joins can use its partitioning.

    The partitioning of an adaptive plan is unknown until it has run, and joins then shuffle its rows
    again; adaptive execution is off only while this plan is made.
    """
    conf = df.sparkSession.conf
    name = "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(name, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block drop their shuffle files as soon as they end.

    Otherwise the files stay until Spark notices that nothing refers to them, which may take as long as
    the session, and a job of several steps holds those of all steps at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path or pattern names; a store that cannot be read is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or []]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a path or pattern names any file or folder; a store that cannot be read is an error."""
    return bool(matching_paths(spark, pattern))


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) from which a file stream reads the table ``name``.

    A table stored as a folder of part files is streamed as that folder; a table stored as a
    single ``<name>.parquet`` file is streamed from its folder, filtered to that file name.
    """
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table, "*.parquet"
    return tables_dir, f"{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    Pandas UDFs defined here run in executor processes; when the package is not installed on
    the cluster, a zip of it is added to the context like a ``--py-files`` archive.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("quarry", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
