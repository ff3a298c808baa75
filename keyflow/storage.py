"""Where a job keeps its tables, archives and stream checkpoints.

Everything a job writes goes below the shared folder named by
``spark.checkpoint.dir``, so executors on every machine see the same files
and a lost executor can be replaced without losing state. Only a local
session (tests, a laptop) gets a private folder when the setting is unset.
File-system probes go through Hadoop's ``FileSystem`` so they work on HDFS,
object stores and local disks alike.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a private one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-"))
    return sc.getCheckpointDir().rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) a small UTF-8 file, such as a one-line log entry, from the driver."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of a small file, read on the driver."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def checkpoint_stream(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the stream of this checkpoint; None for a new one."""
    path = f"{checkpoint}/metadata"
    return json.loads(read_small_file(spark, path))["id"] if path_exists(spark, path) else None


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job wrote itself in this run (never a caller's path)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


@dataclass(frozen=True)
class Workspace:
    """A fresh folder and catalog schema for one run of a job.

    Tables created through :meth:`table` are managed tables of the schema and
    live below ``root``; checkpoints and archives get their own sub-folders.
    """

    root: str
    schema: str

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def new_workspace(spark: SparkSession, label: str = "run") -> Workspace:
    """Create a uniquely named schema whose tables live in a new shared folder."""
    token = uuid.uuid4().hex[:12]
    root = f"{work_root(spark)}/{label}-{token}"
    schema = f"kf_{label}_{token}".replace("-", "_")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{root}/warehouse'")
    return Workspace(root=root, schema=schema)
