"""Where the library keeps the tables it writes.

Intermediate and result tables go below the shared folder that the cluster
names in ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach before running panelworks jobs"
            )
        configured = tempfile.mkdtemp(prefix="panelworks-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fingerprint(*parts: object) -> str:
    """Stable short key for a table built from the given inputs and settings."""
    text = "\x1f".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def table_path(spark: SparkSession, kind: str, *parts: object) -> str:
    """Folder of the table ``kind`` built from ``parts`` (inputs, parameters).

    It lies in the folder that ``spark.checkpoint.dir`` names, so that later
    sessions find it; checkpoints of a session lie in a folder of its own.
    """
    lasting = spark.conf.get("spark.checkpoint.dir", None) or scratch_root(spark)
    return f"{lasting.rstrip('/')}/tables/{kind}/{fingerprint(*parts)}"


def new_path(spark: SparkSession, kind: str, *parts: object) -> str:
    """A folder below that of the table that nothing has been written to."""
    return f"{table_path(spark, kind, *parts)}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context, a query's shuffle files are removed when it ends, not when its plan is collected."""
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


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of every file at or below ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def input_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
