"""Tables that are built once and replaced when their inputs or the library change.

A table has a log of versions beside its data.  A builder first claims the next
number, writes the rows, and then records the version with the state that it was
built from.  The highest recorded version is the current one; while the inputs,
the parameters and the library's code are as they were, it is read again instead
of built again.

Versions take turns in a few folders, each written over when its turn comes
again.  So old versions go, while tables in use stay readable until a few more
have been built; builders that run at the same time get folders of their own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from panelworks.session import fingerprint, input_files, input_path, path_exists, table_path

KEPT = 4  # folders that the versions of a table take turns in


@cache
def code_version() -> str:
    """Checksum of the modules that build tables."""
    digest = hashlib.sha1()
    root = resources.files("panelworks")
    for part in ("functions", "operators", "plans", "sources"):
        for module in sorted(root.joinpath(part).iterdir(), key=lambda f: f.name):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    return digest.hexdigest()


class VersionLog:
    """The log of one table: for each version an empty file when it is begun, and its state when it is complete."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.jvm = spark.sparkContext._jvm
        self.fs = self._path("log").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")

    def _numbers(self, ending: str) -> list[int]:
        if not path_exists(self.spark, f"{self.base}/log"):
            return []
        names = [status.getPath().getName() for status in self.fs.listStatus(self._path("log"))]
        return sorted(int(name.removesuffix(ending)) for name in names if name.endswith(ending))

    def folder(self, version: int) -> str:
        return f"{self.base}/{version % KEPT}"

    def current(self) -> tuple[int, str] | None:
        """Number and state of the last complete version whose folder no later one has claimed."""
        begun = self._numbers(".begun")
        for version in reversed(self._numbers(".json")):
            if not any(later > version and later % KEPT == version % KEPT for later in begun):
                return version, self._state(version)
        return None

    def last(self) -> tuple[int, str] | None:
        """Number and state of the last complete version."""
        complete = self._numbers(".json")
        return (complete[-1], self._state(complete[-1])) if complete else None

    def _state(self, version: int) -> str:
        record = self.spark.read.text(f"{self.base}/log/{version:08d}.json", wholetext=True).first()
        return json.loads(record[0])["state"]

    def claim(self) -> int:
        """Take the next number; another builder that tries the same one fails and takes the one after."""
        version = max(self._numbers(".begun"), default=0)
        while True:
            version += 1
            try:
                self.fs.create(self._path(f"log/{version:08d}.begun"), False).close()
                return version
            except Exception:
                if not path_exists(self.spark, f"{self.base}/log/{version:08d}.begun"):
                    raise

    def complete(self, version: int, state: str) -> None:
        """Record a version; the file appears under its name only when it is whole."""
        unfinished = self._path(f"log/{version:08d}.part")
        out = self.fs.create(unfinished, True)
        out.write(bytearray(json.dumps({"version": version, "state": state}).encode()))
        out.close()
        self.fs.rename(unfinished, self._path(f"log/{version:08d}.json"))


def stored_table(
    spark: SparkSession, kind: str, folder: str, inputs: Sequence[str], parameters: Sequence[object],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Table ``kind`` built from the tables ``inputs`` of ``folder``, replacing an earlier state of it.

    The stored rows are read again while the input files, the parameters and
    the code that builds tables stay as they are.
    """
    log = VersionLog(spark, table_path(spark, kind, folder, *parameters))
    state = fingerprint(code_version(), [input_files(spark, input_path(folder, name)) for name in inputs])
    current = log.current()
    if current is None or current[1] != state:
        version = log.claim()
        build().write.mode("overwrite").parquet(log.folder(version))
        log.complete(version, state)
        current = version, state
    return spark.read.parquet(log.folder(current[0]))
