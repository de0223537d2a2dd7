"""A file-based commit log that records completed writes by version."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emotally.storage.files import HadoopPath


class CommitLog:
    """Stores a JSON entry per version. Recommitting a version adds an attempt that supersedes earlier ones.

    Paths created by this instance, or registered with it by their writer, are deleted once no entry in
    the last ``keep`` versions references them. This bounds storage for long-running jobs while letting
    in-flight reads finish.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 16) -> None:
        self.spark = spark
        self.folder = folder
        self.keep = keep
        self._last_needed: dict[str, int] = {}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the log is empty."""
        name = self._newest(None)
        return _version(name) + 1 if name else 0

    def read(self, before: int | None = None) -> Any:
        """Return the latest entry, optionally below version ``before``, or None if there is none."""
        name = self._newest(before)
        return (
            json.loads(HadoopPath(self.spark, f"{self.folder}/{name}").read_text())
            if name
            else None
        )

    def write(
        self,
        version: int,
        entry: Any,
        created_paths: Iterable[str] = (),
        referenced_paths: Iterable[str] = (),
    ) -> None:
        """Commit a version, track the paths it created or still references, and delete expired paths."""
        previous = self._newest(version + 1)
        attempt = (
            int(previous.partition("-")[2]) + 1
            if previous and _version(previous) == version
            else 0
        )
        path = f"{self.folder}/{version:012d}-{attempt:06d}"
        HadoopPath(self.spark, path).write_text(json.dumps(entry))

        self._last_needed |= dict.fromkeys(
            [path, *created_paths, *(self._last_needed.keys() & referenced_paths)],
            version,
        )
        for expired in [
            tracked
            for tracked, last_used in self._last_needed.items()
            if last_used < version - self.keep
        ]:
            HadoopPath(self.spark, expired).delete()
            del self._last_needed[expired]

    def ticks(self) -> DataFrame:
        """Return a stream with no rows or columns that triggers a micro-batch on new commits."""
        HadoopPath(self.spark, self.folder).create()
        return self.spark.readStream.text(self.folder).filter("false").select()

    def _newest(self, before: int | None) -> str | None:
        names = (
            name
            for name in HadoopPath(self.spark, self.folder).children()
            if name[0].isdigit()
        )
        return max(
            (name for name in names if before is None or _version(name) < before),
            default=None,
        )


def _version(name: str) -> int:
    return int(name.partition("-")[0])
