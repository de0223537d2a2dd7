"""A durable buffer that holds rows until the watermark passes their timestamp."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_micros

from emotally.errors import OutdatedWriteError
from emotally.functions.times import DAY, MICROS_PER_SECOND, epoch_day
from emotally.storage.ledger import CommitLog
from emotally.storage.scratch import cached, empty_dataframe
from emotally.storage.spans import MAX_MICROS, TimeSpans

NO_WATERMARK = -(2**62)


class _BufferPartition(NamedTuple):
    """The directory and timestamp bounds of the rows that one batch buffered for one day."""

    folder: str
    first: int
    last: int


class RowBuffer:
    """Buffers rows until the watermark, in epoch microseconds, passes their ``ts``.

    A row is written once no matter how long it stays buffered. Files are sorted by timestamp, so a release
    scans little more than the range the watermark advanced over. Rows with a null timestamp are dropped.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._ledger = CommitLog(spark, f"{path}/horizons")

    def waiting(self, schema: str) -> DataFrame:
        """Read the rows that are still buffered, using ``schema``, which must include ``ts``."""
        watermark, partitions = self._state()
        return self._between(schema, partitions, watermark, MAX_MICROS)

    def due_times(self, incoming: TimeSpans, watermark: int) -> TimeSpans:
        """Return spans covering all rows that ``advance`` would release, given the ``incoming`` spans.

        Only metadata is read.
        """
        prev_watermark, partitions = self._state()
        buffered = TimeSpans([(part.first, part.last) for part in partitions]).since(
            prev_watermark
        )
        return TimeSpans(sorted(buffered.ranges + incoming.ranges)).before(
            max(watermark, prev_watermark)
        )

    def advance(
        self,
        df: DataFrame,
        watermark: int,
        version: int,
        filter_rows: Callable[[DataFrame], DataFrame],
        spans: TimeSpans | None = None,
    ) -> DataFrame:
        """Add ``df``, release all rows before ``watermark``, and return those that pass ``filter_rows``.

        The watermark never decreases. The result is persisted, so retrying a version returns the same rows.
        If ``df`` is already cached and its ``spans`` are known, pass them to skip both steps.
        """
        schema = df.schema.toNullable().toDDL()
        last_version = self._ledger.next_version() - 1
        if version < last_version:
            raise OutdatedWriteError(
                f"{self.path} is past version {version}. Was its job's checkpoint lost?"
            )
        if version > last_version:
            prev_watermark, partitions = self._state()
            watermark, write_id = (
                max(watermark, prev_watermark),
                f"{version:012d}-{uuid.uuid4().hex[:12]}",
            )
            micros = unix_micros("ts")
            released_dir = f"released-{write_id}"
            due_partitions = [
                part
                for part in partitions
                if max(part.first, prev_watermark) < watermark
            ]
            with cached(df) if spans is None else nullcontext():
                spans = spans or TimeSpans.of(df, "ts")
                due_df = self._between(
                    schema, due_partitions, prev_watermark, watermark
                ).union(df.filter(micros < watermark))
                filter_rows(due_df).write.parquet(f"{self.path}/{released_dir}")
                new_partitions = self._hold(
                    df.filter(micros >= watermark),
                    spans.since(watermark),
                    f"held-{write_id}",
                )
            partitions = [
                part for part in partitions if part.last >= watermark
            ] + new_partitions
            entry = {
                "horizon": watermark,
                "parts": partitions,
                "released": released_dir,
            }
            created_paths = [
                f"{self.path}/{released_dir}",
                *self._paths(new_partitions),
            ]
            self._ledger.write(version, entry, created_paths, self._paths(partitions))
        return self._scan(schema, [self._ledger.read()["released"]])

    def _state(self) -> tuple[int, list[_BufferPartition]]:
        entry = self._ledger.read() or {"horizon": NO_WATERMARK, "parts": []}
        return entry["horizon"], [_BufferPartition(*part) for part in entry["parts"]]

    def _hold(
        self, df: DataFrame, spans: TimeSpans, dir_name: str
    ) -> list[_BufferPartition]:
        if day_ranges := spans.ranges:
            # Parquet has no statistics for Spark's default timestamp type, so data skipping uses a bigint.
            dated_df = df.withColumns(
                {"_day": epoch_day("ts"), "_micros": unix_micros("ts")}
            )
            sorted_df = dated_df.sortWithinPartitions("_day", "_micros")
            sorted_df.write.partitionBy("_day").parquet(f"{self.path}/{dir_name}")
        return [
            _BufferPartition(
                f"{dir_name}/_day={first // (DAY * MICROS_PER_SECOND)}", first, last
            )
            for first, last in day_ranges
        ]

    def _between(
        self, schema: str, partitions: list[_BufferPartition], start: int, end: int
    ) -> DataFrame:
        """Read the partitions' rows in ``[start, end)``. Files without ``_micros`` are scanned in full."""

        def in_range(micros: Column) -> Column:
            return (micros >= start) & (micros < end)

        buffered_df = self._scan(
            f"{schema}, _micros bigint", (part.folder for part in partitions)
        )
        pruned_df = buffered_df.filter(isnull("_micros") | in_range(col("_micros")))
        return pruned_df.filter(in_range(unix_micros("ts"))).drop("_micros")

    def _paths(self, partitions: list[_BufferPartition]) -> set[str]:
        """Return the paths of the partitions and their parent batch directories."""
        return {
            f"{self.path}/{name}"
            for part in partitions
            for name in (part.folder, part.folder.split("/")[0])
        }

    def _scan(self, schema: str, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return empty_dataframe(self.spark, schema)
