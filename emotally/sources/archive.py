"""Batch and streaming readers for a directory of raw Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from emotally.functions.times import DAY, period_start
from emotally.sources.schemas import TABLE_SCHEMAS
from emotally.storage.files import HadoopPath
from emotally.storage.scratch import create_scratch_dir

BATCH_BYTES = 64 * 1024**3

_ROW_GROUP_ROWS = 50_000

Arrival = Callable[[], DataFrame]
"""A callback that emits one batch of a replayed table to a stream and returns that stream."""


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet directory or file, oldest files first, about ``batch_bytes`` per micro-batch."""
    if HadoopPath(spark, path).is_file():
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def replay(df: DataFrame, time_column: str, period_seconds: int) -> list[Arrival]:
    """Replay a static DataFrame as a stream, returning one callback per period of ``time_column``.

    A job that drains the stream after each callback sees each period as exactly one micro-batch,
    oldest first. No shuffle is needed, and read parallelism scales with the size of each period.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    source_dir = f"{scratch_dir}/arrived"
    staged = df.withColumn(
        "period", unix_seconds(period_start(time_column, period_seconds))
    )
    writer = staged.write.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)
    writer.partitionBy("period").parquet(staging_dir)
    names = HadoopPath(spark, staging_dir).children()
    periods = sorted(int(name.removeprefix("period=")) for name in names if "=" in name)

    HadoopPath(spark, source_dir).create()
    stream = spark.readStream.schema(df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )

    def emit_batch(period: int) -> DataFrame:
        partition_dir = HadoopPath(spark, f"{staging_dir}/period={period}")
        partition_dir.move_to(HadoopPath(spark, f"{source_dir}/{period}"))
        return stream

    return [partial(emit_batch, period) for period in periods] or [lambda: stream]


@dataclass(frozen=True)
class Archive:
    """Raw input tables, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str
    batch_bytes: int = BATCH_BYTES

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a full table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream, with no ordering guarantee."""
        return stream_parquet(
            self.spark, self.path(table), TABLE_SCHEMAS[table], self.batch_bytes
        )

    def arrivals(
        self, table: str, time_column: str, period_seconds: int = DAY
    ) -> list[Arrival]:
        """Replay a table in time order, with one micro-batch per ``period_seconds`` of data.

        Rows are late only relative to earlier batches, so the period affects how many a job drops.
        """
        return replay(self.read(table), time_column, period_seconds)
