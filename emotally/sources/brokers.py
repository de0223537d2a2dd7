"""Message brokers between the forwarding and counting jobs: Kafka, or a file-based substitute.

Both implementations produce and consume records with the columns of ``schemas.CHAT_RECORDS_SCHEMA``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, when
from pyspark.sql.streaming import DataStreamWriter

from emotally.errors import SettingsError
from emotally.functions.text import decode_utf8
from emotally.operators.joins import Lookup
from emotally.operators.sequences import row_index_in_partition
from emotally.sources.archive import BATCH_BYTES, stream_parquet
from emotally.sources.batches import Batch, for_each_batch
from emotally.sources.schemas import CHAT_RECORDS_SCHEMA
from emotally.storage.files import HadoopPath
from emotally.storage.ledger import CommitLog
from emotally.storage.versioned import VersionedTable

CHAT_TOPIC = "chat"

Start = Literal["earliest", "latest"] | datetime

_START_OFFSETS_SCHEMA = "partition_no int, start_offset bigint"
_TIME_HEADER = "read_at_micros"


def parse_start(start: str | datetime) -> Start:
    """Parse ``earliest``, ``latest`` or an ISO timestamp. Naive timestamps are treated as UTC."""
    if start in ("earliest", "latest"):
        return start
    try:
        start_time = (
            start if isinstance(start, datetime) else datetime.fromisoformat(start)
        )
    except ValueError:
        raise SettingsError(
            f"Start at 'earliest', 'latest' or a time, not {start!r}."
        ) from None
    return start_time if start_time.tzinfo else start_time.replace(tzinfo=timezone.utc)


def to_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert lines to records with a null key and the raw UTF-8 line as the value."""
    return lines.select(
        lit(topic).alias("topic"),
        "ts",
        lit(None).cast("binary").alias("record_key"),
        col("line").cast("binary").alias("record_value"),
    )


def to_lines(records: DataFrame) -> DataFrame:
    """Return each record's partition, offset, timestamp and decoded line. Null values stay null."""
    line = decode_utf8("record_value").alias("line")
    return records.select("partition_no", "record_offset", "ts", line)


class Broker(Protocol):
    """Interface for reading and publishing records by topic."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records currently in a topic."""

    def subscribe(
        self, spark: SparkSession, topic: str, start: Start, state_dir: str
    ) -> DataFrame:
        """Read a topic as a stream. ``start`` applies only the first time ``state_dir`` is used."""

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for a stream produced by ``to_records``."""

    def publish(self, records: DataFrame, batch: Batch) -> None:
        """Publish one micro-batch of records produced by ``to_records``."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, for example ``kafka.batch.size``,
    ``maxOffsetsPerTrigger`` or ``minPartitions``, which splits a hot partition across tasks.
    Delivery is at-least-once: a partially failed batch is resent. The connector cannot set a record's
    timestamp, so the line's timestamp is sent in a header. Reads fall back to Kafka's timestamp if the
    header is missing.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.read.format(self.connector).options(
            **self._options(subscribe=topic)
        )
        return self._as_records(reader.load())

    def subscribe(
        self, spark: SparkSession, topic: str, start: Start, state_dir: str
    ) -> DataFrame:
        start = parse_start(start)
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        options = self._options(subscribe=topic, **start_options)
        return self._as_records(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        return (
            self._as_wire(records)
            .writeStream.format(self.connector)
            .options(**self._options())
        )

    def publish(self, records: DataFrame, batch: Batch) -> None:
        self._as_wire(records).write.format(self.connector).options(
            **self._options()
        ).mode("append").save()

    def _options(self, **overrides: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **self.options,
            **overrides,
        }

    @staticmethod
    def _as_wire(records: DataFrame) -> DataFrame:
        headers = f"array(struct('{_TIME_HEADER}' AS key, binary(string(unix_micros(ts))) AS value))"
        return records.selectExpr(
            "topic", "record_key key", "record_value value", f"{headers} headers"
        )

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        header = (
            f"get(filter(headers, header -> header.key = '{_TIME_HEADER}'), 0).value"
        )
        return kafka_df.selectExpr(
            "offset AS record_offset",
            "topic",
            "partition AS partition_no",
            f"coalesce(timestamp_micros(try_cast(string({header}) AS bigint)), timestamp) AS ts",
            "key AS record_key",
            "value AS record_value",
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files. A single rename commits each batch, so publishing is exactly-once.

    Each task writes to the partition matching its Spark partition ID and assigns consecutive offsets
    within it. Concurrent publishers are not supported.
    """

    path: str
    batch_bytes: int = BATCH_BYTES
    _ledgers: dict[str, CommitLog] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        records = spark.read.schema(CHAT_RECORDS_SCHEMA).parquet(
            self._folder(spark), recursiveFileLookup=True
        )
        return records.filter(col("topic") == topic)

    def subscribe(
        self, spark: SparkSession, topic: str, start: Start, state_dir: str
    ) -> DataFrame:
        records = stream_parquet(
            spark, self._folder(spark), CHAT_RECORDS_SCHEMA, self.batch_bytes
        )
        records = records.filter(col("topic") == topic)
        offsets = self._first_offsets(spark, topic, parse_start(start), state_dir)
        if offsets is None:
            return records
        return (
            Lookup.of(offsets)
            .join(records, ["partition_no"], "left")
            .filter("start_offset IS NULL OR record_offset >= start_offset")
            .select(*records.columns)
        )

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(records.writeStream, self.publish)

    def publish(self, records: DataFrame, batch: Batch) -> None:
        spark = records.sparkSession
        batch_path = HadoopPath(spark, f"{self.path}/{batch.label}")
        if batch_path.exists():
            return
        commit_log = self._ledgers.setdefault(
            batch.query_id, CommitLog(spark, f"{self.path}/_offsets")
        )
        end_offsets = commit_log.read() or []
        base_offset = expr(
            f"coalesce(get(array({', '.join(map(str, end_offsets))}), spark_partition_id()), 0L)"
        )
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        position = {
            "partition_no": spark_partition_id(),
            "record_offset": base_offset + row_index_in_partition(),
        }
        records.withColumns(position).write.parquet(staging_dir)

        # Reserve the offsets before the records become visible, so a failure in between only leaves a gap.
        counts_df = (
            spark.read.schema(CHAT_RECORDS_SCHEMA)
            .parquet(staging_dir)
            .groupBy("partition_no")
            .count()
        )
        for partition, count in counts_df.collect():
            end_offsets += [0] * (partition + 1 - len(end_offsets))
            end_offsets[partition] += count
        commit_log.write(commit_log.next_version(), end_offsets)
        HadoopPath(spark, staging_dir).move_to(batch_path)

    def _folder(self, spark: SparkSession) -> str:
        """Return the broker directory, creating it on first use like an auto-created Kafka topic."""
        if not HadoopPath(spark, self.path).exists():
            HadoopPath(spark, self.path).create()
        return self.path

    def _first_offsets(
        self, spark: SparkSession, topic: str, start: Start, state_dir: str
    ) -> DataFrame | None:
        """Return the starting offsets, saved in ``state_dir`` on first use, or None for ``earliest``."""
        offsets_table = VersionedTable(
            spark, f"{state_dir}/offsets", _START_OFFSETS_SCHEMA, ["partition_no"]
        )
        if not offsets_table.exists():
            earliest_marker = HadoopPath(spark, f"{state_dir}/earliest")
            if start == "earliest" or earliest_marker.exists():
                earliest_marker.create()
                return None
            offsets_table.replace(find_start_offsets(self.read(spark, topic), start), 0)
        return offsets_table.read()


def find_start_offsets(
    records: DataFrame, start: Literal["latest"] | datetime
) -> DataFrame:
    """Return each partition's first offset at or after the ``start`` timestamp, or else its end offset."""
    offset = F.max("record_offset") + 1
    if isinstance(start, datetime):
        offset = coalesce(F.min(when(col("ts") >= start, col("record_offset"))), offset)
    return records.groupBy("partition_no").agg(offset.alias("start_offset"))
