"""Streaming job that counts the emotes in each micro-batch, per channel and overall."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from emotally.functions.times import period_start
from emotally.operators.counts import (
    COUNT_TABLES,
    CountTables,
    channel_counts,
    to_channel_records,
    emote_totals,
    sum_by_key,
    to_total_records,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import REJECTED_TABLE, rejected_lines, split_lines
from emotally.sources.batches import Batch
from emotally.sources.brokers import Broker, Start, to_lines
from emotally.storage.scratch import cached
from emotally.storage.sinks import BatchWriter, FileSink
from emotally.storage.versioned import VersionedTable
from emotally.streaming.gate import BatchFilter, with_poll_triggers
from emotally.streaming.job import StreamJob

PROGRESS_SCHEMA = "partition_no int, start_offset bigint, next_offset bigint, records bigint, hits bigint"


@dataclass(frozen=True)
class CountingOptions:
    """Configuration for ``CountingJob``.

    Without a ``window``, every row gets the batch timestamp. With one, each row gets the start of the
    ``window``-second tumbling window containing its ``time_column``, and consumers must sum the rows
    that different batches wrote for the same window. ``gate`` filters messages before they are counted.
    ``strict`` fails the job on a malformed line.
    """

    window: int | None = None
    time_column: str = "ts"
    gate: BatchFilter | None = None
    tables: CountTables = COUNT_TABLES
    random_ids: bool = False
    strict: bool = False


class CountingJob(StreamJob):
    """Counts each batch independently and appends to the channel table, then the total table.

    Each batch is read from the source once. The dictionary is fixed for the lifetime of the job.
    Malformed lines are quarantined in the job's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        sink: BatchWriter,
        options: CountingOptions | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.dictionary = dictionary
        self.sink = sink
        self.options = options or CountingOptions()
        self._quarantine = FileSink(folder)

    def subscribe(
        self,
        broker: Broker,
        topic: str,
        start: Start = "earliest",
        interval: int | None = None,
    ) -> StreamingQuery:
        """Start counting emotes from a topic. On restart, stored offsets take precedence over ``start``."""
        records_df = broker.subscribe(self.spark, topic, start, f"{self.folder}/start")
        return self.start(to_lines(records_df), interval)

    def rejected(self) -> DataFrame:
        """Return the lines quarantined so far, with their rejection reasons."""
        schema = "ts timestamp, line string, reason string"
        return self._quarantine.read(self.spark, REJECTED_TABLE, schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        stream = with_poll_triggers(stream, self.options.gate)
        if self.options.window is None:
            # In a streaming plan this is the checkpointed batch timestamp, so it is stable across replays.
            return stream.withColumn("timestamp", current_timestamp())
        window_start = period_start(self.options.time_column, self.options.window)
        return stream.withColumn("timestamp", window_start)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            self._quarantine(rejected_lines(rows), REJECTED_TABLE, batch.label)
            messages_df = split_lines(rows, self.options.strict).drop("line", "sender")
            if self.options.gate:
                messages_df = self.options.gate(messages_df, batch)
            self._count(rows, messages_df, batch)

    def _count(self, rows: DataFrame, messages_df: DataFrame, batch: Batch) -> None:
        self._append(self._counts(messages_df, ["timestamp"]), batch)

    def _counts(self, messages_df: DataFrame, by: list[str]) -> DataFrame:
        return self.dictionary.hits(messages_df, tally=partial(channel_counts, by=by))

    def _append(self, counts_df: DataFrame, batch: Batch) -> None:
        tables = self.options.tables
        id_seed = None if self.options.random_ids else batch.label
        with cached(counts_df):
            totals_df = emote_totals(counts_df, ["timestamp"])
            self.sink(
                to_channel_records(counts_df, id_seed), tables.channel, batch.label
            )
            self.sink(to_total_records(totals_df, id_seed), tables.total, batch.label)


class CountingJobWithProgress(CountingJob):
    """A counting job that also records its offsets for each topic partition in ``progress``."""

    @cached_property
    def progress(self) -> VersionedTable:
        """The consumed offset range, record count and hit count for each partition."""
        return self._table("progress", PROGRESS_SCHEMA, ["partition_no"])

    def _count(self, rows: DataFrame, messages_df: DataFrame, batch: Batch) -> None:
        with cached(
            self._counts(messages_df, ["partition_no", "timestamp"])
        ) as counts_df:
            self._append(
                sum_by_key(["timestamp", "channel", "emote"], "count")(counts_df), batch
            )
            offsets_df = rows.selectExpr(
                "partition_no",
                "record_offset AS start_offset",
                "record_offset + 1 AS next_offset",
                "1 AS records",
                "0 AS hits",
            )
            hits_df = counts_df.selectExpr("partition_no", "count AS hits")
            batch_progress_df = _merge_progress(
                offsets_df.unionByName(hits_df, allowMissingColumns=True)
            )
            self.progress.merge(batch_progress_df, batch.number, _merge_progress)


def _merge_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition_no").agg(
        F.min("start_offset").alias("start_offset"),
        F.max("next_offset").alias("next_offset"),
        F.sum("records").alias("records"),
        F.sum("hits").alias("hits"),
    )
