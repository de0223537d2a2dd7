"""Streaming job that extracts chat from all readers' raw lines and forwards it to a single topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emotally.operators.messages import filter_chat_lines
from emotally.sources.batches import Batch, for_each_batch
from emotally.sources.brokers import Broker, to_records
from emotally.streaming.gate import BatchFilter, with_poll_triggers
from emotally.streaming.job import start_query


def start_forwarding(
    lines_df: DataFrame,
    broker: Broker,
    topic: str,
    folder: str,
    interval: int | None = None,
    daemon: str | None = None,
    batch_filter: BatchFilter | None = None,
) -> StreamingQuery:
    """Publish chat lines unchanged, optionally applying ``batch_filter`` to each batch.

    Records have no key, so a busy channel cannot cause partition skew.
    """
    chat_df = filter_chat_lines(lines_df, daemon)
    if batch_filter is None:
        return start_query(
            broker.publisher(to_records(chat_df, topic)), folder, interval
        )

    def publish(rows: DataFrame, batch: Batch) -> None:
        broker.publish(to_records(batch_filter(rows, batch), topic), batch)

    return start_query(
        for_each_batch(with_poll_triggers(chat_df, batch_filter).writeStream, publish),
        folder,
        interval,
    )
