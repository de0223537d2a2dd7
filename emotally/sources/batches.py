"""Helpers for ``foreachBatch`` processing with stable micro-batch identifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. Both fields stay the same when the batch is replayed."""

    query_id: str
    number: int

    @property
    def label(self) -> str:
        """A batch label that is unique across checkpoints, so that jobs can share a sink."""
        return f"{self.query_id}-{self.number:012d}"


def for_each_batch(
    writer: DataStreamWriter, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Register ``handler`` to write each micro-batch. After a failure it is called again for that batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query has its own session, so set this here to coalesce small cached results into few files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_id))

    return writer.foreachBatch(process_batch)
