"""Base class and query lifecycle helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emotally.sources.batches import Batch, for_each_batch
from emotally.storage.versioned import VersionedTable


def start_query(
    writer: DataStreamWriter, folder: str, interval: int | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``folder``.

    The query triggers every ``interval`` seconds until stopped. Without an interval, it processes all
    available data and terminates.
    """
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval} seconds")
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the context exits, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()


def run_chained_queries(
    start_fns: Sequence[Callable[[], StreamingQuery]], once: bool
) -> None:
    """Run a chain of queries in which each consumes the output of the previous one.

    The queries run concurrently until one terminates. With ``once``, each runs to completion in order.
    """
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(stack.enter_context(stopping(start_fn())))
            if once:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass


class StreamJob(ABC):
    """Base class for jobs that process one micro-batch at a time.

    ``folder`` contains the job's checkpoint and tables, which must be kept together. Starting a job on
    the same folder resumes from that checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Columns and rows dropped here are never read."""
        return stream

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> None:
        """Process one micro-batch and write its results. The same batch is retried after a failure."""

    def start(self, stream: DataFrame, interval: int | None = None) -> StreamingQuery:
        """Start consuming ``stream``. See ``start_query`` for the meaning of ``interval``."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return start_query(for_each_batch(writer, self.process), self.folder, interval)

    def drain(self, stream: DataFrame) -> None:
        """Process all data currently available on ``stream``, blocking until done."""
        self.start(stream).awaitTermination()

    @contextmanager
    def _meanwhile(self, *writes: Callable[[], object]) -> Iterator[None]:
        """Run writes in background threads and wait for them on exit. The block must not depend on them."""
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
            yield
            for future in futures:
                future.result()

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, time_column
        )
