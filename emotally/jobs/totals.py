"""Time series of total counts per emote."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emotally.operators.counts import (
    COUNT_TABLES,
    to_total_records,
    count_totals_by_window,
)
from emotally.storage.sinks import Sink


def write_total_series(
    hits: DataFrame, sink: Sink, seconds: int, table: str = COUNT_TABLES.total
) -> None:
    """Count each emote per window of ``seconds`` and overwrite the days covered by ``hits``."""
    totals = count_totals_by_window(hits, seconds, "timestamp")
    sink.replace_days(to_total_records(totals, f"{seconds}s"), table, "timestamp")
