"""Per-channel and total emote counts, and their conversion to output table records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros

from emotally.functions.ids import stable_uuid
from emotally.functions.times import period_start
from emotally.operators.joins import Lookup
from emotally.storage.scratch import checkpoint

CHANNEL_RECORDS_SCHEMA = (
    "id string, emote string, channel string, count bigint, timestamp timestamp"
)
TOTAL_RECORDS_SCHEMA = "id string, emote string, count bigint, timestamp timestamp"


@dataclass(frozen=True)
class CountTables:
    """Names of the count tables in a sink."""

    channel: str = "channel_emote_occurrences"
    total: str = "emote_occurrences"


COUNT_TABLES = CountTables()


def channel_counts(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences (not messages) per channel, emote and any extra columns in ``by``.

    Partial aggregation before the shuffle prevents skew from busy channels and emotes.
    """
    return hits.groupBy(*by, "channel", "emote").count()


def windowed_counts(
    hits: DataFrame, window_seconds: int, window_col: str = "window_start"
) -> DataFrame:
    """Compute ``channel_counts`` per tumbling window of ``ts``."""
    return channel_counts(
        hits.withColumn(window_col, period_start("ts", window_seconds)), [window_col]
    )


def count_totals_by_window(
    hits: DataFrame, window_seconds: int, window_col: str = "window_start"
) -> DataFrame:
    """Count occurrences per tumbling window and emote. Use when per-channel counts are not needed."""
    return hits.groupBy(
        period_start("ts", window_seconds).alias(window_col), "emote"
    ).count()


def emote_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the per-channel counts for each emote."""
    return sum_by_key([*by, "emote"], "count")(counts)


def sum_by_key(keys: Sequence[str], *columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that sums ``columns`` per key."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def join_totals(
    counts: DataFrame,
    totals: DataFrame,
    total_col: str = "emote_total",
    costly: bool = False,
) -> DataFrame:
    """Left join ``totals`` to ``counts``, adding its ``count`` as ``total_col``. Its other columns are the keys.

    If ``totals`` is too large to broadcast, ``counts`` is read twice. Set ``costly`` to checkpoint it first
    in that case.
    """
    join_keys = [column for column in totals.columns if column != "count"]
    lookup = Lookup.of(totals.withColumnRenamed("count", total_col))
    return lookup.join(
        checkpoint(counts) if costly and not lookup.fits else counts, join_keys, "left"
    )


def to_channel_records(counts: DataFrame, series: str | None) -> DataFrame:
    """Convert counts with a ``timestamp`` column to channel table records.

    ``series`` is the id namespace, such as a batch or an interval length. Row ids are deterministic
    within a series, and random if ``series`` is None.
    """
    return _to_records(counts, series, ["emote", "channel"])


def to_total_records(totals: DataFrame, series: str | None) -> DataFrame:
    """Convert totals to total table records; see ``to_channel_records``."""
    return _to_records(totals, series, ["emote"])


def _to_records(counts: DataFrame, series: str | None, keys: list[str]) -> DataFrame:
    if series is None:
        row_id = expr("uuid()")
    else:
        row_id = stable_uuid(
            lit(series), unix_micros("timestamp").cast("string"), *keys
        )
    return counts.select(row_id.alias("id"), *keys, "count", "timestamp")
