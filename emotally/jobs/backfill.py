"""Backfill the count tables from archived chat."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    current_timestamp,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from emotally.errors import InconsistentTotalsError
from emotally.functions.lines import can_split
from emotally.functions.text import split_on_spaces
from emotally.functions.times import (
    DAY,
    MINUTE,
    list_days,
    in_date_range,
    period_start,
    utc_day,
)
from emotally.operators.counts import (
    CHANNEL_RECORDS_SCHEMA,
    COUNT_TABLES,
    TOTAL_RECORDS_SCHEMA,
    CountTables,
    channel_counts,
    to_channel_records,
    emote_totals,
    to_total_records,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import (
    REJECTED_TABLE,
    filter_chat_lines,
    rejected_lines,
    split_all,
)
from emotally.storage.scratch import materialize_to_parquet
from emotally.storage.sinks import Sink

_REJECTED_LINE_SENTINEL = " "


def backfill_counts(
    lines: DataFrame,
    dictionary: Dictionary,
    sink: Sink,
    first_day: date,
    last_day: date,
    window_seconds: int = MINUTE,
    tables: CountTables = COUNT_TABLES,
    quarantine: Sink | None = None,
) -> None:
    """Recompute and overwrite both count tables for the UTC days from ``first_day`` to ``last_day``.

    Other days are unchanged. Unparseable lines are written to ``quarantine``, which defaults to
    ``sink``. Raises ``InconsistentTotalsError`` if the tables do not reconcile after the write.
    """
    if window_seconds <= 0 or DAY % window_seconds:
        raise ValueError(
            f"A day must divide into whole windows, which {window_seconds} s does not do."
        )
    spark = lines.sparkSession
    days = list_days(first_day, last_day)
    series = f"{window_seconds}s"

    counts, rejected = _compute_counts_and_rejects(
        filter_chat_lines(lines.filter(in_date_range("ts", first_day, last_day))),
        dictionary,
        window_seconds,
    )
    (quarantine or sink).replace_days(rejected, REJECTED_TABLE, "ts", days)
    sink.replace_days(
        to_channel_records(counts, series), tables.channel, "timestamp", days
    )

    stored_counts = sink.read_days(
        spark, tables.channel, CHANNEL_RECORDS_SCHEMA, "timestamp", days
    )
    totals = to_total_records(emote_totals(stored_counts, ["timestamp"]), series)
    sink.replace_days(totals, tables.total, "timestamp", days)
    check_totals(spark, sink, days, tables)


def _compute_counts_and_rejects(
    chat_lines: DataFrame, dictionary: Dictionary, window_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the windowed counts and the unparseable lines using a single scan.

    Each unparseable line passes through the aggregation under a unique grouping key, as one
    occurrence of a sentinel code that cannot match a real token.
    """
    rejected_key = struct(struct("*").alias("line"), monotonically_increasing_id())
    flagged_lines = chat_lines.select(
        "ts", "line", when(~can_split("line"), rejected_key).alias("rejected")
    )
    token_array = when(isnull("rejected"), split_on_spaces("message")).otherwise(
        array(lit(_REJECTED_LINE_SENTINEL))
    )
    tokens = split_all(flagged_lines).select(
        period_start("ts", window_seconds).alias("timestamp"),
        "rejected",
        "channel",
        explode(token_array).alias("emote"),
    )
    hits = dictionary.plus(_REJECTED_LINE_SENTINEL).keep(tokens, "emote")
    counts = materialize_to_parquet(channel_counts(hits, ["timestamp", "rejected"]))
    invalid_lines = counts.filter("rejected IS NOT NULL").select("rejected.line.*")
    return counts.filter("rejected IS NULL").drop("rejected"), rejected_lines(
        invalid_lines
    )


def check_totals(
    spark: SparkSession,
    sink: Sink,
    days: list[date],
    tables: CountTables = COUNT_TABLES,
) -> None:
    """Raise if any stored total for ``days`` differs from the sum of its stored channel counts."""
    counts = sink.read_days(
        spark, tables.channel, CHANNEL_RECORDS_SCHEMA, "timestamp", days
    )
    totals = sink.read_days(
        spark, tables.total, TOTAL_RECORDS_SCHEMA, "timestamp", days
    )
    signed_counts = counts.select("timestamp", "emote", "count").union(
        totals.selectExpr("timestamp", "emote", "-count")
    )
    for row in emote_totals(signed_counts, ["timestamp"]).filter("count != 0").take(1):
        raise InconsistentTotalsError(
            f"The total of {row.emote!r} at {row.timestamp} is off by {-row['count']}."
        )


def get_date_range(lines: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest UTC dates in ``lines``. Both default to today if it is empty."""
    days = (
        utc_day(coalesce(agg_func("ts"), current_timestamp()))
        for agg_func in (F.min, F.max)
    )
    return tuple(lines.agg(*days).first())
