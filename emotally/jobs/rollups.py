"""Hourly and daily rollups of the fine-grained time series."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emotally.functions.times import DAY, HOUR, period_start
from emotally.operators.counts import emote_totals, sum_by_key
from emotally.storage.sinks import Sink

ROLLUP_SCHEMA = "period_start timestamp, channel string, emote string, count bigint"
ROLLUP_TABLES = {"hour": "hourly_emote_counts", "day": "daily_emote_counts"}


def roll_up(counts: DataFrame, sink: Sink, hours: Collection[datetime] = ()) -> None:
    """Overwrite the hourly rollups covered by ``counts`` or starting at ``hours``, and rebuild their days.

    ``counts`` must contain all channel table rows for those hours; an hour with no rows is cleared. Totals
    across all channels have a null channel. Daily rollups are aggregated from the stored hourly table, so
    rerunning one hour preserves the rest of its day.
    """
    hourly = _sum_by_period(counts, "timestamp", HOUR)
    with_totals = hourly.unionByName(
        emote_totals(hourly, ["period_start"]), allowMissingColumns=True
    )
    days = sink.replace_hours(with_totals, ROLLUP_TABLES["hour"], "period_start", hours)

    stored = sink.read_days(
        counts.sparkSession, ROLLUP_TABLES["hour"], ROLLUP_SCHEMA, "period_start", days
    )
    sink.replace_days(
        _sum_by_period(stored, "period_start", DAY),
        ROLLUP_TABLES["day"],
        "period_start",
        days,
    )


def read_rollups(spark: SparkSession, sink: Sink) -> DataFrame:
    """Return the union of the hourly and daily rollups, with a ``grain`` column to distinguish them."""
    hourly, daily = (
        sink.read(spark, table, ROLLUP_SCHEMA).select(lit(grain).alias("grain"), "*")
        for grain, table in ROLLUP_TABLES.items()
    )
    return hourly.union(daily)


def _sum_by_period(counts: DataFrame, time_column: str, seconds: int) -> DataFrame:
    with_period = counts.withColumn("period_start", period_start(time_column, seconds))
    return sum_by_key(["period_start", "channel", "emote"], "count")(with_period)
