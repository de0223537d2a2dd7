"""Chat capture coverage per channel, used to distinguish data gaps and double counting from real changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from emotally.functions.times import HOUR, MICROS_PER_SECOND, period_starts, add_seconds
from emotally.operators.counts import sum_by_key
from emotally.operators.feeds import READER_KEYS, find_feed_outages
from emotally.operators.periods import order_by_time, to_period_deltas
from emotally.operators.roster import roster_intervals
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates


def compute_hourly_coverage(polls: DataFrame, health_checks: DataFrame) -> DataFrame:
    """Compute the seconds per hour that each channel was tracked, read, and read by multiple collectors.

    A collector reads a channel while it tracks the channel and its reader is up. A reader with no
    ``health_checks`` is assumed to be up. Tracking ends at the latest poll, even if that poll is unusable.
    Hours with no tracked time are omitted.

    Uses a sweep line to avoid range joins: intervals become +1/-1 deltas, which are summed in time order
    per reader and then per channel. Only the final intervals are split into hours.
    """
    by_channel = _with_running_totals(
        _get_collector_state_deltas(polls, health_checks),
        ["channel"],
        "tracking",
        "reading",
    )
    intervals = (
        order_by_time(["channel"], "ts")
        .with_next(
            by_channel.select("channel", "ts", "tracking_level", "reading_level"), "ts"
        )
        .filter("tracking_level > 0")
        .withColumn("hour_start", explode(period_starts("ts", "next.ts", HOUR)))
        .filter("hour_start < next.ts")
    )
    start = greatest("ts", "hour_start")
    end = least("next.ts", add_seconds("hour_start", HOUR))
    micros = unix_micros(end) - unix_micros(start)

    def sum_covered_seconds(min_readers: int) -> Column:
        return (
            F.sum(when(col("reading_level") >= min_readers, micros).otherwise(0))
            / MICROS_PER_SECOND
        )

    return intervals.groupBy("channel", "hour_start").agg(
        sum_covered_seconds(0).alias("tracked_seconds"),
        sum_covered_seconds(1).alias("read_seconds"),
        sum_covered_seconds(2).alias("doubled_seconds"),
    )


def _get_collector_state_deltas(
    polls: DataFrame, health_checks: DataFrame
) -> DataFrame:
    """Return each ``ts`` when a collector starts (1) or stops (-1) ``tracking`` or ``reading`` a channel."""
    polls, stats = checkpoint_with_aggregates(
        polls, newest=F.max(unix_micros("snapshot_ts"))
    )
    latest_poll_ts = timestamp_micros(lit(stats["newest"]).cast("long"))
    tracked = roster_intervals(polls).withColumn(
        "valid_to", coalesce("valid_to", latest_poll_ts)
    )
    outages = (
        find_feed_outages(health_checks)
        .filter("revived_at IS NULL OR down_at < revived_at")
        .withColumnsRenamed({"down_at": "valid_from", "revived_at": "valid_to"})
    )
    tracking_deltas = to_period_deltas(tracked, READER_KEYS).selectExpr(
        *READER_KEYS, "ts", "step AS tracking", "0 AS down"
    )
    outage_deltas = to_period_deltas(outages, READER_KEYS).selectExpr(
        *READER_KEYS, "ts", "0 AS tracking", "step AS down"
    )
    is_reading = "int(tracking_level > 0 AND down_level = 0)"
    was_reading = "int(tracking_level - tracking > 0 AND down_level - down = 0)"
    running_totals = _with_running_totals(
        tracking_deltas.union(outage_deltas), READER_KEYS, "tracking", "down"
    )
    return running_totals.selectExpr(
        "channel", "ts", "tracking", f"{is_reading} - {was_reading} AS reading"
    )


def _with_running_totals(
    deltas: DataFrame, keys: Sequence[str], *delta_cols: str
) -> DataFrame:
    """Return the net deltas per key and ``ts``, with each inclusive running total in ``<name>_level``."""
    has_change = " OR ".join(f"{name} != 0" for name in delta_cols)
    net_deltas = checkpoint(
        sum_by_key([*keys, "ts"], *delta_cols)(deltas).filter(has_change)
    )
    sum_exprs = {f"{name}_level": col(name) for name in delta_cols}
    prior_totals = order_by_time(keys, "ts").with_sum_before(net_deltas, **sum_exprs)
    return prior_totals.withColumns(
        {name: col(name) + delta for name, delta in sum_exprs.items()}
    )
