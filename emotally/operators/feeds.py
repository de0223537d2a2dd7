"""Chat reader health checks, ordered by ``seq`` because reader clocks are unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from emotally.functions.text import normalize_channel
from emotally.operators.joins import hint_sort_merge
from emotally.operators.sequences import OrderedRows

READER_KEYS = ["collector_id", "channel"]

_BLOCK_BITS = 16


def current_checks(checks: DataFrame) -> DataFrame:
    """Return each reader's latest check by ``seq``. On a stream, use the update output mode."""
    return checks.groupBy(
        "collector_id", normalize_channel("feed").alias("channel")
    ).agg(
        F.max("seq").alias("seq"),
        max_by("ts", "seq").alias("ts"),
        max_by("is_done", "seq").alias("is_done"),
    )


def dead_feeds(latest_checks: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the tracked channels whose reader has stopped. Idle or unchecked readers do not count as dead."""
    stopped = latest_checks.filter("is_done").select(*READER_KEYS, "seq", "ts")
    return stopped.join(
        hint_sort_merge(tracked.select(*READER_KEYS)), READER_KEYS, "left_semi"
    )


def find_feed_outages(checks: DataFrame) -> DataFrame:
    """Return each run of consecutive failed checks for a reader, and when it was next seen running.

    Failed checks are grouped into outages by the next healthy check that follows them.
    """
    deduplicated = checks.distinct().withColumns(
        {"channel": normalize_channel("feed"), "countdown": bitwise_not("seq")}
    )
    reverse_order = OrderedRows(
        READER_KEYS, ["countdown"], shiftright("countdown", _BLOCK_BITS)
    )
    healthy_check = when(~col("is_done"), struct("countdown", "ts"))
    return (
        reverse_order.with_max_before(deduplicated, revival=healthy_check)
        .filter("is_done")
        .groupBy(*READER_KEYS, "revival")
        .agg(
            F.min("seq").alias("first_seq"),
            min_by("ts", "seq").alias("down_at"),
            col("revival.ts").alias("revived_at"),
            count("*").alias("checks"),
        )
        .drop("revival")
    )
