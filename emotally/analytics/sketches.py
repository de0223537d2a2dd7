"""Approximate aggregations using sketches whose size is bounded regardless of chat volume."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
    zeroifnull,
)

from emotally.functions.times import HOUR, period_start, seconds_between
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import hint_sort_merge
from emotally.operators.messages import tokenize, filter_known_senders

REACH_SKETCH_SCHEMA = (
    "period_start timestamp, emote string, count bigint, sketch binary"
)
TOKEN_SKETCH_SCHEMA = "cell bigint, count bigint"


def build_reach_sketches(hits: DataFrame, precision: int = 13) -> DataFrame:
    """Count hits with a known sender and build a HyperLogLog sketch of those senders per hour and emote.

    A sketch takes at most ``2 ** precision`` bytes. The default has a relative error of about 1%.
    """
    return (
        filter_known_senders(hits)
        .groupBy(period_start("ts", HOUR).alias("period_start"), "emote")
        .agg(
            count("*").alias("count"),
            hll_sketch_agg("sender", precision).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame, period_seconds: int) -> DataFrame:
    """Merge hourly sketches to sum hits and estimate distinct senders per emote and period of whole hours."""
    approx_senders = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(
        period_start("period_start", period_seconds).alias("period_start"), "emote"
    ).agg(F.sum("count").alias("count"), approx_senders.alias("senders"))


def find_heavy_hitters(
    messages: DataFrame,
    dictionary: Dictionary,
    min_share: float = 0.002,
    max_error: float = 0.001,
) -> DataFrame:
    """Find tokens that make up at least ``min_share`` of an hour's tokens, using a frequent-items sketch.

    There are no false negatives, and no token below ``min_share - max_error`` is returned. The error of
    each ``estimate`` is less than ``max_error`` times the hour's token count.
    """
    if not 0 < max_error < min_share:
        raise ValueError("The error must be positive and smaller than the share.")
    # The sketch's error is at most 3.5 / max_items_tracked, so this keeps it under half of max_error.
    max_items_tracked = math.ceil(8 / max_error)
    top_k = min(math.ceil(1 / (min_share - max_error)), max_items_tracked)
    heavy_hitters = (
        tokenize(
            messages.select(period_start("ts", HOUR).alias("hour_start"), "message")
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("tokens"),
            expr(f"approx_top_k(token, {top_k}, {max_items_tracked}) top"),
        )
        .select("hour_start", "tokens", inline("top").alias("token", "estimate"))
        .filter(col("estimate") >= col("tokens") * (min_share - max_error / 2))
    )
    return dictionary.flag(heavy_hitters.drop("tokens"), "token")


def estimate_lag_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate hourly percentiles of ingestion lag: the seconds between reading and storing a line."""
    lag = seconds_between("ts", "landed_at")
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "lags"))
    return (
        lines.groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("lines"), quantiles.alias("lags"))
        .select("hour_start", "lines", by_percentile.alias("percentile", "lag_seconds"))
        .select("hour_start", "percentile", "lines", "lag_seconds")
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of tokens, stored as a table of at most ``depth * width`` cells.

    It never underestimates. The probability of overestimating by more than a fraction ``e`` of the total
    token count is below ``(1 / (e * width)) ** depth``: by default 1 in 400 for ``e = 0.00002``.
    Sketches with the same width and depth can be merged by summing their cells.
    """

    width: int = 2**20
    depth: int = 2

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Build the sketch from all tokens in ``messages`` and return its non-empty cells."""
        return (
            tokenize(messages)
            .select(self._cells(xxhash64("token")))
            .groupBy("cell")
            .count()
        )

    def estimate(self, sketch: DataFrame, codes: DataFrame) -> DataFrame:
        """Return a count ``estimate`` for each distinct ``code``, with the exact total of ``tokens``."""
        (total_tokens,) = (
            sketch.filter(col("cell") < self.width).agg(F.sum("count")).first()
        )
        return (
            codes.select("code", self._cells(xxhash64("code")))
            .join(hint_sort_merge(sketch), "cell", "left")
            .groupBy("code")
            .agg(F.min(zeroifnull("count")).alias("estimate"))
            .withColumn("tokens", lit(total_tokens or 0).cast("long"))
        )

    def _cells(self, token_hash: Column) -> Column:
        cells = [
            row * self.width + pmod(xxhash64(lit(row), token_hash), lit(self.width))
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")
