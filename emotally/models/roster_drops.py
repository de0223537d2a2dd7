"""Predict which tracked channels leave the roster at the next poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, unix_micros

from emotally.functions.times import HOUR, MICROS_PER_SECOND
from emotally.models.features import add_logistic_scores
from emotally.operators.listings import SNAPSHOT_KEYS
from emotally.operators.periods import order_by_time
from emotally.storage.scratch import checkpoint_with_aggregates

_FEATURES = {
    "headroom": "ln(size(channels) - pos)",
    "earlier_headroom": "if(earlier_rank > 0, ln(size(previous.channels) + 1 - earlier_rank), 0)",
    "newcomer": "if(earlier_rank > 0, 0, 1)",
}


def predict_drop_probabilities(
    polls: DataFrame, holdout_seconds: int = HOUR
) -> DataFrame:
    """Return the outcome and predicted drop probability of each roster entry in the last ``holdout_seconds``.

    Fits a logistic regression on a channel's distance from the bottom of the roster in the current and
    previous polls. Training uses only outcomes known before the holdout, aggregated into one weighted row
    per distinct example.
    """
    timeline = order_by_time(["collector_id"], "snapshot_ts")
    with_adjacent = timeline.with_previous(polls.filter("usable"), "channels")
    with_adjacent, stats = checkpoint_with_aggregates(
        timeline.with_next(with_adjacent, "snapshot_ts", "channels"),
        cutoff=F.max(unix_micros("snapshot_ts")) - holdout_seconds * MICROS_PER_SECOND,
    )
    examples = (
        with_adjacent.filter("size(next.channels) > 0")
        .select("*", posexplode("channels").alias("pos", "channel"))
        .withColumn("earlier_rank", expr("array_position(previous.channels, channel)"))
        .withColumn("dropped", expr("NOT array_contains(next.channels, channel)"))
        .withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
    )
    training = (
        examples.filter(unix_micros("next.snapshot_ts") < stats["cutoff"])
        .groupBy(*_FEATURES, col("dropped").alias("label"))
        .agg(count("*").alias("weight"))
    )
    holdout = examples.filter(unix_micros("snapshot_ts") >= stats["cutoff"])
    scored = add_logistic_scores(
        training, holdout, list(_FEATURES), "probability", regularisation=1e-4
    )
    return scored.select(*SNAPSHOT_KEYS, "channel", "dropped", "probability")
