"""Forecast each channel's emote volume one window ahead."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from emotally.functions.times import MINUTE
from emotally.models.features import fit_linear
from emotally.operators.joins import Lookup
from emotally.storage.scratch import checkpoint_with_aggregates, empty_dataframe

FORECASTS_SCHEMA = (
    "channel string, window_start timestamp, actual bigint, forecast double"
)

_LOOKBACK_WINDOWS = (1, 3, 6, 12)
_WEIGHT_WITHOUT_HISTORY = 1e-6


def forecast_volume(
    hits: DataFrame,
    window_seconds: int = 10 * MINUTE,
    test_windows: int = 6,
    min_hits: int = 20,
) -> DataFrame:
    """Return forecast and actual hits in the last ``test_windows`` windows for previously active channels.

    A single linear model for all channels predicts the log count from its moving averages over recent
    windows. It is trained on the windows before the test period, and each forecast uses only earlier counts.
    Only training windows with a hit in them or in their lookback period get their own row. The rest are
    all zeros and are collapsed into one weighted row.
    """
    window = floor(unix_seconds("ts") / window_seconds).alias("window")
    counts, bounds = checkpoint_with_aggregates(
        hits.groupBy("channel", window).count(),
        first=F.min("window"),
        last=F.max("window"),
    )
    first_window = bounds["first"] or 0
    last_window = bounds["last"] or 0
    is_train = col("window") <= last_window - test_windows
    totals = (
        counts.filter(is_train).groupBy("channel").agg(F.sum("count").alias("hits"))
    )
    active_channels = Lookup.of(
        totals.filter(col("hits") >= min_hits).select("channel")
    )
    if not active_channels.count:
        return empty_dataframe(hits.sparkSession, FORECASTS_SCHEMA)

    test_window_ids = explode(
        sequence(lit(last_window - test_windows + 1), lit(last_window))
    )
    lags = sequence(
        lit(0), least(lit(_LOOKBACK_WINDOWS[-1]), last_window - col("window"))
    )
    lagged_counts = (
        active_channels.join(counts, ["channel"], "left_semi")
        .withColumn("age", explode(lags))
        .selectExpr("channel", "window + age AS window", "age", "count")
        .union(active_channels.rows.select("channel", test_window_ids, lit(0), lit(0)))
    )
    means = {
        f"mean_of_{lookback}": expr(
            f"sum(if(age BETWEEN 1 AND {lookback}, log1p(count), 0))"
        )
        / least(lit(lookback), greatest(col("window") - first_window, lit(1)))
        for lookback in _LOOKBACK_WINDOWS
    }
    weight = when(col("window") > first_window, 1.0).otherwise(_WEIGHT_WITHOUT_HISTORY)
    examples, stats = checkpoint_with_aggregates(
        lagged_counts.groupBy("channel", "window")
        .agg(
            expr("sum(if(age = 0, count, 0)) AS actual"),
            *(means[name].alias(name) for name in means),
        )
        .withColumns({"label": log1p("actual"), "weight": weight}),
        with_history=count_if(is_train & (col("window") > first_window)),
    )
    num_zero_rows = (
        active_channels.count * (last_window - test_windows - first_window)
        - stats["with_history"]
    )
    zero_row_df = hits.sparkSession.sql(
        f"SELECT {num_zero_rows}D, {', '.join(['0D'] * (1 + len(means)))}"
    )
    train_df = (
        examples.filter(is_train).select("weight", "label", *means).union(zero_row_df)
    )

    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    log_forecast = fit_linear(estimator, train_df, list(means))
    return examples.filter(~is_train).select(
        "channel",
        timestamp_seconds(col("window") * window_seconds).alias("window_start"),
        "actual",
        expm1(greatest(log_forecast, lit(0.0))).alias("forecast"),
    )
