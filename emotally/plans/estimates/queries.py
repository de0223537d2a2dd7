"""Approximate queries backed by sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emotally.analytics import sketches
from emotally.functions.times import DAY, HOUR
from emotally.operators.catalog import aggregate_catalog_codes, decode_slices
from emotally.plans.inputs import Inputs
from emotally.storage.scratch import create_scratch_dir
from emotally.storage.sinks import FileSink


def approx_emote_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each emote's distinct senders per hour and day from stored hourly sketches."""
    sink = FileSink(create_scratch_dir(spark, "sketches"))
    table = "hourly_reach"
    sink.replace_hours(
        sketches.build_reach_sketches(Inputs(spark, data_dir).hits),
        table,
        "period_start",
    )
    stored_sketches = sink.read(spark, table, sketches.REACH_SKETCH_SCHEMA)
    hourly_reach, daily_reach = (
        sketches.estimate_reach(stored_sketches, seconds).select(
            lit(grain).alias("grain"), "*"
        )
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    )
    return hourly_reach.union(daily_reach)


def heavy_hitter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter tokens without keeping a count for every token."""
    inputs = Inputs(spark, data_dir)
    return sketches.find_heavy_hitters(inputs.messages, inputs.dictionary)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles, to help tune the batch interval and watermark delay."""
    return sketches.estimate_lag_quantiles(Inputs(spark, data_dir).read("chat_lines"))


def approx_catalog_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalogue code's past usage from a stored, dictionary-independent Count-Min sketch."""
    inputs = Inputs(spark, data_dir)
    sketch = sketches.CountMinSketch()
    sink = FileSink(create_scratch_dir(spark, "sketches"))
    table = "token_sketch"
    sink(sketch.summarise(inputs.messages), table, "archive")
    codes = aggregate_catalog_codes(decode_slices(inputs.read("catalog_responses")))
    return sketch.estimate(sink.read(spark, table, sketches.TOKEN_SKETCH_SCHEMA), codes)
