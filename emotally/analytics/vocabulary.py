"""Exact token frequencies for chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    posexplode_outer,
    sort_array,
)

from emotally.functions.text import tokens
from emotally.operators.dictionary import Dictionary


def vocabulary(messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count occurrences, messages and channels per token, and flag the tokens that are emotes."""
    # Sorting makes duplicate tokens adjacent, so each message counts once per token without a row ID.
    is_first_occurrence = ~col("token").eqNullSafe(get("sorted", col("place") - 1))
    counts = (
        messages.select("channel", sort_array(tokens("message")).alias("sorted"))
        .select("*", posexplode_outer("sorted").alias("place", "token"))
        .groupBy("token", "channel")
        .agg(count("*").alias("count"), count_if(is_first_occurrence).alias("messages"))
        .filter("token IS NOT NULL")
        .groupBy("token")
        .agg(
            F.sum("count").alias("count"),
            F.sum("messages").alias("messages"),
            count("*").alias("channels"),
        )
    )
    return dictionary.flag(counts, "token")
