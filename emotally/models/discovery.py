"""Detect words that are used like emotes but are missing from the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    get,
    log,
    posexplode_outer,
    size,
    when,
)

from emotally.functions.text import tokens
from emotally.models.features import add_logistic_scores
from emotally.operators.dictionary import Dictionary
from emotally.storage.scratch import checkpoint_with_aggregates

# Regex patterns for the binary spelling features.
_SPELLING_PATTERNS = {
    "has_capital": r"\p{Lu}",
    "has_inner_capital": r"\p{Ll}\p{Lu}",
    "is_alphanumeric": r"\A[\p{L}\p{N}]+\z",
}
_USAGE_FEATURES = ["alone", "repeated", "message_length"]


def compute_token_usage_features(messages: DataFrame) -> DataFrame:
    """Compute each token's ``count``, the rates at which it is a message's only distinct word or repeats
    the previous word, and the mean log length of its messages.
    """
    is_repeat = col("token").eqNullSafe(get("words", col("place") - 1))
    return (
        messages.select(tokens("message").alias("words"))
        .withColumn("alone", array_min("words") == array_max("words"))
        .select("*", posexplode_outer("words").alias("place", "token"))
        .groupBy("token")
        .agg(
            count("*").alias("count"),
            avg(col("alone").cast("int")).alias("alone"),
            avg(is_repeat.cast("int")).alias("repeated"),
            avg(log(size("words"))).alias("message_length"),
        )
        .filter("token IS NOT NULL")
    )


def score_emote_candidates(
    messages: DataFrame, dictionary: Dictionary, min_count: int = 5
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each frequent token that is not in the dictionary.

    Logistic regression with balanced class weights separates the dictionary's codes from all other
    words. Frequency is deliberately not a feature: unlisted emotes are rarer than listed ones.
    """
    spelling_cols = {
        name: col("token").rlike(regex).cast("int")
        for name, regex in _SPELLING_PATTERNS.items()
    }
    frequent_tokens = (
        compute_token_usage_features(messages)
        .filter(col("count") >= min_count)
        .withColumns(spelling_cols)
    )
    labeled_tokens, class_counts = checkpoint_with_aggregates(
        dictionary.flag(frequent_tokens, "token", "label"),
        emotes=count_if("label"),
        others=count_if(~col("label")),
    )
    class_weight = when(col("label"), class_counts["others"]).otherwise(
        class_counts["emotes"]
    )
    scored_tokens = add_logistic_scores(
        labeled_tokens.withColumn("weight", class_weight),
        labeled_tokens.filter("NOT label"),
        [*_USAGE_FEATURES, *_SPELLING_PATTERNS],
        "score",
        regularisation=0.05,
    )
    return scored_tokens.select("token", "count", "score")
