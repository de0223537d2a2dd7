"""Predict a channel's category from the emotes in its chat."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, md5

from emotally.models.features import EmoteIndexer, count_hits_and_senders
from emotally.operators.joins import hint_sort_merge
from emotally.operators.ranking import most_frequent
from emotally.storage.scratch import checkpoint_with_aggregates


def get_main_categories(listings: DataFrame) -> DataFrame:
    """Return the most frequently listed ``game_id`` for each channel."""
    listing_counts = (
        listings.filter("game_id != ''").groupBy("channel", "game_id").count()
    )
    return listing_counts.groupBy("channel").agg(
        most_frequent("game_id").alias("game_id")
    )


def is_held_out() -> Column:
    """Return whether a channel is in the test set, a deterministic 25% split by hash of its name."""
    return md5("channel") < "4"


def predict_categories(
    hits: DataFrame, labels: DataFrame, min_hits: int = 20
) -> DataFrame:
    """Return the actual and predicted category of each held-out channel.

    A naive Bayes model is trained on the other channels, using each emote's sender count as a feature.
    """
    total_hits = F.sum("hits").over(Window.partitionBy("channel"))
    counts, stats = checkpoint_with_aggregates(
        count_hits_and_senders(hits, ["channel"])
        .withColumn("total", total_hits)
        .filter(col("total") >= min_hits)
        .join(hint_sort_merge(labels), "channel"),
        training=count_if(~is_held_out()),
    )
    if not stats["training"]:
        channels = counts.select("channel", "game_id").distinct()
        return channels.withColumn("predicted_game_id", lit(None).cast("string"))

    channels = EmoteIndexer(counts).vectors(counts, ["channel", "game_id"], "senders")
    train_df = channels.filter(~is_held_out())
    test_df = channels.filter(is_held_out())
    label_indexer = StringIndexer(inputCol="game_id", outputCol="label").fit(train_df)
    predictions = (
        NaiveBayes(smoothing=0.5)
        .fit(label_indexer.transform(train_df))
        .transform(test_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_game_id",
        labels=label_indexer.labelsArray[0],
    )
    return label_decoder.transform(predictions).select(
        "channel", "game_id", "predicted_game_id"
    )
