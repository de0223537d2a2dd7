"""Queries that train a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.models.categories import get_main_categories, predict_categories
from emotally.models.discovery import score_emote_candidates
from emotally.models.embeddings import count_context_words, embed_emotes
from emotally.models.forecast import forecast_volume
from emotally.models.moods import infer_channel_moods
from emotally.models.profiles import find_nearest_channels, cluster_channels
from emotally.models.recommendations import suggest_emotes, get_uses_before_holdout
from emotally.models.roster_drops import predict_drop_probabilities
from emotally.operators.joins import hint_sort_merge
from emotally.plans.inputs import Inputs


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five channels with similar emote usage for each active channel."""
    return find_nearest_channels(Inputs(spark, data_dir).hits)


def channel_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active channels into eight clusters by emote usage."""
    return cluster_channels(Inputs(spark, data_dir).hits)


def emote_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new emotes per chatter, holding out the last hour for evaluation."""
    return suggest_emotes(get_uses_before_holdout(Inputs(spark, data_dir).hits))


def emote_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual emote volume per active channel for the last six ten-minute windows."""
    return forecast_volume(Inputs(spark, data_dir).hits)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out channel's listed category and the category predicted from its emotes."""
    inputs = Inputs(spark, data_dir)
    return predict_categories(inputs.hits, get_main_categories(inputs.listings))


def roster_drop_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-poll drop probability and actual outcome for channels tracked in the last hour."""
    return predict_drop_probabilities(Inputs(spark, data_dir).polls())


def unlisted_emote_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frequent tokens as emote candidates and flag those found in the catalogue."""
    inputs = Inputs(spark, data_dir)
    catalog_tokens = inputs.catalog.rows.selectExpr("emote AS token", "true AS listed")
    return (
        score_emote_candidates(inputs.messages, inputs.dictionary)
        .join(hint_sort_merge(catalog_tokens), "token", "left")
        .selectExpr("token", "count", "listed IS NOT NULL AS in_catalog", "score")
    )


def emote_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each catalogue emote in use, so that emotes with similar contexts have similar vectors."""
    inputs = Inputs(spark, data_dir)
    return embed_emotes(count_context_words(inputs.messages, inputs.catalog))


def chat_mood_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each channel's hourly distribution over six mood topics, each described by its top emotes."""
    return infer_channel_moods(Inputs(spark, data_dir).hits)
