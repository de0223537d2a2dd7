"""Queries on archived emote API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.analytics import emotes, quality
from emotally.jobs.catalog import CatalogStore
from emotally.jobs.decoding import unpack_emote_sets
from emotally.jobs.dictionary import DictionaryStore
from emotally.jobs.set_history import SetHistory
from emotally.operators.catalog import (
    count_catalog_emotes,
    extract_catalog_entries,
    decode_slices,
)
from emotally.operators.emote_sets import GLOBAL_SET, decode_sets, explode_set_entries
from emotally.plans.inputs import Inputs
from emotally.storage.scratch import create_scratch_dir
from emotally.storage.sinks import FileSink


def emotes_by_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emote codes for each request's sets, in the order requested."""
    responses = Inputs(spark, data_dir).read("emote_set_responses")
    return unpack_emote_sets(
        responses, FileSink(create_scratch_dir(spark, "quarantine")), "archive"
    )


def global_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global set's entries from each response that contains it."""
    responses = Inputs(spark, data_dir).read("emote_set_responses")
    return explode_set_entries(decode_sets(responses, [GLOBAL_SET])).drop("set_id")


def all_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from the valid slices of the full catalogue, including duplicates."""
    return extract_catalog_entries(
        decode_slices(Inputs(spark, data_dir).read("catalog_responses"))
    )


def load_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the dictionary: the codes from the latest response containing the global set."""
    store = DictionaryStore(spark, create_scratch_dir(spark, "dictionary"))
    store.load(Inputs(spark, data_dir).read("emote_set_responses"))
    return store.codes.read().drop("set_id")


def load_full_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the catalogue: each distinct code with its set, and how often and when it was listed."""
    store = CatalogStore(spark, create_scratch_dir(spark, "catalog"))
    store.load(Inputs(spark, data_dir).read("catalog_responses"))
    return store.codes.read()


def emote_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the membership periods of each code in each emote set."""
    history = SetHistory(spark, create_scratch_dir(spark, "set-history"))
    history.load(Inputs(spark, data_dir).read("emote_set_responses"))
    return history.periods.read()


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived emote response is usable as a dictionary, and why."""
    inputs = Inputs(spark, data_dir)
    set_responses = inputs.read("emote_set_responses")
    catalog_responses = inputs.read("catalog_responses")
    return quality.summarize_response_health(set_responses, catalog_responses)


def full_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes per channel using the full catalogue instead of the global set."""
    inputs = Inputs(spark, data_dir)
    return count_catalog_emotes(inputs.messages, inputs.catalog).drop("first_ts")


def emote_set_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each catalogue set is used, and how widely."""
    inputs = Inputs(spark, data_dir)
    return emotes.summarize_set_usage(
        inputs.catalog.rows, count_catalog_emotes(inputs.messages, inputs.catalog)
    )


def emote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each catalogue emote first appeared and how quickly it spread to other channels."""
    inputs = Inputs(spark, data_dir)
    return emotes.spread(count_catalog_emotes(inputs.messages, inputs.catalog))
