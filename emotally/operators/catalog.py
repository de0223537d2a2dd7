"""The full emote catalogue: many millions of codes, saved in overlapping slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from emotally.functions.payloads import decode_object, payload_status
from emotally.operators.joins import Lookup
from emotally.operators.messages import tokenize
from emotally.operators.validation import filter_valid_rows, evidence

CATALOG_FIELDS = "emoticons: array<struct<code: string, emoticon_set: bigint>>"


def decode_slices(responses: DataFrame) -> DataFrame:
    """Decode each slice. ``status`` is ``ok`` if ``entries`` is present and every entry has a code."""
    status = payload_status("payload", "document", array("entries.code"), "code")
    return (
        responses.withColumn("document", decode_object("payload", CATALOG_FIELDS))
        .withColumn("entries", col("document.emoticons"))
        .withColumn("status", status)
        .select("response_id", "fetched_at", "status", "entries", evidence())
    )


def extract_catalog_entries(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Explode valid slices into one row per entry. If ``strict``, an invalid slice fails the job."""
    return (
        filter_valid_rows(decoded, "response_id", strict)
        .select(
            "response_id",
            "fetched_at",
            posexplode("entries").alias("position", "entry"),
        )
        .selectExpr(
            "response_id",
            "fetched_at",
            "position",
            "entry.code",
            "entry.emoticon_set AS set_id",
        )
    )


def aggregate_catalog_codes(decoded: DataFrame) -> DataFrame:
    """Return one row per non-empty code, with its set, listing count, and first and last seen times."""
    entries = extract_catalog_entries(decoded).filter("code != ''")
    return combine_codes(
        entries.selectExpr(
            "code",
            "set_id",
            "1L AS listings",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
        )
    )


def combine_codes(codes: DataFrame) -> DataFrame:
    """Merge partial results of ``aggregate_catalog_codes`` into one row per code."""
    return codes.groupBy("code").agg(
        F.min("set_id").alias("set_id"),
        F.sum("listings").alias("listings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def build_catalog_lookup(codes: DataFrame) -> Lookup:
    """Build a ``Lookup`` of ``emote`` and ``set_id`` from the catalogue codes."""
    return Lookup.of(codes.selectExpr("code AS emote", "set_id"))


def count_catalog_emotes(messages: DataFrame, catalog: Lookup) -> DataFrame:
    """Count uses per channel and catalogue emote, returning ``set_id``, ``count`` and ``first_ts``.

    To avoid shuffling individual tokens, non-emote words are prefiltered map-side and the remaining
    tokens are aggregated before the join with the catalogue.
    """
    candidates = catalog.prefilter(tokenize(messages, name="emote"), "emote")
    counts = candidates.groupBy("channel", "emote").agg(
        count("*").alias("count"), F.min("ts").alias("first_ts")
    )
    matched = catalog.join_counts(counts, "emote")
    return matched.select("channel", "emote", "set_id", "count", "first_ts")
