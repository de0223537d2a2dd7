"""Decode and merge archived pages of the live channel listing.

A snapshot is the set of pages fetched by one collector in one poll. It is usable only if every page is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, struct

from emotally.functions.payloads import decode_object, payload_status
from emotally.functions.text import normalize_channel
from emotally.operators.joins import Lookup
from emotally.operators.validation import filter_valid_rows, evidence, is_ok
from emotally.storage.scratch import checkpoint_with_aggregates

SNAPSHOT_KEYS = ["collector_id", "snapshot_ts"]
PAGE_COLUMNS = ["page_id", *SNAPSHOT_KEYS, "page_no"]

PAGE_FIELDS = (
    "data: array<struct<user_name: string, game_id: string, viewer_count: bigint>>, "
    "pagination: struct<cursor: string>"
)

_SNAPSHOT_KEY_BYTES = 24


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode each page's payload. ``status`` is ``ok`` if ``entries`` is present and every entry has a name."""
    status = payload_status("payload", "document", array("entries.user_name"), "name")
    return (
        pages.withColumn("document", decode_object("payload", PAGE_FIELDS))
        .withColumn("entries", col("document.data"))
        .withColumn("status", status)
        .select(
            *PAGE_COLUMNS, "status", "entries", "document.pagination.cursor", evidence()
        )
    )


def explode_page_entries(decoded_pages: DataFrame, strict: bool = False) -> DataFrame:
    """Explode valid pages into one row per raw entry. If ``strict``, an invalid page fails the job."""
    return (
        filter_valid_rows(decoded_pages, "page_id", strict)
        .select(*PAGE_COLUMNS, "cursor", posexplode("entries").alias("pos", "entry"))
        .select("page_id", "pos", *SNAPSHOT_KEYS, "page_no", "entry.*", "cursor")
    )


def merge_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate each usable snapshot by normalised channel, keeping the first listed entry."""
    decoded_pages, stats = checkpoint_with_aggregates(
        decode_pages(pages).drop("payload"), unreadable=count_if(~is_ok())
    )
    failed_snapshots = Lookup(
        decoded_pages.filter(~is_ok()).select(*SNAPSHOT_KEYS),
        stats["unreadable"],
        stats["unreadable"] * _SNAPSHOT_KEY_BYTES,
    )
    usable_pages = failed_snapshots.join(decoded_pages, SNAPSHOT_KEYS, "left_anti")
    first_entry = F.min(struct("page_no", "pos", "page_id", "game_id", "viewer_count"))
    return (
        explode_page_entries(usable_pages)
        .groupBy(
            "snapshot_ts",
            "collector_id",
            normalize_channel("user_name").alias("channel"),
        )
        .agg(first_entry.alias("best"), count("*").alias("entries"))
        .select(*SNAPSHOT_KEYS, "channel", "best.*", "entries")
        .drop("page_id")
    )
