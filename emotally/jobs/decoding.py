"""Decode archived payloads and quarantine invalid ones for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emotally.operators.emote_sets import decode_sets, explode_set_entries
from emotally.operators.listings import PAGE_COLUMNS, decode_pages, explode_page_entries
from emotally.operators.validation import get_rejected_rows
from emotally.storage.scratch import checkpoint
from emotally.storage.sinks import BatchWriter

UNUSABLE_RESPONSES = "unusable_responses"
UNREADABLE_PAGES = "unreadable_pages"


def unpack_emote_sets(
    responses: DataFrame, quarantine: BatchWriter, batch_id: str, strict: bool = False
) -> DataFrame:
    """Return the codes of the requested sets, quarantining responses that are malformed or lack a set."""
    decoded = checkpoint(decode_sets(responses))
    quarantine(
        get_rejected_rows(decoded, "response_id", "fetched_at"),
        UNUSABLE_RESPONSES,
        batch_id,
    )
    return explode_set_entries(decoded, strict)


def unpack_pages(
    pages: DataFrame, quarantine: BatchWriter, batch_id: str, strict: bool = False
) -> DataFrame:
    """Return the entries of the live-channel listing, quarantining malformed pages."""
    decoded = checkpoint(decode_pages(pages))
    quarantine(get_rejected_rows(decoded, *PAGE_COLUMNS), UNREADABLE_PAGES, batch_id)
    return explode_page_entries(decoded, strict)
