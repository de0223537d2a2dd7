"""Deterministic row IDs for the count tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, overlay

from emotally.functions import ColumnOrName


def stable_uuid(*parts: ColumnOrName) -> Column:
    """Build a name-based (version 3) UUID from the parts joined by spaces.

    The same row always gets the same ID, so replays are idempotent in a store keyed by ID. The parts
    must not be null, and at most one of them may contain spaces.
    """
    uuid_text = md5(concat_ws(" ", *parts))
    # Overlay from right to left instead of concatenating substrings, so the digest is computed only once.
    for position, replacement in ((21, "-"), (17, "-8"), (13, "-3"), (9, "-")):
        uuid_text = overlay(uuid_text, lit(replacement), position, len(replacement) - 1)
    return uuid_text
