"""Derived tables used as inputs by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from emotally.operators.catalog import (
    aggregate_catalog_codes,
    build_catalog_lookup,
    decode_slices,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.emote_sets import load_dictionary
from emotally.operators.joins import Lookup
from emotally.operators.listings import merge_pages
from emotally.operators.messages import parse_messages
from emotally.operators.roster import ROSTER_SIZE, polls_by_position
from emotally.sources.archive import Archive


class Inputs(Archive):
    """An archive that also exposes the datasets derived from its raw tables."""

    @cached_property
    def messages(self) -> DataFrame:
        """Successfully parsed chat lines, with channel, sender and message."""
        return parse_messages(self.read("chat_lines"))

    @cached_property
    def dictionary(self) -> Dictionary:
        """The latest set of global emotes."""
        return load_dictionary(self.read("emote_set_responses"))

    @cached_property
    def hits(self) -> DataFrame:
        """Every occurrence of a global emote in a message."""
        return self.dictionary.hits(self.messages)

    @cached_property
    def catalog(self) -> Lookup:
        """A lookup from each code in the full catalogue (the ``emote`` column) to its emote set."""
        return build_catalog_lookup(
            aggregate_catalog_codes(decode_slices(self.read("catalog_responses")))
        )

    @cached_property
    def listings(self) -> DataFrame:
        """One row per channel per usable snapshot of the live-channel list."""
        return merge_pages(self.read("stream_pages"))

    def polls(self, roster_size: int = ROSTER_SIZE) -> DataFrame:
        """Return each snapshot with its target roster."""
        return polls_by_position(self.read("stream_pages"), roster_size)
