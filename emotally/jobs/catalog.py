"""Incrementally load the full emote catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.errors import MissingDictionaryError
from emotally.operators.catalog import (
    aggregate_catalog_codes,
    combine_codes,
    decode_slices,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.validation import get_rejected_rows
from emotally.storage.scratch import checkpoint
from emotally.storage.versioned import VersionedTable

CODES_SCHEMA = "code string, set_id bigint, listings bigint, first_seen timestamp, last_seen timestamp"
LOADED_SCHEMA = (
    "response_id bigint, fetched_at timestamp, status string, payload string"
)


class CatalogStore:
    """Maintains the catalog table (``codes``) and a log of processed slices (``loaded``)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.codes = VersionedTable(spark, f"{folder}/codes", CODES_SCHEMA, ["code"])
        self.loaded = VersionedTable(
            spark, f"{folder}/loaded", LOADED_SCHEMA, ["response_id"]
        )

    def load(self, responses: DataFrame) -> None:
        """Merge unprocessed slices into the catalog.

        The ``loaded`` table is written last, so an interrupted run is retried under the same version.
        """
        version = self.loaded.next_version()
        decoded = checkpoint(
            decode_slices(self.loaded.unseen(responses)).dropDuplicates(["response_id"])
        )
        self.codes.merge(aggregate_catalog_codes(decoded), version, combine_codes)
        self.loaded.upsert(decoded, version)

    def dictionary(self) -> Dictionary:
        """Return the stored codes as a ``Dictionary`` for matching."""
        if not self.codes.exists():
            raise MissingDictionaryError(
                f"No catalogue is stored at {self.codes.path}."
            )
        return Dictionary.of(self.codes.read())

    def quarantined(self) -> DataFrame:
        """Return the invalid slices with their rejection reasons and payloads."""
        return get_rejected_rows(self.loaded.read(), "response_id", "fetched_at")
