"""Startup job that builds and stores the emote dictionary used for counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
)

from emotally.errors import MissingDictionaryError
from emotally.operators.dictionary import Dictionary
from emotally.operators.emote_sets import (
    GLOBAL_SET,
    extract_set_versions,
    get_latest_sets,
    decode_sets,
    find_latest_set_response,
)
from emotally.operators.joins import Lookup
from emotally.operators.validation import get_rejected_rows
from emotally.storage.scratch import checkpoint
from emotally.storage.versioned import VersionedTable

CODES_SCHEMA = "code string, response_id bigint, fetched_at timestamp, set_id string"
SKIPPED_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, reason string, set_id string"
)


class DictionaryStore:
    """Stores the current dictionary (``codes``) and why newer responses were skipped (``passed_over``).

    ``set_ids`` selects the emote sets to load. None selects every set found in any response.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        set_ids: Sequence[str] | None = (GLOBAL_SET,),
    ) -> None:
        self.set_ids = set_ids
        self.codes = VersionedTable(
            spark, f"{folder}/codes", CODES_SCHEMA, ["set_id", "code"]
        )
        self.passed_over = VersionedTable(
            spark,
            f"{folder}/passed_over",
            SKIPPED_RESPONSES_SCHEMA,
            ["set_id", "response_id"],
        )

    def load(self, responses: DataFrame) -> None:
        """Overwrite the dictionary with each set's codes from the latest response containing that set.

        With a single set, all newer responses are reported as skipped. With multiple sets, only the newer
        responses that requested each set are. If no response contains a selected set, the report is still
        written, the stored dictionary is left unchanged and ``MissingDictionaryError`` is raised.
        """
        match self.set_ids:
            case [set_id]:
                codes = self._one_set(responses, set_id)
            case _:
                codes = self._many_sets(responses)
        self.codes.replace(codes, self.codes.next_version())

    def dictionary(self) -> Dictionary:
        """Return the stored codes as a ``Dictionary`` for matching."""
        if not self.codes.exists():
            raise MissingDictionaryError(
                f"No dictionary is stored at {self.codes.path}."
            )
        return Dictionary.of(self.codes.read())

    def _one_set(self, responses: DataFrame, set_id: str) -> DataFrame:
        """Return one set's codes, searching newest first to avoid decoding most of the archive."""
        try:
            latest = find_latest_set_response(responses, set_id)
        except MissingDictionaryError:
            self._report(decode_sets(responses, [set_id]))
            raise
        fetched_at = timestamp_micros(lit(latest.fetched_micros))
        wins_tie = (col("fetched_at") == fetched_at) & (
            col("response_id") > latest.response_id
        )
        self._report(
            decode_sets(
                responses.filter((col("fetched_at") > fetched_at) | wins_tie), [set_id]
            )
        )
        return latest.codes.withColumn("set_id", lit(set_id))

    def _many_sets(self, responses: DataFrame) -> DataFrame:
        """Return the codes of all selected sets, decoding the archive in a single pass."""
        set_filter = (
            isnotnull("set_id")
            if self.set_ids is None
            else col("set_id").isin(*self.set_ids)
        )
        latest_sets = checkpoint(
            get_latest_sets(extract_set_versions(responses).filter(set_filter))
        )

        recency = struct("fetched_at", "response_id")
        latest_lookup = Lookup.of(latest_sets.select("set_id", recency.alias("used")))
        requested_set = explode(array_distinct("requested_sets")).alias("set_id")
        requests = responses.select("response_id", "fetched_at", requested_set).filter(
            set_filter
        )
        skipped = latest_lookup.join(requests, ["set_id"], "left").filter(
            isnull("used") | (recency > col("used"))
        )
        skipped_lookup = Lookup.of(
            skipped.select("response_id", array("set_id").alias("requested_sets"))
        )
        skipped_responses = skipped_lookup.sparse_join(
            responses.drop("requested_sets"), "response_id", salted=False
        )
        self._report(decode_sets(skipped_responses))

        if self.set_ids is not None and latest_lookup.count < len(set(self.set_ids)):
            missing = set(self.set_ids) - {
                set_id for (set_id,) in latest_sets.select("set_id").collect()
            }
            raise MissingDictionaryError(
                f"No saved answer carries the emote sets {sorted(missing)}."
            )
        return latest_sets.withColumn("code", explode("codes"))

    def _report(self, decoded: DataFrame) -> None:
        """Write the rejection reasons for responses that were each decoded for a single set."""
        with_set_id = decoded.withColumn("set_id", col("set_ids")[0])
        rejected = get_rejected_rows(with_set_id, "response_id", "fetched_at", "set_id")
        self.passed_over.replace(rejected, self.passed_over.next_version())
