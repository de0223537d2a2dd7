"""SCD Type 2 history of which codes belonged to each emote set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from emotally.operators.emote_sets import extract_set_versions, latest_versions
from emotally.operators.joins import hint_sort_merge
from emotally.operators.periods import (
    START,
    compute_membership_changes,
    build_membership_periods,
)
from emotally.operators.ranking import top_n_per_group
from emotally.storage.versioned import VersionedTable

PERIODS_SCHEMA = "set_id string, code string, valid_from timestamp, valid_to timestamp"
VERSIONS_SCHEMA = (
    "set_id string, fetched_at timestamp, response_id bigint, codes array<string>"
)


class SetHistory:
    """Maintains ``periods``: one row per set, code and run of consecutive set versions containing the code.

    ``only`` limits the history to one set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, only: str | None = None
    ) -> None:
        self.only = only
        self.periods = VersionedTable(
            spark, f"{folder}/periods", PERIODS_SCHEMA, ["set_id", "code", "valid_from"]
        )
        self.versions = VersionedTable(
            spark, f"{folder}/versions", VERSIONS_SCHEMA, ["set_id", "fetched_at"]
        )
        self.loaded = VersionedTable(
            spark, f"{folder}/loaded", "response_id bigint", ["response_id"]
        )

    def load(self, responses: DataFrame) -> bool:
        """Merge unprocessed responses into the history and return whether anything was written.

        Each set is replayed from its earliest new version, so responses may arrive out of order.
        """
        version = self.loaded.next_version()
        new_responses = self.loaded.unseen(responses)
        if version and new_responses.isEmpty():
            return False
        incoming_versions = latest_versions(
            extract_set_versions(new_responses, self.only)
        )
        added_versions = self.versions.merge(
            incoming_versions, version, latest_versions
        )
        if version:
            self._replay(
                added_versions.groupBy("set_id").agg(
                    F.min("fetched_at").alias("since")
                ),
                version,
            )
        else:
            self.periods.upsert(
                _build_periods(_compute_changes(added_versions)), version
            )
        self.loaded.upsert(new_responses.select("response_id").distinct(), version)
        return True

    def _replay(self, start_times: DataFrame, version: int) -> None:
        versions = self.versions.read(matching=start_times.select("set_id"))
        versions = versions.join(hint_sort_merge(start_times), "set_id")
        baseline = top_n_per_group(
            versions.filter("fetched_at < since"), ["set_id"], [desc("fetched_at")], 1
        )
        replayed = versions.filter("fetched_at >= since").union(baseline.drop("rank"))
        changes = (
            _compute_changes(replayed)
            .join(hint_sort_merge(start_times), "set_id")
            .filter("fetched_at >= since")
        )

        affected_periods = (
            self.periods.read(before=version, matching=start_times.select("set_id"))
            .join(hint_sort_merge(start_times), "set_id")
            .filter("valid_to IS NULL OR valid_to >= since")
        )
        prior_start_events = affected_periods.filter("valid_from < since").select(
            "set_id", "valid_from", "code", lit(START)
        )
        periods = _build_periods(changes.drop("since").union(prior_start_events))
        self.periods.upsert(periods, version, instead_of=affected_periods)


def _compute_changes(versions: DataFrame) -> DataFrame:
    return compute_membership_changes(
        versions, ["set_id"], "fetched_at", "codes", "code"
    )


def _build_periods(changes: DataFrame) -> DataFrame:
    return build_membership_periods(changes, ["set_id", "code"], "fetched_at")
