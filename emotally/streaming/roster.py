"""Streaming job that maintains the roster of channels tracked by each collector."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from emotally.functions.times import MINUTE
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.operators.listings import SNAPSHOT_KEYS
from emotally.operators.periods import START, STOP, build_membership_periods
from emotally.operators.ranking import top_n_per_group
from emotally.operators.roster import (
    INTERVALS_SCHEMA,
    ROSTER_SIZE,
    ChannelList,
    get_latest_polls,
    polls_by_position,
    ranked_channels,
    roster_history,
)
from emotally.sources.batches import Batch
from emotally.storage.scratch import checkpoint
from emotally.storage.sinks import FileSink
from emotally.storage.spans import TimeSpans
from emotally.streaming.job import StreamJob

REFRESH_INTERVAL = MINUTE
ROSTER_SCHEMA = "collector_id bigint, channel string, tracked_since timestamp, rank int"
ACTIONS_SCHEMA = (
    "collector_id bigint, snapshot_ts timestamp, channel string, action string"
)
SNAPSHOTS_SCHEMA = "collector_id bigint, snapshot_ts timestamp"

_ROSTER_KEYS = ["collector_id", "channel"]
_OPEN_SNAPSHOT_FILTER = "open_ts IS NULL OR snapshot_ts >= open_ts"


class RosterJob(StreamJob):
    """Consumes snapshots in time order and maintains ``roster``, its intervals and a start/stop log.

    ``channel_list`` converts the stream's rows into polls. Each collector's latest snapshot stays open: its
    rows are retained, and its changes are recomputed when more rows arrive for it. Rows from older snapshots
    are logged as ``late`` and otherwise ignored, so redelivery is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int = ROSTER_SIZE,
        channel_list: ChannelList = polls_by_position,
    ) -> None:
        super().__init__(spark, folder)
        self.size = size
        self.channel_list = channel_list
        self.roster = self._table("roster", ROSTER_SCHEMA, _ROSTER_KEYS)
        self._actions = self._table(
            "actions", ACTIONS_SCHEMA, [*_ROSTER_KEYS, "snapshot_ts"], "snapshot_ts"
        )
        self._ended = self._table(
            "ended_intervals", INTERVALS_SCHEMA, [*_ROSTER_KEYS, "valid_to"], "valid_to"
        )
        self._recent = cache(
            lambda schema: self._table("recent_snapshots", schema, SNAPSHOT_KEYS)
        )
        self._logs = FileSink(folder)

    def actions(self) -> DataFrame:
        """Return all start and stop actions recorded so far."""
        return self._actions.read()

    def intervals(
        self, before: int | None = None, end_spans: TimeSpans | None = None
    ) -> DataFrame:
        """Return the tracking intervals for each collector and channel.

        Open intervals are always included. If given, ``end_spans`` filters closed intervals by end time.
        """
        open_intervals_df = self.roster.read(before).selectExpr(
            *_ROSTER_KEYS, "tracked_since", "NULL"
        )
        return self._ended.read(before, during=end_spans).union(open_intervals_df)

    def open_snapshots(self, before: int | None = None) -> DataFrame:
        """Return each collector's latest snapshot time as ``open_ts``. Its roster before that time is final."""
        recent_df = self._recent(SNAPSHOTS_SCHEMA).read(before)
        return recent_df.groupBy("collector_id").agg(
            F.max("snapshot_ts").alias("open_ts")
        )

    def skipped(self, reason: str = "unreadable") -> DataFrame:
        """Return the snapshots skipped for ``reason``: an ``unreadable`` page or ``late`` rows."""
        log_df = self._logs.read(
            self.spark, "skipped_snapshots", f"{SNAPSHOTS_SCHEMA}, reason string"
        )
        return log_df.filter(col("reason") == reason).drop("reason").distinct()

    def process(self, rows: DataFrame, batch: Batch) -> None:
        version = batch.number
        recent_table = self._recent(rows.schema.toNullable().toDDL())
        open_lookup = Lookup.of(self.open_snapshots(version))
        incoming_df = open_lookup.join(rows, ["collector_id"], "left")
        pages_df = (
            incoming_df.filter(_OPEN_SNAPSHOT_FILTER)
            .drop("open_ts")
            .unionByName(recent_table.read(version))
        )
        polls_df = checkpoint(self.channel_list(pages_df, self.size))

        unreadable_df = polls_df.filter("NOT usable").selectExpr(
            *SNAPSHOT_KEYS, "'unreadable' AS reason"
        )
        late_df = incoming_df.filter("snapshot_ts < open_ts").selectExpr(
            *SNAPSHOT_KEYS, "'late'"
        )
        with self._meanwhile(
            lambda: self._logs(
                unreadable_df.union(late_df), "skipped_snapshots", batch.label
            ),
            lambda: recent_table.replace(
                _get_pages_to_retain(pages_df, polls_df), version
            ),
        ):
            periods_df = self._store_changes(polls_df, open_lookup, version)

        # Write the roster last so that readers using its version find all other tables already committed.
        active_df = periods_df.filter("valid_to IS NULL").withColumnRenamed(
            "valid_from", "tracked_since"
        )
        self.roster.replace(
            ranked_channels(get_latest_polls(polls_df)).join(
                hint_sort_merge(active_df), _ROSTER_KEYS
            ),
            version,
        )

    def _store_changes(
        self, polls_df: DataFrame, open_lookup: Lookup, version: int
    ) -> DataFrame:
        """Roll back the open snapshots' changes, apply polls from ``open_ts`` onward and return the periods."""
        open_spans = TimeSpans.of(open_lookup.rows, "open_ts")

        def filter_by_open_ts(df: DataFrame, condition: str) -> DataFrame:
            return (
                open_lookup.join(df, ["collector_id"], "left")
                .filter(condition)
                .select(*df.columns)
            )

        actions_df = self._actions.upsert(
            filter_by_open_ts(
                roster_history(polls_df, [START, STOP]), _OPEN_SNAPSHOT_FILTER
            ),
            version,
            instead_of=filter_by_open_ts(
                self._actions.read(version, during=open_spans), "snapshot_ts = open_ts"
            ),
        )
        active_condition = (
            "valid_from < open_ts AND (valid_to IS NULL OR valid_to = open_ts)"
        )
        active_df = filter_by_open_ts(
            self.intervals(version, open_spans), active_condition
        )
        starts_df = active_df.select(
            "collector_id", "valid_from", "channel", lit(START)
        )
        periods_df = checkpoint(
            build_membership_periods(
                actions_df.union(starts_df), _ROSTER_KEYS, "snapshot_ts"
            )
        )
        closed_condition = "valid_to IS NOT NULL"
        self._ended.upsert(
            periods_df.filter(closed_condition),
            version,
            instead_of=active_df.filter(closed_condition),
        )
        return periods_df


def _get_pages_to_retain(pages_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return the pages of each collector's two latest usable snapshots and its latest unusable one.

    This covers the open snapshot and the usable snapshots that are in effect with and without it.
    """
    latest_df = top_n_per_group(
        polls_df, ["collector_id", "usable"], [desc("snapshot_ts")], 2
    )
    retained_lookup = Lookup.of(
        latest_df.filter("usable OR rank = 1").select(*SNAPSHOT_KEYS)
    )
    return retained_lookup.join(pages_df, SNAPSHOT_KEYS, "left_semi", salted=False)
