"""Determine which channels each collector tracks over time.

A *polls* table has one row per snapshot: ``collector_id``, ``snapshot_ts``, ``usable`` and the target
``channels`` in rank order. A failed poll leaves the roster unchanged, whereas a usable poll with no
channels clears it. Per-channel rows alone could not represent either case.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from emotally.functions.text import normalize_channel
from emotally.operators.joins import Lookup
from emotally.operators.listings import SNAPSHOT_KEYS, decode_pages
from emotally.operators.periods import (
    KEEP,
    START,
    STOP,
    PeriodIndex,
    compute_membership_changes,
    build_membership_periods,
    merge_periods,
)
from emotally.operators.ranking import top_n_per_group
from emotally.operators.validation import is_ok

ROSTER_SIZE = 100
POLLS_SCHEMA = (
    "collector_id bigint, snapshot_ts timestamp, usable boolean, channels array<string>"
)
INTERVALS_SCHEMA = (
    "collector_id bigint, channel string, valid_from timestamp, valid_to timestamp"
)

# Ranking holds all of a snapshot's pages in one task, so snapshots with more pages are pruned first.
_PAGES_IN_MEMORY = 16

ChannelList = Callable[[DataFrame, int], DataFrame]
"""Channel selection strategy: takes a source DataFrame and a roster size, and returns polls."""


def polls_by_position(pages: DataFrame, size: int = ROSTER_SIZE) -> DataFrame:
    """Build polls from the first ``size`` distinct channels in listing order."""
    return _build_polls(
        pages, size, lambda entry, pos: shiftleft(col("page_no").cast("long"), 32) + pos
    )


def polls_by_viewers(pages: DataFrame, size: int = ROSTER_SIZE) -> DataFrame:
    """Build polls from the top ``size`` channels by reported viewer count."""
    return _build_polls(
        pages, size, lambda entry, pos: -coalesce(entry["viewer_count"], lit(-1))
    )


def polls_from_ranking(ranking: DataFrame, size: int = ROSTER_SIZE) -> DataFrame:
    """Build polls from any DataFrame with ``collector_id``, ``snapshot_ts``, ``channel`` and ``rank``."""
    candidate = struct(
        col("rank").alias("place"), normalize_channel("channel").alias("channel")
    )
    candidate_lists = ranking.select(
        *SNAPSHOT_KEYS, lit(True).alias("usable"), array(candidate).alias("candidates")
    )
    return _rank_channels(_prune_candidates(candidate_lists, size), size)


def _build_polls(
    pages: DataFrame, size: int, sort_key: Callable[[Column, Column], Column]
) -> DataFrame:
    """Rank each snapshot's channels by the minimum ``sort_key`` of their entries, then by name."""
    if size < 1:
        raise ValueError(f"A roster holds at least one channel, not {size}.")

    def to_candidate(entry: Column, pos: Column) -> Column:
        channel = normalize_channel(entry["user_name"])
        return struct(sort_key(entry, pos).alias("place"), channel.alias("channel"))

    def extract_candidates(page_subset: DataFrame) -> DataFrame:
        candidates = when(is_ok(), transform("entries", to_candidate)).alias(
            "candidates"
        )
        return decode_pages(page_subset).select(
            *SNAPSHOT_KEYS, is_ok().alias("usable"), candidates
        )

    small_snapshots, large_snapshots = _split_by_snapshot_length(pages)
    return _rank_channels(
        extract_candidates(small_snapshots).union(
            _prune_candidates(extract_candidates(large_snapshots), size)
        ),
        size,
    )


def _split_by_snapshot_length(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages by whether their snapshot can be ranked directly or needs pruning, without reading payloads.

    Snapshots with a null ``page_no`` are also pruned, because pruning prefers a channel's non-null positions.
    """
    keyed = pages.withColumn("_snapshot", xxhash64(*SNAPSHOT_KEYS))
    needs_pruning = (count("*") > _PAGES_IN_MEMORY) | bool_or(isnull("page_no"))
    keys_to_prune = Lookup.of(
        keyed.groupBy("_snapshot")
        .agg(needs_pruning.alias("long"))
        .filter("long")
        .drop("long")
    )
    return keys_to_prune.join(keyed, ["_snapshot"], "left_anti"), keys_to_prune.join(
        keyed, ["_snapshot"], "left_semi"
    )


def _rank_channels(candidate_lists: DataFrame, size: int) -> DataFrame:
    ranked = array_distinct(sort_array(flatten(collect_list("candidates")))["channel"])
    return candidate_lists.groupBy(*SNAPSHOT_KEYS).agg(
        F.min("usable").alias("usable"), F.slice(ranked, 1, size).alias("channels")
    )


def _prune_candidates(candidate_lists: DataFrame, size: int) -> DataFrame:
    """Keep each snapshot's top candidates without loading the whole snapshot into one task.

    Empty and invalid pages produce one row with a null candidate, which sorts first and is therefore retained.
    """
    deduplicated = (
        candidate_lists.select(*SNAPSHOT_KEYS, "usable", inline_outer("candidates"))
        .groupBy(*SNAPSHOT_KEYS, "channel")
        .agg(F.min("place").alias("place"), F.min("usable").alias("usable"))
    )
    candidates = when(isnotnull("channel"), array(struct("place", "channel")))
    top_candidates = top_n_per_group(
        deduplicated, SNAPSHOT_KEYS, ["place", "channel"], size + 1
    )
    return top_candidates.select(
        *SNAPSHOT_KEYS, "usable", candidates.alias("candidates")
    )


def ranked_channels(polls: DataFrame) -> DataFrame:
    """Explode usable polls into one row per channel with its 1-based ``rank``."""
    exploded = polls.filter("usable").select(*SNAPSHOT_KEYS, posexplode("channels"))
    return exploded.selectExpr(*SNAPSHOT_KEYS, "col AS channel", "pos + 1 AS rank")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest usable poll for each collector."""
    latest = top_n_per_group(
        polls.filter("usable"), ["collector_id"], [desc("snapshot_ts")], 1
    )
    return latest.drop("rank")


def diff_rosters(
    current: DataFrame, target: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``action`` per ``channel`` that turns the ``current`` roster into ``target``."""
    keys = [*by, "channel"]
    combined = current.select(*keys, lit(False).alias("wanted")).union(
        target.select(*keys, lit(True))
    )
    action = when(F.min("wanted"), START).when(F.max("wanted"), KEEP).otherwise(STOP)
    return combined.groupBy(*keys).agg(action.alias("action"))


def roster_history(
    polls: DataFrame, actions: Sequence[str] = (START, KEEP, STOP)
) -> DataFrame:
    """Return each usable poll's ``action`` for every channel in the collector's previous or new roster."""
    usable_polls = polls.filter("usable")
    return compute_membership_changes(
        usable_polls, ["collector_id"], "snapshot_ts", "channels", "channel", actions
    )


def roster_intervals(polls: DataFrame) -> DataFrame:
    """Return the continuous periods during which each collector tracked each channel."""
    changes = roster_history(polls, [START, STOP])
    return build_membership_periods(changes, ["collector_id", "channel"], "snapshot_ts")


class RosterFilter:
    """Filters batch or streaming rows to channels tracked by any collector at the row's timestamp."""

    def __init__(self, intervals: DataFrame) -> None:
        tracked_periods = merge_periods(
            intervals.withColumnRenamed("channel", "_gate"), ["_gate"]
        )
        self._index = PeriodIndex(tracked_periods, "_gate")

    def by_channel(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose parsed ``channel`` was tracked at their ``ts``."""
        return self._keep(messages, col("channel"))

    def by_feed(self, lines: DataFrame) -> DataFrame:
        """Return the raw lines whose reader's ``feed`` (a display name) was tracked at their ``ts``."""
        return self._keep(lines, normalize_channel("feed"))

    def _keep(self, df: DataFrame, channel: Column) -> DataFrame:
        return self._index.join(df.withColumn("_gate", channel), "left_semi").drop(
            "_gate"
        )
