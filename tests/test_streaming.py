"""Test that streaming output is unaffected by batching, restarts and replays. All chat data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from emotally.functions.times import HOUR
from emotally.operators.roster import get_latest_polls, ranked_channels
from emotally.plans.inputs import Inputs
from emotally.sources.archive import replay
from emotally.storage.scratch import checkpoint
from emotally.streaming.bursts import BurstAlerts
from emotally.streaming.dedup import DeduplicatedCounts
from emotally.streaming.feeds import FeedMonitor
from emotally.streaming.leaderboard import Leaderboard
from emotally.streaming.refresh import RefreshingCounts
from emotally.streaming.roster import RosterJob
from emotally.streaming.scores import EmoteHeat, RunningTotals
from emotally.streaming.sessions import ChatterSessions
from tests.background import run_selected
from tests.compare import assert_same, run_expected_sql

CHAT_JOBS = {
    "stream_running_totals": (RunningTotals, lambda job: job.totals.read()),
    "stream_emote_heat": (EmoteHeat, EmoteHeat.scores),
    "stream_dedup_counts": (DeduplicatedCounts, DeduplicatedCounts.counts),
    "stream_sliding_leaderboard": (Leaderboard, lambda job: job.board.read()),
    "stream_burst_alerts": (BurstAlerts, lambda job: job.alerts.read()),
    "stream_chatter_sessions": (ChatterSessions, lambda job: job.sessions.read()),
}
OTHER_JOBS = ["stream_dictionary_refresh", "refresh_roster_job", "monitor_feeds_job"]


def run_with_failures(job_factory, batch_loaders):
    """Fail every other batch after its writes, forcing the restarted job to replay it."""
    assert len(batch_loaders) >= 3
    for batch_index, load_batch in enumerate(batch_loaders):
        stream = load_batch()
        if batch_index % 2 == 0:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                inject_failure_after_writes(job_factory()).drain(stream)
        job = job_factory()
        job.drain(stream)
    return job


def inject_failure_after_writes(job):
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    job.process = process_and_fail
    return job


def stored_after_failures(inputs, job_dir, name):
    spark = inputs.spark
    if name == "refresh_roster_job":
        batch_loaders = replay(inputs.read("stream_pages"), "snapshot_ts", 2 * HOUR)
        return run_with_failures(
            lambda: RosterJob(spark, job_dir), batch_loaders
        ).roster.read()
    if name == "monitor_feeds_job":
        tracked_df = checkpoint(ranked_channels(get_latest_polls(inputs.polls())))
        batch_loaders = replay(inputs.read("feed_status"), "ts", HOUR)
        return run_with_failures(
            lambda: FeedMonitor(spark, job_dir, lambda: tracked_df), batch_loaders
        ).to_revive.read()
    batch_loaders = replay(inputs.read("chat_lines"), "landed_at", 5000)
    if name == "stream_dictionary_refresh":
        responses_df = inputs.read("emote_set_responses")
        job = run_with_failures(
            lambda: RefreshingCounts(spark, job_dir, lambda: responses_df),
            batch_loaders,
        )
        return job.counts.read()
    job_class, read_output = CHAT_JOBS[name]
    return read_output(
        run_with_failures(
            lambda: job_class(spark, job_dir, inputs.dictionary), batch_loaders
        )
    )


@pytest.fixture(scope="module")
def stored_tables(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")
    yield from run_selected(
        request,
        lambda name: stored_after_failures(
            Inputs(spark, odd_dir), str(root / name), name
        ),
    )


@pytest.mark.parametrize("name", [*CHAT_JOBS, *OTHER_JOBS])
def test_micro_batches_with_failures_match_single_batch_result(
    stored_tables, odd_dir, name
):
    assert_same(stored_tables[(name,)].result(), run_expected_sql(name, odd_dir))
