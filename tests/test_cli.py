"""Tests for settings files and the CLI."""

from pathlib import Path

import pytest

from emotally.cli import main
from emotally.errors import SettingsError
from emotally.jobs.rollups import read_rollups
from emotally.operators.counts import CHANNEL_RECORDS_SCHEMA, COUNT_TABLES, sum_by_key
from emotally.settings import Settings
from emotally.sources.brokers import KafkaBroker
from emotally.sources.schemas import EMOTE_SET_RESPONSES_SCHEMA
from emotally.storage.sinks import FileSink
from emotally.streaming.feeds import FeedMonitor
from tests.compare import assert_same, run_expected_sql, rows
from tests.samples import at, chat, make_df, chat_line, sets_payload

EXAMPLE = str(Path(__file__).parent.parent / "settings.example.toml")
DAYS = ["--days", "2025-03-14", "2025-03-15"]


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f'state = "{tmp_path}"\narchive = "{odd_dir}"\n')
    return lambda job, *extra_args: main(
        ["run", job, "--settings", str(settings_path), "--once", *extra_args]
    )


def test_example_settings_load_and_repr_hides_password(monkeypatch):
    # Dummy password, not a real credential.
    monkeypatch.setenv("EMOTALLY_STORE_PASSWORD", "made-up")
    settings = Settings.load(EXAMPLE)
    assert isinstance(settings.broker, KafkaBroker)
    assert settings.sink.options["spark.cassandra.auth.password"] == "made-up"
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({}, "state"),
        ({"state": "s", "topics": "chat"}, "topics"),
        ({"state": "s", "start": "yesterday"}, "yesterday"),
        ({"state": "s", "broker": {"kind": "pigeon"}}, "pigeon"),
        ({"state": "s", "broker": {"kind": "kafka"}}, "servers"),
        ({"state": "s", "tables": {"totals": "t"}}, "totals"),
        ({"state": "s", "dictionary": "all"}, "all"),
        ({"state": "s", "emote_sets": "0"}, "list"),
        (
            {
                "state": "s",
                "sink": {"kind": "connector", "format": "f", "delete": "os:nothing"},
            },
            "os:nothing",
        ),
        ({"state": {"env": "EMOTALLY_NOT_SET"}}, "EMOTALLY_NOT_SET"),
    ],
)
def test_invalid_settings_raise_descriptive_error(values, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.of(values)


def test_queries_are_listed_and_run_by_name(spark, tmp_path, odd_dir, capsys):
    assert main(["list"]) == 0
    assert "emote_totals" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "emote_totals",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same(
        spark.read.parquet(str(tmp_path / "out")),
        run_expected_sql("emote_totals", odd_dir),
    )


def test_count_job_requires_stored_dictionary(spark, tmp_path, odd_dir, run, capsys):
    assert run("forward") == 0
    assert run("count") == 1
    assert "No dictionary" in capsys.readouterr().err
    assert run("load-dictionary") == run("count") == run("count") == 0
    stored_df = FileSink(str(tmp_path / "tables")).read(
        spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA
    )
    assert_same(
        sum_by_key(["channel", "emote"], "count")(stored_df),
        run_expected_sql("channel_emote_counts", odd_dir),
    )


def test_settings_select_catalog_as_dictionary(spark, tmp_path, odd_dir, run):
    with (tmp_path / "settings.toml").open("a") as settings_file:
        settings_file.write('dictionary = "catalog"\n')
    assert run("load-catalog") == run("forward") == run("count") == 0
    stored_df = FileSink(str(tmp_path / "tables")).read(
        spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA
    )
    expected = run_expected_sql("full_catalog_counts", odd_dir).drop_columns("set_id")
    assert_same(sum_by_key(["channel", "emote"], "count")(stored_df), expected)


def test_settings_override_emote_sets_daemon_pattern_and_table_names(
    spark, tmp_path, run
):
    response_sets = [{"0": ["Grin"], "9": ["Other"]}, {"33": ["Wave", "Grin"]}]
    responses = [
        (i, at(0), list(sets), 200, sets_payload(sets))
        for i, sets in enumerate(response_sets)
    ]
    make_df(spark, EMOTE_SET_RESPONSES_SCHEMA, responses).write.parquet(
        f"{tmp_path}/emote_set_responses.parquet"
    )
    lines = chat(
        spark, (0, chat_line("a", "Grin Wave Other")), (0, "PING PRIVMSG #a Grin")
    )
    lines.write.parquet(f"{tmp_path}/chat_lines.parquet")
    (tmp_path / "settings.toml").write_text(
        f'state = "{tmp_path}"\narchive = "{tmp_path}"\nemote_sets = ["0", "33"]\ndaemon = "PRIVMSG.*"\n'
        '[tables]\ntotal = "overall"\n'
    )
    assert run("load-dictionary") == run("forward") == run("count") == 0
    stored_df = FileSink(str(tmp_path / "tables")).read(
        spark, "overall", "emote string, count bigint"
    )
    assert rows(stored_df) == [("Grin", 1), ("Wave", 1)]


def test_backfill_overwrites_streamed_counts_used_by_rollups(
    spark, tmp_path, odd_dir, run
):
    assert run("load-dictionary") == run("count-tracked") == 0
    assert run("backfill", *DAYS) == run("rollup", *DAYS) == 0
    rollups = read_rollups(spark, FileSink(str(tmp_path / "rollups")))
    assert_same(rollups, run_expected_sql("emote_count_rollups", odd_dir))


def test_monitor_reads_roster_job_output(spark, tmp_path, odd_dir, run):
    assert run("roster") == run("monitor") == 0
    stored_df = FeedMonitor(
        spark, str(tmp_path / "monitor"), tracked=None
    ).to_revive.read()
    assert_same(stored_df, run_expected_sql("dead_feeds", odd_dir))


def test_remaining_jobs_write_their_output_tables(tmp_path, run):
    output_tables = {
        "load-dictionary": "dictionary/codes",
        "load-catalog": "catalog/codes",
        "load-set-history": "set_history/periods",
        "forward-tracked": "records",
        "windows": "windows/windowed_emote_counts",
        "totals": "totals/totals",
        "heat": "heat/scores",
        "leaderboard": "leaderboard/board",
        "bursts": "bursts/alerts",
        "sessions": "sessions/sessions",
        "dedup": "dedup/counts",
        "refresh": "refresh/counts",
    }
    for job, table in output_tables.items():
        assert run(job) == 0
        assert any((tmp_path / table).rglob("*.parquet")), job
