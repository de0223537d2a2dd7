"""Tests that batch jobs are incremental, idempotent and recoverable. All chat data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from emotally.errors import InconsistentTotalsError, StaleRowsError
from emotally.functions.times import list_hour_starts
from emotally.jobs.backfill import backfill_counts, check_totals
from emotally.jobs.catalog import CatalogStore
from emotally.jobs.corrections import CorrectedCounts
from emotally.jobs.rollups import read_rollups, roll_up
from emotally.jobs.set_history import SetHistory
from emotally.operators.counts import (
    CHANNEL_RECORDS_SCHEMA,
    COUNT_TABLES,
    TOTAL_RECORDS_SCHEMA,
)
from emotally.operators.dictionary import TableDictionary
from emotally.operators.messages import REJECTED_TABLE
from emotally.plans.emotes import queries
from emotally.sources.archive import Archive
from emotally.storage.sinks import ConnectorSink, FileSink
from tests.compare import assert_same, run_expected_sql, rows
from tests.samples import at, chat, make_df, chat_line

EVE, DAY = date(2025, 3, 14), date(2025, 3, 15)


def fail(*arguments):
    raise OSError("storage went away")


def test_backfill_overwrites_only_requested_days(spark, tmp_path, dictionary):
    sink = FileSink(str(tmp_path))
    previous_day_lines = [
        (-1, chat_line("a", "Grin Grin")),
        (-1, chat_line("b", "Grin")),
    ]
    logs = chat(spark, *previous_day_lines, (0, chat_line("a", ":)")), (9, "PRIVMSG"))
    backfill_counts(logs, dictionary, sink, EVE, DAY)
    initial_rows = rows(sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA))
    assert rows(sink.read(spark, REJECTED_TABLE, "reason string")) == [("no_channel",)]

    backfill_counts(logs, dictionary, sink, EVE, EVE)
    assert (
        rows(sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA))
        == initial_rows
    )

    backfill_counts(
        chat(spark, (-1, chat_line("a", "LOLz")), (0, chat_line("a", "hi"))),
        dictionary,
        sink,
        DAY,
        DAY,
    )
    assert rows(
        sink.read(spark, COUNT_TABLES.total, TOTAL_RECORDS_SCHEMA).drop("id")
    ) == [("Grin", 3, at(-60))]
    assert sink.read(spark, REJECTED_TABLE, "reason string").isEmpty()


def test_backfill_scans_input_once_and_quarantines_all_rejected_lines(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    logs = chat(
        spark,
        (0, chat_line("a", "Grin  Grin")),
        (1, "PRIVMSG #Grin"),
        (1, "PRIVMSG Grin"),
    )
    logs = logs.union(logs)
    sink = FileSink(str(tmp_path))
    dictionary = TableDictionary(make_df(spark, "code string", [("Grin",)]))
    backfill_counts(
        logs.mapInArrow(count_rows, logs.schema), dictionary, sink, DAY, DAY
    )
    assert rows_read.value == 6
    assert rows(sink.read(spark, COUNT_TABLES.total, "emote string, count bigint")) == [
        ("Grin", 4)
    ]
    reasons = [
        reason for (reason,) in rows(sink.read(spark, REJECTED_TABLE, "reason string"))
    ]
    assert reasons == ["no_channel"] * 2 + ["no_message"] * 2


def test_backfill_does_not_duplicate_streaming_rows_in_external_store(
    spark, tmp_path, dictionary
):
    store = {
        table: {"eve": ("eve", *keys, 7, at(-1)), "live": ("live", *keys, 1, at(5))}
        for table, keys in (
            (COUNT_TABLES.channel, ["Grin", "a"]),
            (COUNT_TABLES.total, ["Grin"]),
        )
    }

    class InMemorySink(ConnectorSink):
        def read(self, spark, table, schema):
            return make_df(spark, schema, store[table].values())

        def _upsert(self, df, table):
            store[table] |= {row[0]: row for row in rows(df)}

    def delete(table, time_column, start, end):
        store[table] = {
            key: row for key, row in store[table].items() if not start <= row[-1] < end
        }

    def run_backfill(sink):
        logs = chat(spark, (5, chat_line("a", "Grin Grin")))
        backfill_counts(
            logs, dictionary, sink, DAY, DAY, quarantine=FileSink(str(tmp_path))
        )
        return [sorted(row[-2] for row in table.values()) for table in store.values()]

    with pytest.raises(StaleRowsError):
        run_backfill(InMemorySink("keyed"))
    assert [list(table) for table in store.values()] == [["eve", "live"]] * 2
    assert (
        run_backfill(InMemorySink("keyed", delete=delete))
        == run_backfill(InMemorySink("keyed"))
        == [[2, 7]] * 2
    )


def test_partial_backfill_is_detected_and_repaired_by_rerun(
    spark, tmp_path, dictionary
):
    class FailOnTotalsSink(FileSink):
        def replace_days(self, df, table, *args):
            (fail if table == COUNT_TABLES.total else super().replace_days)(
                df, table, *args
            )

    logs = chat(spark, (0, chat_line("a", "Grin")))
    sink = FileSink(str(tmp_path))
    with pytest.raises(OSError, match="went away"):
        backfill_counts(logs, dictionary, FailOnTotalsSink(sink.root), DAY, DAY)
    with pytest.raises(InconsistentTotalsError, match="Grin"):
        check_totals(spark, sink, [DAY])
    backfill_counts(logs, dictionary, sink, DAY, DAY)
    assert rows(
        sink.read(spark, COUNT_TABLES.total, TOTAL_RECORDS_SCHEMA).drop("id")
    ) == [("Grin", 1, at(0))]


@pytest.mark.parametrize(("last_day", "seconds"), [(DAY, 7), (DAY, 0), (EVE, 60)])
def test_backfill_rejects_unaligned_windows_and_reversed_ranges(
    spark, dictionary, last_day, seconds
):
    with pytest.raises(ValueError):
        backfill_counts(chat(spark), dictionary, None, DAY, last_day, seconds)


@pytest.mark.parametrize(
    ("query", "keys", "seconds"),
    [
        (queries.backfill_counts_job, "emote, channel", 60),
        (queries.emote_total_series, "emote", 10),
    ],
)
def test_stored_records_match_windowed_counts_and_have_unique_ids(
    spark, odd_dir, query, keys, seconds
):
    stored = query(spark, odd_dir).toArrow()
    window = f"time_bucket(INTERVAL {seconds} SECOND, ts) AS timestamp"
    expected = run_expected_sql(
        "hits",
        odd_dir,
        f"SELECT {keys}, count(*) AS count, {window} FROM result GROUP BY ALL",
    )
    assert_same(stored.drop_columns("id"), expected)
    assert len(stored["id"].unique()) == stored.num_rows


def test_rollup_rerun_overwrites_or_clears_only_affected_hours(spark, tmp_path):
    def make_counts(*timed_counts):
        schema = "timestamp timestamp, channel string, emote string, count bigint"
        return make_df(
            spark,
            schema,
            [(at(seconds), "", "Grin", count) for seconds, count in timed_counts],
        )

    sink = FileSink(str(tmp_path))
    roll_up(make_counts((0, 1), (60, 2), (3600, 4)), sink)
    roll_up(make_counts((3660, 40)), sink)
    periods = [("day", 0, 43), ("hour", 0, 3), ("hour", 3600, 40)]
    assert rows(read_rollups(spark, sink)) == [
        (grain, at(start), channel, "Grin", count)
        for grain, start, count in periods
        for channel in (None, "")
    ]

    roll_up(make_counts(), sink, [at(3600)])
    totals = (
        read_rollups(spark, sink).filter("channel IS NULL").select("grain", "count")
    )
    assert rows(totals) == [("day", 3), ("hour", 3)]
    roll_up(make_counts(), sink, list_hour_starts([DAY]))
    assert read_rollups(spark, sink).isEmpty()


def test_late_data_correction_is_idempotent_after_failure(
    spark, tmp_path, dictionary, monkeypatch
):
    late_lines = chat(spark, (1, chat_line("a", "Grin")), (2, chat_line("b", "Grin")))
    tables = CorrectedCounts(spark, str(tmp_path), dictionary)
    tables.add_on_time(chat(spark, (0, chat_line("a", "Grin LOLz"))), "monday")
    monkeypatch.setattr(tables.totals, "merge", fail)
    with pytest.raises(OSError, match="went away"):
        tables.add_late(late_lines, "monday")

    tables = CorrectedCounts(spark, str(tmp_path), dictionary)
    for _ in range(2):
        tables.add_late(late_lines, "monday")
    assert rows(tables.channels.read().drop("window_start")) == [
        ("a", "Grin", 2, 1),
        ("a", "LOLz", 1, 0),
        ("b", "Grin", 1, 1),
    ]
    assert rows(tables.totals.read().drop("window_start")) == [
        ("Grin", 3, 2),
        ("LOLz", 1, 0),
    ]


def test_catalog_is_consistent_after_partial_failed_and_repeated_loads(
    spark, tmp_path, odd_dir, monkeypatch
):
    responses = Archive(spark, odd_dir).read("catalog_responses")
    store = CatalogStore(spark, str(tmp_path))
    store.load(responses.filter("response_id % 2 = 0"))
    monkeypatch.setattr(store.loaded, "upsert", fail)
    with pytest.raises(OSError, match="went away"):
        store.load(responses.filter("response_id < 4"))

    store = CatalogStore(spark, str(tmp_path))
    store.load(responses.union(responses))
    store.load(responses)
    assert_same(store.codes.read(), run_expected_sql("load_full_catalog_job", odd_dir))
    invalid_sql = (
        "SELECT response_id, status AS reason FROM result WHERE status <> 'ok'"
    )
    assert_same(
        store.quarantined().select("response_id", "reason"),
        run_expected_sql("catalog_slices", odd_dir, invalid_sql),
    )


@pytest.mark.parametrize(
    "part", ["int(unix_seconds(fetched_at) % 86400 < 43200)", "response_id % 3"]
)
def test_set_history_is_independent_of_load_order(spark, tmp_path, odd_dir, part):
    responses = Archive(spark, odd_dir).read("emote_set_responses")
    history = SetHistory(spark, str(tmp_path))
    for step in range(3):
        history.load(responses.filter(expr(part) <= step))
    assert not history.load(responses)
    assert_same(history.periods.read(), run_expected_sql("emote_set_history", odd_dir))
