"""Tests for storage upserts, idempotent replays and failed writes."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from emotally.errors import OutdatedWriteError, SettingsError
from emotally.operators.counts import to_channel_records, sum_by_key
from emotally.storage.scratch import checkpoint, create_scratch_dir, get_checkpoint_dir
from emotally.storage.sinks import FileSink
from emotally.storage.versioned import VersionedTable
from tests.compare import rows
from tests.samples import at, make_df

COUNTS_SCHEMA = "key string, count bigint"
TIMED_COUNTS_SCHEMA = "timestamp timestamp, count bigint"
SUM_COUNTS = sum_by_key(["key"], "count")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_after=2)


def counts(spark, **values):
    return make_df(spark, COUNTS_SCHEMA, values.items())


def test_merge_is_idempotent_per_version(spark, table):
    assert rows(table.read()) == []
    for version, increments in enumerate(
        [{"a": 1, "b": 1}, {"a": 10}, {"b": 100, "c": 100}]
    ):
        for _ in range(2):
            table.merge(counts(spark, **increments), version, SUM_COUNTS)
    assert rows(table.read()) == [("a", 11), ("b", 101), ("c", 100)]
    assert rows(table.read(before=2)) == [("a", 11), ("b", 1)]


def test_deleted_rows_stay_deleted_unless_reinserted(spark, table):
    table.upsert(counts(spark, a=1, b=2, c=3), 0)
    table.upsert(counts(spark, b=20), 1, instead_of=counts(spark, a=1, b=2))
    assert rows(table.read()) == [("b", 20), ("c", 3)]
    table.upsert(counts(spark, d=4), 2)
    assert rows(table.read(matching=counts(spark, a=0, b=0).select("key"))) == [
        ("b", 20)
    ]


def test_rejects_write_to_outdated_version(spark, table):
    for version in range(2):
        table.upsert(counts(spark, a=version), version)
    with pytest.raises(OutdatedWriteError):
        table.merge(counts(spark, b=1), 0, SUM_COUNTS)
    assert rows(table.read()) == [("a", 1)]


def test_failed_write_is_not_committed(spark, table):
    table.replace(counts(spark, a=1), 0)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "'b' AS key", "if(id < 3, id, raise_error('lost')) count"
            ),
            1,
        )
    assert rows(table.read()) == [("a", 1)]
    assert table.next_version() == 1


def data_files(directory):
    return set(directory.rglob("*.parquet"))


def test_compaction_deletes_only_files_from_current_run(spark, table, tmp_path):
    VersionedTable(spark, table.path, COUNTS_SCHEMA, ["key"]).upsert(
        counts(spark, a=1), 0
    )
    previous_run_files = data_files(tmp_path)
    for version in range(1, 8):
        table.merge(counts(spark, a=1), version, SUM_COUNTS)
    assert rows(table.read()) == [("a", 8)]
    assert previous_run_files <= data_files(tmp_path)
    assert {int(file.parent.name[:12]) for file in data_files(tmp_path)} == {0, 5, 6, 7}


def test_repeated_replace_retains_only_recent_versions(spark, table, tmp_path):
    for version in range(6):
        table.replace(counts(spark, a=version), version)
    assert rows(table.read(before=5)) == [("a", 4)]
    assert len({file.parent for file in data_files(tmp_path)}) == 3


def test_small_upserts_and_compaction_do_not_rewrite_base_files(spark, table, tmp_path):
    table.upsert(spark.range(1000).selectExpr("string(id) AS key", "id AS count"), 0)
    base_files = data_files(tmp_path)
    table.upsert(counts(spark, a=1), 1)
    table.upsert(counts(spark, a=2), 2, instead_of=counts(spark, **{"7": 7}))
    table.upsert(counts(spark, b=3), 3)
    assert (
        spark.read.parquet(*map(str, data_files(tmp_path) - base_files)).count()
        == 4 + 2 + 3
    )
    assert table.read().count() == 1001


def test_merge_and_compaction_access_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        TIMED_COUNTS_SCHEMA,
        ["timestamp"],
        "timestamp",
        compact_after=2,
    )
    table.upsert(
        make_df(
            spark, TIMED_COUNTS_SCHEMA, [(at(86400 * day), 1) for day in range(30)]
        ),
        0,
    )
    affected_partitions = {
        f"_day={int(at(86400 * day).timestamp()) // 86400}" for day in (2, 29)
    }
    unaffected_files = {
        file: file.read_bytes()
        for file in data_files(tmp_path)
        if file.parent.name not in affected_partitions
    }
    for file in unaffected_files:
        file.write_bytes(b"Damaged on purpose: reading this day would fail.")

    for version in range(1, 4):
        batch_df = make_df(
            spark, TIMED_COUNTS_SCHEMA, [(at(86400 * 2), 10), (at(86400 * 29), 10)]
        )
        table.merge(batch_df, version, sum_by_key(["timestamp"], "count"))
    assert {
        file.parent.name for file in data_files(tmp_path) - unaffected_files.keys()
    } == affected_partitions

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert [count for _, count in rows(table.read())] == [
        31 if day in (2, 29) else 1 for day in range(30)
    ]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 30


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_file_sink_is_idempotent_and_overwrites_replaced_days(
    spark, tmp_path, file_format
):
    sink = FileSink(str(tmp_path), file_format, {"compression": "gzip"})
    for batch_id in ("first", "first", "second"):
        sink(
            make_df(
                spark, TIMED_COUNTS_SCHEMA, [(at(-1), 1), (at(0), 2), (at(86400), 3)]
            ),
            "counts",
            batch_id,
        )
    assert sink.read(spark, "counts", TIMED_COUNTS_SCHEMA).count() == 6

    days = [date(2025, 3, 15), date(2025, 3, 16), date(2025, 3, 17)]
    sink.replace_days(
        make_df(spark, TIMED_COUNTS_SCHEMA, [(at(5), 9)]), "counts", "timestamp", days
    )
    assert rows(sink.read(spark, "counts", TIMED_COUNTS_SCHEMA)) == [
        (at(-1), 1),
        (at(-1), 1),
        (at(5), 9),
    ]
    assert rows(
        sink.read_days(spark, "counts", TIMED_COUNTS_SCHEMA, "timestamp", days)
    ) == [(at(5), 9)]


def test_record_ids_are_unique_uuids_and_deterministic_per_series(spark):
    records = [
        ("a", "bc", 1, at(0)),
        ("ab", "c", 1, at(0)),
        ("abc", "", 1, at(0)),
        ("a", "bc", 1, at(1e-6)),
    ]
    counts_df = make_df(
        spark,
        "emote string, channel string, count bigint, timestamp timestamp",
        records,
    )
    first_ids, replayed_ids, other_series_ids, no_series_ids = (
        {row[0] for row in rows(to_channel_records(counts_df, series))}
        for series in ("x", "x", "y", None)
    )
    assert first_ids == replayed_ids
    assert len(first_ids | other_series_ids | no_series_ids) == 3 * len(records)
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", uuid)
        for uuid in first_ids | no_series_ids
    )


def test_checkpoints_and_scratch_dirs_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(create_scratch_dir(spark, "test")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
