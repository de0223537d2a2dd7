"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from emotally.functions.times import in_date_range
from emotally.operators.listings import decode_pages, explode_page_entries
from emotally.plans.inputs import Inputs
from emotally.plans.registry import all_queries
from emotally.storage.scratch import materialize_to_parquet
from tests.compare import assert_same, run_expected_sql, physical_plan
from tests.samples import MIDNIGHT


def test_windowed_counts_use_one_pruned_scan_and_one_shuffle_of_partial_aggregates(
    spark, data_dir
):
    plan = physical_plan(all_queries()["windowed_counts"](spark, data_dir))
    assert re.findall("HashAggregate|Exchange|FileScan|Join|Python", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]
    assert "ReadSchema: struct<ts:timestamp,line:string>" in plan
    assert "StringContains(line,PRIVMSG)" in plan
    assert "INSET" in plan


@pytest.mark.parametrize(
    "name", ["parse_messages", "match_emotes", "decode_topic_records"]
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in physical_plan(all_queries()[name](spark, data_dir))


@pytest.fixture
def shuffles(spark, data_dir, monkeypatch):
    """Return a function that runs a query and lists each shuffle's input columns, including in materialized steps."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            execution = get_df(self)._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )

    def get_shuffle_columns(name):
        materialize_to_parquet(all_queries()[name](spark, data_dir))
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
        )
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.mark.parametrize(
    ("name", "columns", "times"),
    [
        ("chatter_moves", {"sender", "ts"}, 2),
        ("emote_combos", {"channel", "ts"}, 2),
        ("topic_audit", {"record_value"}, 0),
        ("copy_paste_waves", {"message", "sender"}, 0),
        ("copy_paste_waves", {"message"}, 1),
        ("approx_catalog_frequencies", {"digest"}, 0),
        ("approx_catalog_frequencies", {"token"}, 0),
    ],
)
def test_full_dataset_shuffle_count(shuffles, name, columns, times):
    shuffle_columns = shuffles(name)
    assert (
        shuffle_columns
        and sum(columns <= shuffled for shuffled in shuffle_columns) == times
    )


def test_date_range_filter_is_pushed_down_to_scan(spark, data_dir):
    lines = (
        Inputs(spark, data_dir)
        .read("chat_lines")
        .filter(in_date_range("ts", MIDNIGHT.date(), MIDNIGHT.date()))
    )
    assert "GreaterThanOrEqual(ts," in physical_plan(lines)


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    decoded = decode_pages(Inputs(spark, data_dir).read("stream_pages"))
    filtered = explode_page_entries(decoded).filter(col("cursor") != "")
    assert physical_plan(filtered).count("from_json") == physical_plan(decoded).count(
        "from_json"
    )


@pytest.mark.parametrize(
    "name",
    [
        "full_catalog_counts",
        "collect_top_chat_job",
        "category_emote_counts",
        "stream_from_start_offsets",
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, odd_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = all_queries()[name](session, odd_dir)
    assert "ShuffledHashJoin" not in physical_plan(result)
    assert_same(result, run_expected_sql(name, odd_dir))
