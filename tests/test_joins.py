"""Tests that size-aware lookups and the period index give the same rows with broadcast and shuffle joins."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from emotally.operators.joins import (
    BROADCAST_SETTING,
    HotKeys,
    Lookup,
    get_broadcast_threshold,
)
from emotally.operators.periods import PeriodIndex, merge_periods
from tests.compare import assert_same, physical_plan, rows
from tests.samples import at, make_df

PERIODS_SCHEMA = "key string, valid_from timestamp, valid_to timestamp"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, how, each_join_strategy):
    large_df = spark.range(300, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 7, 0)) AS key", "id"
    )
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(1, "hot"), (2, "b"), (2, "c"), (None, "none")],
    )
    joined = Lookup.of(lookup_df).join(large_df, ["key"], how)
    assert ("BroadcastHashJoin" in physical_plan(joined)) == (
        each_join_strategy == "broadcast"
    )
    assert ("SortMergeJoin" in physical_plan(joined)) == (
        each_join_strategy == "shuffle"
    )
    assert_same(joined, large_df.join(lookup_df, "key", how))


def test_salting_applies_only_to_hot_keys_in_proportion_to_frequency(spark):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key"
    )
    hot_keys = HotKeys.of(skewed_df, ["key"])
    replicated = (
        spark.range(-1, 500).toDF("key").withColumn("salt", hot_keys.each_salt(["key"]))
    )
    assert rows(replicated.filter("salt > 0")) == [(-1, 1), (-1, 2)]
    salted = skewed_df.withColumn("salt", hot_keys.salt(["key"], spark_partition_id()))
    assert (
        salted.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


def test_session_broadcast_threshold_overrides_default(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    assert get_broadcast_threshold(session) == 2048 < get_broadcast_threshold(spark)


def test_few_large_rows_exceed_broadcast_threshold(spark):
    spark.conf.set(BROADCAST_SETTING, "10000")
    try:
        assert Lookup.of(spark.range(3).selectExpr("'x' AS text")).fits
        assert not Lookup.of(
            spark.range(3).selectExpr("repeat('x', 5000) AS text")
        ).fits
        assert not Lookup.of(
            spark.range(3).selectExpr("sequence(1, 5000) AS numbers")
        ).fits
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, each_join_strategy
):
    words = spark.range(50_000).selectExpr(
        "concat('w', id) AS word", "id % 10 = 0 AS listed"
    )
    candidates = Lookup.of(words.filter("listed").select("word")).prefilter(
        words, "word"
    )
    counts = dict(rows(candidates.groupBy("listed").count()))
    assert candidates.columns == words.columns
    assert counts[True] == 5000
    assert counts.get(False, 0) < 900


def period_contains(period, seconds):
    return period[1] <= seconds and (period[2] is None or seconds < period[2])


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_periods_cover_same_timestamps_as_input_periods(
    spark, seed, each_join_strategy
):
    rng = random.Random(seed)
    starts = [(rng.choice("aaabc"), rng.randrange(150)) for _ in range(40)]
    periods = [
        (key, start, start + rng.choice([1, 1, 2, 5, 20])) for key, start in starts
    ]
    periods += [("b", 120, None), ("b", 130, None), ("c", -(10**9), -5), ("d", 7, None)]
    periods_df = make_df(
        spark,
        PERIODS_SCHEMA,
        [(key, at(a), None if b is None else at(b)) for key, a, b in periods],
    )
    probes = [(key, seconds) for key in [*"abcde", None] for seconds in range(-10, 190)]
    events = make_df(
        spark,
        "key string, ts timestamp",
        [(key, at(seconds)) for key, seconds in probes],
    )

    index = PeriodIndex(
        merge_periods(periods_df, ["key"]).withColumn("held", lit(True)), "key"
    )
    expected = [
        (key, at(t))
        for key, t in probes
        if any(p[0] == key and period_contains(p, t) for p in periods)
    ]
    assert rows(index.join(events, "left_semi")) == expected
    left_joined = rows(index.join(events, "left"))
    assert len(left_joined) == len(probes)
    assert [(key, ts) for key, ts, matched in left_joined if matched] == expected


def test_adjacent_periods_are_merged(spark):
    periods_df = make_df(
        spark,
        PERIODS_SCHEMA,
        [("a", at(0), at(5)), ("a", at(5), at(9)), ("a", at(10), None)],
    )
    assert rows(merge_periods(periods_df, ["key"])) == [
        ("a", at(0), at(9)),
        ("a", at(10), None),
    ]
