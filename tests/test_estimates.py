"""Tests that estimates are within their error bounds of the exact results. All chat data is synthetic."""

import math
from bisect import bisect_left, bisect_right

from emotally.analytics.sketches import CountMinSketch, find_heavy_hitters
from emotally.plans.estimates import queries
from tests.compare import run_expected_sql, rows, run_sql
from tests.samples import at, make_df

HOUR_START = "time_bucket(INTERVAL 1 HOUR, ts)"


def test_approx_reach_is_within_ten_percent_or_three_senders(spark, large_data_dir):
    sql = """
        SELECT grain, time_bucket(length, ts), emote, count(*), count(DISTINCT sender)
        FROM result, (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR)) AS grains (grain, length)
        WHERE sender IS NOT NULL GROUP BY ALL"""
    exact = rows(run_expected_sql("hits", large_data_dir, sql))
    for actual, expected in zip(
        rows(queries.approx_emote_reach(spark, large_data_dir)), exact, strict=True
    ):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(3, expected[4] / 10)


def test_heavy_hitters_include_all_frequent_tokens_and_no_rare_tokens(
    spark, large_data_dir
):
    sql = f"""
        SELECT {HOUR_START} AS start, token, count(*), sum(count(*)) OVER (PARTITION BY start)::BIGINT
        FROM result GROUP BY start, token"""
    exact = {
        row[:2]: row[2:] for row in rows(run_expected_sql("words", large_data_dir, sql))
    }
    codes = set(
        run_expected_sql("load_dictionary_job", large_data_dir)["code"].to_pylist()
    )
    actual = rows(queries.heavy_hitter_tokens(spark, large_data_dir))
    assert {key for key, (count, total) in exact.items() if count >= 0.002 * total} <= {
        r[:2] for r in actual
    }
    for hour, token, estimate, is_emote in actual:
        count, total = exact[hour, token]
        assert count >= 0.001 * total >= abs(estimate - count)
        assert is_emote == (token in codes)


def test_heavy_hitters_are_detected_when_cardinality_far_exceeds_sketch_size(
    spark, dictionary
):
    expr = "CASE WHEN id % 500 = 0 THEN 'Grin' WHEN id % 1002 = 1 THEN 'rare' ELSE string(id) END AS message"
    messages = spark.range(1_000_000).selectExpr(
        f"timestamp_seconds({at(0).timestamp()}) AS ts", expr
    )
    ((_, token, estimate, is_emote),) = rows(find_heavy_hitters(messages, dictionary))
    assert (token, is_emote) == ("Grin", True)
    assert abs(estimate - 2000) <= 1000


def test_lag_quantiles_are_observed_values_within_rank_error(spark, large_data_dir):
    sql = f"""
        SELECT {HOUR_START}, list_sort(list((epoch_us(landed_at) - epoch_us(ts)) / 1e6))
        FROM chat_lines GROUP BY ALL"""
    lags = dict(rows(run_sql(sql, large_data_dir)))
    actual = rows(queries.arrival_lag_quantiles(spark, large_data_dir))
    assert [row[:2] for row in actual] == [
        (hour, p) for hour in lags for p in (50, 90, 95, 99)
    ]
    for hour, percentile, line_count, lag in actual:
        lower_rank = bisect_left(lags[hour], lag)
        upper_rank = bisect_right(lags[hour], lag)
        assert line_count == len(lags[hour])
        assert lower_rank < upper_rank
        assert (
            lower_rank / line_count - 0.002
            <= percentile / 100
            <= upper_rank / line_count + 0.002
        )


def test_catalog_frequencies_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    exact = {
        token: count
        for token, count, *_ in rows(run_expected_sql("token_counts", data_dir))
    }
    total = sum(exact.values())
    actual = rows(queries.approx_catalog_frequencies(spark, data_dir))
    assert [row[0] for row in actual] == [
        row[0] for row in rows(run_expected_sql("load_full_catalog_job", data_dir))
    ]
    assert {row[2] for row in actual} == {total}
    errors = [estimate - exact.get(code, 0) for code, estimate, _ in actual]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(0.00002 * total) for error in errors) <= len(actual) / 100
    )


def test_saturated_sketch_has_fixed_size_and_never_underestimates(spark):
    sketch = CountMinSketch(width=8, depth=3)
    cells = sketch.summarise(
        spark.range(1000).selectExpr("concat('Grin  ', id) AS message")
    )
    assert cells.count() == 24
    ((_, estimate, token_count),) = rows(
        sketch.estimate(cells, make_df(spark, "code string", [("Grin",)]))
    )
    assert 1000 <= estimate < 1200
    assert token_count == 2000
