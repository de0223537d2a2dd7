"""Tests for analytics reports on small inputs that can be verified by hand. All chat data is synthetic."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from emotally.analytics import chatters, emotes, patterns, tracking
from emotally.operators.messages import parse_messages
from emotally.operators.roster import POLLS_SCHEMA
from emotally.plans.emotes import queries
from tests.compare import run_expected_sql, rows
from tests.samples import at, chat, make_df, chat_line


def brute_force_frequent_sets(baskets, min_count):
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return sorted(
        (" ".join(subset), len(subset), n)
        for subset, n in subset_counts.items()
        if n >= min_count
    )


def test_frequent_sets_match_brute_force(spark, odd_dir):
    baskets = [
        set(codes)
        for codes in run_expected_sql("matched_messages", odd_dir)["emotes"].to_pylist()
    ]
    assert rows(
        queries.frequent_emote_sets(spark, odd_dir)
    ) == brute_force_frequent_sets(baskets, 3)


@pytest.mark.parametrize(("singles", "needed"), [(57, 7), (58, 8), (500, 52)])
def test_min_support_includes_single_emote_baskets(spark, singles, needed):
    baskets = [["a", "b", "c"]] * 7 + [["a", "b"]] * 6 + [["z"]] * singles
    result = patterns.find_frequent_itemsets(
        make_df(spark, "basket array<string>", zip(baskets)), 3, Fraction(1, 10)
    )
    assert rows(result) == brute_force_frequent_sets(baskets, needed)


def test_combo_continues_across_time_gaps_but_ends_on_empty_message(spark, dictionary):
    texts = [
        "Grin",
        " Grin  Grin ",
        "Grin",
        "",
        "Grin",
        "Grin",
        "Grin LOLz",
        ":)",
        ":)",
        ":)",
        ":)",
    ]
    lines = chat(
        spark,
        *(
            (4000 * i, chat_line("a", text, f"fan{i % 2}"))
            for i, text in enumerate(texts)
        ),
    )
    assert rows(patterns.find_emote_combos(parse_messages(lines), dictionary)) == [
        ("a", 1, "Grin", at(0), at(8000), 3, 2),
        ("a", 2, ":)", at(28000), at(40000), 4, 2),
    ]


def test_peak_rate_window_spans_buckets_and_is_end_exclusive(spark):
    times = {
        "across": [285, 299, 300, 300, 314.999999],
        "exact": [0, 30, 60],
        "before": [-1, 0],
    }
    message_rows = [
        (sender, at(seconds))
        for sender, offsets in times.items()
        for seconds in offsets
    ]
    peaks = chatters.compute_peak_rates(
        make_df(spark, "sender string, ts timestamp", message_rows), 30
    )
    assert rows(peaks) == [("across", 5), ("before", 2), ("exact", 1)]


def test_multi_day_dense_series_has_no_gaps(spark, dictionary):
    hits = make_df(
        spark, "ts timestamp, emote string", [(at(-1), "Grin"), (at(2 * 86400), "Grin")]
    )
    series = rows(emotes.build_dense_series(hits, dictionary).filter("emote = 'Grin'"))
    assert [row[0] for row in series] == [
        at(60 * minute) for minute in range(-1, 2 * 1440 + 1)
    ]
    assert [row[2:] for row in (series[0], series[1], series[-1])] == [
        (1, 1.0, 1),
        (0, 0.5, 1),
        (1, 0.1, 2),
    ]


def test_multi_day_silent_period_produces_one_row(spark):
    polls = make_df(
        spark,
        POLLS_SCHEMA,
        [(1, at(-100), True, ["a", "b"]), (1, at(300_000), True, ["a"])],
    )
    messages = make_df(
        spark, "channel string, ts timestamp", [("a", at(1700)), ("a", at(299_000))]
    )
    assert rows(tracking.find_silent_periods(messages, polls)) == [
        (1, "a", at(-100), at(1700)),
        (1, "a", at(1700), at(299_000)),
        (1, "b", at(-100), at(300_000)),
    ]
