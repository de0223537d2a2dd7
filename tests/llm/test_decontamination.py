"""Tests that greedy tiling detects reordered benchmark leaks and the seed join has no false negatives."""

import random
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from emotally.llm import queries
from emotally.llm.arrays import mix
from emotally.llm.decontamination import LeakRule, find_leaks, flag_contaminated
from emotally.llm.tiling import find_greedy_tiles
from tests.compare import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    make_docs,
    random_prose,
    random_words,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_tile = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(doc))):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(doc)
                and item[i + length] == doc[j + length]
            ):
                length += 1
            longest_tile = max(longest_tile, (i, j, length), key=lambda tile: tile[2])
        i, j, length = longest_tile
        if length < min_match:
            return tiles
        tiles.append(longest_tile)
        item[i : i + length], doc[j : j + length] = ["used"] * length, [
            "taken"
        ] * length


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    assert find_greedy_tiles(
        mix(np.array(item)), mix(np.array(doc)), min_match
    ) == brute_force_tiles(item, doc, min_match)


def test_seed_join_matches_all_pairs_tiling(spark, each_join_strategy):
    rng = random.Random(5)
    shared_prefix = random_words(rng, 7)
    items = [shared_prefix + random_words(rng, rng.randint(2, 20)) for _ in range(20)]
    docs = []
    for _ in range(40):
        item, chunk_size = rng.choice(items), rng.randint(2, 8)
        chunks = [
            item[i : i + chunk_size] + random_words(rng, 1)
            for i in range(0, len(item), chunk_size)
        ]
        docs.append(
            [
                word
                for chunk in rng.sample(chunks, rng.randint(1, len(chunks)))
                for word in chunk
            ]
        )
    coverage_rows = [
        (
            doc_id,
            item_id,
            sum(tile[2] for tile in brute_force_tiles(item, doc, 3)) / len(item),
        )
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
    ]
    benchmark_df = table(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks_df = find_leaks(
        make_docs(spark, map(" ".join, docs)), benchmark_df, LeakRule(3, 0.5)
    )
    expected = [row for row in coverage_rows if row[2] >= 0.5]
    assert (
        20 < len(expected)
        and rows(leaks_df.select("doc_id", "item_id", "coverage")) == expected
    )


def test_long_contiguous_match_is_a_leak_even_within_shared_prefix(spark):
    # The benchmark items and documents are synthetic.
    rng = random.Random(7)
    shared_prefixes = [random_words(rng, count) for count in (0, 7, 9)]
    items = [
        prefix + random_words(rng, 50) for prefix in shared_prefixes for _ in range(20)
    ]
    docs = [
        item[start : start + length]
        for item in items[::20]
        for start in range(10)
        for length in (7, 8)
    ]
    expected = [
        (doc_id, item_id)
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        if brute_force_tiles(item, doc, 8)
    ]
    benchmark_df = table(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks_df = find_leaks(
        make_docs(spark, map(" ".join, docs)), benchmark_df, LeakRule(min_run=8)
    )
    assert 30 < len(expected) and rows(leaks_df.select("doc_id", "item_id")) == expected


def test_handles_edge_cases_ties_and_exact_threshold(spark):
    rng = random.Random(6)
    words = random_words(rng, 20)
    item = " ".join(words)
    swapped = ", ".join(words[10:] + words[:10]).replace("a", "A")
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(9, item), (7, item), (7, item), (None, item), (1, None), (2, words[0])],
    )
    cases = [
        (1, swapped, 1.0),
        (1, swapped, 1.0),
        (1, random_prose(rng), 0.0),
        (2, " ".join(words[:10]), 0.5),
        (3, " ".join(words[:9] * 5), 0.0),
        (4, None, 0.0),
        (5, "", 0.0),
        (None, f"{random_prose(rng, 12_000)} {item}", 1.0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, f"{DOCS_SCHEMA}, wanted double", cases), "item_id", "coverage"
    )
    actual = flag_contaminated(docs_df, benchmark_df).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(cases)
    for row in actual:
        assert (row.coverage, row.contaminated) == (row.wanted, row.wanted > 0)
        assert row.item_id == (7 if row.wanted else None)
    tiles = [tuple(tile) for row in actual if row.text == swapped for tile in row.tiles]
    assert tiles == [(0, 10, 10), (10, 0, 10)] * 2


def test_handles_empty_input(spark):
    docs_df = make_docs(spark, ["a b c d"])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a b c d")])
    assert rows(
        flag_contaminated(docs_df, benchmark_df.limit(0)).select("contaminated")
    ) == [(False,)]
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, data_dir):
    verbatim_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected_ids = set(rows(run_corpus_sql(verbatim_sql, data_dir)))
    result_df = queries.contaminated_documents(spark, data_dir)
    flagged_ids = set(rows(result_df.filter("contaminated").select("doc_id")))
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
