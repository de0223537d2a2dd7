"""Tests that source targets follow the weights and histogram sampling matches a full sort by sampling key."""

import random
from collections import Counter, defaultdict

import pytest

from emotally.llm import queries
from emotally.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    words_of,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, each_join_strategy
):
    doc_counts = {"B": 1, "a": 10, "c": 40, "é": 0, None: 49}
    records = [
        (i, f"{source} w{i}", source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    records += [(None, None, "é"), (None, "", "é")]
    docs_df = with_conflicting_columns(
        table(spark, SOURCED_DOCS_SCHEMA, records), "epoch", "target"
    )
    mix = plan_mix(docs_df, cyclic_weights([5, 2, 1]))
    report = mix.report().collect()
    # B is capped at 6 and é at 0. Then a would get 77.6 but is capped at 60, leaving 134 for weights 1 and 2.
    targets = {"B": 6, "a": 60, "c": 134 / 3, "é": 0, None: 268 / 3}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    sampled_sizes = Counter()
    for row in report:
        sampled_sizes[row.source] += row.taken
        assert (
            row.taken <= 3 * row.size and row.source_size == 2 * doc_counts[row.source]
        )
    assert sampled_sizes == {"B": 6, "a": 60, "c": 44, "é": 0, None: 90}

    actual = mix.documents().collect()
    assert_conflicting_columns_preserved(actual)
    expected = [
        (row.doc_id, row.source, epoch + 1)
        for row in report
        for epoch in range(row.copies)
    ]
    assert Counter((row.doc_id, row.source, row.epoch) for row in actual) == Counter(
        expected
    )


def test_thresholds_select_closest_sorted_prefix_and_samples_are_nested(spark):
    rng = random.Random(1)
    records = [
        (i, "w " * rng.randint(1, 30), rng.choice("aaabc")) for i in range(20_000)
    ]
    docs_df = table(spark, SOURCED_DOCS_SCHEMA, records)
    weights = named_weights({"a": 3, "b": 1})
    mix = plan_mix(docs_df, weights, share=0.4)
    assert "Sort" not in physical_plan(mix.documents())
    sampled_ids = {doc_id for (doc_id,) in rows(mix.documents().select("doc_id"))}

    total_size = sum(len(text) // 2 for _, text, _ in records)
    remaining_budget = {"a": 0.3 * total_size, "b": 0.1 * total_size, "c": 0}
    expected_ids = set()
    for _, doc_id, source, size in rows(
        mix.sizes.select("ticket", "doc_id", "group.source", "size")
    ):
        if 2 * remaining_budget[source] >= size:
            expected_ids.add(doc_id)
        remaining_budget[source] -= size
    assert sampled_ids == expected_ids
    larger_sample_df = plan_mix(docs_df.repartition(5), weights, share=0.5).documents()
    assert sampled_ids < {
        doc_id for (doc_id,) in rows(larger_sample_df.select("doc_id"))
    }


def test_cyclic_weights_continue_across_partitions(spark):
    sources = [*sorted(f"site{i}" for i in range(2999)), None]
    docs_df = table(
        spark,
        SOURCED_DOCS_SCHEMA,
        [(i, "w " * 8, name) for i, name in enumerate(sources)],
    ).repartition(5)
    report_df = plan_mix(docs_df, cyclic_weights([5, 2, 1])).report()
    assert rows(report_df.select("doc_id", "target")) == [
        (i, (15, 6, 3)[i % 3]) for i in range(len(sources))
    ]


def test_handles_duplicate_rows_long_text_and_empty_input(spark):
    docs_df = table(
        spark,
        SOURCED_DOCS_SCHEMA,
        [(1, "a b", "x"), (1, "a b", "x"), (2, "w " * 400_000, "y")],
    )
    report_df = plan_mix(docs_df, cyclic_weights([1])).report()
    assert rows(report_df.select("doc_id", "size", "taken")) == [
        (1, 2, 6),
        (1, 2, 6),
        (2, 400_000, 400_000),
    ]
    empty_mix = plan_mix(docs_df.limit(0), cyclic_weights([1]))
    assert empty_mix.report().count() == empty_mix.documents().count() == 0


def test_query_meets_each_target_within_half_the_largest_document(spark, data_dir):
    texts = dict(rows(run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)))
    report = queries.source_mix(spark, data_dir).collect()
    by_source = defaultdict(list)
    assert sorted(report) == sorted(queries.source_mix(spark, data_dir).collect())
    assert {row.doc_id: row.size for row in report} == {
        i: len(words_of(text)) for i, text in texts.items()
    }
    for row in report:
        by_source[row.source].append(row)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        sum(row.size for row in report)
    )
    for group in by_source.values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
