"""Tests that line deduplication with the deletion-neighbourhood join matches an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emotally.llm import queries
from emotally.llm.arrays import mix
from emotally.llm.deletions import (
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from emotally.llm.line_dedup import LineRule, remove_repeated_lines
from tests.compare import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    make_docs,
    random_sentence,
    table,
    with_conflicting_columns,
    words_of,
)

TOKENS = st.lists(st.integers(0, 2), max_size=8)


def distance(left, right):
    costs = range(len(right) + 1)
    for i, left_token in enumerate(left):
        row = [i + 1]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[j] + 1, costs[j + 1] + 1, costs[j] + (left_token != right_token)
                )
            )
        costs = row
    return costs[-1]


def mutate_tokens(rng, tokens, num_edits, alphabet):
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randint(0, len(tokens))
        tokens[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return tokens


@given(TOKENS, TOKENS, st.integers(0, 3))
def test_bounded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@given(st.lists(TOKENS, min_size=1, max_size=3), st.integers(0, 2))
def test_generates_all_deletion_variants_with_consistent_hashes(lines, max_edits):
    hashes = mix(np.concatenate(lines))
    offsets = np.cumsum([0, *map(len, lines)])
    keyed_variants = []
    for line_indices, keys, gaps in generate_deletion_variants(
        hashes, offsets, max_edits
    ):
        for line_index, key, positions in zip(
            line_indices, keys, gaps + np.arange(gaps.shape[1]), strict=True
        ):
            keyed_variants.append(
                (tuple(np.delete(lines[line_index], positions).tolist()), key)
            )
    sizes = [
        (line, len(line) - num_deleted)
        for line in lines
        for num_deleted in range(min(max_edits, len(line)) + 1)
    ]
    assert sorted(variant for variant, _ in keyed_variants) == sorted(
        v for pair in sizes for v in combinations(*pair)
    )
    assert (
        len(set(keyed_variants))
        == len(dict(keyed_variants))
        == len(set(dict(keyed_variants).values()))
    )


@given(st.randoms(use_true_random=False), st.integers(5, 200), st.integers(1, 3))
def test_lines_within_edit_distance_share_a_segment_key(rng, size, max_edits):
    left = list(range(size))
    right = mutate_tokens(rng, left, max_edits, [999])
    keys = compute_segment_keys(
        mix(np.array(left + right)),
        np.array([0, size]),
        np.array([size, len(right)]),
        max_edits,
    )
    assert np.isin(keys[0], keys[1]).any()


@pytest.mark.parametrize(
    "rule", [LineRule(0), LineRule(1, "word", 4), LineRule(2, "character", 6)], ids=str
)
def test_join_matches_brute_force(spark, rule):
    rng = random.Random(rule.max_edits)
    separator, tokenize = (" ", words_of) if rule.unit == "word" else ("", list)
    base_lines = [rng.choices("abcdé", k=size) for size in (1, 3, 5, 7, 9, 20)]
    docs = [
        [
            separator.join(
                mutate_tokens(rng, rng.choice(base_lines), rng.randint(0, 5), "abcdé")
            )
            for _ in range(6)
        ]
        for _ in range(40)
    ]
    seen, expected = [], []

    def is_duplicate(tokens):
        candidates = [
            other for other in seen if min(len(other), len(tokens)) >= rule.min_length
        ]
        has_match = tokens in seen or any(
            distance(tokens, other) <= rule.max_edits for other in candidates
        )
        seen.append(tokens)
        return bool(tokens) and has_match

    for doc_id, lines in enumerate(docs):
        retained_lines = [line for line in lines if not is_duplicate(tokenize(line))]
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    assert (
        rows(remove_repeated_lines(make_docs(spark, map("\n".join, docs)), rule))
        == expected
    )


def test_handles_many_templated_lines_and_edge_cases(spark, each_join_strategy):
    rng = random.Random(3)
    long_line = random_sentence(rng, 70_000)
    footers = [f"Posted by user{i} in the news of the day" for i in range(300)]
    cases = [
        (None, "Home\nunique", "unique"),
        (0, "Home\n\nHome \n\nhome\n", "Home\n\n\nhome\n"),
        (0, "Home\n\nHome \n\nhome\n", "Home\n\n\nhome\n"),
        (1, long_line, long_line),
        (2, f"kept\n{long_line} more", "kept"),
        (2, "also kept", "also kept"),
        (3, None, None),
        (4, "", ""),
        (5, footers[0], footers[0]),
        *((10 + i, footer, "") for i, footer in enumerate(footers)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, f"{DOCS_SCHEMA}, wanted string", cases), "removed_lines"
    )
    actual = remove_repeated_lines(docs_df).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(cases)
    assert [row.text for row in actual] == [row.wanted for row in actual]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_docs(spark, [])).count() == 0


def test_query_removes_duplicate_lines(spark, data_dir):
    actual = queries.texts_without_repeated_lines(spark, data_dir).collect()
    lines = [
        tuple(words_of(line))
        for row in actual
        for line in row.text.split("\n")
        if words_of(line)
    ]
    distinct_sql = "SELECT count(DISTINCT line) FROM (SELECT unnest(split(text, chr(10))) line FROM documents)"
    assert (
        len(set(lines))
        == len(lines)
        > 0.95 * rows(run_corpus_sql(distinct_sql, data_dir))[0][0]
    )
