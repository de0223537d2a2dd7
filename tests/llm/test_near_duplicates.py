"""Tests that the Hamming join produces the same clusters as an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emotally.llm import near_duplicates, queries, statements
from emotally.llm.minhash import SignatureIndex, Similarity
from emotally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    batch,
    run_corpus_sql,
    make_docs,
    random_words,
    table,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(texts):
    tokenized = [words_of(text, lower=True) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def mutate_words(rng, words, num_edits):
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            random_words(rng, num_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
    assert_same(queries.near_duplicate_groups(spark, data_dir), expected)


def test_clusters_match_brute_force_when_buckets_exceed_block_size(
    spark, monkeypatch, each_join_strategy
):
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 8)
    rng = random.Random(7)
    base_words = random_words(rng, 100)
    chain_words = random_words(rng, 400)
    boundary_words = random_words(rng, 44)
    variants = [mutate_words(rng, base_words, rng.randint(0, 5)) for _ in range(90)]
    derived_variants = [mutate_words(rng, words, 1) for words in variants[:25]]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    boundary_cases = [boundary_words, boundary_words[:34], boundary_words[11:]]
    texts = [
        " ".join(words)
        for words in variants + derived_variants + sliding_windows + boundary_cases
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 80
    assert rows(find_near_duplicates(make_docs(spark, texts))) == expected


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    rng = random.Random(8)
    long_doc_words = random_words(rng, 120_000)
    cases = [
        (None, "no id", 1, None, True),
        (None, "a b", 1, 4, False),
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \n", 0, 3, True),
        (4, "a b", 1, 4, True),
        (4, "a b", 1, 4, True),
        (5, "A\tB ", 1, 4, False),
        (5, "b a", 1, 5, True),
        (6, "é", 1, 6, True),
        (7, "É", 1, 7, True),
        (8, " ".join(long_doc_words), 119_996, 8, True),
        (9, " ".join(mutate_words(rng, long_doc_words, 500)), 119_996, 8, False),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [case[:2] for case in cases]), "kept", "component_id"
    )
    actual = map(tuple, find_near_duplicates(docs_df).collect())
    assert sorted(actual, key=str) == sorted(
        ((case[0], *case[2:]) for case in cases), key=str
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    expected = {case[:2] for case in cases if case[4]}
    assert sorted((row[:2] for row in deduplicated_rows), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert find_near_duplicates(make_docs(spark, [])).count() == 0
    with pytest.raises(ValueError, match="miss links"):
        find_near_duplicates(make_docs(spark, []), Similarity(threshold=0.6))


@given(
    st.data(), st.lists(st.sets(st.integers(0, 5), min_size=1), min_size=2, max_size=8)
)
def test_matcher_agrees_with_exact_jaccard_across_repeated_calls(data, shingle_sets):
    matcher = Similarity().matcher(
        pa.array([sorted(shingles) for shingles in shingle_sets])
    )
    for i, query_set in enumerate(shingle_sets):
        candidates = sorted(
            data.draw(st.sets(st.integers(0, len(shingle_sets) - 1), min_size=1))
        )
        expected = [
            4 * len(query_set & shingle_sets[j]) >= 3 * len(query_set | shingle_sets[j])
            for j in candidates
        ]
        assert matcher(i, np.array(candidates)).tolist() == expected


@given(st.data(), st.integers(0, 2), st.sampled_from([1, 4, 12]))
def test_signatures_within_max_distance_share_a_join_key(data, errors, bits):
    index = SignatureIndex(chunks=3, chunk_size=5, bits=bits, errors=errors)
    bit_flips = data.draw(
        st.dictionaries(st.integers(0, 14), st.integers(1, 2**bits - 1))
    )
    left = data.draw(
        st.lists(st.integers(0, 2 ** (5 * bits) - 1), min_size=3, max_size=3)
    )
    right = list(left)
    for position, flip_mask in bit_flips.items():
        right[position // 5] ^= flip_mask << bits * (position % 5)
    is_within_distance = len(bit_flips) <= index.max_distance
    assert index.matcher(pa.array([left, right]))(0, np.array([1])).tolist() == [
        is_within_distance
    ]
    key_matches = [
        a & mask == b & mask
        for a, b in zip(left, right, strict=True)
        for mask in index.masks()
    ]
    assert any(key_matches) or not is_within_distance


def test_signature_distances_follow_binomial_distribution_assumed_by_miss_probability():
    rng, index = random.Random(9), SignatureIndex()
    base_docs = [random_words(rng, 44) for _ in range(1000)]
    texts = batch([" ".join(words[:size]) for words in base_docs for size in (44, 34)])
    chunks = (
        index.signatures(*Similarity().shingles(texts))
        .flatten()
        .to_numpy()
        .reshape(1000, 2, -1, 1)
    )
    symbols = chunks >> 12 * np.arange(5) & 4095
    distances = (symbols[:, 0] != symbols[:, 1]).sum(axis=(1, 2))
    assert (distances.mean(), distances.std()) == pytest.approx((40, 30**0.5), abs=0.6)
    assert index.miss_probability(0.75) < 2.5e-5
