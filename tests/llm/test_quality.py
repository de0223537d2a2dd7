"""Tests that base text counts are exact and both quality models generalise to held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emotally.llm import queries, statements
from emotally.llm.calibration import fit_isotonic, fit_platt, sigmoid
from emotally.llm.kernel_quality import (
    FourierFeatures,
    compute_document_statistics,
    score_quality,
    train_kernel_model,
)
from emotally.llm.quality_rules import apply_quality_rules, train_ngram_model
from emotally.llm.text_counts import TextCounts
from tests.compare import assert_same, physical_plan, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    batch,
    run_corpus_sql,
    random_junk_text,
    make_docs,
    random_prose,
    table,
    with_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_FRAGMENTS = st.sampled_from(["a ", "a ", "é# ", "b\t", "\n", "\r\n"])


@pytest.fixture(scope="module")
def graded(spark):
    """Return (texts, docs, labels). Every fourth text is junk; labels include null and conflicting rows."""
    rng = random.Random(3)
    texts = [
        random_prose(rng, rng.randint(2, 30)) if i % 4 else random_junk_text(rng)
        for i in range(240)
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(240)] + [
        (None, 0),
        (2, None),
        (1, 0),
        (1, 1),
    ]
    return texts, make_docs(spark, texts), table(spark, LABELS_SCHEMA, label_rows)


def make_edge_case_docs(spark):
    rng = random.Random(4)
    good_text = random_prose(rng)
    junk_text = random_junk_text(rng)
    long_text = random_prose(rng, 12_000)
    doc_rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, junk_text),
        (5, long_text),
    ]
    return with_conflicting_columns(
        table(spark, DOCS_SCHEMA, doc_rows), "score", "kept"
    )


@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=40), min_size=1))
def test_counts_match_plain_python(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = TextCounts.of(batch(texts))
    count_columns = [
        counts.word_chars(),
        counts.n_symbols(),
        counts.n_dup_lines(),
        counts.n_repeat_words(),
    ]
    for text, actual in zip(
        texts, np.column_stack(count_columns).tolist(), strict=True
    ):
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        assert actual == [
            len("".join(words)),
            text.count("#"),
            len(lines) - len(set(lines)),
            len(repeated),
        ]


def test_quality_verdicts_match_sql_counts_and_reject_junk(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    assert physical_plan(result.filter("kept")).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(result)
    actual = result.toArrow()
    expected = run_corpus_sql(statements.QUALITY_COUNTS_SQL, data_dir)
    assert_same(actual.select(expected.column_names), expected)
    labels = dict(rows(run_corpus_sql("SELECT doc_id, quality FROM labels", data_dir)))
    labelled_rows = [row for row in actual.to_pylist() if row["doc_id"] in labels]
    assert not any(row["kept"] for row in labelled_rows if row["base_failed"])
    assert (
        np.mean(
            [
                row["kept"] == labels[row["doc_id"]]
                for row in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.99
    )


def test_ngram_model_generalises_and_handles_edge_cases(spark, graded):
    _, docs, labels = graded
    model = train_ngram_model(
        with_conflicting_columns(docs), labels.filter("doc_id < 160"), max_examples=150
    )
    held_out_df = apply_quality_rules(docs.filter("doc_id >= 160"), model)
    assert rows(held_out_df.select("doc_id", "kept")) == [
        (i, i % 4 > 0) for i in range(160, 240)
    ]

    actual = apply_quality_rules(make_edge_case_docs(spark), model).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.kept for row in actual] == [False, False, True, True, True, False, True]
    assert [(row.n_words, row.word_chars, row.base_failed) for row in actual[:2]] == [
        (0, 0, True)
    ] * 2


def test_without_labels_only_base_rules_apply_at_exact_thresholds(spark):
    unique = [f"w{i}" for i in range(40)]
    repeated = "a b c d e".split() * 2
    docs = make_docs(
        spark,
        map(
            " ".join,
            [unique[:9], unique[:10], repeated + unique, repeated + unique[1:]],
        ),
    )
    model = train_ngram_model(docs.limit(0), table(spark, LABELS_SCHEMA, []))
    assert [row.kept for row in apply_quality_rules(docs, model).collect()] == [
        False,
        True,
        True,
        False,
    ]
    assert apply_quality_rules(docs.limit(0), model).count() == 0


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels = dict(rows(run_corpus_sql("SELECT doc_id, quality FROM labels", data_dir)))
    scored = queries.quality_scores(spark, data_dir).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )


def test_kernel_model_matches_direct_ridge_solution_and_scores_edge_cases(
    spark, graded
):
    texts, docs, labels = graded
    model = train_kernel_model(with_conflicting_columns(docs), labels, penalty=0.1)
    features = model.features(compute_document_statistics(batch(texts)))
    targets = (np.arange(len(texts)) % 4 > 0) - 0.75
    assert np.allclose(
        model.weights,
        np.linalg.solve(
            features.T @ features + 0.1 * np.eye(256), features.T @ targets
        ),
    )

    actual = score_quality(make_edge_case_docs(spark), model).collect()
    assert_conflicting_columns_preserved(actual)
    null_text, empty, good, duplicate, null_id, junk, very_long = (
        row.score for row in actual
    )
    assert null_text == empty and good == duplicate == null_id > 0.9 > 0.1 > junk
    assert 0 <= empty <= 1 and 0 <= very_long <= 1


@pytest.mark.parametrize(("kept", "score"), [("false", 0.5), ("quality = 1", 1.0)])
def test_score_is_constant_with_no_labels_or_single_class(graded, kept, score):
    _, docs, labels = graded
    model = train_kernel_model(docs, labels.filter(kept))
    assert rows(score_quality(docs, model).select("score").distinct()) == [(score,)]
    assert score_quality(docs.limit(0), model).count() == 0


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.03


def test_isotonic_calibration_pools_by_weight():
    knots, rates = fit_isotonic(
        np.arange(4.0), np.array([0.1, 0.8, 0.4, 0.9]), np.array([1, 1, 3, 1])
    )
    assert np.interp(np.arange(4), knots, rates) == pytest.approx([0.1, 0.5, 0.5, 0.9])


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(scale=3, size=5000)
    labels = rng.random(5000) < sigmoid(0.5 * margins - 1)
    assert fit_platt(margins, labels) == pytest.approx((0.5, -1), abs=0.1)
    assert fit_platt(np.empty(0), np.empty(0)) == (1, 0)
