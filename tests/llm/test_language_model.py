"""Tests that HMM recursions match path enumeration and scores match a pure-Python reference."""

import math
import random
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest

from emotally.llm import queries
from emotally.llm.hmm import HiddenMarkovModel
from emotally.llm.language_model import (
    END_FORM,
    score_texts,
    train_language_model,
    compute_word_forms,
)
from tests.compare import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    batch,
    run_corpus_sql,
    make_docs,
    random_prose,
    table,
    with_conflicting_columns,
    words_of,
)

END = None


def tokens(text):
    return [*words_of(text, lower=True), END]


def expected_base_metrics(text, counts):
    smoothed_total = counts.total() + len(counts) + 1
    score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens(text)
    )
    return len(tokens(text)), sum(token in counts for token in tokens(text)), score


def test_likelihoods_and_expected_counts_match_path_enumeration():
    hmm = HiddenMarkovModel.initial(np.array([0.5, 0.3, 0.1, 0.1]), states=3, seed=1)
    sequences = [[2], [0, 1, 3, 3, 0], [1, 0, 2]]
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for symbols in sequences:
        path_probs = {
            path: hmm.start[path[0]]
            * hmm.transitions[path[:-1], path[1:]].prod()
            * hmm.emissions[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            emissions = [
                (state, 4 + symbol) for state, symbol in zip(path, symbols, strict=True)
            ]
            for cell in [(path[0], 0), *transitions, *emissions]:
                counts[cell] += prob / likelihoods[-1]
    packed = np.concatenate(sequences), np.array([0, 1, 6]), np.array([1, 5, 3])
    assert np.allclose(hmm.log10_likelihoods(*packed), np.log10(likelihoods))
    assert np.allclose(hmm.expected_counts(*packed), counts)


def test_baum_welch_increases_likelihood_and_learns_symbol_order():
    rng = np.random.default_rng(0)
    alternating = rng.integers(0, 3, 4000) + 3 * (np.arange(4000) % 2)
    spans = np.arange(0, 4000, 40), np.full(100, 40)
    hmm = HiddenMarkovModel.initial(np.ones(6), states=4, seed=0)
    history = []
    for _ in range(100):
        history.append(hmm.log10_likelihoods(alternating, *spans).sum())
        hmm = HiddenMarkovModel.from_counts(
            hmm.expected_counts(alternating, *spans), np.full(6, 0.01)
        )
    assert all(current > previous - 0.1 for previous, current in pairwise(history))
    assert history[-1] / 4000 == pytest.approx(math.log10(1 / 3), abs=0.01)
    assert (
        hmm.log10_likelihoods(rng.permutation(alternating), *spans).sum()
        < 2 * history[-1]
    )


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    rng = random.Random(2)
    train_records = [(i, random_prose(rng) + " The the THE É") for i in range(30)]
    train_records += [(30, None), (None, ""), (1, "a"), (1, "a")]
    records = [
        *train_records,
        (40, "unseen unseen é the"),
        (41, f"{random_prose(rng, 30)} " * 100),
    ]
    train_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, train_records))
    model = train_language_model(train_df, states=4, iterations=2, piece_tokens=16)
    counts = Counter(token for _, text in train_records for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    @cache
    def get_form(word):
        return (
            END_FORM
            if word is END
            else int(compute_word_forms(batch([word]), batch([word]).words())[0])
        )

    form_totals = Counter()
    for word, count in counts.items():
        form_totals[get_form(word)] += count + 1

    def compute_score(text):
        state_probs, log_prob = model.hmm.start, 0
        for word in tokens(text):
            prob_given_form = (
                1
                if word is END
                else (counts[word] + 1) / (form_totals[get_form(word)] + 1)
            )
            joint = (
                state_probs * model.hmm.emissions[:, get_form(word)] * prob_given_form
            )
            state_probs = joint / joint.sum() @ model.hmm.transitions
            log_prob = log_prob + math.log10(joint.sum())
        return log_prob

    expected = [
        (doc_id, *expected_base_metrics(text, counts), compute_score(text))
        for doc_id, text in records
    ]
    expected.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    for frequent_words in (0, 5, 10_000):
        actual = rows(
            score_texts(
                with_conflicting_columns(table(spark, DOCS_SCHEMA, records), "score"),
                model,
                frequent_words,
            )
        )
        assert actual == [pytest.approx(row) for row in expected]


def test_handles_empty_input(spark):
    docs_df = make_docs(spark, ["a b"])
    model = train_language_model(docs_df.limit(0), iterations=1)
    ((_, n_tokens, n_known, base_score, score),) = rows(score_texts(docs_df, model))
    assert (n_tokens, n_known, base_score) == (3, 0, 0) and -20 < score < 0
    assert score_texts(docs_df.limit(0), model).count() == 0


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(rows(run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    held_out_rows = [row for row in actual if row.held_out]
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert {row.train_tokens for row in actual} == {counts.total()}
    for row in actual:
        expected = expected_base_metrics(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
