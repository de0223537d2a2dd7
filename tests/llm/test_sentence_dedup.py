"""Tests that deduplication removes every sufficiently long repeated sentence span and nothing else."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emotally.llm import queries
from emotally.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.compare import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    batch,
    run_corpus_sql,
    make_docs,
    random_prose,
    random_sentence,
    random_words,
    table,
    with_conflicting_columns,
    words_of,
)


def test_sliding_span_dedup_matches_brute_force(spark, each_join_strategy):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentence_pool = [
        random_sentence(rng, n_words) for n_words in (1, 1, 2, 3, 5, 8, 9, 15)
    ]
    docs = [
        rng.choices(sentence_pool, [4, 4, 4, 3, 3, 2, 2, 1], k=rng.randint(0, 14))
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc in docs:
        removed_indices = set()
        for start in range(len(doc)):
            for end in range(start + 1, len(doc) + 1):
                span, n_words = tuple(doc[start:end]), len(
                    words_of(" ".join(doc[start:end]))
                )
                if span in seen and (
                    n_words >= 14 or (n_words >= 8 and len(span) >= 3)
                ):
                    removed_indices.update(range(start, end))
                seen.add(span)
        expected.append(
            " ".join(
                sentence for i, sentence in enumerate(doc) if i not in removed_indices
            )
        )
    result = remove_repeated_spans(make_docs(spark, map(" ".join, docs)), rule)
    assert rows(result.select("doc_id", "text")) == list(enumerate(expected))


@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 0.03, 0.1, 0.5]),
    st.integers(0, 60),
    st.integers(0, 60),
)
def test_long_passage_shares_a_span_key_at_any_offset(
    seed, boundary_weight, prefix_len, suffix_len
):
    rng = random.Random(seed)

    def random_text(n_words):
        separators = rng.choices(
            [". ", "\n", " "], [boundary_weight, boundary_weight / 4, 1], k=n_words
        )
        return "".join(
            word + sep
            for word, sep in zip(random_words(rng, n_words), separators, strict=True)
        )

    passage = random_text(51).strip()
    texts = [
        passage,
        f"{random_text(prefix_len)}{passage} {random_text(suffix_len)}",
        random_text(200),
    ]
    spans = SpanRule().spans(batch(texts)).tolist()
    passage_keys, embedded_keys, unrelated_keys = (
        {span["key"] for span in doc_spans} for doc_spans in spans
    )
    assert passage_keys & embedded_keys and not embedded_keys & unrelated_keys


def test_removes_passage_within_sentence_and_keeps_surrounding_words(spark):
    rng = random.Random(3)
    passage = random_words(rng, 90)
    contexts = [
        (random_words(rng, 30 + i), random_words(rng, 70 - i)) for i in range(12)
    ]
    texts = [" ".join(prefix + passage + suffix) for prefix, suffix in contexts]
    first, *rest = rows(
        remove_repeated_spans(make_docs(spark, texts)).select("doc_id", "text")
    )
    assert first == (0, texts[0])
    for (_, text), (prefix, suffix) in zip(rest, contexts[1:], strict=True):
        words = words_of(text)
        assert words[: len(prefix)] == prefix and words[-len(suffix) :] == suffix
        assert len(words) - len(prefix + suffix) <= 2 * (51 - 40)
    with pytest.raises(ValueError, match="passage"):
        SpanRule(passage_words=39)


def test_preserves_whitespace_and_handles_edge_cases(spark):
    rng = random.Random(2)
    passage = random_prose(rng, 6)
    other_passage = random_prose(rng, 6)
    long_text = random_prose(rng, 12_000)
    cases = [
        (None, passage, ""),
        (1, passage, passage),
        (1, passage, passage),
        (2, f"Before. {passage}\n\nAfter é.\n", "Before.\n\nAfter é.\n"),
        (2, "Yes. No. Maybe.  Yes. No. Maybe.", "Yes. No. Maybe.  Yes. No. Maybe."),
        (3, passage.replace(". ", ".\n") + " End.", "End."),
        (
            4,
            f"{other_passage} Again: now. {other_passage}",
            f"{other_passage} Again: now.",
        ),
        (5, f"{long_text}\n{passage}", long_text),
        (6, None, None),
        (7, "", ""),
        (8, " \n", " \n"),
    ]
    docs = with_conflicting_columns(
        table(spark, f"{DOCS_SCHEMA}, wanted string", cases), "removed_chars"
    )
    actual = remove_repeated_spans(docs).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.text for row in actual] == [row.wanted for row in actual]
    expected_removed_chars = [
        len(text or "") - len(expected or "") for _, text, expected in cases
    ]
    assert sorted(row.removed_chars for row in actual) == sorted(expected_removed_chars)
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_query_deduplicates_long_passages_and_leaves_most_documents_unchanged(
    spark, data_dir
):
    before = dict(rows(run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)))
    after = dict(
        rows(
            queries.texts_without_repeated_spans(spark, data_dir).select(
                "doc_id", "text"
            )
        )
    )

    def get_long_lines(texts):
        return [
            line
            for text in texts.values()
            for line in text.split("\n")
            if len(words_of(line)) > 50
        ]

    def count_repeated_passages(texts):
        word_lists = map(words_of, texts.values())
        passages = [
            {tuple(words[i : i + 51]) for i in range(len(words) - 50)}
            for words in word_lists
        ]
        return sum(map(len, passages)) - len(set().union(*passages))

    assert after.keys() == before.keys()
    assert count_repeated_passages(before) > count_repeated_passages(after) == 0
    assert len(set(get_long_lines(before))) < len(get_long_lines(before))
    assert len(set(get_long_lines(after))) == len(get_long_lines(after))
    assert sum(after[doc_id] == text for doc_id, text in before.items()) > 0.75 * len(
        before
    )
