"""Tests for language identification from page text, falling back to markup, host and domain suffix."""

import pytest

from emotally.llm import queries
from emotally.llm.language_id import (
    UNKNOWN_LANGUAGE,
    identify_languages,
    train_text_model,
)
from tests.compare import rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic sample sentences.
ENGLISH = "the weather was fine and they walked through the fields with their children "
GERMAN = "das wetter war schön und sie gingen mit ihren kindern über die felder "


def page(text, declared_lang=None):
    attribute = f" lang='{declared_lang}'" if declared_lang else ""
    return f"<html{attribute}><script>var a = '{GERMAN}</p>';</script><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        ("en", ENGLISH * 30),
        ("de", GERMAN * 30),
        ("de", None),
        (None, ENGLISH),
        ("en", ""),
    ]
    return train_text_model(table(spark, "lang string, text string", examples))


def test_uses_text_markup_host_and_suffix_signals(spark, model):
    known_pages = [("http://a.kino.com/", page(GERMAN, "de"))] * 12
    known_pages += [("http://news.com/", page(ENGLISH, "en"))] * 30
    cases = [
        ("http://a.kino.com/", page(ENGLISH * 3, "de"), "en"),
        ("http://new.org/", page("", "DE-at"), "de"),
        ("http://new.org/", "<meta http-equiv='Content-Language' content='de'>", "de"),
        ("http://user@A.kino.com:8080/", page(""), "de"),
        ("http://b.kino.com/", None, "de"),
        ("http://new.at/", "", "de"),
        ("http://new.com/", page("", "xx"), "en"),
        (None, None, "en"),
        (None, page(GERMAN * 20_000) + "<" * 20_000, "de"),
    ]
    records = [(None, *row) for row in known_pages] + [
        (i, *case[:2]) for i, case in enumerate(cases)
    ]
    actual = identify_languages(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, records), "lang", "beliefs"
        ),
        model,
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(records) and all(
        0.5 <= row.confidence <= 1 for row in actual
    )
    predictions = sorted(
        (row for row in actual if row.page_id is not None), key=lambda row: row.page_id
    )
    assert [row.lang for row in predictions] == [case[2] for case in cases]
    assert [row.text_lang for row in predictions] == ["en", *[None] * 7, "de"]


def test_handles_ties_and_empty_input(spark, model):
    blank_page_df = table(spark, PAGES_SCHEMA, [(1, None, None)])
    assert rows(
        identify_languages(blank_page_df, model).select("lang", "confidence")
    ) == [("de", 0.5)]
    assert identify_languages(blank_page_df.limit(0), model).count() == 0
    untrained_model = train_text_model(table(spark, "lang string, text string", []))
    assert rows(identify_languages(blank_page_df, untrained_model).select("lang")) == [
        (UNKNOWN_LANGUAGE,)
    ]


def test_classifies_held_out_documents_from_text_only(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    held_out_df = docs_df.filter("doc_id % 4 = 0").selectExpr(
        "lang AS truth", "string(NULL) AS url", "text AS html"
    )
    predictions_df = identify_languages(
        held_out_df, train_text_model(docs_df.filter("doc_id % 4 != 0"))
    )
    assert predictions_df.selectExpr("avg(int(lang = truth))").first()[0] > 0.98


def test_query_assigns_language_to_every_page(spark, data_dir):
    actual = queries.page_languages(spark, data_dir).collect()
    assert len(actual) == queries.read_table(spark, data_dir, "pages").count()
    assert sum(row.lang == row.declared_lang for row in actual) > 0.98 * len(actual)
