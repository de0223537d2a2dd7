"""Tests for loading and matching against inline and table dictionaries. All chat data is synthetic."""

import pytest

from emotally.errors import MissingDictionaryError
from emotally.jobs.dictionary import DictionaryStore
from emotally.operators.dictionary import (
    INLINE_CODES,
    Dictionary,
    InlineDictionary,
    TableDictionary,
)
from emotally.operators.emote_sets import load_dictionary
from emotally.operators.messages import tokenize
from emotally.sources.schemas import EMOTE_SET_RESPONSES_SCHEMA
from tests.compare import rows
from tests.metrics import measured
from tests.samples import at, make_df, sets_payload

LITERALS = ["a.c", "it's", "\\", "${x}", "`", "Жук"]
MESSAGES = [
    (1, "a.c abc it's a.c"),
    (1, "a.c abc it's a.c"),
    (2, "\\ ${x}  ` жук Жук"),
    (3, ""),
]


def make_responses(spark, *timed_payloads):
    records = [
        (i, at(seconds), ["0"], 200, payload)
        for i, (seconds, payload) in enumerate(timed_payloads)
    ]
    return make_df(spark, EMOTE_SET_RESPONSES_SCHEMA, records)


def collect_codes(dictionary):
    return [code for (code,) in rows(dictionary.lookup().rows)]


@pytest.mark.parametrize("kind", ["inline", "table"])
def test_inline_and_table_dictionaries_match_codes_literally(
    spark, kind, each_join_strategy
):
    if kind == "inline":
        dictionary = InlineDictionary(spark, [*LITERALS, "a.c", "", None])
    else:
        dictionary = TableDictionary(
            make_df(spark, "code string", [(code,) for code in LITERALS])
        )
    messages = make_df(spark, "id int, message string", MESSAGES)
    expected = [
        (i, [word for word in text.split(" ") if word in LITERALS])
        for i, text in MESSAGES
    ]

    assert collect_codes(dictionary) == sorted(LITERALS)
    assert rows(dictionary.with_emotes(messages).drop("message")) == expected
    assert rows(dictionary.hits(messages).drop("message")) == sorted(
        (i, w) for i, ws in expected for w in ws
    )
    flags = dictionary.flag(tokenize(messages).select("token"), "token")
    assert dict(rows(flags)) == {
        "abc": False,
        "жук": False,
        **dict.fromkeys(LITERALS, True),
    }


def test_empty_dictionary_matches_nothing(spark):
    dictionary = load_dictionary(make_responses(spark, (0, sets_payload({"0": [""]}))))
    messages = make_df(spark, "id int, message string", MESSAGES)
    assert collect_codes(dictionary) == []
    assert dictionary.hits(messages).isEmpty()
    assert {row[-1] for row in rows(dictionary.with_hit_count(messages))} == {0}


@pytest.mark.parametrize(
    ("codes", "kind"),
    [
        ([f"e{i}" for i in range(INLINE_CODES)], InlineDictionary),
        ([f"e{i}" for i in range(INLINE_CODES + 1)], TableDictionary),
        (["x" * 1000], TableDictionary),
    ],
)
def test_only_small_dictionaries_are_inlined(spark, codes, kind):
    loaded = load_dictionary(make_responses(spark, (0, sets_payload({"0": codes * 2}))))
    built = Dictionary.of(
        make_df(spark, "code string", [(code,) for code in [*codes, *codes, "", None]])
    )
    for dictionary in (loaded, built):
        assert isinstance(dictionary, kind)
        assert collect_codes(dictionary) == sorted(codes)


def test_load_falls_back_to_latest_valid_response_after_many_failures(spark):
    failures = [(seconds, '{"error": "0"}') for seconds in range(2, 400)]
    valid_responses = [
        (0, sets_payload({"0": ["Old"]})),
        (1, sets_payload({"0": ["New"]})),
    ]
    assert collect_codes(
        load_dictionary(make_responses(spark, *valid_responses, *failures))
    ) == ["New"]


def test_load_accepts_response_with_unrequested_set(spark):
    responses = make_df(
        spark,
        EMOTE_SET_RESPONSES_SCHEMA,
        [(1, at(0), ["7"], 500, sets_payload({"0": ["Grin"]}))],
    )
    assert collect_codes(load_dictionary(responses)) == ["Grin"]


def test_store_uses_latest_valid_response_and_reports_newer_skipped_responses(
    spark, tmp_path
):
    store = DictionaryStore(spark, str(tmp_path))
    store.load(make_responses(spark, (0, sets_payload({"0": ["Old"]}))))
    store.load(
        make_responses(
            spark,
            (5, sets_payload({"0": ["Tied"]})),
            (5, sets_payload({"0": ["Grin", "Grin", ""]})),
            (5, None),
            (9, sets_payload({"1": ["Other"]})),
            (1, None),
        )
    )
    assert rows(store.codes.read()) == [("Grin", 1, at(5), "0")]
    assert rows(store.passed_over.read()) == [
        (2, at(5), "no_payload", "0"),
        (3, at(9), "list_missing", "0"),
    ]


def test_failed_load_preserves_stored_dictionary(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path))
    with pytest.raises(MissingDictionaryError):
        store.dictionary()
    store.load(make_responses(spark, (0, sets_payload({"0": ["Grin"]}))))
    with pytest.raises(MissingDictionaryError):
        store.load(make_responses(spark, (1, "<html>")))
    assert collect_codes(store.dictionary()) == ["Grin"]
    assert rows(store.passed_over.read()) == [(0, at(1), "not_json", "0")]


@pytest.fixture
def mixed_answers(spark):
    responses = [
        (
            0,
            ["1", "2"],
            sets_payload({"1": ["Old"], "2": ["Gone"], "3": ["Unasked", "Grin"]}),
        ),
        (5, ["1"], sets_payload({"1": ["Tied"]})),
        (5, ["1", "2"], sets_payload({"1": ["Grin", "Grin", ""], "2": []})),
        (9, ["1", "1", "4"], sets_payload({"1": ["Broken", None]})),
        (1, ["1"], None),
    ]
    records = [
        (i, at(t), requested, 200, payload)
        for i, (t, requested, payload) in enumerate(responses)
    ]
    return make_df(spark, EMOTE_SET_RESPONSES_SCHEMA, records)


def test_store_uses_latest_valid_response_per_set(
    spark, tmp_path, mixed_answers, each_join_strategy
):
    store = DictionaryStore(spark, str(tmp_path), set_ids=None)
    store.load(mixed_answers)
    codes = rows(store.codes.read().drop("fetched_at"))
    skipped = rows(store.passed_over.read())
    assert codes == [("Grin", 0, "3"), ("Grin", 2, "1"), ("Unasked", 0, "3")]
    assert collect_codes(store.dictionary()) == ["Grin", "Unasked"]
    assert skipped == [(3, at(9), "code_missing", "1"), (3, at(9), "list_missing", "4")]


def test_configured_set_may_be_empty_but_not_missing(spark, tmp_path, mixed_answers):
    store = DictionaryStore(spark, str(tmp_path), ["1", "2", "1"])
    store.load(mixed_answers)
    with pytest.raises(MissingDictionaryError, match="'4'"):
        DictionaryStore(spark, str(tmp_path), ["3", "4"]).load(mixed_answers)
    assert collect_codes(store.dictionary()) == ["Grin"]


def test_large_dictionary_source_is_scanned_once(spark):
    with measured(spark) as metrics:
        dictionary = Dictionary.of(
            spark.range(10_000).selectExpr("string(id % 5000) AS code")
        )
    assert (dictionary.lookup().count, metrics.rows_read) == (5000, 10_000)
