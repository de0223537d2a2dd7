"""Tests for decoding emote responses and stream list pages. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from emotally.jobs.decoding import (
    UNREADABLE_PAGES,
    UNUSABLE_RESPONSES,
    unpack_emote_sets,
    unpack_pages,
)
from emotally.operators.catalog import extract_catalog_entries, decode_slices
from emotally.operators.emote_sets import decode_sets, load_dictionary
from emotally.operators.listings import decode_pages
from emotally.sources.schemas import (
    CATALOG_RESPONSES_SCHEMA,
    EMOTE_SET_RESPONSES_SCHEMA,
    STREAM_PAGES_SCHEMA,
)
from emotally.storage.sinks import FileSink
from tests.compare import rows
from tests.samples import at, make_df, page_payload, sets_payload, slice_payload

VALID_PAYLOAD = sets_payload({"0": ["Grin", "", "Grin"], "33": ["Wave"], "42": []})

STATUSES = {
    VALID_PAYLOAD: "ok",
    f"\n {VALID_PAYLOAD} \n": "ok",
    '{"emoticon_sets": {"9": 5, "0": [{"code": 7}], "8": [{}]}, "extra": [1]}': "ok",
    None: "no_payload",
    "": "not_json",
    "<html></html>": "not_json",
    f"[{VALID_PAYLOAD}]": "not_json",
    VALID_PAYLOAD[:-1]: "not_json",
    VALID_PAYLOAD + "}": "not_json",
    VALID_PAYLOAD + " trailing": "not_json",
    VALID_PAYLOAD + ',"x":1': "not_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_json",
    VALID_PAYLOAD + '],"x":[1': "not_json",
    VALID_PAYLOAD + ",{}]}": "not_json",
    "null": "not_json",
    '{1: 2, "emoticon_sets": {"0": []}}': "not_json",
    '{"emoticon_sets": {"0": [{"code": 01}]}}': "not_json",
    '{"x": 1, "x": 2, "emoticon_sets": {"9": 5, "0": [{"code": null, "code": "A"}]}}': "ok",
    '{"emoticon_sets": {"0": [{}], "0": []}}': "ok",
    '{"emoticon_sets": {"0": [], "0": [{}]}}': "code_missing",
    VALID_PAYLOAD[:-1] + ",}": "not_json",
    VALID_PAYLOAD[:-1] + ', "x": NaN}': "not_json",
    VALID_PAYLOAD.replace('"', "'"): "not_json",
    '{"error": "slow down"}': "list_missing",
    '{"emoticon_sets": []}': "list_missing",
    '{"emoticon_sets": {"0": {"code": "Grin"}}}': "list_missing",
    '{"emoticon_sets": {"0": "[]"}}': "list_missing",
    '{"emoticon_sets": {"0": [{"id": 1}]}}': "code_missing",
    '{"emoticon_sets": {"0": [{"code": "Grin"}, null]}}': "code_missing",
    '{"emoticon_sets": {"0": ["Grin"]}}': "code_missing",
}


def make_responses(spark, *requests):
    response_rows = [
        (i, at(0), set_ids, 200, payload)
        for i, (set_ids, payload) in enumerate(requests)
    ]
    return make_df(spark, EMOTE_SET_RESPONSES_SCHEMA, response_rows)


def test_each_payload_gets_first_matching_status(spark):
    decoded = decode_sets(
        make_responses(spark, *((["0"], payload) for payload in STATUSES))
    )
    actual = [status for _, status in rows(decoded.select("response_id", "status"))]
    assert dict(zip(STATUSES, actual, strict=True)) == STATUSES


def test_concatenates_sets_and_quarantines_incomplete_responses(spark, tmp_path):
    sink = FileSink(str(tmp_path))
    responses = make_responses(
        spark,
        (["33", "42", "0", "33"], VALID_PAYLOAD),
        (["0", "7"], VALID_PAYLOAD),
        ([None], VALID_PAYLOAD),
    )
    assert rows(unpack_emote_sets(responses, sink, "first")) == [
        (0, 0, "33", "Wave"),
        (0, 1, "0", "Grin"),
        (0, 2, "0", ""),
        (0, 3, "0", "Grin"),
        (0, 4, "33", "Wave"),
    ]
    quarantined = sink.read(
        spark, UNUSABLE_RESPONSES, "response_id bigint, reason string, payload string"
    )
    assert rows(quarantined) == [
        (1, "list_missing", VALID_PAYLOAD),
        (2, "list_missing", VALID_PAYLOAD),
    ]


def test_strict_mode_error_identifies_invalid_response(spark, tmp_path):
    sink = FileSink(str(tmp_path))
    assert (
        unpack_emote_sets(
            make_responses(spark, (["0"], VALID_PAYLOAD)), sink, "good", strict=True
        ).count()
        == 3
    )
    with pytest.raises(PySparkException, match="response_id 1: not_json"):
        unpack_emote_sets(
            make_responses(spark, (["0"], VALID_PAYLOAD), (["0"], "{")),
            sink,
            "bad",
            strict=True,
        ).collect()


@pytest.mark.parametrize("payload", [None, slice_payload(("Grin", 1), (None, 1))])
def test_strict_mode_raises_on_invalid_slice_with_or_without_entries(spark, payload):
    slices = make_df(spark, CATALOG_RESPONSES_SCHEMA, [(4, at(0), 200, payload)])
    with pytest.raises(PySparkException, match="response_id 4"):
        extract_catalog_entries(decode_slices(slices), strict=True).collect()


def test_page_tolerates_invalid_optional_fields_but_requires_user_name(spark, tmp_path):
    entries = [
        {"user_name": "A", "viewer_count": count}
        for count in (2**40, "12", 1.5, [1], None)
    ]
    payloads = [
        page_payload(*entries),
        '{"data": [{"user_name": 5}]}',
        page_payload("B", {"id": "1"}),
    ]
    pages = make_df(
        spark,
        STREAM_PAGES_SCHEMA,
        [(i, 1, at(0), i, 500, text) for i, text in enumerate(payloads)],
    )
    sink = FileSink(str(tmp_path))
    listings = unpack_pages(pages, sink, "first").select(
        "user_name", "pos", "viewer_count", "cursor"
    )
    assert rows(listings) == [
        ("5", 0, None, None),
        ("A", 0, 2**40, "next"),
        *(("A", pos, None, "next") for pos in range(1, 5)),
    ]
    assert rows(
        sink.read(spark, UNREADABLE_PAGES, "page_id bigint, reason string")
    ) == [(2, "name_missing")]


def test_trailing_text_after_json_object_invalidates_payload(spark):
    slices = make_df(
        spark,
        CATALOG_RESPONSES_SCHEMA,
        [(1, at(0), 200, '{"emoticons":[{"code":"A"}]},"x":1')],
    )
    pages = make_df(
        spark,
        STREAM_PAGES_SCHEMA,
        [(1, 1, at(0), 0, 200, '{"data":[]},"pagination":{"cursor":"x"}')],
    )
    for decoded in (decode_slices(slices), decode_pages(pages)):
        assert rows(decoded.select("status")) == [("not_json",)]
    newer_payload = sets_payload({"0": ["Bad"]}) + ',"x":1'
    assert load_dictionary(
        make_responses(spark, (["0"], VALID_PAYLOAD), (["0"], newer_payload))
    ).codes == ["Grin"]


def test_numeric_and_string_codes_are_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "7",
        "1E+400",
        "0.10000000000000000001",
        "123456789012345678901234567890",
    ]
    strings = ['a":1.50,"b', "\\", "", "1.5", "null", "{}", "\ue0011", "é\n" * 20_000]
    payloads = [
        json.dumps(
            {
                "emoticons": [
                    {"code": code, "emoticon_set": -4} for code in ["?", *strings]
                ]
            }
        )
        .replace('"?"', number)
        .join(["\n ", " "])
        for number in numbers
    ]
    slices = make_df(
        spark,
        CATALOG_RESPONSES_SCHEMA,
        [(i, at(0), 200, text) for i, text in enumerate(payloads)],
    )
    actual = rows(extract_catalog_entries(decode_slices(slices)))
    assert [row[-2:] for row in actual] == [
        (code, -4) for number in numbers for code in [number, *strings]
    ]
