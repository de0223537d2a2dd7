"""Tests for filtering, parsing and tokenizing raw chat lines. All lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from emotally.functions.lines import line_kind
from emotally.functions.text import decode_utf8, normalize_channel
from emotally.operators.counts import channel_counts, emote_totals
from emotally.operators.messages import (
    filter_chat_lines,
    parse_messages,
    rejected_lines,
    split_lines,
    tokenize,
)
from tests.compare import rows
from tests.samples import make_df

EXPECTED_SPLITS = {
    ":a!a@h PRIVMSG #alpha :Grin Grin hi": ("alpha", "a", "Grin Grin hi"),
    ":a!a@h PRIVMSG #alpha :grin Grin, LOLz": ("alpha", "a", "grin Grin, LOLz"),
    ":a!a@h PRIVMSG #beta ::) see http://x #tag Grin": (
        "beta",
        "a",
        ":) see http://x #tag Grin",
    ),
    ":a!a@h PRIVMSG #beta : LOLz  LOLz ": ("beta", "a", " LOLz  LOLz "),
    ":a!a@h PRIVMSG #beta :Grin\tLOLz": ("beta", "a", "Grin\tLOLz"),
    ":a!a@h PRIVMSG #beta Grin :)": ("beta", "a", "Grin )"),
    ":a!a@h PRIVMSG #alpha :": ("alpha", "a", ""),
    ":a!a@h PRIVMSG #alpha :\x01ACTION LOLz Grin\x01": (
        "alpha",
        "a",
        "\x01ACTION LOLz Grin\x01",
    ),
    ":h NOTICE #alpha :PRIVMSG Grin": ("alpha", None, "PRIVMSG Grin"),
    ":!a@h PRIVMSG # :Grin": ("", None, "Grin"),
    "@color=#FF0000 :a!a@h PRIVMSG #alpha :Grin": (
        "FF0000",
        None,
        "a!a@h PRIVMSG #alpha :Grin",
    ),
    ":жук!a@h PRIVMSG #ёлка :😀": ("ёлка", "жук", "😀"),
}
REJECTED = {
    ":a!a@h PRIVMSG bob :Grin": "no_channel",
    ":a!a@h PRIVMSG #alpha": "no_message",
}
NOT_CHAT = [
    "PING :chat.example",
    ":a!a@h JOIN #alpha :Grin",
    ":a!a@h privmsg #alpha :Grin",
    "",
    None,
]


def make_lines(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


@pytest.fixture
def lines(spark):
    return make_lines(spark, [*EXPECTED_SPLITS, *REJECTED, *NOT_CHAT])


def test_parses_channel_sender_and_message(lines):
    assert {
        line: tuple(fields) for line, *fields in rows(parse_messages(lines))
    } == EXPECTED_SPLITS


def test_malformed_chat_lines_are_rejected_with_reason(lines):
    assert dict(rows(rejected_lines(filter_chat_lines(lines)))) == REJECTED


def test_strict_mode_raises_only_on_malformed_chat_lines(spark, lines):
    assert parse_messages(
        make_lines(spark, [*EXPECTED_SPLITS, *NOT_CHAT]), strict=True
    ).count() == len(EXPECTED_SPLITS)
    with pytest.raises(PySparkException, match="Cannot split a line: no_"):
        parse_messages(lines, strict=True).collect()


def test_counts_every_exact_token_match(lines, dictionary):
    counts = channel_counts(dictionary.hits(parse_messages(lines)))
    assert rows(counts) == [
        ("", "Grin", 1),
        ("alpha", "Grin", 3),
        ("alpha", "LOLz", 2),
        ("beta", ":)", 1),
        ("beta", "Grin", 2),
        ("beta", "LOLz", 2),
    ]
    assert rows(emote_totals(counts)) == [(":)", 1), ("Grin", 6), ("LOLz", 4)]


def test_keepalive_requires_full_line_match(spark):
    expected_kinds = {
        "PING :chat.example": "keepalive",
        "PING :chat-example": "keepalive",
        "PING :chat.example ": "other",
        "PING :chat.example\n": "other",
        "ping :chat.example": "other",
        "xPRIVMSGx": "chat",
        None: "missing",
    }
    assert (
        dict(
            rows(
                make_lines(spark, expected_kinds).withColumn("kind", line_kind("line"))
            )
        )
        == expected_kinds
    )


def test_pings_containing_privmsg_are_dropped_when_daemon_is_specified(spark):
    lines = make_lines(spark, ["PING :PRIVMSG.example", "PRIVMSG #a :b"])
    assert rows(filter_chat_lines(lines, ":PRIVMSG.example")) == [("PRIVMSG #a :b",)]


def test_token_positions_skip_empty_tokens(spark):
    texts = make_df(spark, "text string", [(" a  b\tc a ",), ("",), (None,)])
    assert rows(tokenize(texts, "text", positions=True).drop("text")) == [
        (0, "a"),
        (1, "b\tc"),
        (2, "a"),
    ]


def test_normalize_channel_lowercases_and_removes_only_ascii_spaces(spark):
    cases = {
        "Big Beta": "bigbeta",
        " ": "",
        "ÉLAN Жук": "élanжук",
        "a\tB c": "a\tb c",
        None: None,
    }
    normalized = normalize_channel("line")
    actual = rows(
        make_lines(spark, cases).select(
            "line", normalized, normalize_channel(normalized)
        )
    )
    assert {name: (first, second) for name, first, second in actual} == {
        k: (v, v) for k, v in cases.items()
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("#:! aж😀\n", max_size=10), min_size=100, max_size=200, unique=True
    )
)
def test_parsed_and_rejected_lines_match_python_reference(spark, texts):
    expected = {}
    for text in texts:
        channel, separator, message = (
            text.partition("#")[2].replace(":", "", 1).partition(" ")
        )
        nick_match = re.match(":([^ !]+)!", text)
        if separator:
            expected[text] = (channel, nick_match and nick_match[1], message)
    lines = make_lines(spark, texts).repartition(2)
    assert {
        line: tuple(fields) for line, *fields in rows(split_lines(lines))
    } == expected
    assert {line for line, _ in rows(rejected_lines(lines))} == set(texts) - set(
        expected
    )


EDGE_CASE_BYTES = st.lists(
    st.sampled_from(b"a \x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"), max_size=6
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(EDGE_CASE_BYTES.map(bytes), min_size=100, max_size=200))
def test_decode_utf8_replaces_malformed_bytes_per_unicode_standard(spark, values):
    decoded = make_df(spark, "value binary", [(value,) for value in values]).select(
        "*", decode_utf8("value")
    )
    assert dict(rows(decoded)) == {
        value: value.decode(errors="replace") for value in values
    }
