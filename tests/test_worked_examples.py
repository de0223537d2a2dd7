"""Test queries on small archives against hand-computed results covering boundary values, ties and nulls.

All chat messages, channel lists and API responses are synthetic.
"""

import pyarrow.parquet as pq
import pytest

from emotally.plans.registry import all_queries
from emotally.sources.schemas import TABLE_SCHEMAS
from tests.compare import rows
from tests.samples import (
    arrow,
    at,
    page_payload,
    chat_line,
    sets_payload,
    slice_payload,
)

CODES = [*"ABCDEFGHIJKL", "Grin"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner taking lines (seconds, line[, feed]), pages (collector, seconds, payload), etc."""

    def run_query(name, lines=(), pages=(), slices=(), records=()):
        lines_with_feed = [(*line, None)[:3] for line in lines]
        tables = {
            "chat_lines": [
                (i, feed, at(t), at(t), line)
                for i, (t, line, feed) in enumerate(lines_with_feed)
            ],
            "stream_pages": [
                (i, collector, at(t), i, 200, payload)
                for i, (collector, t, payload) in enumerate(pages)
            ],
            "catalog_responses": [
                (i, at(0), 200, payload) for i, payload in enumerate(slices)
            ],
            "emote_set_responses": [(0, at(0), ["0"], 200, sets_payload({"0": CODES}))],
            "chat_records": records,
        }
        for table, table_rows in tables.items():
            pq.write_table(
                arrow(TABLE_SCHEMAS[table], table_rows), tmp_path / f"{table}.parquet"
            )
        result_rows = rows(all_queries()[name](spark, str(tmp_path)))
        return [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in result_rows
        ]

    return run_query


def viewers(**counts):
    return page_payload(
        *({"user_name": name, "viewer_count": count} for name, count in counts.items())
    )


def make_games_payload(**games):
    return page_payload(
        *({"user_name": name, "game_id": game} for name, game in games.items())
    )


def chat_line_without_sender(channel, message):
    return f"PRIVMSG #{channel} :{message}"


def test_channel_activity(run):
    lines = [
        (0, chat_line("a", "A A")),
        (1, chat_line("a", "B hi  C", "bob")),
        (3599, chat_line_without_sender("a", "")),
        (3600, chat_line("a", "hi")),
        (0, chat_line("b", "A")),
    ]
    assert run("channel_activity", lines) == [
        ("a", at(0), 3, 2, 5, 4, 1, 1.5),
        ("a", at(3600), 1, 1, 1, 0, 0, None),
        ("b", at(0), 1, 1, 1, 1, 1, 0.0),
    ]


def test_top_channels_by_viewers(run):
    tied_counts = {f"c{i:02}": 5 for i in range(50)}
    pages = [
        (1, 0, viewers(**tied_counts, z=4, unknown=None)),
        (2, 599, viewers(Z=6)),
        (1, 600, viewers(z=0)),
    ]
    assert run("top_channels_by_viewers", pages=pages) == [
        *((at(0), f"c{i:02}", 5, i + 2) for i in range(49)),
        (at(0), "z", 6, 1),
        (at(600), "z", 0, 1),
    ]


def test_channel_viewer_summary(run):
    counts = [
        (1, 0, 10),
        (2, 59, 30),
        (1, 60, 5),
        (1, 120, 30),
        (1, 180, 8),
        (1, 240, None),
    ]
    pages = [
        (collector, seconds, viewers(a=count, b=None))
        for collector, seconds, count in counts
    ]
    assert run("channel_viewer_summary", pages=pages) == [("a", 4, 73, 30, at(0), 19.0)]


def test_emotes_per_viewer(run):
    pages = [
        (1, 0, viewers(a=100, empty=0, silent=7, unknown=None)),
        (1, 3599, viewers(a=400)),
    ]
    lines = [
        (0, chat_line(channel, "A B")) for channel in ("a", "empty", "unknown")
    ] + [(3600, chat_line("a", "A"))]
    assert run("emotes_per_viewer", lines, pages) == [
        ("a", at(0), 250.0, 2, 8.0),
        ("empty", at(0), 0.0, 2, None),
        ("silent", at(0), 7.0, 0, 0.0),
    ]


def test_category_emote_counts(run):
    pages = [
        (2, 0, make_games_payload(a="loses", b="go")),
        (1, 0, make_games_payload(a="go")),
        (1, 60, make_games_payload(a="")),
    ]
    lines = [(seconds, chat_line("a", "A")) for seconds in (-1, 0, 59, 60)] + [
        (9000, chat_line("b", "A"))
    ]
    assert run("category_emote_counts", lines, pages) == [
        (None, "A", 2, 1),
        ("go", "A", 3, 2),
    ]


def test_flood_adjusted_counts(run):
    lines = [
        (0, chat_line("a", "A A")),
        (59, chat_line("a", "A")),
        (60, chat_line("a", "A")),
        (0, chat_line("a", "A", "bob")),
    ]
    lines.append((0, chat_line_without_sender("a", "A B")))
    assert run("flood_adjusted_counts", lines) == [
        ("a", "A", 6, 3, 2),
        ("a", "B", 1, 0, 0),
    ]


def test_chatter_retention(run):
    visits = [(0, "ann"), (1, "ann"), (3599, "bob"), (3600, "cy"), (7200, "ann")]
    lines = [(seconds, chat_line("a", "hi", sender)) for seconds, sender in visits] + [
        (0, chat_line_without_sender("a", "hi"))
    ]
    assert run("chatter_retention", [*lines, (7200, chat_line("b", "hi"))]) == [
        ("a", at(0), 0, 2, 1.0),
        ("a", at(0), 2, 1, 0.5),
        ("a", at(3600), 0, 1, 1.0),
        ("b", at(7200), 0, 1, 1.0),
    ]


def test_top_emotes_per_channel(run):
    assert run("top_emotes_per_channel", [(0, chat_line("a", "G G F E D C B A"))]) == [
        *(("a", emote, 1, rank, 0.125) for rank, emote in enumerate("ABCD", 2)),
        ("a", "G", 2, 1, 0.25),
    ]


def test_signature_emotes(run):
    lines = [
        (0, chat_line("a", "A " * 4 + "B C D E " * 5)),
        (0, chat_line("b", "B " * 20 + "C D E F")),
    ]
    # Each channel has 24 of the 48 emote uses. A is below the minimum count; in channel a, B ranks behind tied C, D and E.
    assert run("signature_emotes", lines) == [
        *(("a", emote, 5, 5 / 3, rank) for rank, emote in enumerate("CDE", 1)),
        ("b", "B", 20, 1.6, 1),
    ]


def test_trending_emotes(run):
    lines = [
        (0, chat_line("a", " ".join("KJIHGFEDCBA"))),
        (600, chat_line("a", "A B B")),
        (1800, chat_line("a", "B")),
    ]
    assert run("trending_emotes", lines) == [
        *(
            (at(0), emote, 1, 0, 1.1, rank)
            for rank, emote in enumerate("ABCDEFGHIJ", 1)
        ),
        (at(600), "B", 2, 1, 12 / 11, 1),
        (at(1800), "B", 1, 0, 1.1, 1),
    ]


def test_emote_pairs(run):
    lines = [
        (0, chat_line("a", text)) for text in ("B A A", "A B C", "A", "C C", "no emote")
    ]
    assert run("emote_pairs", lines) == [
        ("A", "B", 2, 4 / 3),
        ("A", "C", 1, 2 / 3),
        ("B", "C", 1, 1.0),
    ]


def test_copy_paste_waves(run):
    pasted_text = "A B ".ljust(20, "é")
    short_text = "x" * 19
    paste_events = [
        (5, "ann"),
        (6, "ann"),
        (7, "bob"),
        (299, "cy"),
        (300, "ann"),
        (301, "bob"),
    ]
    lines = [
        (seconds, chat_line("a", text, sender))
        for seconds, sender in paste_events
        for text in (pasted_text, short_text)
    ]
    lines += [
        (1, chat_line_without_sender("a", pasted_text)),
        (302, chat_line_without_sender("a", pasted_text)),
    ]
    assert run("copy_paste_waves", lines) == [
        ("a", at(0), pasted_text, 5, 3, at(1), 10)
    ]


def test_topic_audit(run):
    messages = [(10, 100, b"x"), (11, 100, b"x"), (12, 40, b"x")]
    messages += [(15, 39.9, None), (16, 39.9, None), (17, 100, b"")]
    records = [
        (offset, "chat", 0, at(seconds), None, value)
        for offset, seconds, value in messages
    ]
    assert run(
        "topic_audit", records=[*records, (3, "staging", 0, at(100), b"key", b"x")]
    ) == [
        ("chat", 0, 6, 10, 17, 2, 2, 1, 2),
        ("staging", 0, 1, 3, 3, 0, 0, 0, 0),
    ]


def test_snapshot_audit(run):
    pages = [
        (1, 0, page_payload("A b", "c")),
        (1, 0, page_payload("ab")),
        (1, 60, page_payload("d")),
        (1, 60, None),
        (1, 120, page_payload()),
        (2, 120, "<html>"),
    ]
    assert run("snapshot_audit", pages=pages) == [
        (1, at(0), 2, 0, True, 3, 2, None),
        (1, at(60), 2, 1, False, 1, 1, at(0)),
        (1, at(120), 1, 0, True, 0, 0, at(0)),
        (2, at(120), 1, 1, False, 0, 0, None),
    ]


def test_misparsed_lines(run):
    lines = [
        # With a leading IRC tag, the parser strips the sender's colon instead of the message's, so the first token is ":A".
        (0, f"@color=#F00 {chat_line('ab', 'A A')}", "A B"),
        (0, chat_line("", "A A"), "A B"),
        (0, chat_line("AB", "hi"), "A B"),
        (0, chat_line("ab", "A"), "A B"),
        (0, chat_line("elsewhere", "A")),
    ]
    assert run("misparsed_lines", lines) == [
        ("ab", "", "empty_channel", 1, 2),
        ("ab", "AB", "other", 1, 0),
        ("ab", "F00", "tagged", 1, 1),
    ]


def test_near_miss_tokens(run):
    assert run(
        "near_miss_tokens",
        [(0, chat_line("a", "Grin grin grin Grin!?., GRIN. Grin; !Grin ..."))],
    ) == [
        ("GRIN.", "Grin", "both", 1),
        ("Grin!?.,", "Grin", "punctuation", 1),
        ("grin", "Grin", "case", 2),
    ]


def test_token_counts(run):
    lines = [
        (0, chat_line("a", "A  hi A")),
        (0, chat_line("a", "A")),
        (0, chat_line("b", "A\thi A")),
        (0, chat_line("c", "")),
    ]
    expected = [("A", 4, 3, 2, True), ("A\thi", 1, 1, 1, False), ("hi", 1, 1, 1, False)]
    assert run("token_counts", lines) == expected


def test_roster_churn(run):
    rosters = [
        (0, "abc"),
        (60, "c"),
        (660, "ac"),
        (661, "abc"),
        (3600, "abc"),
        (7200, ""),
    ]
    pages = [(1, seconds, page_payload(*names)) for seconds, names in rosters] + [
        (1, 10_800, None)
    ]
    assert run("roster_churn", pages=pages) == [
        (1, at(0), 5, 2, 3, 1),
        (1, at(3600), 0, 0, 3, 0),
        (1, at(7200), 0, 3, 0, 0),
    ]


def test_roster_size_coverage(run):
    pages = [
        (1, 0, page_payload(*(f"c{rank}" for rank in range(1, 202)))),
        (2, 60, page_payload("c201")),
    ]
    lines = [
        (0, chat_line(f"c{rank}", "A " * emote_count))
        for rank, emote_count in ((5, 1), (6, 2), (200, 0), (201, 4))
    ]
    lines += [
        (-1, chat_line("c1", "A")),
        (60, chat_line("c201", "A")),
        (60, chat_line("c5", "hi")),
        (0, chat_line("unlisted", "A")),
    ]
    assert run("roster_size_coverage", lines, pages) == [
        (5, 3, 2, 2, 3 / 8),
        *((size, 4, 4, 3, 0.5) for size in (10, 25, 50, 100)),
        (200, 5, 4, 4, 5 / 8),
    ]


def test_emote_set_usage(run):
    slices = [slice_payload(("X", 1), ("Y", 1), ("Z", 1), ("Idle", 2), ("Loose", None))]
    slices.append(slice_payload(("X", 2)))
    lines = [(0, chat_line("a", "Y Y X Loose")), (0, chat_line("b", "X"))]
    assert run("emote_set_usage", lines, slices=slices) == [
        (1, 3, 2, 4, 2, "X"),
        (2, 1, 0, 0, 0, None),
    ]


def test_emote_spread(run):
    first_uses = [(0, "b"), (0, "a"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (5, "f")]
    lines = [(seconds, chat_line(channel, "X")) for seconds, channel in first_uses] + [
        (9, chat_line("z", "Y"))
    ]
    assert run(
        "emote_spread",
        lines,
        slices=[slice_payload(("X", 1), ("Y", None), ("Idle", 1))],
    ) == [
        ("X", "a", at(0), at(0), at(4), 6),
        ("Y", "z", at(9), None, None, 1),
    ]
