"""Generate a small archive of edge cases: ties, duplicates, boundary values and malformed payloads.

All data, including the corrupted text, is synthetic.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from emotally.sources.schemas import TABLE_SCHEMAS
from tests.samples import (
    arrow,
    at,
    page_payload,
    chat_line,
    sets_payload,
    slice_payload,
)

EMOTES = [
    "Grin",
    "grin",
    "LOLz",
    ":)",
    "a.c",
    "it's",
    "\\o/",
    "${x}",
    "Жук",
    "😀",
    "\uff5e",
    "7",
]
WORDS = [
    "abc",
    "Grin,",
    "LOLZ",
    "lolz?!",
    "Grin\tLOLz",
    "Grin\u00a0",
    "",
    "жук.",
    "Wave",
    "Gone",
    "#x",
]
FEEDS = [
    "Alpha",
    "Big Beta",
    "bigbeta",
    "Ёлка",
    "delta",
    "Echo",
    "Fox",
    "Unlisted",
    " ",
    None,
]
SENDERS = ["ann", "Ann", "bob", "cy", "di", "ed", "flo", "gus", "no one", ""]

EDGE_CASE_LINES = [
    None,
    "",
    "PING :chat.example",
    "PING :chatXexample",
    "PING :chat.example ",
    "PING :chat.example\n",
    "PRIVMSG",
    ":ann!a@h JOIN #alpha",
    ":ann!a@h PRIVMSG bob :Grin",
    ":ann!a@h PRIVMSG #alpha",
    ":ann!a@h PRIVMSG #alpha Grin :)",
    ":ann!a@h PRIVMSG #al:pha :Grin Grin",
    ":ann!a@h PRIVMSG # :Grin",
    ":ann!a@h PRIVMSG #alpha :",
    ":ann!a@h privmsg #alpha :Grin",
    ":h NOTICE #alpha :PRIVMSG Grin!",
    "@color=#FF0000 :ann!a@h PRIVMSG #alpha :Grin LOLz",
    chat_line("alpha", "\x01ACTION LOLz Grin\x01"),
    chat_line("alpha", "Grin\r\nLOLz Grin"),
    chat_line("alpha", "Grin abc " * 3000),
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>down</html>",
    '{"error": "slow down"}',
]


def _channel(feed: str | None) -> str:
    return (feed or "alpha").lower().replace(" ", "")


def _generate_traffic(
    dice: random.Random,
) -> list[tuple[str | None, float, str | None]]:
    """Generate (feed, seconds, line) rows. Coarse timestamps make ties and exact-boundary gaps common."""
    traffic = [
        ("Alpha", dice.randrange(-3600, 3600, 30), line) for line in EDGE_CASE_LINES
    ]
    for _ in range(700):
        feed = dice.choice(FEEDS + ["Alpha"] * 4)
        token_pool = dice.choice([EMOTES, EMOTES + WORDS, ["Grin"], ["Grin", ""]])
        line = chat_line(
            _channel(feed),
            " ".join(dice.choices(token_pool, k=dice.randint(1, 6))),
            dice.choice(SENDERS),
        )
        traffic.append(
            (
                feed,
                dice.randrange(-5400, 7200, 30) + dice.choice([0, 0, 0, 1e-6, -1e-6]),
                line,
            )
        )
    for step in range(40):
        traffic.append(
            (
                "delta",
                7300 + 7.5 * step,
                chat_line("delta", "LOLz " * 5, SENDERS[step % 4]),
            )
        )
    return traffic


def chat_lines(dice: random.Random) -> list[tuple]:
    rows = []
    for line_id, (feed, seconds, line) in enumerate(_generate_traffic(dice), start=-70):
        arrival_seconds = seconds + dice.choice([-2, 1, 1, 1, 1, 60, 61, 900, 5000])
        rows += [(line_id, feed, at(seconds), at(arrival_seconds), line)] * dice.choice(
            [1] * 12 + [2, 3]
        )
        if dice.random() < 0.05:
            redelivered_line = dice.choice([line, None, chat_line("echo", "Grin LOLz")])
            rows.append(
                (
                    line_id,
                    feed,
                    at(seconds),
                    at(arrival_seconds + dice.choice([1, 9000])),
                    redelivered_line,
                )
            )
    return rows


def chat_records(dice: random.Random) -> list[tuple]:
    rows, offsets = [], {}
    for _, seconds, line in sorted(
        _generate_traffic(dice), key=lambda row: row[1] + dice.choice([0, 0, 60, 400])
    ):
        suffix = dice.choice(
            [b""] * 20
            + [b" \xff Grin", b" \xe2\x82 LOLz", b"\xed\xa0\x80", b"\xf0\x9f\x98"]
        )
        value = None if line is None else line.encode() + (suffix if line else b"")
        topic, partition = dice.choice(
            [("chat", 0), ("chat", 0), ("chat", 1), ("chat_staging", 0)]
        )
        for _ in range(dice.choice([1] * 15 + [2])):
            offsets[topic, partition] = offsets.get(
                (topic, partition), 2**33
            ) + dice.choice([1, 1, 2, 9000])
            rows.append(
                (offsets[topic, partition], topic, partition, at(seconds), None, value)
            )
    return [
        *rows,
        (5, "chat", 9, at(-9000), b"key", chat_line("alpha", "Grin").encode()),
    ]


def stream_pages(dice: random.Random) -> list[tuple]:
    def random_entry() -> dict:
        return {
            "user_name": dice.choice([*FEEDS[:7], "ALPHA", "Silent", " ", 42]),
            "game_id": dice.choice(["1", "1", "1", "2", "", None]),
            "viewer_count": dice.choice([0, 5, 5, 80, 2**40, None, "12", 1.5]),
        }

    pages = []
    for collector in (1, 2):
        for seconds in range(-4200, 6000, 300 * collector):
            for page_no in (0, 1, 1):
                pages.append(
                    (
                        collector,
                        at(seconds),
                        page_no,
                        page_payload(*(random_entry() for _ in range(3))),
                    )
                )
    filler_names = [f"Crowd {i}" for i in range(230)]
    malformed = [
        page_payload("a")[:-5],
        page_payload({"id": 1}),
        '{"data": [3]}',
        '{"data": {}}',
    ]
    pages += [
        (1, at(600 * i - 3000), 2, payload)
        for i, payload in enumerate(BAD_PAYLOADS + malformed)
    ]
    pages += [
        (2, at(100), 0, '{"data": [], "pagination": "none"}'),
        (
            3,
            at(-9000),
            0,
            page_payload(
                "Silent", "Fox", *filler_names[:97], "Echo", "delta", *filler_names[97:]
            ),
        ),
        (3, at(0), 0, page_payload("Silent", "Fox", *filler_names[:30], "Alpha")),
        (3, at(20000), 0, page_payload("Silent", "Fox")),
        (4, at(0), 0, page_payload("Alpha")),
        (4, at(1800), 0, page_payload()),
        (5, at(0), 0, None),
    ]
    return [(page_id, *page[:3], 200, page[3]) for page_id, page in enumerate(pages)]


def feed_status(dice: random.Random) -> list[tuple]:
    rows, seq = [], -100_000
    for _ in range(300):
        seq += dice.choice([1, 5, 30_000])
        row = (
            seq,
            dice.randint(1, 4),
            at(dice.randrange(9000)),
            dice.choice(FEEDS[:8]),
            dice.random() < 0.6,
        )
        rows += [row] * dice.choice([1, 1, 1, 2])
    return rows


def emote_set_responses(dice: random.Random) -> list[tuple]:
    responses = []
    for _ in range(30):
        sets = {
            set_id: dice.choices([*EMOTES, "Gone", ""], k=dice.choice([0, 9, 9]))
            for set_id in "07"
        }
        requested = dice.choice([["0"], ["7", "0", "7"], ["7"], ["0", "8"], [], [None]])
        responses.append(
            (dice.randrange(-3600, 5400, 600), requested, sets_payload(sets))
        )
    latest_payload = sets_payload({"0": [*EMOTES[:-1], 7, "Grin", ""]})
    responses += [
        (6000, ["0"], sets_payload({"0": ["Gone"]})),
        (6000, ["8"], latest_payload.replace('"0": ', '"8": "broken", "\\u0030": ')),
        (7000, ["0"], sets_payload({"0": ["Gone", None]})),
        (7000, ["0"], '{"emoticon_sets": {"0": [1, {"code": "Gone"}]}}'),
        (7000, ["0"], '{"emoticon_sets": {"0": {"code": "Gone"}}}'),
        (7000, ["0"], sets_payload({"0": ["Gone"]})[:-1]),
        (7000, ["0"], sets_payload({"0": ["Gone"]}) + " and more"),
        (7000, ["0"], sets_payload({"0": ["Gone"]}).replace('"', "'")),
        *((8000, ["0"], payload) for payload in BAD_PAYLOADS),
    ]
    return [
        (i, at(seconds), set_ids, 200, payload)
        for i, (seconds, set_ids, payload) in enumerate(responses)
    ]


def catalog_responses(dice: random.Random) -> list[tuple]:
    codes = [*EMOTES, "Wave", "Unused", "Idle", ""]
    payloads = [
        slice_payload(
            *(
                (dice.choice(codes), dice.choice([None, 3, 4, 5, 2**40]))
                for _ in range(6)
            )
        )
        for _ in range(6)
    ]
    payloads += [
        slice_payload(),
        slice_payload(("Lone", 99)),
        slice_payload(("abc", 1), (None, 1)),
    ]
    payloads += [
        '{"emoticons": "none"}',
        '{"emoticons": [{"code": "abc"}',
        *BAD_PAYLOADS,
    ]
    return [
        (i, at(dice.randrange(9000)), 200, payload)
        for i, payload in enumerate(payloads)
    ]


def documents(dice: random.Random) -> list[tuple]:
    return [
        (1, "the the | of\nthe The", "web"),
        (2, None, "web"),
        (3, " and  the ", None),
        (4, "", "book"),
    ]


BUILDERS = (
    chat_lines,
    chat_records,
    stream_pages,
    feed_status,
    emote_set_responses,
    catalog_responses,
    documents,
)


def write_archive(output_dir: Path, enabled_builders=BUILDERS, seed: int = 1) -> str:
    """Write all tables in random row order; those whose builder is not in ``enabled_builders`` are empty."""
    for builder in BUILDERS:
        rng = random.Random(seed)
        rows = builder(rng) if builder in enabled_builders else []
        rng.shuffle(rows)
        pq.write_table(
            arrow(TABLE_SCHEMAS[builder.__name__], rows),
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)
