"""Parse raw server lines into chat messages and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    posexplode,
    raise_error,
    when,
)

from emotally.functions import evaluate_once
from emotally.functions.lines import (
    DEFAULT_DAEMON,
    can_split,
    is_chat,
    is_keepalive,
    reject_reason,
    sender,
)
from emotally.functions.text import substring_after, before, split_on_spaces, tokens

MESSAGE_ORDER = ["ts", "line_id", "landed_at"]
REJECTED_TABLE = "rejected_lines"


def filter_keepalives(lines: DataFrame, daemon: str = DEFAULT_DAEMON) -> DataFrame:
    """Return the server's keep-alive pings."""
    return lines.filter(is_keepalive("line", daemon))


def filter_chat_lines(lines: DataFrame, daemon: str | None = None) -> DataFrame:
    """Return the lines containing the chat command, unchanged. Null lines and pings are dropped."""
    return lines.filter(is_chat("line", daemon))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``split_lines`` drops, each with its rejection ``reason``."""
    rejected = lines.filter(isnull("line") | ~can_split("line"))
    return rejected.withColumn("reason", reject_reason("line"))


def strip_envelope(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``body``: the text after the first ``#``, with its first ``:`` removed wherever it occurs.

    Lines without a channel or a message are dropped, or fail the job if ``strict``.
    """
    is_valid = can_split("line")
    if strict:
        error_message = concat_ws(
            ": ", lit("Cannot split a line"), reject_reason("line"), "line"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return _with_body(lines.filter(is_valid))


def split_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parseable lines with ``channel``, ``sender`` and ``message`` columns added.

    Channel and message may be empty. Their whitespace and case are preserved.
    """
    return _with_parts(strip_envelope(lines, strict))


def split_all(lines: DataFrame) -> DataFrame:
    """Like ``split_lines``, but keep malformed lines. Their parsed columns are not meaningful."""
    return _with_parts(_with_body(lines))


def parse_messages(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Filter raw server lines to chat and parse them into ``channel``, ``sender`` and ``message``."""
    return split_lines(filter_chat_lines(lines), strict)


def filter_known_senders(messages: DataFrame) -> DataFrame:
    """Return the rows with a non-null sender."""
    return messages.filter("sender IS NOT NULL")


def tokenize(
    df: DataFrame,
    text_column: str = "message",
    name: str = "token",
    positions: bool = False,
) -> DataFrame:
    """Explode a text column into one row per token, optionally with its 0-based ``position``."""
    if positions:
        return df.select("*", posexplode(tokens(text_column)).alias("position", name))
    return df.withColumn(name, explode(split_on_spaces(text_column))).filter(
        col(name) != ""
    )


def _with_body(lines: DataFrame) -> DataFrame:
    without_colon = concat(before("body", ":"), substring_after("body", ":"))
    return lines.withColumn("body", substring_after("line", "#")).withColumn(
        "body", evaluate_once(without_colon)
    )


def _with_parts(lines: DataFrame) -> DataFrame:
    parsed_columns = {
        "channel": before("body", " "),
        "sender": sender("line"),
        "message": substring_after("body", " "),
    }
    return lines.withColumns(parsed_columns).drop("body")
