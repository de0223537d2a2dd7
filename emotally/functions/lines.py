"""Predicates and field extractors for raw server lines.

A chat line has the form ``:nick!nick@host PRIVMSG #channel :message``. Lines must be untagged: the
first ``#`` is treated as the start of the channel, even inside a tag such as ``@color=#FF0000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, substr, when

from emotally.functions import ColumnOrName, as_column
from emotally.functions.text import substring_after, before

CHAT_COMMAND = "PRIVMSG"
DEFAULT_DAEMON = ":chat.example"


def is_keepalive(line: ColumnOrName, daemon_pattern: str = DEFAULT_DAEMON) -> Column:
    """Check whether the entire line is a ping from a server matching the regex ``daemon_pattern``."""
    return as_column(line).rlike(rf"(?s)\A(?:PING {daemon_pattern})\z")


def is_chat(line: ColumnOrName, daemon_pattern: str | None = None) -> Column:
    """Check whether the line contains the chat command anywhere (case-sensitive).

    Pass ``daemon_pattern`` to exclude server pings. This is only needed if they can contain the command.
    """
    has_command = as_column(line).contains(CHAT_COMMAND)
    return (
        has_command
        if daemon_pattern is None
        else has_command & ~is_keepalive(line, daemon_pattern)
    )


def line_kind(line: ColumnOrName, daemon_pattern: str = DEFAULT_DAEMON) -> Column:
    """Classify the line as ``missing``, ``keepalive``, ``chat`` or ``other``, checked in that order."""
    return (
        when(isnull(line), "missing")
        .when(is_keepalive(line, daemon_pattern), "keepalive")
        .when(is_chat(line), "chat")
        .otherwise("other")
    )


def can_split(line: ColumnOrName) -> Column:
    """Check whether the line has a channel and a message, i.e. a space somewhere after its first ``#``."""
    return substring_after(line, "#").contains(" ")


def reject_reason(line: ColumnOrName) -> Column:
    """Return the rejection reason (``no_value``, ``no_channel``, ``no_message``), or null if parseable."""
    return (
        when(isnull(line), "no_value")
        .when(~as_column(line).contains("#"), "no_channel")
        .when(~can_split(line), "no_message")
    )


def sender(line: ColumnOrName) -> Column:
    """Extract the nickname between a leading ``:`` and the first ``!``.

    Returns null if the nickname is missing, is empty or contains a space.
    """
    line = as_column(line)
    prefix = before(line, "!")
    has_nick = line.startswith(":") & ~line.startswith(":!") & line.contains("!")
    return when(has_nick & ~prefix.contains(" "), substr(prefix, lit(2)))
