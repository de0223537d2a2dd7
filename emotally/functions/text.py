"""Text tokenization and normalization. The space character (U+0020) is the only token delimiter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    concat,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    replace,
    sha2,
    split,
    substr,
    substring_index,
    unhex,
)

from emotally.functions import ColumnOrName, as_column


def before(text: ColumnOrName, separator: str) -> Column:
    """Return the text before the first ``separator``, or the entire text if it is not found."""
    return substring_index(text, separator, 1)


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the text after the first ``separator``, or an empty string if it is not found.

    Slices by byte offset so that Spark does not have to scan every character.
    """
    start = octet_length(before(text, separator)) + (len(separator.encode()) + 1)
    return substr(as_column(text).cast("binary"), start).cast("string")


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split text on spaces, preserving order and empty tokens."""
    return split(text, " ")


def tokens(text: ColumnOrName) -> Column:
    """Return the non-empty space-delimited tokens in order. Tabs and punctuation are not delimiters."""
    return array_remove(split_on_spaces(text), "")


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(as_column(value).cast("string"))


def lower_case(text: ColumnOrName) -> Column:
    """Convert text to lowercase using locale-independent Unicode rules.

    Plain ``lower`` uses the JVM locale, so it gives different results on a Turkish host.
    """
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_channel(display_name: ColumnOrName) -> Column:
    """Normalize a channel name to the format used in chat lines: lowercase with no spaces."""
    return replace(lower_case(display_name), lit(" "), lit(""))


def join_name(channel: ColumnOrName) -> Column:
    """Prefix a normalized channel name with ``#`` to get the chat room that a reader joins."""
    return concat(lit("#"), channel)


def digest(value: ColumnOrName) -> Column:
    """Return a value's 32-byte SHA-256 hash, to shuffle in place of the value. Nulls are preserved."""
    return unhex(sha2(value, 256))
