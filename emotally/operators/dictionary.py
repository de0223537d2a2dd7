"""Match tokens in text against a dictionary of codes.

Codes are literals and match by exact equality. A small dictionary is inlined as a hash set in the
generated code; a large one is joined as a table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from emotally.functions.text import tokens
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.operators.messages import tokenize
from emotally.storage.scratch import checkpoint

INLINE_CODES = 2048
INLINE_CODE_BYTES = 256

Aggregator = Callable[[DataFrame], DataFrame]
"""A batch aggregation whose keys include the token, so filtering tokens before or after it is equivalent."""


class Dictionary(ABC):
    """A set of distinct, non-empty codes."""

    @staticmethod
    def of(codes: DataFrame) -> Dictionary:
        """Build a dictionary from a ``code`` column of any size, ignoring null, empty and duplicate codes."""
        table = TableDictionary(codes.select("code").filter("code != ''").distinct())
        if table.lookup().count > INLINE_CODES:
            return table
        code_if_short = when(octet_length("code") <= INLINE_CODE_BYTES, col("code"))
        inline_codes = [
            code for (code,) in table.lookup().rows.select(code_if_short).collect()
        ]
        return (
            table
            if None in inline_codes
            else InlineDictionary(codes.sparkSession, inline_codes)
        )

    @abstractmethod
    def lookup(self) -> Lookup:
        """Return the codes as a ``Lookup`` with a ``code`` column."""

    @abstractmethod
    def plus(self, code: str) -> Dictionary:
        """Return a new dictionary that also contains ``code``."""

    @abstractmethod
    def keep(
        self, df: DataFrame, column: str, tally: Aggregator | None = None
    ) -> DataFrame:
        """Filter to rows whose ``column`` is in the dictionary, aggregating with ``tally`` if given."""

    @abstractmethod
    def flag(self, df: DataFrame, column: str, flag_col: str = "is_emote") -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether ``column`` is in the dictionary."""

    @abstractmethod
    def with_emotes(self, messages: DataFrame) -> DataFrame:
        """Add ``emotes``: each message's matching tokens in order, including duplicates."""

    def hits(
        self,
        df: DataFrame,
        text: str = "message",
        positions: bool = False,
        tally: Aggregator | None = None,
    ) -> DataFrame:
        """Return one row per ``emote`` occurrence in the ``text`` column, aggregating with ``tally`` if given."""
        return self.keep(tokenize(df, text, "emote", positions), "emote", tally)

    def with_hit_count(self, messages: DataFrame) -> DataFrame:
        """Add ``hits``: the number of matching tokens in each message."""
        counted = self.with_emotes(messages).withColumn(
            "hits", size("emotes").cast("long")
        )
        return counted.drop("emotes")


class InlineDictionary(Dictionary):
    """A small dictionary, matched with an ``IN`` predicate instead of a join."""

    def __init__(self, spark: SparkSession, codes: Iterable[str | None]) -> None:
        self.spark = spark
        self.codes = sorted({code for code in codes if code})
        # One SQL list is much faster to build than a literal per code. Hex encoding avoids escaping.
        self._literals = ", ".join(
            f"string(X'{code.encode().hex()}')" for code in self.codes
        )

    def lookup(self) -> Lookup:
        df = self.spark.sql(
            f"SELECT explode(CAST(array({self._literals}) AS array<string>)) code"
        )
        return Lookup(
            df, len(self.codes), sum(16 + len(code.encode()) for code in self.codes)
        )

    def plus(self, code: str) -> Dictionary:
        return InlineDictionary(self.spark, [*self.codes, code])

    def keep(
        self, df: DataFrame, column: str, tally: Aggregator | None = None
    ) -> DataFrame:
        matched = df.filter(self._holds(column))
        return tally(matched) if tally else matched

    def flag(self, df: DataFrame, column: str, flag_col: str = "is_emote") -> DataFrame:
        return df.withColumn(flag_col, expr(self._holds(column)))

    def with_emotes(self, messages: DataFrame) -> DataFrame:
        matching_tokens = expr(
            f"filter(split(message, ' '), piece -> {self._holds('piece')})"
        )
        return messages.withColumn("emotes", matching_tokens)

    def _holds(self, column: str) -> str:
        return f"`{column}` IN ({self._literals})" if self.codes else "false"


class TableDictionary(Dictionary):
    """A dictionary of any size, backed by a table of distinct, non-empty codes."""

    def __init__(self, codes: DataFrame) -> None:
        self._lookup = Lookup.of(codes.select("code"))

    def lookup(self) -> Lookup:
        return self._lookup

    def plus(self, code: str) -> Dictionary:
        other_codes = self._lookup.rows.filter(col("code") != code)
        return TableDictionary(
            other_codes.union(other_codes.sparkSession.sql("SELECT ?", [code]))
        )

    def keep(
        self, df: DataFrame, column: str, tally: Aggregator | None = None
    ) -> DataFrame:
        codes = self._named(column)
        if tally and not codes.fits:
            # The skew join reads its left side twice, so aggregate and checkpoint the tokens first.
            return codes.join(
                checkpoint(tally(codes.prefilter(df, column))), [column], "left_semi"
            )
        matched = codes.sparse_join(df, column, "left_semi")
        return tally(matched) if tally else matched

    def flag(self, df: DataFrame, column: str, flag_col: str = "is_emote") -> DataFrame:
        codes = self._named(column)
        flagged_codes = codes.derived(codes.rows.withColumn(flag_col, lit(True)))
        return flagged_codes.join(df, [column], "left").withColumn(
            flag_col, isnotnull(flag_col)
        )

    def with_emotes(self, messages: DataFrame) -> DataFrame:
        with_row_id = checkpoint(
            messages.withColumn("_row", monotonically_increasing_id())
        )
        tokenized = with_row_id.select(
            "_row", posexplode(tokens("message")).alias("place", "emote")
        )
        ordered_emotes = array_sort(collect_list(struct("place", "emote")))["emote"]
        emotes_by_row = (
            self.keep(tokenized, "emote")
            .groupBy("_row")
            .agg(ordered_emotes.alias("emotes"))
        )
        return with_row_id.join(hint_sort_merge(emotes_by_row), "_row", "left").select(
            *messages.columns, coalesce("emotes", array()).alias("emotes")
        )

    def _named(self, column: str) -> Lookup:
        return self._lookup.derived(self._lookup.rows.withColumnRenamed("code", column))
