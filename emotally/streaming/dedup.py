"""Deduplication of redelivered log lines, so that each line is counted exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from emotally.functions.times import DAY
from emotally.operators.counts import sum_by_key, windowed_counts
from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import parse_messages
from emotally.operators.ranking import top_n_per_group
from emotally.sources.batches import Batch
from emotally.sources.schemas import CHAT_LINES_SCHEMA
from emotally.storage.sinks import FileSink
from emotally.streaming.job import StreamJob

DAILY_COUNTS_SCHEMA = "day timestamp, channel string, emote string, count bigint"

_DEDUPLICATED_TABLE = "kept_lines"
_BITMAP_WORD_EXPR = "line_id >> 6"
_BIT_MASK_EXPR = "shiftleft(1L, int(line_id & 63))"


class DeduplicatedCounts(StreamJob):
    """Consumes lines in ``landed_at`` order, keeps the first row per line ID and maintains ``counts``.

    Duplicates can arrive arbitrarily late, so IDs cannot be expired with a watermark. Seen IDs are instead
    stored in a bitmap with 64 IDs per row, and each batch reads only the range that covers its own IDs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: Dictionary
    ) -> None:
        super().__init__(spark, folder)
        self.dictionary = dictionary
        self.daily = self._table(
            "counts", DAILY_COUNTS_SCHEMA, ["day", "channel", "emote"], "day"
        )
        self._seen = self._table("seen_ids", "word bigint, bits bigint", ["word"])
        self._files = FileSink(folder)

    def counts(self) -> DataFrame:
        """Return total hits per channel and emote. Counts are stored by day to avoid rewriting old days."""
        return sum_by_key(["channel", "emote"], "count")(self.daily.read())

    def kept_lines(self) -> DataFrame:
        """Return the first row for each line ID seen so far."""
        return self._files.read(self.spark, _DEDUPLICATED_TABLE, CHAT_LINES_SCHEMA)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        first_rows_df = top_n_per_group(
            self._unseen(rows, batch), ["line_id"], ["landed_at"], 1
        )
        self._files(first_rows_df.drop("rank"), _DEDUPLICATED_TABLE, batch.label)
        deduped_df = self._files.read_batch(
            self.spark, _DEDUPLICATED_TABLE, CHAT_LINES_SCHEMA, batch.label
        )

        bitmap_df = _merge_bitmaps(
            deduped_df.selectExpr(
                f"{_BITMAP_WORD_EXPR} AS word", f"{_BIT_MASK_EXPR} AS bits"
            )
        )
        self._seen.merge(bitmap_df, batch.number, _merge_bitmaps)
        counts_df = windowed_counts(
            self.dictionary.hits(parse_messages(deduped_df)), DAY, "day"
        )
        self.daily.merge(counts_df, batch.number, sum_by_key(self.daily.keys, "count"))

    def _unseen(self, rows: DataFrame, batch: Batch) -> DataFrame:
        if not self._seen.exists(before=batch.number):
            return rows
        indexed_df = rows.withColumn("word", expr(_BITMAP_WORD_EXPR))
        min_word, max_word = indexed_df.agg(F.min("word"), F.max("word")).first()
        seen_df = self._seen.read(
            before=batch.number, where=col("word").between(min_word, max_word)
        )
        joined_df = indexed_df.join(seen_df, "word", "left")
        return joined_df.filter(f"coalesce(bits, 0) & {_BIT_MASK_EXPR} = 0").select(
            *rows.columns
        )


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(bit_or("bits").alias("bits"))
