"""A live leaderboard of the most used emotes over a sliding window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from emotally.functions.times import MINUTE
from emotally.operators.counts import sum_by_key, count_totals_by_window
from emotally.operators.dictionary import Dictionary
from emotally.operators.ranking import top_n_per_group
from emotally.sources.batches import Batch
from emotally.storage.spans import TimeSpans
from emotally.streaming.chat_job import ChatJob

COUNTS_SCHEMA = "window_start timestamp, emote string, count bigint"

_KEY = ["window_start", "emote"]


class Leaderboard(ChatJob):
    """Maintains the top ``size`` emotes per window in ``board``. Late data updates the affected windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        seconds: int = 10 * MINUTE,
        slide: int = 2 * MINUTE,
        size: int = 10,
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.seconds = seconds
        self.slide = slide
        self.size = size
        self.board = self._table(
            "board", f"{COUNTS_SCHEMA}, rank int", _KEY, "window_start"
        )
        self._counts = self._table("window_counts", COUNTS_SCHEMA, _KEY, "window_start")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        # Pre-aggregate hits per time slice so that only the counts are replicated across sliding windows.
        slice_counts_df = count_totals_by_window(
            rows, math.gcd(self.seconds, self.slide), "slice"
        )
        window = F.window("slice", f"{self.seconds} seconds", f"{self.slide} seconds")
        sum_counts = sum_by_key(_KEY, "count")
        batch_counts_df = sum_counts(
            slice_counts_df.withColumn("window_start", window["start"])
        )
        updated_df = self._counts.merge(batch_counts_df, batch.number, sum_counts)

        # Counts never decrease, so the only candidates are the previous leaders and the emotes just updated.
        windows_df = updated_df.select("window_start")
        spans = TimeSpans.of(updated_df, "window_start")
        leaders_df = self.board.read(
            before=batch.number, matching=windows_df, during=spans
        )
        candidates_df = (
            updated_df.union(leaders_df.drop("rank"))
            .groupBy(*_KEY)
            .agg(F.max("count").alias("count"))
        )
        top_emotes_df = top_n_per_group(
            candidates_df, ["window_start"], [desc("count"), "emote"], self.size
        )
        self.board.upsert(top_emotes_df, batch.number, instead_of=leaders_df)
