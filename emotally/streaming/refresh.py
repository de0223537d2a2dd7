"""Emote counting with a dictionary that is refreshed while the job runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emotally.functions.times import HOUR
from emotally.jobs.set_history import SetHistory
from emotally.operators.counts import sum_by_key, count_totals_by_window
from emotally.operators.dictionary import Dictionary
from emotally.operators.emote_sets import GLOBAL_SET
from emotally.operators.messages import parse_messages
from emotally.operators.periods import PeriodIndex
from emotally.sources.batches import Batch
from emotally.streaming.job import StreamJob

COUNTS_SCHEMA = "hour_start timestamp, emote string, count bigint"


class RefreshingCounts(StreamJob):
    """Maintains hourly ``counts``, matching each message against the emote set as of its timestamp.

    ``load_responses`` is called before every batch and returns the emote-set responses saved so far. New
    responses are added to the set's history; those that do not contain the set have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_responses: Callable[[], DataFrame],
        set_id: str = GLOBAL_SET,
    ) -> None:
        super().__init__(spark, folder)
        self.responses = load_responses
        self.history = SetHistory(spark, f"{folder}/dictionaries", only=set_id)
        self.counts = self._table(
            "counts", COUNTS_SCHEMA, ["hour_start", "emote"], "hour_start"
        )
        self._codes: tuple[Dictionary, PeriodIndex] | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream).select("ts", "message")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        if self.history.load(self.responses()) or self._codes is None:
            periods_df = self.history.periods.read().drop("set_id")
            index = PeriodIndex(periods_df.withColumnRenamed("code", "emote"), "emote")
            self._codes = Dictionary.of(periods_df), index
        all_time_dictionary, validity_index = self._codes
        hits_df = validity_index.join(
            all_time_dictionary.hits(rows).select("ts", "emote"), "left_semi"
        )
        counts_df = count_totals_by_window(hits_df, HOUR, "hour_start")
        self.counts.merge(
            counts_df, batch.number, sum_by_key(self.counts.keys, "count")
        )
