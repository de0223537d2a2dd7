"""Continuously updated all-time metrics per channel and emote, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emotally.functions.times import MINUTE, period_start, seconds_between
from emotally.operators.dictionary import Dictionary
from emotally.sources.batches import Batch
from emotally.streaming.chat_job import ChatJob

TOTALS_SCHEMA = (
    "channel string, emote string, count bigint, first_ts timestamp, last_ts timestamp"
)
HEAT_SCHEMA = (
    "channel string, emote string, era timestamp, last_ts timestamp, heat double"
)

_KEY = ["channel", "emote"]
_HALF_LIVES_PER_ERA = 512


class RunningTotals(ChatJob):
    """Maintains ``totals``. Aggregates are kept in Spark's state store, so a batch updates only its own keys."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: Dictionary
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.totals = self._table("totals", TOTALS_SCHEMA, _KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        hits_df = super().prepare(stream)
        return hits_df.groupBy(*_KEY).agg(
            count("*").alias("count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.totals.upsert(rows, batch.number)


class EmoteHeat(ChatJob):
    """Maintains exponentially decayed scores as of the latest hit. Weights halve every ``half_life`` seconds.

    Uses forward decay: weights grow from a fixed landmark time, so each score is a plain sum in Spark's
    state store and batches need no table reads. The landmark advances in fixed periods (``eras``) that are
    short enough to keep the sum from overflowing.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        half_life: int = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.half_life = half_life
        self.eras = self._table("scores", HEAT_SCHEMA, [*_KEY, "era"], "era")

    def scores(self) -> DataFrame:
        """Return the ``heat`` of each channel and emote as of its ``last_ts``, aggregated across eras."""
        heat = F.sum(col("heat") * self._decay("last_ts", "latest"))
        return (
            self.eras.read()
            .withColumn("latest", F.max("last_ts").over(Window.partitionBy(*_KEY)))
            .groupBy(*_KEY)
            .agg(F.max("last_ts").alias("last_ts"), heat.alias("heat"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        era_start = period_start("ts", _HALF_LIVES_PER_ERA * self.half_life)
        hits_df = super().prepare(stream).withColumn("era", era_start)
        return (
            hits_df.groupBy(*_KEY, "era")
            .agg(
                F.max("ts").alias("last_ts"),
                F.sum(self._decay("ts", "era")).alias("heat"),
            )
            .withColumn("heat", col("heat") / self._decay("last_ts", "era"))
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.eras.upsert(rows, batch.number)

    def _decay(self, start_column: str, end_column: str) -> Column:
        return F.pow(0.5, seconds_between(start_column, end_column) / self.half_life)
