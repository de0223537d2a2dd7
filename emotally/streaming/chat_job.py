"""Base class for jobs that consume raw chat lines using a fixed emote dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import parse_messages
from emotally.streaming.job import StreamJob


class ChatJob(StreamJob):
    """A job whose batches contain emote hits (``ts``, ``channel``, ``emote``) unless ``prepare`` is overridden."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: Dictionary
    ) -> None:
        super().__init__(spark, folder)
        self.dictionary = dictionary

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.dictionary.hits(parse_messages(stream)).select(
            "ts", "channel", "emote"
        )
