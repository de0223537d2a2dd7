"""Helpers for building small test inputs. All names, messages and malformed payloads are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emotally.sources.archive import stream_parquet
from emotally.sources.schemas import CHAT_LINES_SCHEMA

MIDNIGHT = datetime(2025, 3, 15, tzinfo=timezone.utc)
CODES = ["Grin", "LOLz", ":)"]


def at(seconds: float) -> datetime:
    """Return the UTC timestamp offset from ``MIDNIGHT`` by ``seconds``, which may be negative."""
    return MIDNIGHT + timedelta(seconds=seconds)


def arrow(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema)


def chat_line(channel: str, message: str, sender: str = "ann") -> str:
    return f":{sender}!{sender}@chat.example PRIVMSG #{channel} :{message}"


def chat(spark: SparkSession, *timed_lines: tuple[float, str | None]) -> DataFrame:
    """Build a DataFrame of chat lines with no ingestion delay from (seconds, raw line) pairs."""
    rows = [
        (i, "feed", at(seconds), at(seconds), line)
        for i, (seconds, line) in enumerate(timed_lines)
    ]
    return make_df(spark, CHAT_LINES_SCHEMA, rows)


def sets_payload(sets: dict[str, list]) -> str:
    entries_by_set = {
        set_id: [{"code": code} for code in codes] for set_id, codes in sets.items()
    }
    return json.dumps({"emoticon_sets": entries_by_set})


def slice_payload(*entries: tuple) -> str:
    return json.dumps(
        {
            "emoticons": [
                {"code": code, "emoticon_set": set_id} for code, set_id in entries
            ]
        }
    )


def page_payload(*entries: str | dict) -> str:
    data = [
        {"user_name": entry} if isinstance(entry, str) else entry for entry in entries
    ]
    return json.dumps({"data": data, "pagination": {"cursor": "next"}})


class Inbox:
    """A streaming Parquet source directory that tests append to one batch at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = CHAT_LINES_SCHEMA
    ) -> None:
        folder.mkdir()
        self.path = str(folder)
        self.stream = stream_parquet(spark, self.path, schema)

    def deliver(self, batch_df: DataFrame) -> DataFrame:
        batch_df.coalesce(1).write.mode("append").parquet(self.path)
        return self.stream
