"""Source for the raw logs written by the chat readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract

LOG_LINES_SCHEMA = "ts timestamp, line string"

_HOUR_FOLDER = r"/hour=(\d{4}-\d{2}-\d{2}T\d{2})/"


def read_chat_logs(
    spark: SparkSession,
    path: str,
    log_format: str,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Recursively read a log directory into ``ts`` and ``line`` columns, as a batch or a stream.

    ``json`` logs contain one ``{"ts": ..., "line": ...}`` per line; timestamps without a time zone are UTC.
    ``parquet`` logs contain the same two columns.
    ``text`` logs contain raw lines, timestamped per file: the UTC hour of an enclosing
    ``hour=2025-01-31T23`` directory, falling back to the file's modification time.
    ``options`` are passed to Spark's file source, for example ``maxFilesPerTrigger``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.options(recursiveFileLookup="true", timeZone="UTC").options(
        **options
    )
    if log_format in ("json", "parquet"):
        return reader.schema(LOG_LINES_SCHEMA).format(log_format).load(path)
    if log_format == "text":
        lines = reader.schema("line string").text(path)
        return lines.select(_file_time().alias("ts"), "line")
    raise ValueError(f"Chat logs are 'text', 'json' or 'parquet', not {log_format!r}.")


def _file_time() -> Column:
    hour = regexp_extract("_metadata.file_path", _HOUR_FOLDER, 1)
    partition_ts = concat(hour, lit(":00:00Z")).try_cast("timestamp")
    return coalesce(partition_ts, "_metadata.file_modification_time")
