"""Sinks for result tables.

Every write is idempotent and identified by a batch label or by the period it covers, so a job can be
stopped at any point and safely rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, unix_seconds
from pyspark.sql.types import StructType

from emotally.errors import StaleRowsError
from emotally.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    midnight,
    in_date_range,
    period_start,
    utc_day,
    utc_hour,
)
from emotally.storage.files import HadoopPath
from emotally.storage.scratch import checkpoint_with_aggregates, empty_dataframe
from emotally.storage.spans import TimeSpans

BatchWriter = Callable[[DataFrame, str, str], None]
"""``write(df, table, batch)``: the only sink operation that a streaming job requires."""

Deleter = Callable[[str, str, datetime, datetime], None]
"""``delete(table, time_column, start, end)``: deletes the rows in ``[start, end)``."""


class Sink(Protocol):
    """Interface for writing and reading named tables."""

    def __call__(self, df: DataFrame, table: str, batch: str) -> None:
        """Append one batch idempotently."""

    def replace_days(
        self, df: DataFrame, table: str, time_column: str, days: Collection[date] = ()
    ) -> None:
        """Overwrite the UTC days present in ``df``, and clear any of ``days`` that have no rows in it."""

    def replace_hours(
        self,
        df: DataFrame,
        table: str,
        time_column: str,
        hours: Collection[datetime] = (),
    ) -> set[date]:
        """Overwrite the hours present in ``df``, clear the rest of ``hours``, and return the affected days."""

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a table."""

    def read_days(
        self,
        spark: SparkSession,
        table: str,
        schema: str,
        time_column: str,
        days: Collection[date],
    ) -> DataFrame:
        """Read the given UTC days from a table that is written by day or by hour."""


@dataclass(frozen=True)
class FileSink:
    """Stores tables as directories under ``root``. A table that has not been written yet reads as empty.

    Batches with a ``timestamp`` column are partitioned as ``day=.../batch=...``, so that a later backfill
    of that day overwrites them. Other batches are written to ``batch=...``.
    """

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, df: DataFrame, table: str, batch: str) -> None:
        if "timestamp" in df.columns:
            dated_df = df.withColumns(
                {"day": utc_day("timestamp"), "batch": lit(batch)}
            )
            self._overwrite_partitions(dated_df, table, ["day", "batch"])
        else:
            self._writer(df).save(f"{self.root}/{table}/batch={batch}")

    def replace_days(
        self, df: DataFrame, table: str, time_column: str, days: Collection[date] = ()
    ) -> None:
        written_days = {
            hour.date()
            for hour in self._replace_periods(df, table, time_column, ["day"])
        }
        for folder in self._day_folders(
            df.sparkSession, table, set(days) - written_days
        ):
            self._writer(df.limit(0)).save(folder)

    def replace_hours(
        self,
        df: DataFrame,
        table: str,
        time_column: str,
        hours: Collection[datetime] = (),
    ) -> set[date]:
        written_hours = self._replace_periods(df, table, time_column, ["day", "hour"])
        requested_hours = {hour.astimezone(timezone.utc) for hour in hours}
        for hour in requested_hours - written_hours:
            folder = f"{self.root}/{table}/day={hour.date()}/hour={hour.hour}"
            if HadoopPath(df.sparkSession, folder).exists():
                self._writer(df.limit(0)).save(folder)
        return {hour.date() for hour in requested_hours | written_hours}

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        folder = f"{self.root}/{table}"
        return self._read(
            spark, [folder] if HadoopPath(spark, folder).exists() else [], schema
        )

    def read_days(
        self,
        spark: SparkSession,
        table: str,
        schema: str,
        time_column: str,
        days: Collection[date],
    ) -> DataFrame:
        return self._read(spark, self._day_folders(spark, table, days), schema)

    def read_batch(
        self, spark: SparkSession, table: str, schema: str, batch: str
    ) -> DataFrame:
        """Read a single batch from a table that has no ``timestamp`` column."""
        return self.read(spark, f"{table}/batch={batch}", schema)

    def _day_folders(
        self, spark: SparkSession, table: str, days: Collection[date]
    ) -> list[str]:
        requested = {f"day={day}" for day in days}
        existing = HadoopPath(spark, f"{self.root}/{table}").children()
        return [f"{self.root}/{table}/{name}" for name in existing if name in requested]

    def _read(self, spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return empty_dataframe(spark, schema)
        reader = spark.read.format(self.format).options(**self.options).schema(schema)
        return reader.load(folders, recursiveFileLookup=True)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options).mode("overwrite")

    def _overwrite_partitions(
        self, df: DataFrame, table: str, partition_columns: list[str]
    ) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).save(f"{self.root}/{table}")

    def _replace_periods(
        self, df: DataFrame, table: str, time_column: str, partition_columns: list[str]
    ) -> set[datetime]:
        """Overwrite the partitions present in ``df``, and return the hours that contain rows."""
        periods = {"day": utc_day(time_column), "hour": utc_hour(time_column)}
        # Rebalancing splits skewed hours and coalesces small ones, producing evenly sized files.
        rebalanced_df = (
            df.withColumns(periods)
            .hint("rebalance", *periods)
            .select(*df.columns, *partition_columns)
        )
        observation = Observation()
        observed_df = rebalanced_df.observe(
            observation, _collect_period_starts(time_column, HOUR).alias("starts")
        )
        self._overwrite_partitions(observed_df, table, partition_columns)
        return _to_datetimes(observation.get["starts"])


@dataclass(frozen=True)
class ConnectorSink:
    """Writes tables to an external store through its Spark connector.

    The store must upsert by primary key, as Cassandra does. The key is ``id`` if present, otherwise all
    columns except ``count``. IDs are stable, so a retried write overwrites its own rows. Connectors cannot
    delete, so replacing a period that contains stale rows requires a ``delete`` function. Without one, the
    sink raises ``StaleRowsError`` before writing anything.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "table"
    delete: Deleter | None = None

    def __call__(self, df: DataFrame, table: str, batch: str) -> None:
        self._upsert(df, table)

    def replace_days(
        self, df: DataFrame, table: str, time_column: str, days: Collection[date] = ()
    ) -> None:
        self._replace(df, table, time_column, set(map(midnight, days)), DAY)

    def replace_hours(
        self,
        df: DataFrame,
        table: str,
        time_column: str,
        hours: Collection[datetime] = (),
    ) -> set[date]:
        replaced_hours = self._replace(df, table, time_column, set(hours), HOUR)
        return {hour.astimezone(timezone.utc).date() for hour in replaced_hours}

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        df = spark.read.format(self.format).options(**self._options(table)).load()
        return df.select(*StructType.fromDDL(schema).names)

    def read_days(
        self,
        spark: SparkSession,
        table: str,
        schema: str,
        time_column: str,
        days: Collection[date],
    ) -> DataFrame:
        df = self.read(spark, table, schema).filter(
            utc_day(time_column).isin(list(days))
        )
        return (
            df.filter(in_date_range(time_column, min(days), max(days))) if days else df
        )

    def _replace(
        self,
        df: DataFrame,
        table: str,
        time_column: str,
        period_starts: set[datetime],
        period_seconds: int,
    ) -> set[datetime]:
        df, metrics = checkpoint_with_aggregates(
            df, starts=_collect_period_starts(time_column, period_seconds)
        )
        period_starts = period_starts | _to_datetimes(metrics["starts"])
        start_micros = sorted(
            int(start.timestamp()) * MICROS_PER_SECOND for start in period_starts
        )
        periods = TimeSpans(
            [
                (start, start + period_seconds * MICROS_PER_SECOND - 1)
                for start in start_micros
            ]
        )
        keys = (
            ["id"]
            if "id" in df.columns
            else [name for name in df.columns if name != "count"]
        )
        existing_df = self.read(df.sparkSession, table, df.schema.toDDL()).filter(
            periods.hold(time_column)
        )
        if not existing_df.select(*keys).subtract(df.select(*keys)).isEmpty():
            if self.delete is None:
                raise StaleRowsError(
                    f"Other rows of {table} are in the way. The sink needs a 'delete'."
                )
            for start in sorted(period_starts):
                self.delete(
                    table, time_column, start, start + timedelta(seconds=period_seconds)
                )
        self._upsert(df, table)
        return period_starts

    def _options(self, table: str) -> dict[str, str]:
        return {**self.options, self.table_option: table}

    def _upsert(self, df: DataFrame, table: str) -> None:
        df.write.format(self.format).options(**self._options(table)).mode(
            "append"
        ).save()


def cassandra_sink(
    host: str,
    keyspace: str,
    username: str | None = None,
    password: str | None = None,
    delete: Deleter | None = None,
) -> ConnectorSink:
    """Create a sink for a Cassandra keyspace. Requires the Spark Cassandra connector."""
    options = {
        "keyspace": keyspace,
        "spark.cassandra.connection.host": host,
        "spark.cassandra.auth.username": username,
        "spark.cassandra.auth.password": password,
    }
    provided_options = {
        name: value for name, value in options.items() if value is not None
    }
    return ConnectorSink(
        "org.apache.spark.sql.cassandra", provided_options, delete=delete
    )


def _collect_period_starts(time_column: str, period_seconds: int) -> Column:
    """Return an aggregate that collects the start of each non-empty period, in epoch seconds."""
    return collect_set(unix_seconds(period_start(time_column, period_seconds)))


def _to_datetimes(period_starts: list[int]) -> set[datetime]:
    return {datetime.fromtimestamp(start, timezone.utc) for start in period_starts}
