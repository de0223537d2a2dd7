"""A versioned Parquet table with upserts whose cost scales with the affected data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from emotally.errors import OutdatedWriteError
from emotally.functions.times import epoch_day
from emotally.storage.files import HadoopPath
from emotally.storage.ledger import CommitLog
from emotally.storage.scratch import cached, empty_dataframe
from emotally.storage.spans import TimeSpans

# Maps each day to its (directory, size in bytes) pairs, oldest first.
_Layout = dict[int, list[tuple[str, int]]]


class VersionedTable:
    """A merge-on-read table that stores each write as a set of changes. Keys must be non-null.

    With a ``time_column``, rows are partitioned by UTC day, and writes and reads with ``during`` access
    only the relevant days. A day's latest ``compact_after`` directories are compacted into one, unless the
    oldest of them is more than twice the size of the rest combined. A row is therefore rewritten a
    logarithmic number of times, and never because of a write to another day.

    Each write has a version number, usually the micro-batch ID, and depends only on earlier versions, so
    retrying it after a failure is idempotent. Readers ignore uncommitted writes. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.time_column = time_column
        self.compact_after = max(compact_after, 2)
        self._ledger = CommitLog(spark, f"{path}/versions", keep=compact_after)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version, or any version below ``before``, has been committed."""
        return self._ledger.read(before) is not None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return self._ledger.next_version()

    def ticks(self) -> DataFrame:
        """Return a stream with no rows or columns that triggers a micro-batch on new commits."""
        return self._ledger.ticks()

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
        during: TimeSpans | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``where``, ``matching`` (a semi join on its columns) and ``during`` are applied before deduplicating
        to the latest row per key. A filter that matches a row must also match its later versions.
        """
        layout = self._layout(before)

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            df = df if during is None else df.filter(during.hold(self.time_column))
            return (
                df
                if matching is None
                else df.join(matching.distinct(), matching.columns, "left_semi")
            )

        partitions = [
            folders
            for day, folders in layout.items()
            if during is None or during.touch(day)
        ]
        return (
            self._newest_rows(partitions, apply_filters)
            .filter("NOT _removed")
            .select(*self.columns)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return df.join(self.read(), self.keys, "left_anti") if self.exists() else df

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Overwrite the whole table with ``df``, and return the written rows."""
        return self._commit(self._marked(df, version, removed=False), version, {})

    def upsert(
        self, df: DataFrame, version: int, instead_of: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        Rows in ``instead_of`` are deleted unless ``df`` contains the same key. If a row's timestamp moves
        to another day, the old row must be included in ``instead_of``.
        """
        changes = self._marked(df, version, removed=False)
        if instead_of is not None:
            changes = changes.union(self._marked(instead_of, version, removed=True))
        return self._commit(changes, version, self._layout(version))

    def merge(
        self, df: DataFrame, version: int, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``df`` with the existing rows matching its keys and time spans, and return the result.

        ``df`` must have one row per key. ``combine`` receives the union of existing and incoming rows and
        must return one row per key.
        """
        df = df.select(*self.columns)
        if not self.exists(before=version):
            return self.upsert(df, version)
        with cached(df):
            during = TimeSpans.of(df, self.time_column) if self.time_column else None
            existing_df = self.read(
                before=version, matching=df.select(*self.keys), during=during
            )
            return self.upsert(combine(existing_df.union(df)), version)

    def _commit(self, changes: DataFrame, version: int, layout: _Layout) -> DataFrame:
        if version + 1 < self.next_version():
            raise OutdatedWriteError(
                f"{self.path} is past version {version}. Was its job's checkpoint lost?"
            )
        folder_by_day = self._write(changes, version)
        created = list(folder_by_day.values())
        for day, folder in folder_by_day.items():
            layout.setdefault(day, []).append(self._sized(folder))
        while days_to_compact := [
            day for day in folder_by_day if self._is_due(layout[day])
        ]:
            created += self._fold(layout, days_to_compact, version)
        referenced = [folder for folders in layout.values() for folder, _ in folders]
        self._ledger.write(
            version, layout, self._with_parents(created), self._with_parents(referenced)
        )
        return (
            self._scan(folder_by_day.values())
            .filter("NOT _removed")
            .select(*self.columns)
        )

    def _is_due(self, folders: list[tuple[str, int]]) -> bool:
        sizes = [size for _, size in folders[-self.compact_after :]]
        return len(sizes) == self.compact_after and sizes[0] <= 2 * sum(sizes[1:])

    def _sized(self, folder: str) -> tuple[str, int]:
        return folder, HadoopPath(self.spark, f"{self.path}/{folder}").size()

    def _fold(self, layout: _Layout, days: list[int], version: int) -> list[str]:
        """Compact each given day's latest directories into one. Keep tombstones while older ones remain."""
        tail_start = -self.compact_after
        has_older_data = self._day().isin(
            [day for day in days if layout[day][:tail_start]]
        )
        latest_df = self._newest_rows(
            [layout[day][tail_start:] for day in days], lambda df: df
        )
        folder_by_day = self._write(
            latest_df.filter(~col("_removed") | has_older_data), version
        )
        for day in days:
            layout[day][tail_start:] = (
                [self._sized(folder_by_day[day])] if day in folder_by_day else []
            )
        return list(folder_by_day.values())

    def _newest_rows(
        self, partitions: list[list], apply_filters: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row per key and day, including tombstones.

        A day's oldest directory usually holds most of its data, so it is only anti-joined against later
        changes rather than ranked with them.
        """
        base_df = apply_filters(
            self._scan(folder for folders in partitions for folder, _ in folders[:1])
        )
        change_folders = [folder for folders in partitions for folder, _ in folders[1:]]
        if not change_folders:
            return base_df
        keys = [*self.keys, "_day"]
        changes = apply_filters(self._scan(change_folders)).withColumn(
            "_day", self._day()
        )
        latest_first = Window.partitionBy(*keys).orderBy(desc("_version"), "_removed")
        latest_df = changes.withColumn("_age", row_number().over(latest_first)).filter(
            "_age = 1"
        )
        unchanged_df = base_df.withColumn("_day", self._day()).join(
            changes, keys, "left_anti"
        )
        return unchanged_df.select(*base_df.columns).union(
            latest_df.select(*base_df.columns)
        )

    def _layout(self, before: int | None) -> _Layout:
        return {
            int(day): folders
            for day, folders in (self._ledger.read(before) or {}).items()
        }

    def _day(self) -> Column:
        return epoch_day(self.time_column) if self.time_column else lit(0)

    def _with_parents(self, folders: list[str]) -> set[str]:
        return {
            f"{self.path}/{path}"
            for folder in folders
            for path in (folder, folder.partition("/")[0])
        }

    def _marked(self, df: DataFrame, version: int, removed: bool) -> DataFrame:
        metadata_columns = {
            "_version": lit(version).cast("long"),
            "_removed": lit(removed),
        }
        return df.select(*self.columns).withColumns(metadata_columns)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _removed boolean"
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return empty_dataframe(self.spark, schema)

    def _write(self, df: DataFrame, version: int) -> dict[int, str]:
        """Write ``df`` to a new directory, and return the relative path of each day partition written."""
        dir_name = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        if not self.time_column:
            df.write.parquet(f"{self.path}/{dir_name}")
            return {0: dir_name}
        df.withColumn("_day", self._day()).write.partitionBy("_day").parquet(
            f"{self.path}/{dir_name}"
        )
        day_dirs = (
            name
            for name in HadoopPath(self.spark, f"{self.path}/{dir_name}").children()
            if "=" in name
        )
        return {
            int(day_dir.partition("=")[2]): f"{dir_name}/{day_dir}"
            for day_dir in day_dirs
        }
