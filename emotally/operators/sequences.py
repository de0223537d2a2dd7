"""Window functions for skewed keys.

A standard window sorts all of a key's rows in a single task. These operators split the rows into blocks
that are sorted independently, so only one or two rows per block are shuffled to a common task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from emotally.operators.joins import Lookup, get_shuffle_partitions, hint_sort_merge
from emotally.storage.scratch import materialize_to_parquet

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above them.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return monotonically_increasing_id() % 2**_ROW_BITS


class IndexedRows:
    """Materialises ``df`` sorted by ``keys`` and ``order_by``, with a 0-based global ``index`` and a ``block``.

    Blocks are roughly equal in size regardless of skew, so even a hot timestamp or a large group of
    duplicates is split. Values needed across blocks are joined back from a table with one row per block.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_blocks: int = 0,
    ) -> None:
        self.keys = list(keys)
        self.blocks = num_blocks or get_shuffle_partitions(df.sparkSession)
        sorted_df = materialize_to_parquet(
            df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(self.blocks, *keys, *order_by, "_origin")
            .sortWithinPartitions(*keys, *order_by)
            .select(
                *df.columns,
                spark_partition_id().alias("block"),
                row_index_in_partition().alias("index"),
            )
        )
        block_sizes = dict(sorted_df.groupBy("block").count().collect())
        offsets = accumulate(
            (block_sizes.get(block, 0) for block in range(self.blocks)), initial=0
        )
        offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
        self.count = sum(block_sizes.values())
        self.rows = sorted_df.withColumn(
            "index", expr(f"index + array({offsets_sql})[block]")
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``: a struct of ``columns`` from the preceding row, null for a key's first row."""
        row = struct(struct(*self.keys).alias("key"), struct(*columns).alias("columns"))
        last_rows = self.rows.groupBy("block").agg(max_by(row, "index").alias("last"))
        boundaries = Lookup.of(
            last_rows.select(
                "block", lag("last").over(Window.orderBy("block")).alias("_edge")
            )
        )
        lagged = self._by_block(self.rows).withColumn(
            "_near", lag(row).over(self._inside())
        )
        preceding_row = coalesce("_near", "_edge")
        previous = when(
            preceding_row["key"] == struct(*self.keys), preceding_row["columns"]
        )
        joined = boundaries.join(lagged, ["block"], salted=False)
        return joined.select(*self.rows.columns, previous.alias("previous"))

    def label_runs(self, column: str) -> DataFrame:
        """Add ``run``: the start index of each run of consecutive rows with the same key and ``column``.

        A row whose ``column`` is null ends the run and is dropped before any further shuffle.
        """
        value = struct(*self.keys, column).alias("value")
        head, tail = (
            struct(value, (col("index") + offset).alias("index")) for offset in (0, 1)
        )
        is_run_start = ~lag(tail).over(self._inside()).eqNullSafe(head)
        run_start = F.max(when(is_run_start, col("index"))).over(
            _through_current_row(self._inside())
        )
        local_runs = materialize_to_parquet(
            self._by_block(self.rows.filter(isnotnull(column))).withColumn(
                "run", run_start
            )
        )

        # Only a block's first run can start in an earlier block, and only its last can continue into the next.
        block_window = Window.orderBy("block")
        boundaries = local_runs.groupBy("block").agg(
            F.min("run").alias("run"),
            F.max("run").alias("last_run"),
            min_by(head, "index").alias("head"),
            max_by(tail, "index").alias("tail"),
        )
        last_new_run_start = expr("if(goes_on AND run = last_run, NULL, last_run)")
        continued_runs = (
            boundaries.withColumn(
                "goes_on", lag("tail").over(block_window).eqNullSafe(col("head"))
            )
            .withColumn(
                "_origin",
                F.max(last_new_run_start).over(_before_current_row(block_window)),
            )
            .filter("goes_on")
        )
        joined = Lookup.of(continued_runs.select("run", "_origin")).join(
            local_runs, ["run"], "left", salted=False
        )
        return joined.withColumn("run", coalesce("_origin", "run")).drop("_origin")

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.blocks, "block")

    @staticmethod
    def _inside() -> WindowSpec:
        return Window.partitionBy("block").orderBy("index")


class OrderedRows:
    """Window operations over each key's rows in ascending order. Tied rows must be exact duplicates.

    ``block`` must be non-null and non-decreasing along ``order_by``, such as a timestamp truncated to the hour.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[str], block: Column
    ) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        self.block = block

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``: a struct of ``columns`` from the preceding row, null for a key's first row."""
        return self._with_neighbour(df, "previous", lag(struct(*columns)))

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``: a struct of ``columns`` from the following row, null for a key's last row."""
        return self._with_neighbour(df, "next", lead(struct(*columns)))

    def with_max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each named value's maximum over all preceding rows, or null if none. Scans ``df`` twice."""
        return self._with_running(df, values, F.max, greatest)

    def with_sum_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each named value's sum over all preceding rows, or 0 if none. Scans ``df`` twice."""
        return self._with_running(
            df, values, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )

    def changes(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose ``column`` differs from the preceding row. A key's first row is compared with null."""
        previous = lag(struct(column)).over(self._inside())
        local_changes = (
            df.withColumn("_block", self.block)
            .withColumn("_same", previous.eqNullSafe(struct(column)))
            .filter("NOT _same")
            .select(*df.columns)
        )
        lagged = self.with_previous(local_changes, column)
        return lagged.filter(~col("previous")[column].eqNullSafe(col(column))).drop(
            "previous"
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

    def _edges(self) -> WindowSpec:
        """Return a window that groups each key's block boundary rows. Interior rows stay partitioned by block."""
        return Window.partitionBy(*self.keys, "_inner_block").orderBy("_block", "_last")

    def _with_edges(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        window = self._inside()
        boundary_flags = {
            "_first": lag("_block").over(window).isNull(),
            "_last": lead("_block").over(window).isNull(),
        }
        flagged = df.withColumn("_block", self.block).withColumns(
            {**boundary_flags, **extra_columns}
        )
        return flagged.withColumn(
            "_inner_block", expr("if(_first OR _last, NULL, _block)")
        )

    def _with_neighbour(
        self, df: DataFrame, output_column: str, offset_expr: Column
    ) -> DataFrame:
        flagged = self._with_edges(df, _near=offset_expr.over(self._inside()))
        adjacent_row = coalesce("_near", offset_expr.over(self._edges()))
        return flagged.select(*df.columns, adjacent_row.alias(output_column))

    def _with_running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        blocked_df = df.withColumn("_block", self.block)
        preceding_blocks = _before_current_row(
            Window.partitionBy(*self.keys).orderBy("_block")
        )
        prefix_aggregates = (
            blocked_df.groupBy(*self.keys, "_block")
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {name: aggregate(col(name)).over(preceding_blocks) for name in values}
            )
        )
        preceding_rows = _before_current_row(self._inside())
        running_columns = [
            combine(col(name), aggregate(value).over(preceding_rows)).alias(name)
            for name, value in values.items()
        ]
        return blocked_df.join(
            hint_sort_merge(prefix_aggregates), [*self.keys, "_block"]
        ).select(*df.columns, *running_columns)


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
