"""Build validity periods from snapshots, merge them and run point-in-time joins against them.

``valid_from`` is inclusive and ``valid_to`` is exclusive. A null ``valid_to`` marks an open-ended period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
)

from emotally.functions.times import HOUR, period_start
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.operators.sequences import OrderedRows
from emotally.storage.scratch import checkpoint

START = "start"
KEEP = "keep"
STOP = "stop"

_MAX_SALTS = 32


def order_by_time(keys: Sequence[str], time_column: str) -> OrderedRows:
    """Order each key's rows by time, in hourly blocks. ``time_column`` must be unique within a key."""
    return OrderedRows(keys, [time_column], period_start(time_column, HOUR))


def compute_membership_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_column: str,
    array_column: str,
    member_column: str,
    actions: Sequence[str] = (START, STOP),
) -> DataFrame:
    """Diff each snapshot of a set against the previous one, or against an empty set for the first.

    ``snapshots`` has one row per key and time, with the set in ``array_column``. The result has
    the keys, the time, ``member_column`` and ``action``. Sets are compared as arrays to avoid
    shuffling a separate row for each of the many unchanged members.
    """
    current = col(array_column)
    previous = coalesce(col("previous")[array_column], array())
    members_by_action = {
        START: array_except(current, previous),
        KEEP: array_intersect(current, previous),
        STOP: array_except(previous, current),
    }
    changes = [
        struct(lit(action).alias("action"), members_by_action[action].alias("moved"))
        for action in actions
    ]
    return (
        order_by_time(keys, time_column)
        .with_previous(snapshots, array_column)
        .select(*keys, time_column, inline(array(*changes)))
        .select(*keys, time_column, explode("moved").alias(member_column), "action")
    )


def build_membership_periods(
    changes: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Pair each start from ``compute_membership_changes`` with the next stop. ``keys`` must include the member."""
    return (
        order_by_time(keys, time_column)
        .with_next(changes, time_column)
        .filter(col("action") == START)
        .selectExpr(
            *keys, f"{time_column} AS valid_from", f"next.{time_column} AS valid_to"
        )
    )


def to_period_deltas(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a ``step`` of 1 at each period's start ``ts`` and, unless it is open-ended, -1 at its end."""
    deltas_expr = "inline(array(struct(valid_from AS ts, 1 AS step), struct(valid_to AS ts, -1 AS step)))"
    return periods.selectExpr(*keys, deltas_expr).filter("ts IS NOT NULL")


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent periods using a running count of open periods."""
    net_deltas = (
        to_period_deltas(periods, keys)
        .groupBy(*keys, "ts")
        .agg(F.sum("step").alias("step"))
    )
    nonzero_deltas = net_deltas.filter("step != 0")
    ordering = order_by_time(keys, "ts")
    open_counts = ordering.with_sum_before(checkpoint(nonzero_deltas), open=col("step"))
    return (
        ordering.with_next(open_counts.filter("open = 0 OR open + step = 0"), "ts")
        .filter("open = 0")
        .selectExpr(*keys, "ts AS valid_from", "next.ts AS valid_to")
    )


class PeriodIndex:
    """Range join index that matches timestamps to periods without scanning all of a key's periods.

    Each key's time range is split into as many equal-width cells as it has periods, and the join is on
    key and cell. A key's periods must not overlap. Exploding them into cells then at most doubles the row
    count and leaves about two candidate periods per input row, regardless of period length.

    If the periods are too large to broadcast, the cells of keys with few periods are also salted.
    This spreads a hot key across tasks without replicating every period.
    """

    def __init__(self, periods: DataFrame, key: str) -> None:
        self.key = key
        lookup = Lookup.of(periods)
        can_broadcast = lookup.derived(periods, growth=2).fits
        start_micros = unix_micros("valid_from")
        grids = lookup.rows.groupBy(key).agg(
            F.min(start_micros).alias("_origin"),
            (floor((F.max(start_micros) - F.min(start_micros)) / count("*")) + 1).alias(
                "_width"
            ),
            count("*").alias("_cells"),
            ceil((1 if can_broadcast else _MAX_SALTS) / count("*")).alias("_salts"),
        )
        first_cell = self._cell("valid_from")
        last_cell = self._cell("valid_to") + col("_salts") - 1
        cells = explode(sequence(first_cell, last_cell)).alias("_cell")
        periods_by_cell = lookup.rows.join(hint_sort_merge(grids), key).select(
            *periods.columns, cells
        )
        self._grids = (
            lookup.derived(grids, growth=2) if can_broadcast else Lookup.of(grids)
        )
        self._placed = lookup.derived(
            periods_by_cell, growth=2 if can_broadcast else 2 * _MAX_SALTS
        )

    def join(self, df: DataFrame, how: str, time_column: str = "ts") -> DataFrame:
        """Join a batch or streaming ``df`` to the periods. ``how`` is ``inner``, ``left`` or ``left_semi``."""
        ts = col(time_column)
        in_period = (col("valid_from") <= ts) & (
            isnull("valid_to") | (ts < col("valid_to"))
        )
        # A key without periods has no grid and never matches, so its rows can be hashed to any cell.
        cell = coalesce(
            self._cell(time_column) + pmod(F.hash(ts), "_salts"), F.hash(ts)
        )
        keyed = self._grids.join(df, [self.key], "left" if how == "left" else "inner")
        keyed = keyed.select(*df.columns, cell.alias("_cell"))
        joined = self._placed.join(
            keyed, [self.key, "_cell"], how, in_period, salted=False
        )
        return joined.drop("_cell", "valid_from", "valid_to")

    @staticmethod
    def _cell(time_column: str) -> Column:
        """Return a timestamp's cell ID at salt 0. Times past the grid and open ends map to the last cell."""
        offset = f"unix_micros({time_column}) - _origin"
        return expr(f"least(({offset}) div _width, _cells - 1) * _salts")
