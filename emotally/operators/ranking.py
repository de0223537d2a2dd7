"""Select the top-ranked rows and values per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from emotally.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a very large
    group is never shuffled to a single task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def most_frequent(value_column: str, count_column: str = "count") -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct(
        (-col(count_column)).alias("order"), col(value_column).alias("value")
    )
    return F.min(when(col(value_column).isNotNull(), sort_key))["value"]
