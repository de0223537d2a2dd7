"""Join strategies for large, skewed tables, chosen from the measured size of the other side."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from emotally.storage.scratch import checkpoint_with_aggregates, materialize_to_parquet

BROADCAST_SETTING = "spark.emotally.broadcastBytes"
BROADCAST_BYTES = 64 * 1024**2
MAX_SALTS = 1024

_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_SKETCH_SLOTS_PER_SALT = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or 0 if the session disables broadcasts.

    Uses ``BROADCAST_SETTING``, falling back to Spark's own threshold if set, then to ``BROADCAST_BYTES``.
    """
    default = BROADCAST_BYTES
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        default = spark._jconf.autoBroadcastJoinThreshold()
    return 0 if default < 0 else int(spark.conf.get(BROADCAST_SETTING, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fresh_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the data."""
    return df.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than one partition's share of a table, and the number of salts each needs.

    Keys are identified by hash. There are fewer of them than partitions, so they can be inlined in the plan.
    """

    salts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys with a frequent-items sketch, in one pass over the keys and without a shuffle."""
        num_partitions = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
        if df.isStreaming or num_partitions == 1:
            return cls({})
        sketch = f"approx_top_k(key, {num_partitions}, {_SKETCH_SLOTS_PER_SALT * num_partitions})"
        total, top_keys = (
            df.select(xxhash64(*keys).alias("key"))
            .selectExpr("count(*)", sketch)
            .first()
        )
        salt_counts = {
            key: min(math.ceil(count * num_partitions / total), count)
            for key, count in top_keys or []
        }
        return cls(
            {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1}
        )

    def salt(self, keys: Sequence[str], salt_source: Column) -> Column:
        """Return the skewed side's salt: derived from ``salt_source`` for hot keys, otherwise 0."""
        return pmod(salt_source, self._salts(keys)).cast("int")

    def each_salt(self, keys: Sequence[str]) -> Column:
        """Return the replicated side's salt, exploded to one row per salt of the key."""
        return explode(sequence(lit(0), self._salts(keys) - 1))

    def _salts(self, keys: Sequence[str]) -> Column:
        if not self.salts:
            return lit(1)
        salt_map = expr(
            f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in self.salts.items())})"
        )
        return coalesce(try_element_at(salt_map, xxhash64(*keys)), lit(1))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Sort-merge join, salting the hot keys of ``left`` to spread them across partitions.

    Only the rows of ``right`` with a hot key are replicated. The keys of ``left`` are read twice.
    """
    hot_keys = HotKeys.of(left, keys)
    if not hot_keys.salts:
        return _equi_join(left, hint_sort_merge(right), keys, how, condition)
    salt_col = fresh_name("salt")
    left = left.withColumn(salt_col, hot_keys.salt(keys, spark_partition_id()))
    right = right.withColumn(salt_col, hot_keys.each_salt(keys))
    return _equi_join(
        left, hint_sort_merge(right), [*keys, salt_col], how, condition
    ).drop(salt_col)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with upper bounds on its row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df``, computing its row count and estimated size at the same time."""
        field_sizes = (
            _estimate_bytes(col(field.name), field.dataType) for field in df.schema
        )
        checkpointed, stats = checkpoint_with_aggregates(
            df, count=F.count("*"), size=F.sum(sum(field_sizes, lit(8)))
        )
        return cls(checkpointed, stats["count"], stats["size"] or 0)

    @property
    def fits(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size < get_broadcast_threshold(self.rows.sparkSession)

    def derived(self, df: DataFrame, growth: int = 1) -> Lookup:
        """Wrap a DataFrame derived from this lookup that is at most ``growth`` times as large."""
        return Lookup(df, self.count * growth, self.size * growth)

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
        salted: bool = True,
    ) -> DataFrame:
        """Join ``left`` to this lookup on ``keys`` and an optional extra condition.

        Broadcasts the lookup if it is small enough, so ``left`` is not shuffled. Otherwise uses a sort-merge
        join with hot keys salted. Pass ``salted=False`` if the keys are known to be evenly distributed.
        """
        if self.fits:
            return _equi_join(left, broadcast(self.rows), keys, how, condition)
        if salted:
            return skew_join(left, self.rows, keys, how, condition)
        return _equi_join(left, hint_sort_merge(self.rows), keys, how, condition)

    def join_counts(self, counts: DataFrame, key: str) -> DataFrame:
        """Inner join an expensive aggregate, materialising it first if it would otherwise be computed twice."""
        return self.join(counts if self.fits else materialize_to_parquet(counts), [key])

    def prefilter(self, left: DataFrame, key: str) -> DataFrame:
        """Drop rows of ``left`` that cannot match on ``key``, without shuffling it.

        The result is exact if the lookup can be broadcast. Otherwise a Bloom filter is used, which allows a
        few false positives. The filter is a table of at most ``_FILTER_WORDS`` 64-bit words at any scale.
        """
        if self.fits:
            return self.derived(self.rows.select(key)).join(left, [key], "left_semi")
        hash_col, index_col, bits_col = map(fresh_name, ("digest", "word", "bits"))
        num_words = min(self.count // _KEYS_PER_WORD + 1, _FILTER_WORDS)
        word_index = pmod(shiftright(hash_col, 6 * _BITS_PER_KEY), lit(num_words))
        bit_exprs = (
            f"shiftleft(1L, int({hash_col} >> {6 * i} & 63))"
            for i in range(_BITS_PER_KEY)
        )
        mask = expr(" | ".join(bit_exprs))
        bloom_filter = (
            self.rows.select(xxhash64(key).alias(hash_col))
            .groupBy(word_index.alias(index_col))
            .agg(bit_or(mask).alias(bits_col))
        )
        may_match = (word_index == col(index_col)) & (
            col(bits_col).bitwiseAND(mask) == mask
        )
        hashed = left.withColumn(hash_col, xxhash64(key))
        return hashed.join(broadcast(bloom_filter), may_match, "left_semi").drop(
            hash_col
        )

    def sparse_join(
        self, left: DataFrame, key: str, how: str = "inner", salted: bool = True
    ) -> DataFrame:
        """Inner or semi join when few rows of ``left`` match, prefiltering to avoid shuffling the rest."""
        return self.join(
            left if self.fits else self.prefilter(left, key), [key], how, salted=salted
        )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on ``keys``, preserving the left side's column order and dropping duplicate key columns."""
    key_aliases = {key: fresh_name(key) for key in keys}
    predicates = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes within a row. Returns a plain int for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, AtomicType):
        return 8
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        element_size := _estimate_bytes(value[0], data_type.elementType), int
    ):
        return 24 + element_size * coalesce(array_size(value), lit(0)).cast("long")
    return 8 + coalesce(octet_length(to_json(value)), lit(0))
