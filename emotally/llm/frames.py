"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    crc32,
    lit,
    struct,
    when,
    xxhash64,
)

from emotally.llm.arrays import lists
from emotally.operators.joins import Lookup, fresh_name
from emotally.storage.scratch import materialize_to_parquet

NULL_ID_SENTINEL = 2**63 - 1

_SLICE_SIZE = 1024


def document_key() -> Column:
    """Return the composite key that identifies and sorts documents: ``doc_id`` (nulls last), then text hash."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(non_null_id.alias("id"), xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_name = fresh_name("record")
    with_struct = df.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Left join annotations to documents and add the fields that ``derive`` computes from each ``note``.

    ``doc_annotations`` must have at most one row per ``doc``, a ``document_key``. For documents without
    an annotation, ``derive`` receives null.
    """
    key = fresh_name("doc")
    annotation = fresh_name("note")
    lookup = Lookup.of(
        doc_annotations.select(col("doc").alias(key), col("note").alias(annotation))
    )
    annotated = lookup.join(
        docs.withColumn(key, document_key()), [key], "left", salted=False
    )
    return with_fields(annotated, derive(col(annotation))).drop(key, annotation)


def fetch_by_key(keys_df: DataFrame, wide_df: DataFrame, key: str) -> DataFrame:
    """Join a small ``keys_df`` to one row of ``wide_df`` per key, without shuffling unmatched rows."""
    lookup = Lookup.of(keys_df)
    return lookup.join(
        lookup.prefilter(wide_df, key).dropDuplicates([key]), [key], salted=False
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each ``text`` with its ``document_key`` as ``doc``."""
    return docs.select(document_key().alias("doc"), "text")


def apply_text_edits(edits: Column, edit_fn: Callable[[bytes, list], bytes]) -> Column:
    """Return the text edited by ``edit_fn``. Only rows with non-null ``edits`` send their text to Python."""

    def edit_texts(texts: pa.Array, changes: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), change.as_py())
            for text, change in zip(texts, changes, strict=True)
        )
        return pa.array(
            (text and edit_fn(text, change) for text, change in pairs), pa.binary()
        )

    text_to_edit = when(edits.isNotNull(), col("text").cast("binary"))
    edit_udf = arrow_udf(edit_texts, "binary").asNondeterministic()
    return coalesce(edit_udf(text_to_edit, edits).cast("string"), "text")


def find_duplicate_keys(df: DataFrame) -> Lookup:
    """Return the ``key`` values that occur more than once. Only the keys are shuffled."""
    return Lookup.of(df.groupBy("key").count().filter("count > 1").select("key"))


def find_duplicate_occurrences(
    df: DataFrame, keys: Sequence[str] = ("key",)
) -> DataFrame:
    """Return the rows after each key's first occurrence (minimum ``place``), with that minimum as ``first``."""
    df = materialize_to_parquet(df)
    first_occurrences = df.groupBy(*keys).agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    duplicate_keys = Lookup.of(first_occurrences.filter("count > 1").drop("count"))
    return duplicate_keys.join(df, keys).filter("place != first")


def resolve_majority_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` by majority vote. Ties resolve to 1."""
    votes = labels.select(
        "doc_id", (col(label_column).cast("double") > 0).cast("double").alias("label")
    ).dropna()
    return votes.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("double").alias("label")
    )


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate an array of statistics, with ``accumulate`` adding each batch's contribution in place.

    Each task builds one array of partial sums. These are sliced and reduced in parallel, so the driver
    collects only the total, regardless of the number of partitions.
    """
    size = int(np.prod(shape))
    num_slices = -(-size // _SLICE_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_slices, _SLICE_SIZE))
        for batch in batches:
            accumulate(batch, sums.reshape(-1)[:size].reshape(shape))
        nonzero_slices = np.flatnonzero(sums.any(axis=1))
        values = lists(
            _SLICE_SIZE * np.arange(len(nonzero_slices) + 1),
            sums[nonzero_slices].reshape(-1),
        )
        yield pa.record_batch({"slice": nonzero_slices, "sums": values})

    partial_sums = df.mapInArrow(sum_partition, "slice long, sums array<double>")
    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
    total = np.zeros((num_slices, _SLICE_SIZE))
    for slice_id, sums in partial_sums.groupBy("slice").agg(elementwise_sum).collect():
        total[slice_id] = sums
    return total.reshape(-1)[:size].reshape(shape)
