"""Exact and near-duplicate line removal using a deletion-neighbourhood join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from emotally.llm.arrays import hash_runs, lists, counts_to_offsets, records
from emotally.llm.deletions import (
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from emotally.llm.frames import (
    document_key,
    apply_text_edits,
    fetch_by_key,
    select_keyed_texts,
    find_duplicate_occurrences,
    find_duplicate_keys,
    join_annotations,
)
from emotally.llm.texts import Spans, TextBatch, chunks, map_text_batches
from emotally.operators.joins import Lookup, hint_sort_merge, skew_join
from emotally.storage.scratch import materialize_to_parquet

UNITS = ("word", "character")

_LINES_SCHEMA = "array<struct<number: int, key: long, segments: array<long>>>"


@dataclass(frozen=True)
class LineRule:
    """Matching rule that treats lines within ``max_edits`` word or character edits as duplicates.

    Fuzzy matching applies only when both lines have at least ``min_length`` tokens. Shorter lines must
    have identical tokens, since even a single edit would cause too many false matches.
    """

    max_edits: int = 1
    unit: str = "word"
    min_length: int = 8

    def __post_init__(self) -> None:
        if self.unit not in UNITS or not 0 <= self.max_edits < self.min_length:
            raise ValueError(
                f"Lines need a unit among {UNITS} and 0 <= max_edits < min_length."
            )

    def tokens(self, texts: TextBatch) -> Spans:
        """Tokenise a batch of texts into words or characters, depending on ``unit``."""
        return texts.words() if self.unit == "word" else texts.characters()

    def describe(self, texts: TextBatch) -> pa.Array:
        """Return the line number, hash and, if long enough, segment keys of each text's non-blank lines."""
        lines, words = texts.lines(), texts.words()
        tokens = (words if self.unit == "word" else texts.characters()).within(lines)
        hashes = texts.hashes(tokens)
        non_blank = np.flatnonzero(words.within(lines).counts)
        starts = tokens.offsets[non_blank]
        lengths = tokens.counts[non_blank]
        segments = np.sort(
            compute_segment_keys(hashes, starts, lengths, self.max_edits)
        )
        is_distinct = np.diff(segments, prepend=~segments[:, :1]) != 0
        segment_mask = (
            is_distinct & ((lengths >= self.min_length) & (self.max_edits > 0))[:, None]
        )
        signatures = records(
            number=non_blank - lines.offsets[lines.rows[non_blank]],
            key=hash_runs(hashes, starts, starts + lengths),
            segments=lists(
                counts_to_offsets(segment_mask.sum(axis=1)), segments[segment_mask]
            ),
        )
        return lists(np.searchsorted(non_blank, lines.offsets), signatures)

    def variants(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``place``, ``key``, ``gaps`` and ``size`` of every deletion variant of each ``line``."""
        for batch in batches:
            for chunk in chunks(batch["line"]):
                texts = TextBatch.of(batch["line"][chunk])
                positions = batch["place"][chunk]
                tokens = self.tokens(texts)
                hashes = texts.hashes(tokens)
                for row_ids, keys, gaps in generate_deletion_variants(
                    hashes, tokens.offsets, self.max_edits
                ):
                    n_deleted = gaps.shape[1]
                    variant_records = records(
                        place=positions.take(row_ids),
                        key=keys,
                        gaps=lists(
                            n_deleted * np.arange(len(row_ids) + 1),
                            gaps.astype(np.int32).ravel(),
                        ),
                        size=(tokens.counts[row_ids] - n_deleted).astype(np.int32),
                    )
                    yield pa.RecordBatch.from_struct_array(variant_records)

    def matches(self, left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        """Return whether each pair of lines, given as bytes, is within ``max_edits`` edits."""
        tokenise = (
            bytes.split
            if self.unit == "word"
            else lambda line: line.decode(errors="replace")
        )
        pairs = (
            (tokenise(a.as_py()), tokenise(b.as_py()))
            for a, b in zip(left_lines, right_lines, strict=True)
        )
        return pa.array(
            (is_within_edit_distance(a, b, self.max_edits) for a, b in pairs),
            pa.bool_(),
        )


def remove_repeated_lines(docs: DataFrame, rule: LineRule | None = None) -> DataFrame:
    """Remove lines from ``text`` that duplicate an earlier line, and add a ``removed_lines`` count.

    Lines are ordered by ``doc_id`` (nulls last), then by line number. An earlier line counts as a match
    even if it is removed itself. Lines with no words are always kept.

    Texts without duplicates, including nulls, are unchanged; a text with only duplicates becomes empty.
    Rows with the same id and text count as one document, so they are not deduplicated against each other.
    An existing ``removed_lines`` column is overwritten. Lines are compared without truncation, and empty
    input returns no rows.
    """
    rule = rule or LineRule()
    signatures = docs.select(
        document_key().alias("doc"),
        map_text_batches(rule.describe, _LINES_SCHEMA).alias("lines"),
    )
    lines = materialize_to_parquet(signatures).select("doc", inline("lines"))
    lines = lines.select("key", struct("doc", "number").alias("place"), "segments")

    # Exact duplicates share the zero-deletion variant. Only the first occurrence needs the other variants.
    distinct_lines = materialize_to_parquet(
        lines.groupBy("key").agg(
            F.min("place").alias("first"),
            count("*").alias("count"),
            first("segments").alias("segments"),
        )
    )
    duplicate_keys = Lookup.of(
        distinct_lines.filter("count > 1").select("key", "first")
    )
    duplicates = (
        duplicate_keys.sparse_join(lines.drop("segments"), "key")
        .filter("place != first")
        .select("place")
    )
    if rule.max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(distinct_lines, docs), rule
            )
        )
    lines_to_remove = duplicates.groupBy("place.doc").agg(
        collect_set("place.number").alias("note")
    )

    def build_result(numbers: Column) -> Column:
        n_removed = coalesce(array_size(numbers), lit(0)).cast("long")
        return struct(
            apply_text_edits(numbers, _drop_lines).alias("text"),
            n_removed.alias("removed_lines"),
        )

    return join_annotations(docs, lines_to_remove, build_result)


def _find_candidate_lines(distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``place`` and ``line`` of each distinct line that shares a segment key with another.

    Lines with no shared segment cannot be near duplicates, so there is no need to join their variants.
    """
    segments = distinct_lines.select(
        col("first").alias("place"), explode("segments").alias("key")
    )
    candidates = (
        find_duplicate_keys(segments)
        .sparse_join(segments, "key", "left_semi")
        .select("place")
        .distinct()
    )
    exploded = select_keyed_texts(docs).select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = exploded.select(
        struct("doc", "number").alias("place"), col("line").cast("binary")
    )
    return materialize_to_parquet(fetch_by_key(candidates, lines, "place"))


def _find_near_duplicate_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` edits of an earlier line.

    The join key is the variant hash plus its deletion positions (``gaps``), padded to ``max_edits`` with
    every position where another line could have an extra token. All lines sharing a key are within the
    edit threshold of each other, so each is compared only with the earliest, regardless of group size.
    """
    position_type = lines.schema["place"].dataType.simpleString()
    variants = lines.mapInArrow(
        rule.variants, f"place {position_type}, key long, gaps array<int>, size int"
    )
    candidates = find_duplicate_keys(variants).prefilter(variants, "key")
    padded = transform(
        sequence(lit(0), "size"), lambda gap: sort_array(array_append("gaps", gap))
    )
    for _ in range(rule.max_edits):
        is_complete = array_size("gaps") == rule.max_edits
        candidates = candidates.withColumn(
            "gaps", explode(when(is_complete, array("gaps")).otherwise(padded))
        )
    pairs = (
        find_duplicate_occurrences(candidates.drop("size"), ["key", "gaps"])
        .select("place", "first")
        .distinct()
    )
    line_pairs = skew_join(
        materialize_to_parquet(pairs), lines.toDF("first", "earlier"), ["first"]
    )
    line_pairs = line_pairs.join(hint_sort_merge(lines), "place")
    is_match = arrow_udf(rule.matches, "boolean")("line", "earlier")
    return line_pairs.filter(is_match).select("place")


def _drop_lines(text: bytes, numbers: list[int]) -> bytes:
    dropped = set(numbers)
    return b"\n".join(
        line for number, line in enumerate(text.split(b"\n")) if number not in dropped
    )
