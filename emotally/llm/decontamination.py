"""Detect benchmark items in training documents by greedy string tiling, even if fragmented or reordered.

Texts are tokenised into terms by lowercasing A-Z and splitting on ASCII whitespace and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emotally.llm.arrays import is_first_occurrence, lists, counts_to_offsets, records
from emotally.llm.frames import (
    NULL_ID_SENTINEL,
    fetch_by_key,
    select_keyed_texts,
    with_fields,
    join_annotations,
)
from emotally.llm.texts import (
    IS_TERM_BYTE,
    Spans,
    TextBatch,
    chunks,
    factorize_per_row,
    map_text_batches,
)
from emotally.llm.tiling import Tile, find_greedy_tiles
from emotally.operators.joins import Lookup
from emotally.storage.scratch import materialize_to_parquet

_COMMON_PHRASE_THRESHOLD = 16
_ITEMS_PER_ROW = 1024
_MAX_BLOOM_FILTER_WORDS = 2**21
_LEAKS_SCHEMA = pa.schema(
    {
        "doc": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if tiles of at least ``min_match`` terms cover at least ``min_coverage`` of it.
    If ``min_run`` is set, a single tile of at least that many terms is also a leak, regardless of coverage.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_run: int | None = None

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A leak needs tiles of at least one term, and a coverage above 0 and up to 1."
            )
        if self.min_run is not None and self.min_run < self.min_match:
            raise ValueError(
                "A run that leaks on its own cannot be shorter than the shortest tile."
            )

    def describe_items(self, texts: TextBatch) -> pa.Array:
        """Return each item's hashed ``terms`` and its ``seeds``, the hashed n-grams of ``min_match`` terms."""
        terms, hashes = _tokenize_and_hash(texts)
        counts, _, seeds = terms.windows(hashes, self.min_match)
        return records(
            terms=lists(terms.offsets, hashes),
            seeds=lists(counts_to_offsets(counts), seeds),
        )

    def likely_seeds(self, texts: TextBatch, bloom: np.ndarray) -> pa.Array:
        """Return each text's distinct seeds that pass the benchmark's Bloom filter."""
        terms, hashes = _tokenize_and_hash(texts)
        counts, _, seeds = terms.windows(hashes, self.min_match)
        signed = seeds.view(np.int64)
        words = bloom.take(signed >> 12 & len(bloom) - 1)
        hits = np.flatnonzero(words >> (signed & 63) & words >> (signed >> 6 & 63) & 1)
        counts = np.diff(np.searchsorted(hits, counts_to_offsets(counts)))
        distinct = np.flatnonzero(
            is_first_occurrence(factorize_per_row(seeds[hits], counts))
        )
        return lists(
            np.searchsorted(distinct, counts_to_offsets(counts)), seeds[hits[distinct]]
        )

    def tile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run greedy string tiling on each document's candidate ``items`` and yield the confirmed leaks."""
        for batch in batches:
            for chunk in chunks(batch["text"]):
                terms, hashes = _tokenize_and_hash(TextBatch.of(batch["text"][chunk]))
                texts = np.split(hashes, terms.offsets[1:-1])
                leaks = []
                for doc, items, text in zip(
                    batch["doc"][chunk], batch["items"][chunk], texts, strict=True
                ):
                    for item in items:
                        pattern = item["terms"].values.to_numpy().view(np.uint64)
                        tiles = find_greedy_tiles(pattern, text, self.min_match)
                        coverage = sum(tile.length for tile in tiles) / len(pattern)
                        has_run = self.min_run and any(
                            tile.length >= self.min_run for tile in tiles
                        )
                        if coverage >= self.min_coverage or has_run:
                            pair = {
                                "doc": doc.as_py(),
                                "item_id": item["item_id"].as_py(),
                            }
                            leaks.append({**pair, "coverage": coverage, "tiles": tiles})
                if leaks:
                    yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` of each leak, with the item's ``coverage`` and the ``tiles``.

    ``benchmark`` has an integer ``item_id`` and a ``text``, and may be of any size. Items with fewer than
    ``min_match`` terms, including null and empty ones, never match because any overlap could be
    coincidental. Duplicate rows in either input count once.
    """
    leaks = _compute_leaks(docs, benchmark, rule or LeakRule())
    doc_id = _restore_null_id(col("doc.id"))
    item_id = _restore_null_id(col("item_id"))
    return leaks.select(
        doc_id.alias("doc_id"), item_id.alias("item_id"), "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Add a ``contaminated`` flag to each document, using the same leak criteria as ``find_leaks``.

    The highest-coverage leak is added as ``item_id``, ``coverage`` and ``tiles``, with ties broken by the
    lowest item id. Clean documents, including all with null or empty text, get coverage 0 and nulls. Long
    texts are not truncated, and duplicate rows are preserved. Empty input produces no rows, and an empty
    benchmark flags nothing. Output columns overwrite existing columns of the same name.
    """
    leak = struct("item_id", "coverage", "tiles")
    top_leak = F.min(struct(-col("coverage"), leak.alias("leak")))["leak"]
    doc_annotations = (
        _compute_leaks(docs, benchmark, rule or LeakRule())
        .groupBy("doc")
        .agg(top_leak.alias("note"))
    )

    def derive_fields(annotation: Column) -> Column:
        return struct(
            annotation.isNotNull().alias("contaminated"),
            _restore_null_id(annotation["item_id"]).alias("item_id"),
            coalesce(annotation["coverage"], lit(0.0)).alias("coverage"),
            annotation["tiles"].alias("tiles"),
        )

    return join_annotations(docs, doc_annotations, derive_fields)


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Join documents to items on seeds, then tile the candidate pairs that share enough seeds."""
    distinct = benchmark.select(
        coalesce("item_id", lit(NULL_ID_SENTINEL)).alias("item_id"), "text"
    ).distinct()
    tokenized = with_fields(
        distinct,
        map_text_batches(rule.describe_items, "terms array<long>, seeds array<long>"),
    )
    items = materialize_to_parquet(
        tokenized.drop("text").withColumn("item", monotonically_increasing_id())
    )
    seeds = Lookup.of(_build_seed_index(items, rule))
    bloom = _build_bloom_filter(seeds)

    texts = select_keyed_texts(docs)
    candidate_seeds = map_text_batches(
        lambda batch: rule.likely_seeds(batch, bloom), "array<long>"
    )
    doc_seeds = materialize_to_parquet(
        texts.select("doc", explode(candidate_seeds).alias("seed"))
    )
    # Every tiled term is part of a shared seed, so the seed count gives an upper bound on coverage.
    may_leak = (col("stock") + rule.min_match * col("count")) / col(
        "size"
    ) >= rule.min_coverage
    if rule.min_run:
        # All but the last min_match - 1 terms of a run start a seed; common-phrase seeds are not counted.
        may_leak |= (
            col("count") + greatest("stock", lit(rule.min_match - 1)) >= rule.min_run
        )
    candidates = (
        seeds.join(doc_seeds, ["seed"])
        .groupBy("doc", "item", "size", "stock")
        .count()
        .where(may_leak)
    )
    patterns = Lookup.of(items.select("item", "item_id", "terms"))
    items_by_doc = (
        patterns.join(materialize_to_parquet(candidates), ["item"])
        .groupBy(
            "doc", pmod(xxhash64("item"), lit(patterns.count // _ITEMS_PER_ROW + 1))
        )
        .agg(collect_list(struct("item_id", "terms")).alias("items"))
    )
    candidate_docs = fetch_by_key(items_by_doc.select("doc", "items"), texts, "doc")
    return candidate_docs.mapInArrow(rule.tile, from_arrow_schema(_LEAKS_SCHEMA))


def _build_seed_index(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``, with the item's ``size`` and ``stock`` term count.

    A phrase shared by many items would join each of them to every document containing it. When an item's
    common phrases are too short to be a leak on their own, their seeds are excluded and their terms are
    assumed to match. ``stock`` is the number of those terms.
    """
    item_seeds = items.selectExpr(
        "item", "array_size(terms) AS size", "posexplode(seeds) AS (at, seed)"
    )
    common_seeds = Lookup.of(
        item_seeds.groupBy("seed")
        .count()
        .where(col("count") > _COMMON_PHRASE_THRESHOLD)
    )
    is_common = col("count").isNotNull()
    common_spans = collect_list(
        when(is_common, sequence("at", col("at") + rule.min_match - 1))
    )
    by_item = (
        common_seeds.join(item_seeds, ["seed"], "left")
        .groupBy("item", "size")
        .agg(
            array_size(array_distinct(flatten(common_spans))).alias("stock"),
            collect_list(when(~is_common, col("seed"))).alias("own_seeds"),
            collect_list("seed").alias("all_seeds"),
        )
    )
    can_prune = col("stock") / col("size") < rule.min_coverage
    if rule.min_run:
        can_prune &= col("stock") < rule.min_run
    join_keys = when(can_prune, col("own_seeds")).otherwise(col("all_seeds"))
    assumed_matches = when(can_prune, col("stock")).otherwise(0)
    return by_item.select(
        explode(join_keys).alias("seed"), "item", "size", assumed_matches.alias("stock")
    )


def _build_bloom_filter(seeds: Lookup) -> np.ndarray:
    """Build a Bloom filter of at most ``_MAX_BLOOM_FILTER_WORDS`` words, setting two bits per seed.

    The filter only reduces the join input, so false positives do not affect the result.
    """
    size = min(2 ** (8 * seeds.count).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    bits = expr("shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63))")
    words = (
        seeds.rows.groupBy(expr(f"seed >> 12 & {size - 1}")).agg(bit_or(bits)).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _tokenize_and_hash(texts: TextBatch) -> tuple[Spans, np.ndarray]:
    lowercased = texts.lower()
    terms = lowercased.words(IS_TERM_BYTE)
    return terms, lowercased.hashes(terms)


def _restore_null_id(id_column: Column) -> Column:
    return nullif(id_column, lit(NULL_ID_SENTINEL))
