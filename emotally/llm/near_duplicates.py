"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are compared once.
2. Nodes are joined on the keys of ``SignatureIndex``, which finds every pair within its maximum distance.
   The connected components of these pairs are the candidate clusters.
3. Within each cluster, links are verified against the full shingle sets. The connected components of the
   verified links are the duplicate groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
)

from emotally.llm.arrays import mix, records, sum_runs
from emotally.llm.frames import (
    NULL_ID_SENTINEL,
    document_key,
    fetch_by_key,
    select_keyed_texts,
    find_duplicate_keys,
)
from emotally.llm.linking import find_spanning_links
from emotally.llm.minhash import SignatureIndex, Similarity
from emotally.llm.texts import TextBatch, map_text_batches
from emotally.operators.graphs import connected_components
from emotally.operators.joins import (
    Lookup,
    fresh_name,
    get_shuffle_partitions,
    hint_sort_merge,
)
from emotally.storage.scratch import materialize_to_parquet

MAX_MISS_PROBABILITY = 1e-3
SIGNATURES_PER_BLOCK = 2048
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19

_SIGNATURE_SCHEMA = (
    "n_shingles long, digest struct<low: long, high: long>, signature array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    index: SignatureIndex | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.
    Links have no false positives. With the defaults, the false negative rate is 1 in 50,000 at the
    similarity threshold, and much lower above it.

    A text that is null or has no words has no shingles and forms a singleton group. Duplicate rows are
    preserved, and rows that share only an id are compared by their own texts. Rows with a null id are
    matched normally, but are kept only if every id in the group is null, in which case ``component_id``
    is null. Long texts are not truncated, and an empty table yields no rows. Other columns are dropped.
    """
    doc_id, component_id = (
        nullif(col(name), lit(NULL_ID_SENTINEL)) for name in ("doc.id", "first.id")
    )
    return _assign_duplicate_groups(
        docs, similarity or Similarity(), index or SignatureIndex()
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    index: SignatureIndex | None = None,
) -> DataFrame:
    """Deduplicate to the first row of each ``find_near_duplicates`` group, preserving all columns."""
    key = fresh_name("doc")
    groups = _assign_duplicate_groups(
        docs, similarity or Similarity(), index or SignatureIndex()
    )
    key_counts = groups.groupBy(
        col("doc").alias(key), expr("doc = first AS kept")
    ).count()
    duplicates = Lookup.of(key_counts.filter("NOT kept OR count > 1"))
    keyed_docs = docs.withColumn(key, document_key())
    unique_docs = duplicates.derived(duplicates.rows.select(key)).join(
        keyed_docs, [key], "left_anti", salted=False
    )
    return unique_docs.unionByName(
        fetch_by_key(duplicates.rows.filter("kept").select(key), keyed_docs, key)
    ).drop(key)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, index: SignatureIndex
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and its group's canonical document (``first``)."""
    if index.miss_probability(similarity.threshold) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{index} would miss links at {similarity.threshold}. Use shorter chunks."
        )

    def compute_signatures(batch: TextBatch) -> pa.Array:
        shingles, offsets = similarity.shingles(batch)
        low = sum_runs(shingles, offsets)
        high = sum_runs(mix(shingles), offsets)
        signatures = index.signatures(shingles, offsets)
        return records(
            n_shingles=np.diff(offsets),
            digest=records(low=low, high=high),
            signature=signatures,
        )

    texts = select_keyed_texts(docs)
    doc_signatures = materialize_to_parquet(
        texts.select(
            "doc", map_text_batches(compute_signatures, _SIGNATURE_SCHEMA).alias("set")
        ).select("doc", "set.*")
    )
    nodes = materialize_to_parquet(
        doc_signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    clusters = connected_components(_find_candidate_links(nodes, index))
    candidates = nodes.join(hint_sort_merge(clusters), "node")
    components = connected_components(
        _find_verified_links(candidates, texts, similarity)
    )

    duplicate_nodes = materialize_to_parquet(
        nodes.join(hint_sort_merge(components), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "doc", "coalesce(component, node) AS component")
    )
    canonical_docs = Lookup.of(
        duplicate_nodes.groupBy("component").agg(F.min("doc").alias("first"))
    )
    canonical_by_digest = Lookup.of(
        canonical_docs.join(duplicate_nodes, ["component"]).select("digest", "first")
    )
    assignments = canonical_by_digest.join(
        doc_signatures.drop("signature"), ["digest"], "left"
    )
    return assignments.selectExpr("doc", "n_shingles", "coalesce(first, doc) AS first")


def _find_candidate_links(nodes: DataFrame, index: SignatureIndex) -> DataFrame:
    """Return links that connect all nodes whose signatures are within ``index.max_distance``."""
    masks = array(*(lit(mask).cast("long") for mask in index.masks()))
    # Repartition first: each node explodes into so many keys that an input split would overload a task.
    keys = (
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
        .select("node", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(masks))
        .selectExpr("node", "xxhash64(place, mask, chunk & mask) AS key")
    )
    duplicate_keys = find_duplicate_keys(keys)
    collisions = duplicate_keys.join(
        materialize_to_parquet(duplicate_keys.prefilter(keys, "key")),
        ["key"],
        "left_semi",
    )
    members = collisions.join(hint_sort_merge(nodes), "node").selectExpr(
        "key AS group",
        "node",
        "copies",
        f"1 / {SIGNATURES_PER_BLOCK} AS load",
        "signature AS payload",
    )
    return find_spanning_links(members, index.matcher)


def _find_verified_links(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links that connect all nodes in a cluster whose exact Jaccard similarity meets the threshold."""
    candidate_keys = candidates.selectExpr(
        "doc", "component AS group", "node", "copies"
    )
    shingles = map_text_batches(similarity.shingle_lists, "array<long>")
    shingle_sets = fetch_by_key(candidate_keys, texts, "doc").withColumn(
        "payload", shingles
    )
    load = greatest(array_size("payload") / SHINGLES_PER_BLOCK, lit(1 / SETS_PER_BLOCK))
    members = shingle_sets.select(
        "group", "node", "copies", least(load, lit(1.0)).alias("load"), "payload"
    )
    return find_spanning_links(members, similarity.matcher)
