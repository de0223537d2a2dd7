"""Linking of matching records within arbitrarily large groups, without materialising all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from emotally.llm.minhash import Matcher
from emotally.operators.joins import Lookup, get_shuffle_partitions, hint_sort_merge
from emotally.storage.scratch import materialize_to_parquet


def find_spanning_links(
    members: DataFrame, matcher: Callable[[pa.Array], Matcher]
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all matching pairs within each group.

    Each member has a ``group``, a ``node``, a ``payload`` for ``matcher`` to compare, a ``copies`` count
    and a ``load``: the fraction of a block it occupies. A task holds at most two blocks at a time.

    A group larger than one block is hash-partitioned into several, and its member with the most copies
    (the pivot) is replicated to each. All members connected to the pivot form one component, so a large
    cluster of near duplicates is resolved in linear time. Only the remaining members must then be
    compared with every other block, so that no link is missed.
    """
    members = materialize_to_parquet(members)
    pivot = F.min(struct(-col("copies"), "node"))["node"]
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), pivot.alias("pivot")
    )
    large_groups = Lookup.of(group_sizes.filter("blocks > 1"))

    is_pivot = col("node").eqNullSafe(col("pivot"))
    n_blocks = coalesce("blocks", lit(1))
    block_ids = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    with_sizes = large_groups.join(members, ["group"], "left")
    with_blocks = with_sizes.withColumns(
        {"core": is_pivot, "block": explode(block_ids)}
    )
    links = _link_cells(with_blocks, xxhash64("group", "block"), matcher)
    if large_groups.count:
        links = materialize_to_parquet(links)
        links = links.union(
            _link_unmatched_members(
                large_groups.join(members, ["group"]), links, matcher
            )
        )
    return links.select(col("root").alias("a"), col("node").alias("b")).distinct()


def _link_unmatched_members(
    members: DataFrame, links: DataFrame, matcher: Callable[[pa.Array], Matcher]
) -> DataFrame:
    """Compare each block of members not connected to the pivot with every other block in its group."""
    is_core = (coalesce("root", "node") == col("pivot")).alias("core")
    with_roots = members.join(hint_sort_merge(links), ["group", "node"], "left")
    members = materialize_to_parquet(with_roots.select(*members.columns, is_core))
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum(when(~col("core"), col("load")))).alias("n_loose"),
        ceil(F.sum(when(col("core"), col("load")))).alias("n_core"),
    )
    n_unmatched = col("n_loose")
    n_core = col("n_core")
    block = when(col("core"), n_unmatched + _assign_block(n_core)).otherwise(
        _assign_block(n_unmatched)
    )
    n_blocks_to_compare = when(col("core"), n_unmatched).otherwise(n_unmatched + n_core)
    block_pairs = (
        Lookup.of(group_sizes.filter(n_unmatched > 0))
        .join(members, ["group"])
        .withColumns(
            {
                "block": block,
                "other": explode(sequence(lit(0), n_blocks_to_compare - 1)),
            }
        )
        .filter("block != other")
    )
    return _link_cells(
        block_pairs,
        expr("xxhash64(group, least(block, other), greatest(block, other))"),
        matcher,
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _link_cells(
    members: DataFrame, cell_key: Column, matcher: Callable[[pa.Array], Matcher]
) -> DataFrame:
    """Return each non-core, non-root ``node`` with its ``group`` and its component ``root`` in the cell."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            cells = batch["cell"].to_numpy()
            nodes = batch["node"].to_numpy()
            payloads = batch["payload"]
            is_core = batch["core"].to_numpy(zero_copy_only=False)
            roots = np.empty_like(nodes)
            boundaries = np.flatnonzero(cells[1:] != cells[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(cells)]):
                root_indices = _find_component_roots(
                    is_core[start:end], matcher(payloads.slice(start, end - start))
                )
                roots[start:end] = nodes[start + root_indices]
            links = pa.record_batch(
                {"group": batch["group"], "node": nodes, "root": roots}
            )
            yield links.filter((roots != nodes) & ~is_core)

    cells = members.select(cell_key.alias("cell"), "group", "node", "core", "payload")
    return (
        cells.repartition(get_shuffle_partitions(members.sparkSession), "cell")
        .sortWithinPartitions("cell", "core", "node")
        .mapInArrow(link_partition, "group long, node long, root long")
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield batch.slice(0, last_cell_start)
        pending = [batch.slice(last_cell_start)]
    yield from pending


def _find_component_roots(is_core: np.ndarray, matcher: Matcher) -> np.ndarray:
    """Return the index of each member's component root. Core members start as a single component.

    Each member is compared only with unvisited members, so a cluster of near duplicates takes one step.
    """
    roots = np.arange(len(is_core))
    frontier = roots[is_core].tolist()
    unvisited = roots[~is_core]
    roots[is_core] = frontier[:1]
    while len(unvisited) > (0 if frontier else 1):
        if frontier:
            member = frontier.pop()
        else:
            member, unvisited = unvisited[0], unvisited[1:]
        is_match = matcher(member, unvisited)
        roots[unvisited[is_match]] = roots[member]
        frontier += unvisited[is_match].tolist()
        unvisited = unvisited[~is_match]
    return roots
