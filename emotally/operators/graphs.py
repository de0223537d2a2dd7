"""Graph algorithms on edge tables. Every pass is checkpointed to shared storage to truncate lineage."""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from emotally.operators.joins import HotKeys, Lookup, hint_sort_merge
from emotally.storage.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    materialize_to_parquet,
)

_ORDERED_PASSES = 3
_STEPS_PER_PASS = 8
_ACCELERATED_PASSES = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative of its ``component``.

    Each pass labels every node with the minimum of itself and its neighbours, then contracts the graph.
    The first passes use the nodes' natural order, which collapses a star or a clique immediately.
    Later passes each order by a new hash, which shrinks any graph geometrically, so even a long chain
    takes only a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    levels = []
    edges = Lookup.of(edges.select("a", "b"))
    while edges.count or not levels:
        sort_key = (
            (lambda end: xxhash64(lit(len(levels)), end))
            if len(levels) >= _ORDERED_PASSES
            else col
        )
        candidates = [
            struct(sort_key(end).alias("draw"), col(end).alias("leader"))
            for end in "ab"
        ]
        endpoints = edges.rows.selectExpr("explode(array(a, b)) AS node", "a", "b")
        labels = Lookup.of(
            endpoints.groupBy("node").agg(
                F.min(least(*candidates))["leader"].alias("component")
            )
        )
        levels.append(labels)
        edges = Lookup.of(
            _relabel(_relabel(edges.rows, "a", labels), "b", labels)
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    components = levels[0].rows
    for labels in levels[1:]:
        components = _relabel(components, "component", labels)
    return components


def _relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    joined = labels.derived(labels.rows.toDF(column, "_leader")).join(
        df, [column], "left"
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score among all nodes. The scores are then proportional to the
    solution of ``x = 1 + A x``, where ``A`` is the damped transition matrix. Each pass propagates the
    residual a few steps along the edges and adds to ``x`` the linear combination of those steps
    that minimises the residual (restarted GMRES). This typically needs half the shuffles of
    power iteration. It stops when no residual exceeds ``tolerance`` times its node's score.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping must lie between 0 and 1, not {damping}.")
    edges = checkpoint(edges.select("source", "target", "weight"))
    outflow = (
        edges.selectExpr("source AS node", "weight")
        .union(edges.selectExpr("target", "0"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )
    hot_keys = HotKeys.of(edges, ["source"])
    salted = edges.withColumns(
        {"node": col("source"), "salt": hot_keys.salt(["source"], xxhash64("target"))}
    )
    transition_weight = damping * col("weight") / col("outflow")
    links = materialize_to_parquet(
        _join_to_links(salted, outflow, hot_keys).select(
            "node", "salt", "target", transition_weight.alias("share")
        )
        # A self-loop with a null share carries each node's state forward to the next step.
        .union(outflow.selectExpr("node", "0", "node", "NULL"))
    )
    state = links.filter("share IS NULL").selectExpr("node", "0D AS x", "1D AS r0")
    for iteration in count():
        state, inner_products = _propagate_residual(state, links, hot_keys)
        # Fall back to plain iteration (weight 1 for every step), which is guaranteed to converge.
        weights = (
            _solve_step_weights(inner_products)
            if iteration < _ACCELERATED_PASSES
            else np.ones(_STEPS_PER_PASS)
        )
        x, residual = _apply_step_weights(weights)
        state = state.select("node", x.alias("x"), residual.alias("r0"))
        error, total = state.selectExpr(
            "max(abs(r0) / greatest(x, 1))", "sum(x)"
        ).first()
        if error is None or error <= tolerance:
            return state.select("node", (col("x") / lit(total)).alias("score"))


def _join_to_links(links: DataFrame, values: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each node's values to its outgoing links, salting high-degree nodes to avoid skew."""
    return links.join(
        hint_sort_merge(values.withColumn("salt", hot_keys.each_salt(["node"]))),
        ["node", "salt"],
    )


def _propagate_residual(
    state: DataFrame, links: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, list[float | None]]:
    """Add the columns ``r1``, ``r2``, ...: the residual ``r0`` propagated that many steps along the links."""
    for step in range(_STEPS_PER_PASS):
        state_exprs = [
            f"sum(if(share IS NULL, {name}, 0)) AS {name}" for name in state.columns[1:]
        ]
        residual_expr = f"sum(coalesce(share * r{step}, 0)) AS r{step + 1}"
        joined = _join_to_links(links, state, hot_keys)
        state = joined.groupBy(col("target").alias("node")).agg(
            *map(expr, [*state_exprs, residual_expr])
        )
    vectors = [f"(r{i} - r{i + 1})" for i in range(_STEPS_PER_PASS)] + ["r0"]
    inner_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(vectors, 2)
    )
    state, stats = checkpoint_with_aggregates(
        state, products=expr(f"array({inner_products})")
    )
    return state, stats["products"]


def _solve_step_weights(upper_triangle: list[float | None]) -> np.ndarray:
    """Solve for least-squares step weights, given the Gram matrix of the step differences and the residual."""
    gram = np.zeros((_STEPS_PER_PASS + 1, _STEPS_PER_PASS + 1))
    gram[np.triu_indices_from(gram)] = [product or 0.0 for product in upper_triangle]
    gram += np.triu(gram, 1).T
    return np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=None)[0]


def _apply_step_weights(weights: np.ndarray) -> tuple[Column, Column]:
    """Return expressions for ``x`` and its residual after adding the weighted steps."""
    update = " + ".join(f"{weight:.17e} * r{i}" for i, weight in enumerate(weights))
    propagated = " + ".join(
        f"{weight:.17e} * r{i + 1}" for i, weight in enumerate(weights)
    )
    return expr(f"x + {update}"), expr(f"r0 - ({update}) + {propagated}")
