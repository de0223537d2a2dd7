"""Tests for set overlap, connected components and PageRank against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from emotally.operators.graphs import connected_components, page_rank
from emotally.operators.overlap import find_overlapping_sets
from emotally.plans.chatters import queries
from tests.compare import run_expected_sql, rows
from tests.samples import make_df


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("min_shared", "wide", "tile", "jaccard"),
    [
        (5, 10, 7, 0),
        (5, 1, 256, 0),
        (3, 1000, 4, 0),
        (1, 10, 7, 0),
        (2, 1, 7, 0.2),
        (1, 10, 7, 0.125),
    ],
)
def test_overlap_is_exact_with_skewed_item_frequencies(
    spark, min_shared, wide, tile, jaccard
):
    rng = random.Random(3)
    probabilities = [0.9, 0.6, 0.5, 0.5, 0.4, 0.4, 0.3, 0.3] + [0.1] * 120
    sets = {
        n: {item for item, p in enumerate(probabilities) if rng.random() < p}
        for n in range(50)
    }
    sets |= {50: {0}, 51: {0, 1, 2, 3, 4}, 52: {0, 1, 2, 3, 4}, 53: {999}}
    members = make_df(
        spark,
        "set_id int, item int",
        [(n, item) for n, items in sets.items() for item in items],
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and shared / len(sets[a] | sets[b]) >= jaccard
    ]
    assert (
        rows(find_overlapping_sets(members, min_shared, wide, tile, jaccard))
        == expected
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(200, 201 + i) for i in range(30)]
        + [(300, 300), (1, 0)]
    )
    actual = dict(rows(connected_components(make_df(spark, "a int, b int", edges))))
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3


def test_page_rank_converges_with_cycles_spider_traps_dangling_nodes_and_hub(spark):
    ring = [(i, (i + 1) % 12, 1) for i in range(12)]
    edges = [*ring, (20, 21, 5), (21, 20, 1), (30, 0, 1), (30, 20, 3), (30, 31, 2)]
    edges += [(0, leaf, 1) for leaf in range(100, 140)]
    scores = dict(
        rows(page_rank(make_df(spark, "source int, target int, weight int", edges)))
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-7)


def test_channel_flow_rank_matches_exact_page_rank(spark, data_dir):
    edges = [row[:3] for row in rows(run_expected_sql("chatter_moves", data_dir))]
    scores = dict(rows(queries.channel_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-7)


def test_channel_communities_match_connected_components(spark, large_data_dir):
    channels = rows(
        run_expected_sql(
            "messages", large_data_dir, "SELECT DISTINCT channel FROM result"
        )
    )
    edges = [
        row[:2]
        for row in rows(run_expected_sql("audience_overlap", large_data_dir))
        if row[3] >= 0.05
    ]
    labels = brute_force_components([channel for (channel,) in channels], edges)
    sizes = Counter(labels.values())
    assert max(sizes.values()) > 2
    assert rows(queries.channel_communities(spark, large_data_dir)) == [
        (channel, label, sizes[label]) for channel, label in labels.items()
    ]
