"""Tests for graph algorithms on worst-case graph topologies."""

import random
from collections import Counter
from itertools import combinations, count, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from feedmart.operators import graphs
from feedmart.operators.communities import find_communities
from feedmart.operators.page_rank import page_rank
from feedmart.sources.scratch import Scratch, materialize
from tests.helpers import get_physical_plan, rows


def make_edges(spark, edges):
    weighted = [edge if len(edge) == 3 else (*edge, 1) for edge in edges]
    return spark.createDataFrame(weighted, "source long, target long, weight long")


def make_undirected_edges(spark, edges):
    return materialize(graphs.add_reverse_edges(make_edges(spark, edges)))


def test_page_rank_matches_power_iteration_with_hot_source(spark, as_if_large):
    size, rng = 1500, random.Random(1)
    weights = np.zeros((size, size))
    weights[0, 1:] = 1
    for _ in range(1500):
        source, target = rng.sample(range(size), 2)
        weights[source, target] = rng.randint(1, 9)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / size
    )
    expected = np.full(size, 1 / size)
    for _ in range(7):
        expected = 0.85 * expected @ transition_matrix + 0.15 / size

    edges = [(int(s), int(t), int(weights[s, t])) for s, t in zip(*weights.nonzero())]
    ranked = rows(page_rank(make_edges(spark, edges), iterations=7))
    assert [weight_in for _, weight_in, _ in ranked] == weights.sum(axis=0).tolist()
    assert [rank for _, _, rank in ranked] == pytest.approx(
        expected.tolist(), rel=1e-10
    )


def test_large_edge_tables_are_not_reshuffled_per_iteration(spark, as_if_large):
    with graphs.outgoing(
        make_undirected_edges(spark, [(0, n) for n in range(1, 2000)])
    ) as join_edges:
        joined = join_edges(spark.range(5).toDF("source"))
        assert len(joined.collect()) == 1999 + 4
        plan_above_scan = get_physical_plan(joined).split("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_scan


def test_iteration_partition_count_is_sized_to_edge_count(spark, as_if_large, settings):
    edges = make_undirected_edges(spark, [(0, n) for n in range(1, 2000)])
    with settings({"spark.sql.shuffle.partitions": "50"}), graphs.outgoing(
        edges
    ) as join_edges:
        joined = join_edges(spark.range(2000).toDF("source"))
        partition_ids = {
            pid for (pid,) in joined.select(spark_partition_id()).collect()
        }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


def test_salted_edges_are_recomputed_when_cache_and_shuffle_files_are_lost(
    spark, as_if_large
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with graphs.outgoing(
        make_undirected_edges(spark, [(0, n) for n in range(1, 2000)])
    ) as join_edges:
        before = rows(join_edges(spark.range(5).toDF("source")))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        assert rows(join_edges(spark.range(5).toDF("source"))) == before


def test_connected_components_of_long_chain_star_and_pair(spark, as_if_large):
    chain = list(range(3000))
    star = [(9999, leaf) for leaf in range(5000, 7000)]
    result = graphs.connected_components(
        make_undirected_edges(spark, [*pairwise(chain), *star, (-1, -2)])
    )
    assert rows(result) == [
        *((vertex, -2, 2) for vertex in (-2, -1)),
        *((vertex, 0, 3000) for vertex in chain),
        *((vertex, 5000, 2001) for vertex in (*range(5000, 7000), 9999)),
    ]


def test_bfs_follows_directed_edges_to_any_depth_and_breaks_ties_by_lowest_source(
    spark,
):
    chain = [5, *range(100, 115)]
    edges = [
        (1, 3),
        (2, 3),
        (2, 4),
        (3, 4),
        (3, 5),
        (4, 5),
        (5, 1),
        (6, 1),
        *pairwise(chain),
    ]
    sources = spark.createDataFrame([(1,), (2,), (50,)], "vertex long")
    assert rows(graphs.multi_source_bfs(make_edges(spark, edges), sources)) == [
        *[(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 1, 2), (5, 2, 1), (50, 0, 50)],
        *((vertex, vertex - 97, 1) for vertex in chain[1:]),
    ]


def test_bfs_matches_brute_force_on_high_diameter_graph(spark, as_if_large):
    rng = random.Random(2)
    edges = {
        (n, n + rng.choice([-25, -9, -1, 4, 11, 20]))
        for n in range(250)
        for _ in range(5)
    }
    frontier, expected = {0: 0, 3: 3}, {}
    for hops in range(len(edges)):
        expected |= {
            vertex: (vertex, hops, source) for vertex, source in frontier.items()
        }
        candidates = [
            (frontier[s], t) for s, t in edges if s in frontier and t not in expected
        ]
        frontier = {
            vertex: source for source, vertex in sorted(candidates, reverse=True)
        }
    assert max(hops for _, hops, _ in expected.values()) > 12
    sources = spark.createDataFrame([(0,), (3,)], "vertex long")
    assert rows(graphs.multi_source_bfs(make_edges(spark, edges), sources)) == sorted(
        expected.values()
    )


def test_finds_one_community_per_clique_in_ring_of_cliques(spark):
    cliques = [list(range(start, start + 8)) for start in range(0, 48, 8)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])]
    endpoints = [
        (edge_id, vertex)
        for edge_id, edge in enumerate([*edges, (90, 91)])
        for vertex in edge[:2]
    ]
    baskets = materialize(spark.createDataFrame(endpoints, "basket long, item long"))
    with Scratch(spark, "test") as scratch:
        communities = {}
        for vertex, label in rows(find_communities(baskets, scratch)):
            communities.setdefault(label, []).append(vertex)
    assert sorted(communities.values()) == [*cliques, [90, 91]]


def collect_communities(spark, baskets, **options) -> dict:
    basket_rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = materialize(
        spark.createDataFrame(basket_rows, "basket long, item long")
    )
    with Scratch(spark, "test") as scratch:
        return dict(rows(find_communities(baskets_df, scratch, **options)))


def brute_force_communities(spark, baskets) -> dict:
    edges = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    degree = Counter(item for item, _ in edges.elements())
    total = edges.total()
    items = spark.createDataFrame([(item,) for item in degree], "item long")
    labels = {item: item for item in degree}
    best_labels = None
    best_modularity = -np.inf
    for iteration in count():
        is_active = dict(
            rows(items.selectExpr("item", f"pmod(xxhash64(item, {iteration}), 4) > 0"))
        )
        volume, weights, candidates = (
            Counter(),
            Counter(dict.fromkeys(labels.items(), 0)),
            {},
        )
        for item, community in labels.items():
            volume[community] += degree[item]
        for (item, neighbor), edge_weight in edges.items():
            weights[item, labels[neighbor]] += edge_weight
        for (item, target), weight in weights.items():
            is_current, is_larger = target == labels[item], (volume[target], target) > (
                degree[item],
                item,
            )
            gain = (
                weight
                - degree[item] * (volume[target] - is_current * degree[item]) / total
            )
            if is_current or (is_active[item] if iteration else is_larger):
                candidates.setdefault(item, []).append((gain, is_current, target))
        modularity = (
            sum(
                gain
                for moves in candidates.values()
                for gain, is_current, _ in moves
                if is_current
            )
            / total
        )
        best_labels = labels if modularity > best_modularity else best_labels
        if modularity <= best_modularity + 0.01:
            return best_labels
        labels = {item: max(moves)[2] for item, moves in candidates.items()}
        best_modularity = modularity


def test_popular_items_do_not_absorb_communities_of_rare_items(spark):
    popular = list(range(8))
    groups = [list(range(start, start + 4)) for start in range(8, 208, 4)]
    baskets = [popular + group for group in groups] * 10
    result = collect_communities(spark, baskets)
    assert len(set(result.values())) == 51
    assert result == brute_force_communities(spark, baskets)


def test_communities_match_brute_force_for_all_basket_sizes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("feedmart.operators.communities._TILE_SIDE", 5)
    rng = random.Random(17)
    item_groups = [range(start, start + 24) for start in range(0, 100, 20)]
    baskets = [
        rng.sample(group, size)
        for group in item_groups
        for size in (1, 2, 3, 5, 6, 14, 20)
    ]
    baskets += [rng.sample(range(130), size) for size in [2, 3, 4] * 15 + [30]]
    baskets += [list(range(125, 140))] * 2
    expected = brute_force_communities(spark, baskets)
    assert 3 < len(set(expected.values())) < 30
    assert collect_communities(spark, baskets, small=6) == expected
