"""Tests that compare nearest neighbours, radius sums and clustering with brute-force pairwise results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from frontage.functions.geo import chord_length
from frontage.operators.clusters import with_clusters
from frontage.operators.components import connected_components, regional_components
from frontage.operators.kdtree import KdTree
from frontage.operators.neighbours import nearest_join, point_in_group
from frontage.operators.radius import sums_within_radius
from frontage.operators.rows import literal_table
from frontage.runtime import CUBE_POINTS, LINK_POINTS, ROWS_PER_TASK, TILE_POINTS
from tests.comparison import to_indexed_pandas


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a[:, None] - b[None], axis=2)


def make_skewed_points(seed: int, count: int) -> np.ndarray:
    """Generate 3D points in four equal groups: coincident, block-scale, town-scale and widely dispersed."""
    rng = np.random.default_rng(seed)
    return rng.permutation(
        np.concatenate(
            [rng.uniform(-bound, bound, (count // 4, 3)) for bound in (0, 60, 400, 1e6)]
        )
    )


def make_points_df(spark, points: np.ndarray, id_col: str):
    records = [(i, i % 3, *point) for i, point in enumerate(points)]
    return literal_table(
        spark, records, f"{id_col} long, kind int, x double, y double, z double"
    )


GRID_POINTS = arrays(
    float,
    st.tuples(st.integers(1, 80), st.just(3)),
    elements=st.integers(-4, 4),
    fill=st.nothing(),
)


@settings(deadline=None, database=None)
@given(GRID_POINTS, GRID_POINTS, st.integers(1, 6))
def test_kdtree_returns_k_nearest_neighbours_including_ties(points, queries, k):
    query_idx, point_idx, _ = KdTree.build(points, leaf_points=4).nearest(
        points, queries, np.full(len(queries), 1e9), k
    )
    distances = pairwise_distances(queries, points)
    kth_distance = np.sort(distances, axis=1)[:, min(k, len(points)) - 1]
    assert sorted(zip(query_idx, point_idx)) == sorted(
        zip(*np.nonzero(distances <= kth_distance[:, None]))
    )


@pytest.mark.parametrize("tile_points", [40, 10_000])
def test_nearest_join_is_exact_within_groups(spark, configure, tile_points):
    configure(TILE_POINTS, tile_points)
    queries = make_skewed_points(1, 400)
    targets = make_skewed_points(2, 800)
    k = 5
    point = point_in_group(F.col("kind"), ["x", "y", "z"]).alias("point")
    queries_df = make_points_df(spark, queries, "query").select("query", point)
    targets_df = (
        make_points_df(spark, targets, "target")
        .where("kind = 0 OR target IN (1, 4)")
        .select("target", point)
    )

    actual = to_indexed_pandas(
        nearest_join(queries_df, targets_df, "query", "target", k),
        ["query", "neighbour_rank"],
    )

    candidates = {0: range(0, len(targets), 3), 1: [1, 4], 2: []}
    expected = {
        (query, rank): target
        for query, distances in enumerate(pairwise_distances(queries, targets))
        for rank, target in enumerate(
            sorted(candidates[query % 3], key=distances.__getitem__)[:k], 1
        )
    }
    assert actual["target"].to_dict() == expected


@pytest.mark.parametrize("cube_points", [10, 10_000])
def test_radius_sums_count_each_point_within_radius_once(spark, configure, cube_points):
    configure(CUBE_POINTS, cube_points)
    centres = make_skewed_points(3, 200)
    points = make_skewed_points(4, 1200)
    actual = sums_within_radius(
        make_points_df(spark, centres, "centre").withColumnRenamed("kind", "own_kind"),
        make_points_df(spark, points, "amount"),
        "centre",
        90.0,
        ["kind"],
        {"everything": "amount", "alike": "if(kind = own_kind, amount, 0)"},
    )

    actual = to_indexed_pandas(actual.fillna(0), "centre")
    amounts = np.arange(len(points))
    within_radius = pairwise_distances(centres, points) <= chord_length(90.0)
    same_kind = np.arange(len(centres))[:, None] % 3 == amounts % 3
    assert actual["everything"].tolist() == (within_radius @ amounts).tolist()
    assert actual["alike"].tolist() == ((within_radius & same_kind) @ amounts).tolist()


@pytest.mark.parametrize(("link_points", "within"), [(1, []), (24, []), (2, ["kind"])])
def test_clusters_match_connected_components(spark, configure, link_points, within):
    configure(LINK_POINTS, link_points)
    chain = np.arange(300)[:, None] * [79.0, 0, 0] + [0, 0, 5000]
    points = np.concatenate(
        [make_skewed_points(5, 1200), np.random.default_rng(6).permutation(chain)]
    )

    actual = to_indexed_pandas(
        with_clusters(make_points_df(spark, points, "id"), "id", 80.0, within), "id"
    )

    labels = np.arange(len(points))
    adjacency = pairwise_distances(points, points) <= chord_length(80.0)
    if within:
        adjacency &= labels[:, None] % 3 == labels % 3
    while not np.array_equal(
        next_labels := np.where(adjacency, labels[labels], len(points)).min(axis=1),
        labels,
    ):
        labels = next_labels
    assert actual["cluster_id"].tolist() == labels.tolist()


def test_chain_spanning_many_regions_forms_one_component(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    nodes = np.random.default_rng(7).permutation(5000).tolist()
    edges = [(a, b, [i // 10]) for i, (a, b) in enumerate(zip(nodes, nodes[1:]))] + [
        (9001, 9000, [3])
    ]
    components_df = regional_components(
        literal_table(spark, edges, "a long, b long, region array<long>")
    )
    assert dict(components_df.groupBy("component").count().collect()) == {
        0: 5000,
        9000: 2,
    }


def test_connected_components_handles_chain_and_star_graphs_with_few_edges_per_task(
    spark, configure
):
    configure(ROWS_PER_TASK, 150)
    chain = np.random.default_rng(1).permutation(600).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (3000, 3000),
    ]
    components_df = connected_components(literal_table(spark, edges, "a long, b long"))
    assert dict(components_df.groupBy("component").count().collect()) == {
        0: 600,
        1000: 401,
        3000: 1,
    }
