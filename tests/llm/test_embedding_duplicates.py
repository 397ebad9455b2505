"""Test near-duplicate detection on synthetic embeddings against brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pytest

from frontage.llm.embedding_duplicates import (
    PivotSettings,
    cluster_embeddings,
    measure_recall,
)
from frontage.llm.queries import near_duplicate_embeddings
from frontage.operators.rows import literal_table
from tests.comparison import to_indexed_pandas
from tests.llm.made_up import (
    sorted_tuples,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_links_most_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(rng, originals[:2000], 0.9501),
            rotate_vectors(rng, originals[2000:], 0.9499),
        ]
    )
    actual = to_indexed_pandas(
        cluster_embeddings(
            literal_table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        ),
        "vec_id",
    )["n_links"]
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_measured_recall_matches_brute_force_for_low_recall_index(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.normal(size=(300, 16)))
    vectors = np.vstack([originals, rotate_vectors(rng, originals, 0.96)])
    low_recall_settings = PivotSettings(posted=1, block_size=70)
    embeddings = literal_table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    clusters_df = cluster_embeddings(embeddings, low_recall_settings)
    expected = (
        to_indexed_pandas(clusters_df, "vec_id")["n_links"][::7].sum()
        / exact_adjacency_matrix(vectors)[::7].sum()
    )
    assert (
        measure_recall(embeddings, clusters_df, low_recall_settings, every=7)
        == expected
        < 0.9
    )


@pytest.mark.parametrize(
    ("session", "block_size"), [("spark", 512), ("spark_at_scale", 40)]
)
def test_links_are_exact_for_large_cluster_chain_and_duplicates(
    request, session, block_size
):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(200, 32)))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    cluster = rotate_vectors(rng, np.repeat(base_vectors[:1], 150, axis=0), 0.99)
    vectors = rng.permutation(
        np.vstack([base_vectors, *chain, cluster, cluster[:20], cluster[:5] * 3])
    )
    embeddings = literal_table(
        request.getfixturevalue(session), enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )

    actual = to_indexed_pandas(
        cluster_embeddings(embeddings, PivotSettings(block_size=block_size)), "vec_id"
    )

    adjacency = exact_adjacency_matrix(vectors)
    assert actual["n_links"].tolist() == adjacency.sum(axis=1).tolist()
    assert actual["component_id"].to_dict() == reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def test_invalid_vectors_are_unlinked_and_edge_case_vectors_link_by_direction(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [None, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (21, [2.0]),
        (22, [1e300, 1e300]),
        (23, [1e-300, 1e-300]),
    ]
    rows += [
        (24, [1.0, 1.0, 0.0]),
        (25, [-1.0, 0.0]),
        (25, [-1.0, 0.0]),
        (None, [5.0]),
        (None, [-1.0]),
    ]
    with_conflicting_columns(
        literal_table(spark, rows, EMBEDDING_SCHEMA)
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 24, None]
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert sorted_tuples(
        near_duplicate_embeddings(spark, str(tmp_path))
    ) == sorted_tuples(expected + [(25, 1, 25, True)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(literal_table(spark, [], EMBEDDING_SCHEMA)).collect() == []
    )
