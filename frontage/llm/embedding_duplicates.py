"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector's signature is its
nearest pivots, nearest first, and it is added to the posting lists of the first few. Two vectors that share a posting
list and enough pivots are a candidate pair, and are linked if their double-precision cosine meets the threshold.

Exact duplicates are collapsed first, and long posting lists are split into tiles. Each tile returns link counts and
a spanning forest rather than pairs, so the pairs in a large near-duplicate cluster are never written out.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.functions.randomness import uniform
from frontage.llm.batches import Batches, map_arrow_batches
from frontage.llm.ragged import Ragged, ranges
from frontage.llm.tiles import compare_in_tiles
from frontage.operators.components import connected_components, label_components
from frontage.operators.joins import join_lookup
from frontage.operators.rows import ensure_min_partitions
from frontage.runtime import stored, store_with_metrics

IS_VALID_VECTOR_SQL = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
VECTOR_DIGEST_SQL = (
    "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low) AS digest"
)
SIMILARITY_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class PivotSettings:
    """Pivot index parameters. A signature has ``described`` pivots, of which the first ``posted`` are indexed.

    Pivots are sampled from the vectors. The sample grows with the square root of the vector count, up to
    ``max_pivot_values`` components in total. If two pivots have a cosine similarity above ``pivot_separation``, one is
    dropped, because pivots within a near-duplicate cluster would give its members different signatures.
    ``block_size`` does not affect results.
    """

    threshold: float = 0.95
    described: int = 16
    posted: int = 6
    min_shared: int = 4
    pivot_separation: float = 0.7
    max_pivot_values: int = 2**23
    block_size: int = 512


@dataclass(frozen=True)
class PivotIndex:
    """Unit-norm pivots keyed by dimension. Vectors whose dimension has no pivots share a single posting list."""

    settings: PivotSettings
    pivots: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, vectors: DataFrame, num_vectors: int, max_dim: int, settings: PivotSettings
    ) -> Self:
        # This pivot count balances the cost of computing signatures against that of searching the posting lists.
        num_pivots = min(
            math.ceil(settings.posted * math.sqrt(num_vectors / 2)),
            settings.max_pivot_values // max_dim,
        )
        candidates = vectors.select("vector", uniform("pivots", "vector").alias("draw"))
        sample = (
            candidates.filter(F.col("draw") * num_vectors < 2 * num_pivots)
            .orderBy("draw")
            .limit(num_pivots)
            .toArrow()
            .sort_by("draw")
        )
        groups = _group_by_dimension(Ragged.of_arrow(sample["vector"]))
        return cls(
            settings,
            {
                pivots.shape[1]: _drop_close_vectors(pivots, settings.pivot_separation)
                for _, pivots in groups
            },
        )

    def permutations(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each unit vector's nearest pivots, nearest first."""
        pivots = self.pivots.get(
            unit_vectors.shape[1], np.zeros((1, unit_vectors.shape[1]), np.float32)
        ).astype(np.float64)
        k = min(self.settings.described, len(pivots))
        rankings = []
        for chunk in np.array_split(
            unit_vectors, 1 + len(unit_vectors) * len(pivots) // SIMILARITY_BATCH_SIZE
        ):
            distances = -(chunk @ pivots.T)
            nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
            rankings.append(
                np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
            )
        return np.concatenate(rankings).astype(np.int32)

    def describe(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows, unit_vectors in _group_by_dimension(
                Ragged.of_arrow(batch["vector"])
            ):
                nearest = self.permutations(unit_vectors)
                signatures = Ragged(
                    nearest.ravel(), np.arange(len(rows) + 1) * nearest.shape[1]
                )
                yield batch.take(rows).append_column("pivots", signatures.to_arrow())


def cluster_embeddings(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows and ``component_id`` (the component's minimum id).

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no links. Only
    vectors of the same dimension are compared. Every row counts as a vector, so duplicate rows link to each other.
    Null ids are ignored when taking the minimum. Empty input gives empty output.
    """
    rows = embeddings.selectExpr("vec_id", "embedding AS vector")
    valid_rows = rows.filter(IS_VALID_VECTOR_SQL)
    vectors = valid_rows.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    vectors = vectors.selectExpr(
        "*", VECTOR_DIGEST_SQL, "monotonically_increasing_id() AS node"
    )
    vectors, metrics = store_with_metrics(
        vectors, count=F.count("*"), longest=F.max(F.size("vector"))
    )
    index = PivotIndex.fit(vectors, metrics["count"], metrics["longest"] or 1, settings)

    matches = stored(
        _find_similar_vectors(vectors.select("node", "copies", "vector"), index)
    )
    components = connected_components(
        matches.filter("node != root").selectExpr("root AS a", "node AS b").distinct()
    )
    nodes = vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = nodes.join(components, "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    nodes = stored(nodes)
    min_ids = (
        nodes.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min("first_id").alias("lowest"))
    )
    linked = join_lookup(nodes, min_ids, ["component"], "first_id", "inner").select(
        "digest", "n_links", "lowest"
    )
    hashed_rows = rows.selectExpr(
        "vec_id",
        VECTOR_DIGEST_SQL,
        f"coalesce({IS_VALID_VECTOR_SQL}, false) AS is_usable",
    )
    joined = join_lookup(
        hashed_rows,
        linked.withColumn("is_usable", F.lit(True)),
        ["digest", "is_usable"],
        "vec_id",
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
    )


def measure_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    settings: PivotSettings = PivotSettings(),
    every: int = 50,
) -> float:
    """Return the fraction of true links found by :func:`cluster_embeddings` for rows whose id is divisible by ``every``.

    Those rows are compared with all others by blockwise brute force. Recall is 1 if there are no true links.
    """
    is_query = f"coalesce(vec_id % {every} = 0, false)"
    rows = embeddings.selectExpr(
        "vec_id", "embedding AS vector", f"{is_query} AS is_query"
    ).filter(IS_VALID_VECTOR_SQL)
    counts = rows.selectExpr("count_if(is_query)", "count_if(NOT is_query)").first()
    query_blocks, other_blocks = (1 + count // settings.block_size for count in counts)
    row_hash = "xxhash64(vec_id, vector)"
    block = F.expr(
        f"if(is_query, pmod({row_hash}, {query_blocks}), {query_blocks} + pmod({row_hash}, {other_blocks}))"
    )
    blocks_to_compare = F.expr(
        f"if(is_query, {query_blocks + other_blocks}, {query_blocks})"
    )
    kernel = partial(_count_true_links, settings)
    rows_with_dim = rows.withColumn("length", F.size("vector"))
    tiles = compare_in_tiles(
        rows_with_dim, ["length"], block, blocks_to_compare, kernel, "links long"
    )
    true_links = tiles.agg(F.sum("links")).first()[0]
    return (
        clusters.filter(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _count_true_links(
    settings: PivotSettings, left: pa.Table, right: pa.Table, due: np.ndarray
) -> pa.Table:
    if due.any():
        due &= (
            _cosine_similarities(
                _to_matrix(left["vector"]), _to_matrix(right["vector"])
            )
            >= settings.threshold
        )
    return pa.table(
        {
            "links": [
                due[left["is_query"].to_numpy()].sum()
                + due[:, right["is_query"].to_numpy()].sum()
            ]
        }
    )


def _find_similar_vectors(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return, per tile, each linked ``node`` with its number of linked rows (``links``) and spanning tree ``root``."""
    settings = index.settings
    signature_schema = f"{vectors.schema.toDDL()}, pivots array<int>"
    signatures = stored(
        map_arrow_batches(
            ensure_min_partitions(vectors), index.describe, signature_schema
        )
    )
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, settings.posted))
    )
    block_counts = postings.groupBy("pivot").agg(
        F.ceil(F.count("*") / settings.block_size).alias("blocks")
    )
    postings = join_lookup(postings, block_counts, ["pivot"], "node").withColumn(
        "length", F.size("vector")
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    kernel = partial(_link_tile, settings)
    output_schema = "node long, links long, root long"
    return compare_in_tiles(
        postings, ["length", "pivot"], block, F.col("blocks"), kernel, output_schema
    )


def _link_tile(
    settings: PivotSettings, left: pa.Table, right: pa.Table, due: np.ndarray
) -> pa.Table:
    i = j = np.zeros(0, np.int64)
    if due.any():
        left_pivots = _to_matrix(left["pivots"])
        right_pivots = _to_matrix(right["pivots"])
        due &= _count_shared_pivots(left_pivots, right_pivots) >= min(
            settings.min_shared, left_pivots.shape[1]
        )
        # A pair can share several posting lists. Count its link only in the list with the lowest pivot index.
        due &= (
            _count_shared_pivots(
                left_pivots[:, : settings.posted],
                right_pivots[:, : settings.posted],
                below=left["pivot"][0].as_py(),
            )
            == 0
        )
        rows = np.flatnonzero(due.any(axis=1))
        columns = np.flatnonzero(due.any(axis=0))
        similarities = _cosine_similarities(
            _to_matrix(left["vector"])[rows], _to_matrix(right["vector"])[columns]
        )
        i, j = np.nonzero(
            due[np.ix_(rows, columns)] & (similarities >= settings.threshold)
        )
        i, j = rows[i], columns[j] + len(left)

    combined = pa.concat_tables([left, right])
    nodes, first_indices, inverse = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_indices]
    a = inverse[i]
    b = inverse[j]
    links = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    roots = nodes[label_components(a, b, len(nodes))]
    return pa.table({"node": nodes, "links": links, "root": roots}).filter(links > 0)


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the pivot indices less than ``below`` shared by each pair of left and right rows, via an inverted index."""
    pivot_order = np.argsort(right, axis=None)
    right_pivots = right.ravel()[pivot_order]
    right_rows = pivot_order // right.shape[1]
    left_rows, ranks = np.nonzero(left < below)
    starts, ends = (
        np.searchsorted(right_pivots, left[left_rows, ranks], side)
        for side in ("left", "right")
    )
    flat_indices = (
        np.repeat(left_rows * len(right), ends - starts)
        + right_rows[ranges(starts, ends - starts)]
    )
    return np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return Ragged.of_arrow(column).values.reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, so that squaring does not overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _group_by_dimension(vectors: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and L2-normalized vectors for each dimension."""
    groups = []
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        scaled = _rescale_vectors(vectors.take(rows).values.reshape(len(rows), dim))
        groups.append((rows, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)))
    return groups


def _drop_close_vectors(unit_vectors: np.ndarray, max_similarity: float) -> np.ndarray:
    """Drop vectors whose cosine similarity to any earlier vector exceeds ``max_similarity``."""
    unit_vectors = unit_vectors.astype(np.float32)
    step = max(SIMILARITY_BATCH_SIZE // len(unit_vectors), 1)
    is_close = [
        np.tril(
            unit_vectors[start : start + step] @ unit_vectors[: start + step].T
            > max_similarity,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(unit_vectors), step)
    ]
    return unit_vectors[~np.concatenate(is_close)]
