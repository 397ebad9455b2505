"""Single-linkage clustering with a distance threshold, without enumerating all nearby point pairs.

Points are assigned to grid cells small enough that all points in a cell are within the threshold. Each cell is
then a single graph node with a fixed number of neighbours, regardless of its point count. Two cells are
connected if any point in one is within the threshold of any point in the other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.functions.geo import AXES, chord_length
from frontage.operators.components import regional_components
from frontage.operators.joins import join_lookup
from frontage.operators.neighbours import nearest_join, point_in_group
from frontage.operators.rows import top_n_per_key
from frontage.runtime import LINK_POINTS, materialize, materialize_with

CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
BLOCK_COLUMNS = [f"block_{axis}" for axis in AXES]
# An edge spans at most two cells per axis. Cells are grouped into blocks, the join key for finding neighbours.
LINK_SPAN, BLOCK_CELLS = 2, 8
REGION_CELLS = 512
REGION_HASHES = 64


def with_clusters(
    points: DataFrame, id_col: str, radius_m: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_id``: the minimum id reachable from each point in hops of at most ``radius_m``.

    ``points`` must have a unique bigint id and x, y, z columns, and is scanned more than once. Points are
    only connected if they match on ``group_cols``, which must be non-null.
    """
    if radius_m <= 0:
        raise ValueError("the linking distance must be positive")
    max_distance = chord_length(radius_m)
    cell_key = [*group_cols, *CELL_COLUMNS]
    cell_size = max_distance / math.sqrt(3)
    gridded_df = points.withColumns(
        {
            cell: F.floor(F.col(axis) / cell_size)
            for cell, axis in zip(CELL_COLUMNS, AXES)
        }
    )
    cells = _cells(gridded_df, cell_key, id_col)

    pairs, metrics = materialize_with(
        _find_candidate_cell_pairs(cells, group_cols, max_distance),
        open=F.expr("count_if(NOT linked)"),
    )
    clusters = _merged(
        cells.selectExpr(*cell_key, "node", "node AS cluster_id"),
        pairs.filter("linked"),
    )
    if metrics["open"]:
        # In dense areas, nearly all unresolved pairs are already connected through other cells and need no exact check.
        clusters = materialize(clusters)
        unresolved_pairs = materialize(
            _filter_cross_cluster_pairs(pairs.filter("NOT linked"), clusters)
        )
        if not unresolved_pairs.isEmpty():
            edges = _verify_cell_pairs(
                unresolved_pairs, gridded_df, cells, cell_key, id_col, max_distance
            )
            clusters = _merged(
                clusters, edges.selectExpr("cluster_a AS a", "cluster_b AS b", "region")
            )
    return join_lookup(gridded_df, clusters.drop("node"), cell_key, id_col).select(
        *points.columns, "cluster_id"
    )


def _merged(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges``, assigning one id per connected component."""
    id_mapping = regional_components(edges).toDF("cluster_id", "merged_id")
    joined_df = join_lookup(clusters, id_mapping, ["cluster_id"], "node")
    return joined_df.withColumn(
        "cluster_id", F.coalesce("merged_id", "cluster_id")
    ).drop("merged_id")


def _filter_cross_cluster_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            clusters.selectExpr(
                f"node AS {endpoint}", f"cluster_id AS cluster_{endpoint}"
            ),
            endpoint,
        )
    return pairs.filter("cluster_a != cluster_b")


def _cells(gridded_df: DataFrame, cell_key: list[str], id_col: str) -> DataFrame:
    """Return one row per cell with its minimum id, a sample of its first points, and whether it may have more."""
    sample_size = LINK_POINTS.of(gridded_df.sparkSession)
    return materialize(
        top_n_per_key(gridded_df, cell_key, [id_col], sample_size)
        .groupBy(*cell_key)
        .agg(
            F.min(id_col).alias("node"),
            F.collect_list(F.struct(*AXES)).alias("members"),
            (F.count("*") == sample_size).alias("crowded"),
        )
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, group_cols: Sequence[str], max_distance: float
) -> DataFrame:
    """Return neighbouring cell pairs that are connected by sampled points, or could be by unsampled ones."""
    block_exprs = [
        f"floor({cell} / {BLOCK_CELLS}) AS {block}"
        for cell, block in zip(CELL_COLUMNS, BLOCK_COLUMNS)
    ]
    cells_by_block = cells.selectExpr(
        *group_cols,
        *block_exprs,
        f"struct(node, members, crowded, {', '.join(CELL_COLUMNS)}) AS other",
    )
    # Each pair is needed only once, so probe only forward along the first axis.
    probes = cells
    for cell, block, lookback in zip(
        CELL_COLUMNS, BLOCK_COLUMNS, (0, LINK_SPAN, LINK_SPAN)
    ):
        first_block, last_block = (
            f"floor(({cell} + {offset}) / {BLOCK_CELLS})"
            for offset in (-lookback, LINK_SPAN)
        )
        probes = probes.withColumn(
            block, F.expr(f"explode(sequence({first_block}, {last_block}))")
        )

    is_ordered = (
        "(cell_x < other.cell_x OR cell_x = other.cell_x AND node < other.node)"
    )
    is_neighbour = " AND ".join(
        f"abs({cell} - other.{cell}) <= {LINK_SPAN}" for cell in CELL_COLUMNS
    )
    squared_distance = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in AXES)
    region_exprs = [f"{cell} div {REGION_CELLS}" for cell in CELL_COLUMNS]
    region_exprs += [f"pmod(xxhash64({name}), {REGION_HASHES})" for name in group_cols]
    return (
        probes.join(cells_by_block, [*group_cols, *BLOCK_COLUMNS])
        .filter(f"{is_ordered} AND {is_neighbour}")
        .selectExpr(
            "node AS a",
            "other.node AS b",
            f"array({', '.join(region_exprs)}) AS region",
            f"exists(members, p -> exists(other.members, q -> {squared_distance} <= {max_distance * max_distance}D)) AS linked",
            "crowded OR other.crowded AS crowded",
        )
        .filter("crowded OR linked")
    )


def _verify_cell_pairs(
    pairs: DataFrame,
    gridded_df: DataFrame,
    cells: DataFrame,
    cell_key: list[str],
    id_col: str,
    max_distance: float,
) -> DataFrame:
    """Keep the pairs where some point in ``a`` has its nearest neighbour in ``b`` within ``max_distance``."""
    candidate_cells = cells.join(
        pairs.selectExpr("explode(array(a, b)) AS node"), "node", "semi"
    ).select(*cell_key, "node")
    members = join_lookup(gridded_df, candidate_cells, cell_key, id_col, "inner")
    members = materialize(
        members.groupBy("node", *AXES).agg(F.min(id_col).alias(id_col))
    )
    queries = join_lookup(
        members, pairs.selectExpr("a AS node", "a", "b"), ["node"], id_col, "inner"
    ).select(
        F.struct(id_col, "b").alias("query_id"),
        "a",
        "b",
        point_in_group(F.col("b"), AXES).alias("point"),
    )
    candidates = join_lookup(
        members, pairs.selectExpr("b AS node").distinct(), ["node"], id_col, "semi"
    ).select(id_col, point_in_group(F.col("node"), AXES).alias("point"))
    matches = nearest_join(
        queries, candidates, "query_id", id_col, 1, reach=max_distance
    ).filter(F.col("distance") <= max_distance)
    return pairs.join(matches.select("a", "b").distinct(), ["a", "b"])
