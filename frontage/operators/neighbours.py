"""An exact k-nearest-neighbour join, in any number of dimensions and at any distance.

1. A k-d tree built from a sample of the targets partitions space into tiles with roughly equal
   target counts, even when the spatial distribution is skewed.
2. Each query is shuffled to its containing tile. Searching that tile bounds its k-th distance.
3. The few queries whose search radius overlaps other tiles' bounding boxes also search those tiles.
4. A window function selects the ``k`` nearest candidates for each query.

To handle skew on either side, targets with identical coordinates are first limited to the ``k``
lowest IDs, and tiles with many queries are replicated across several tasks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frontage.functions.randomness import uniform
from frontage.operators import kdtree
from frontage.operators.kdtree import KdTree
from frontage.operators.rows import top_n_per_key
from frontage.runtime import (
    TILE_POINTS,
    run_concurrently,
    materialize,
    materialize_with,
    get_shuffle_partitions,
)

cloudpickle.register_pickle_by_value(kdtree)

# Limit the size of the sample and the tile index. Beyond these limits, tiles get larger instead.
MAX_TILES = 16_384
SAMPLE_PER_TILE = 48
# Coordinate offset between groups. The search radius is at most half of this, so matches never cross groups.
GROUP_SPACING = 1e100


def point_in_group(group: Column, coordinates: Sequence[str | Column]) -> Column:
    """Build a point that can only match points with the same integer ``group``."""
    group = group.cast("long")
    words = [F.shiftright(group, 32), group.bitwiseAND(2**32 - 1)]
    return F.array(*(word * GROUP_SPACING for word in words), *coordinates)


def nearest_join(
    queries: DataFrame,
    targets: DataFrame,
    query_id: str,
    target_id: str,
    k: int,
    distance: Column | None = None,
    reach: float = GROUP_SPACING / 2,
) -> DataFrame:
    """Join each query to its ``k`` nearest targets, breaking ties by the lowest ``target_id``.

    Both inputs must have a unique ID and a ``point`` array of finite doubles, and share no other column name.
    The result has all input columns except ``point``, plus ``distance`` and ``neighbour_rank``. ``distance``
    defaults to Euclidean; a custom expression must increase monotonically with the Euclidean distance.
    ``reach`` is the maximum Euclidean search radius.
    """
    bounded_queries = queries.withColumn("reach", F.lit(reach))
    tiles, queries = run_concurrently(
        queries.sparkSession,
        [
            lambda: _partition_into_tiles(targets, target_id, k),
            lambda: materialize(bounded_queries),
        ],
    )
    results = _search_tiles(
        queries.withColumn("tile", tiles.home), tiles, query_id, k, forward=True
    )
    if tiles.index.depth:
        results = materialize(results)
        forwarded = results.filter("tile IS NOT NULL").select(*queries.columns, "tile")
        results = results.filter("tile IS NULL").unionByName(
            _search_tiles(forwarded, tiles, query_id, k, forward=False)
        )
    results = results.drop("point", "reach", "tile")
    if distance is not None:
        results = results.withColumn("distance", distance)
    return top_n_per_key(
        results, [query_id], ["distance", target_id], k, "neighbour_rank"
    )


@dataclass(frozen=True)
class _Tiles:
    targets: DataFrame
    index: KdTree
    home: Column


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM as one string rather than element by element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _partition_into_tiles(targets: DataFrame, target_id: str, k: int) -> _Tiles:
    # Sorting by a hash first avoids nearly all full-array comparisons.
    candidates = top_n_per_key(targets, [F.xxhash64("point"), "point"], [target_id], k)
    targets, metrics = materialize_with(candidates, rows=F.count("*"))
    num_tiles = min(
        math.ceil(metrics["rows"] / TILE_POINTS.of(targets.sparkSession)), MAX_TILES
    )
    if num_tiles <= 1:
        return _Tiles(
            targets.withColumn("tile", F.lit(0)),
            KdTree.build(np.zeros((1, 1))),
            F.lit(0),
        )

    is_sampled = (
        uniform("tile planes", target_id)
        < num_tiles * SAMPLE_PER_TILE / metrics["rows"]
    )
    sample = (
        targets.filter(is_sampled).select("point").toArrow()["point"].combine_chunks()
    )
    sample = sample.flatten().to_numpy().reshape(len(sample), -1)
    index = KdTree.build(sample, math.ceil(1.5 * len(sample) / num_tiles))

    axis = _array_literal(index.axis, "int")
    split_value = _array_literal(index.cut, "double")
    child = _array_literal(index.child, "int")
    point = F.col("point")
    tile_id = F.aggregate(
        F.array_repeat(F.lit(0), index.depth),
        F.lit(0),
        lambda node, _: child[node]
        + (point[axis[node]] > split_value[node]).cast("int"),
    )
    targets = targets.withColumn("tile", tile_id)
    bbox_exprs = [
        f"array({', '.join(f'{agg_fn}(point[{i}])' for i in range(sample.shape[1]))})"
        for agg_fn in ("min", "max")
    ]
    index.refit(
        *map(
            list,
            zip(
                *targets.groupBy("tile")
                .agg(*map(F.expr, bbox_exprs), F.count("*"))
                .collect()
            ),
        )
    )
    return _Tiles(targets, index, tile_id)


def _search_tiles(
    queries: DataFrame, tiles: _Tiles, query_id: str, k: int, forward: bool
) -> DataFrame:
    """Cogroup queries with the targets in their ``tile`` into evenly sized groups, and search each group."""
    spark = queries.sparkSession
    query_counts = np.zeros(len(tiles.index.size), dtype=int)
    for tile, count in queries.groupBy("tile").count().collect():
        query_counts[tile] = count
    replicas = np.ceil(
        query_counts / np.maximum(tiles.index.size, TILE_POINTS.of(spark))
    ).astype(int)
    first_group, num_groups = (
        _array_literal(values, "int")[F.col("tile")]
        for values in (replicas.cumsum() - replicas, replicas)
    )
    num_partitions = int(np.clip(replicas.sum(), 1, get_shuffle_partitions(spark)))

    def partition_by_group(df: DataFrame, group: Column):
        # Assign groups round-robin by ID; hash-partitioning so few groups would leave some tasks idle.
        return (
            df.withColumn("group", group)
            .repartitionById(num_partitions, "group")
            .groupBy("group")
        )

    grouped_queries = partition_by_group(
        queries, first_group + F.pmod(F.hash(query_id), num_groups)
    )
    replica_groups = F.explode(F.sequence(first_group, first_group + num_groups - 1))
    grouped_targets = partition_by_group(
        tiles.targets.filter(num_groups > 0), replica_groups
    )
    schema = StructType(
        [*queries.drop("tile").schema, *tiles.targets.drop("point", "tile").schema]
    )
    schema = schema.add("distance", "double").add("tile", "integer").toNullable()
    return grouped_queries.cogroup(grouped_targets).applyInArrow(
        _make_tile_search_fn(k, tiles.index if forward else None), schema
    )


def _make_tile_search_fn(k: int, index: KdTree | None) -> Callable:
    """Build the cogroup function, which emits one row per match and, given an index, one per extra tile to search."""

    def extract_points(table: pa.Table) -> np.ndarray:
        return (
            table["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def search(queries: pa.Table, targets: pa.Table) -> pa.Table:
        query_points = extract_points(queries)
        target_points = extract_points(targets)
        radii = queries["reach"].to_numpy().copy()
        query_idx, target_idx, distance = KdTree.build(target_points).nearest(
            target_points, query_points, radii, k
        )
        current_tile = queries["tile"][0].as_py()
        queries = queries.drop_columns(["reach", "tile", "group"])
        sides = queries.drop_columns("point").take(query_idx), targets.drop_columns(
            ["point", "tile", "group"]
        ).take(target_idx)
        matches = pa.table(
            {name: side[name] for side in sides for name in side.column_names}
            | {"distance": distance}
        )

        forward_idx = tile_ids = np.zeros(0, dtype=int)
        if index is not None and index.depth:
            forward_idx, tile_ids = index.leaves_in_reach(query_points, radii, k)
            forward_idx = forward_idx[tile_ids != current_tile]
            tile_ids = tile_ids[tile_ids != current_tile]
        forwarded = queries.take(forward_idx).append_column(
            "reach", [radii[forward_idx]]
        )
        forwarded = forwarded.append_column("tile", [tile_ids.astype("int32")])
        return pa.concat_tables([matches, forwarded], promote_options="default")

    return search
