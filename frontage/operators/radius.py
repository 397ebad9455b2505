"""Sums over all points within a fixed radius of each centre.

Points are bucketed into cubes as wide as the search diameter, so each search overlaps at most eight cubes.
Point distances are only computed in sparse cubes. Dense cubes are subdivided instead: subcubes fully
inside the radius contribute pre-aggregated totals, those outside are pruned, and only those on the
boundary are searched further. This keeps the work per centre small even in the densest areas.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions.geo import AXES, chord_length
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.rows import union_all
from frontage.runtime import (
    CUBE_POINTS,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)

CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
SUBCUBE_COLUMNS = [f"part_{axis}" for axis in AXES]
SUBCUBES_PER_SIDE = 4
MIN_SIDE_M = 1e-9


def sums_within_radius(
    centres: DataFrame,
    points: DataFrame,
    centre_id: str,
    radius_m: float,
    group_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Sum each of ``sum_exprs`` over the points within ``radius_m`` of each centre. Sums are null if there are none.

    Both inputs have x, y and z columns. All other point columns must be in ``group_by`` or be additive measures.
    Each SQL expression includes or excludes a measure based on the centre and the ``group_by`` columns.
    """
    spark = centres.sparkSession
    agg_exprs = [
        F.sum(measure).alias(measure)
        for measure in points.drop(*AXES, *group_by).columns
    ]
    point_totals = points.groupBy(
        *(F.col(axis).alias(f"point_{axis}") for axis in AXES), *group_by
    ).agg(*agg_exprs)
    partitioned_centres = centres.repartition(get_shuffle_partitions(spark), centre_id)
    points, centres = run_concurrently(
        spark,
        [lambda: materialize(point_totals), lambda: materialize(partitioned_centres)],
    )

    # Aggregate each join separately so its matches stay in one whole-stage codegen loop and are never materialized.
    partial_sums = union_all(
        matches.groupBy(centre_id).agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
        )
        for matches in _join_within_radius(
            centres, points, centre_id, chord_length(radius_m), group_by, agg_exprs
        )
    )
    all_centres = partial_sums.unionByName(
        centres.select(centre_id), allowMissingColumns=True
    )
    return all_centres.groupBy(centre_id).agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )


def _join_within_radius(
    probes: DataFrame,
    points: DataFrame,
    centre_id: str,
    radius: float,
    group_by: Sequence[str],
    agg_exprs: Sequence[Column],
) -> Iterator[DataFrame]:
    """Yield centres joined to individual points or subcube totals, counting each point within ``radius`` once."""
    max_cube_points = CUBE_POINTS.of(probes.sparkSession)
    side_length = max(2 * radius, MIN_SIDE_M)
    for axis, cube_column in zip(AXES, CUBE_COLUMNS):
        first, last = (
            F.floor((F.col(axis) + offset) / side_length)
            for offset in (-radius, radius)
        )
        probes = probes.withColumn(cube_column, F.explode(F.sequence(first, last)))

    while True:
        points = points.withColumns(_cube_indices(CUBE_COLUMNS, side_length))
        dense_cubes = Lookup.of(
            points.groupBy(*CUBE_COLUMNS)
            .count()
            .filter(f"count > {max_cube_points}")
            .drop("count")
        )
        is_last_level = dense_cubes.size_bytes == 0 or side_length <= MIN_SIDE_M
        sparse_points = (
            points
            if is_last_level
            else join_lookup(points, dense_cubes, CUBE_COLUMNS, "point_x", "anti")
        )
        yield join_lookup(
            probes, sparse_points, CUBE_COLUMNS, centre_id, "inner"
        ).filter(_is_within_radius(radius, "{a} - point_{a}"))
        if is_last_level:
            return

        side_length /= SUBCUBES_PER_SIDE
        points = materialize(
            join_lookup(
                points, dense_cubes, CUBE_COLUMNS, "point_x", "semi"
            ).withColumns(_cube_indices(SUBCUBE_COLUMNS, side_length))
        )
        overlaps = _find_overlapping_subcubes(probes, points, centre_id, radius)
        yield join_lookup(
            overlaps.filter("covered"),
            points.groupBy(*SUBCUBE_COLUMNS, *group_by).agg(*agg_exprs),
            SUBCUBE_COLUMNS,
            centre_id,
            "inner",
        )
        probes = (
            overlaps.filter("NOT covered")
            .drop("covered")
            .withColumnsRenamed(dict(zip(SUBCUBE_COLUMNS, CUBE_COLUMNS)))
        )


def _cube_indices(names: Sequence[str], side_length: float) -> dict[str, Column]:
    return {
        name: F.floor(F.col(f"point_{axis}") / side_length)
        for name, axis in zip(names, AXES)
    }


def _is_within_radius(radius: float, offset_sql: str) -> Column:
    """Check that a vector's length is at most ``radius``. ``offset_sql`` is a template for its component on axis ``{a}``."""
    return (
        F.expr(
            " + ".join(
                f"({offset_sql}) * ({offset_sql})".format(a=axis) for axis in AXES
            )
        )
        <= radius * radius
    )


def _find_overlapping_subcubes(
    probes: DataFrame, points: DataFrame, centre_id: str, radius: float
) -> DataFrame:
    """Find the subcubes of dense cubes that overlap each centre's radius, flagging fully contained ones as ``covered``."""
    bbox_exprs = [
        F.expr(f"{agg_fn}(point_{axis}) AS {agg_fn}_{axis}")
        for axis in AXES
        for agg_fn in ("min", "max")
    ]
    pairs = join_lookup(
        probes,
        points.groupBy(*CUBE_COLUMNS, *SUBCUBE_COLUMNS).agg(*bbox_exprs),
        CUBE_COLUMNS,
        centre_id,
        "inner",
    )
    is_overlapping = _is_within_radius(
        radius, "greatest(min_{a} - {a}, {a} - max_{a}, 0)"
    )
    is_covered = _is_within_radius(radius, "greatest({a} - min_{a}, max_{a} - {a})")
    return materialize(
        pairs.filter(is_overlapping).select(
            *probes.drop(*CUBE_COLUMNS).columns,
            *SUBCUBE_COLUMNS,
            is_covered.alias("covered"),
        )
    )
