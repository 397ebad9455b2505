"""Nearest-neighbour and radius searches for properties and businesses. Distances are great-circle metres."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.geo import (
    AXES,
    to_cartesian,
    haversine_distance_m,
    has_valid_coordinates,
)
from frontage.functions.measures import foot_traffic_proxy, kilometres
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.neighbours import nearest_join, point_in_group
from frontage.operators.radius import sums_within_radius
from frontage.operators.rows import latest_per_key
from frontage.operators.scaling import build_ordinal_codes
from frontage.runtime import run_concurrently, materialize
from frontage.sources.raw import RawTables
from frontage.warehouse import tables


def _load_sites(raw: RawTables) -> DataFrame:
    latest_listings = latest_per_key(raw["property_listings"], "property_id")
    return latest_listings.select(
        "property_id",
        "latitude",
        "longitude",
        F.lower("category").alias("category_name"),
    )


def categorize_places(raw: RawTables) -> DataFrame:
    """Return each business with its taxonomy category, which is null for unmapped business types."""
    return tables.with_taxonomy(
        tables.build_places(raw["competitor_places"]), raw["type_taxonomy"]
    )


def nearest_on_earth(
    queries: DataFrame,
    query_id: str,
    targets: DataFrame,
    target_columns: Sequence[str],
    k: int,
    group: Column | None = None,
) -> DataFrame:
    """Return the ``k`` nearest targets per query, with no distance limit, skipping rows with invalid coordinates.

    The first entry in ``target_columns`` must be the target ID. ``group`` is an optional integer expression
    that must resolve on both DataFrames. If given, only rows in the same non-null group are matched.
    """
    coordinates = list(to_cartesian().values())
    point = (
        F.array(*coordinates) if group is None else point_in_group(group, coordinates)
    ).alias("point")
    is_eligible = (
        has_valid_coordinates()
        if group is None
        else has_valid_coordinates() & group.isNotNull()
    )
    query_points = queries.filter(is_eligible).select(
        query_id, "latitude", "longitude", point
    )
    target_points = targets.filter(is_eligible).select(
        *target_columns, F.struct("latitude", "longitude").alias("target"), point
    )
    distance_m = haversine_distance_m(
        "latitude", "longitude", "target.latitude", "target.longitude"
    )
    return nearest_join(
        query_points, target_points, query_id, target_columns[0], k, distance_m
    ).drop("latitude", "longitude", "target")


def _with_nearest(
    queries: DataFrame, query_id: str, targets: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Left join each query to its nearest target, leaving nulls where there is no match."""
    queries = materialize(queries.select(query_id, "latitude", "longitude"))
    nearest = nearest_on_earth(queries, query_id, targets, target_columns, 1)
    return queries.select(query_id).join(nearest, query_id, "left")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's nearest transit station and derive a foot traffic proxy from the distance."""
    raw = RawTables(spark, data_dir)
    return _with_nearest(
        _load_sites(raw),
        "property_id",
        raw["transit_stations"],
        ["station_id", "station_name"],
    ).select(
        "property_id",
        "station_id",
        "station_name",
        F.col("distance").alias("distance_to_station_m"),
        foot_traffic_proxy(kilometres("distance")).alias("foot_traffic_proxy"),
    )


def nearest_traffic_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual average daily traffic (AADT) at each business's nearest traffic count point."""
    raw = RawTables(spark, data_dir)
    places = tables.build_places(raw["competitor_places"])
    aadt_columns = ["back_aadt", "ahead_aadt"]
    return _with_nearest(
        places, "place_id", raw["traffic_points"], ["point_id", *aadt_columns]
    ).selectExpr(
        "place_id",
        "point_id",
        "distance AS distance_m",
        *aadt_columns,
        "back_aadt + ahead_aadt AS total_aadt"
    )


def measure_property_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's traffic metrics from stations and traffic count points instead of supplier data.

    The output has the same columns as the raw ``property_traffic`` table, so the traffic load can read it.
    """
    raw = RawTables(spark, data_dir)
    sites = latest_per_key(raw["property_listings"], "property_id")
    sites = materialize(
        sites.select("property_id", "latitude", "longitude", "fetched_at")
    )
    find_nearest = partial(nearest_on_earth, sites, "property_id", k=1)
    stations, traffic_points = run_concurrently(
        spark,
        [
            lambda: find_nearest(
                raw["transit_stations"], ["station_id", "station_name"]
            ),
            lambda: find_nearest(
                raw["traffic_points"], ["point_id", "back_aadt", "ahead_aadt"]
            ),
        ],
    )
    return (
        sites.join(
            stations.withColumnRenamed("distance", "distance_to_station_m"),
            "property_id",
            "left",
        )
        .join(traffic_points, "property_id", "left")
        .selectExpr(
            "property_id",
            "station_name AS nearest_station",
            "distance_to_station_m",
            "distance AS distance_to_nearest_traffic_point_m",
            "back_aadt AS nearest_traffic_back_aadt",
            "ahead_aadt AS nearest_traffic_ahead_aadt",
            "fetched_at",
        )
    )


def nearest_rivals(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` nearest businesses in the same category as each property."""
    raw = RawTables(spark, data_dir)
    category_codes = Lookup.of(
        build_ordinal_codes(raw["type_taxonomy"], "category_name", "category_no")
    )
    sites = join_lookup(
        _load_sites(raw), category_codes, ["category_name"], "property_id"
    )
    places = join_lookup(
        categorize_places(raw), category_codes, ["category_name"], "place_id"
    )
    return nearest_on_earth(
        sites, "property_id", places, ["place_id", "name"], count, F.col("category_no")
    ).selectExpr(
        "property_id",
        "neighbour_rank AS rival_rank",
        "place_id",
        "name",
        "distance AS distance_m",
    )


def surroundings_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = 1000.0
) -> DataFrame:
    """Count the businesses, same-category competitors and stations within ``radius_m`` of each property."""
    raw = RawTables(spark, data_dir)

    def to_points(df: DataFrame, *exprs: str) -> DataFrame:
        return (
            df.filter(has_valid_coordinates())
            .withColumns(to_cartesian())
            .selectExpr(*AXES, *exprs)
        )

    sites = to_points(_load_sites(raw), "property_id", "category_name AS own_category")
    places = to_points(
        categorize_places(raw),
        "category_name",
        "1 AS places",
        "int(rating IS NOT NULL) AS rated",
        "rating",
    )
    points = places.unionByName(
        to_points(raw["transit_stations"], "1 AS stations"), allowMissingColumns=True
    )
    same_category_template = "if(category_name = own_category, {}, 0)"
    sum_exprs = {
        "place_count": "places",
        "station_count": "stations",
        "rival_count": same_category_template.format("places"),
        "rated_rivals": same_category_template.format("rated"),
        "rival_ratings": same_category_template.format("rating"),
    }
    totals = sums_within_radius(
        sites, points, "property_id", radius_m, ["category_name"], sum_exprs
    ).fillna(0)
    mean_rating = F.try_divide("rival_ratings", "rated_rivals").alias(
        "mean_rival_rating"
    )
    return totals.select(
        "property_id", "place_count", "station_count", "rival_count", mean_rating
    )
