"""Spatial clustering of places, for entity resolution and for grouping businesses into districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.cleaning import normalize_business_name
from frontage.functions.geo import to_cartesian, has_valid_coordinates
from frontage.functions.labels import SUCCESSFUL, label_share, success_category
from frontage.operators.clusters import with_clusters
from frontage.operators.joins import join_lookup
from frontage.runtime import materialize
from frontage.sources.raw import RawTables
from frontage.warehouse import tables

BUSINESS_MATCH_RADIUS_M = 50.0


def resolve_business_ids(
    search_results: DataFrame, within_m: float = BUSINESS_MATCH_RADIUS_M
) -> DataFrame:
    """Map each ``place_id`` to a ``business_id``, the lowest place ID among all places matched to the same business."""
    places = tables.build_places(search_results)
    places = materialize(
        places.select(
            "place_id",
            "latitude",
            "longitude",
            normalize_business_name().alias("name_key"),
        )
    )
    is_matchable = has_valid_coordinates() & F.isnotnull("name_key")

    clustered = with_clusters(
        places.filter(is_matchable).withColumns(to_cartesian()),
        "place_id",
        within_m,
        ["name_key"],
    )
    unmatchable = places.filter(~is_matchable).selectExpr(
        "place_id", "place_id AS business_id"
    )
    return clustered.selectExpr("place_id", "cluster_id AS business_id").unionByName(
        unmatchable
    )


def merge_duplicate_places(
    spark: SparkSession, data_dir: str, within_m: float = BUSINESS_MATCH_RADIUS_M
) -> DataFrame:
    """Assign one business ID to places with the same normalized name, linked transitively within ``within_m``."""
    businesses = materialize(
        resolve_business_ids(RawTables(spark, data_dir)["competitor_places"], within_m)
    )
    duplicate_counts = (
        businesses.groupBy("business_id")
        .agg(F.count("*").alias("place_count"))
        .filter("place_count > 1")
    )
    return join_lookup(
        businesses, duplicate_counts, ["business_id"], "place_id"
    ).selectExpr("place_id", "business_id", "coalesce(place_count, 1) AS place_count")


def business_districts(
    spark: SparkSession, data_dir: str, within_m: float = 100.0
) -> DataFrame:
    """Cluster businesses linked transitively within ``within_m`` into districts and compute their success rates."""
    places = tables.build_places(
        RawTables(spark, data_dir)["competitor_places"]
    ).filter(has_valid_coordinates())
    label = success_category().alias("success_category")
    places = materialize(places.select("place_id", "latitude", "longitude", label))
    return (
        with_clusters(places.withColumns(to_cartesian()), "place_id", within_m)
        .groupBy(F.col("cluster_id").alias("district_id"))
        .agg(
            F.count("*").alias("place_count"),
            F.avg("latitude").alias("center_latitude"),
            F.avg("longitude").alias("center_longitude"),
            label_share(SUCCESSFUL).alias("successful_share"),
        )
        .filter("place_count >= 2")
    )
