"""One nested JSON document per property, for the map and for written summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.operators.rows import top_n_per_key
from frontage.runtime import stored
from frontage.sources.store import Store
from frontage.warehouse.star import Source, Star, resolve_star_schema

EXPORT_NAME = "site_documents"


def build_site_documents(star: Star, strongest: int) -> DataFrame:
    """Build one document per property with its location, competitor count and top-rated competitors."""
    competitors_df = star["competitors"].filter("property_id IS NOT NULL")
    competitors_df = stored(
        competitors_df.select("property_id", "competitor_id", "name", "weighted_rating")
    )
    counts_df = competitors_df.groupBy("property_id").count()
    rating_order = [F.desc_nulls_last("weighted_rating"), "competitor_id"]
    top_rated_df = top_n_per_key(
        competitors_df, ["property_id"], rating_order, strongest, "rank"
    )
    competitor_struct = F.expr(
        "struct(rank, competitor_id, coalesce(name, '') AS name, weighted_rating)"
    )
    top_lists_df = top_rated_df.groupBy("property_id").agg(
        F.sort_array(F.collect_list(competitor_struct)).alias("best")
    )
    return (
        star.listings()
        .join(
            star["dim_traffic"].select("property_id", "nearest_station"),
            "property_id",
            "left",
        )
        .join(counts_df, "property_id", "left")
        .join(top_lists_df, "property_id", "left")
        .selectExpr(
            "property_id",
            "address",
            "category_name",
            "price",
            "struct(latitude, longitude, nearest_station) AS location",
            "struct(coalesce(count, 0) AS count, coalesce(best, array()) AS strongest) AS competition",
        )
    )


def export_site_documents(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strongest: int = 5,
) -> DataFrame:
    """Write the documents as JSON Lines, overwriting the previous export, and read them back as flattened rows."""
    documents_df = build_site_documents(resolve_star_schema(spark, source), strongest)
    return (
        Store.at(spark, output_dir)
        .write(EXPORT_NAME, documents_df, "json")
        .selectExpr(
            "property_id",
            "address",
            "category_name",
            "price",
            "location.*",
            "competition.count AS competitor_count",
            "competition.strongest.competitor_id AS top_competitor_ids",
            "competition.strongest.name AS top_competitor_names",
        )
    )
