"""Build competitor records from primary sources instead of supplier-provided metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions import cleaning, measures
from frontage.functions.labels import success_category
from frontage.operators.joins import Lookup, join_lookup, sparse_join
from frontage.operators.rows import top_n_per_key
from frontage.reviews.lexicon import summarize_reviews, score_reviews
from frontage.runtime import run_concurrently, stored
from frontage.sources.raw import RawTables
from frontage.sources.store import Store
from frontage.spatial.grouping import resolve_business_ids
from frontage.spatial.proximity import nearest_on_earth
from frontage.warehouse.star import Source, Star, resolve_star_schema

INTEGRATED_TABLE = "integrated_competitors"
SOURCE_TABLES = (
    "competitor_places",
    "place_reviews",
    "sentiment_words",
    "transit_stations",
    "traffic_points",
)

BASE_COLUMNS = [
    "competitor_id",
    "property_id",
    "business_id",
    "name",
    "rating",
    "user_ratings_total",
    "census_tract",
]
REVIEW_COLUMNS = ["top_review_sentiment", "low_review_sentiment", "business_age"]
TRACT_COLUMNS = ["total_population", "median_household_income"]
FIGURES = [*REVIEW_COLUMNS, "distance_to_station", "total_aadt", *TRACT_COLUMNS]
# Join keys for all the other sources. The same site appears in the search results of many properties.
SITE_COLUMNS = ["business_id", "latitude", "longitude", "census_tract"]


def _latest_per_property_business(raw: RawTables, businesses: Lookup) -> DataFrame:
    """Return the latest search result per property and business, across all of the business's place IDs."""
    search_results = raw["competitor_places"]
    aliases = businesses.rows.filter("business_id != place_id")
    resolved = sparse_join(
        search_results,
        aliases,
        ["place_id"],
        "left",
        "competitor_id",
        sample_from=search_results,
    )
    resolved = resolved.withColumn("business_id", F.coalesce("business_id", "place_id"))
    latest = top_n_per_key(
        resolved,
        ["property_id", "business_id"],
        [F.desc("fetched_at"), F.desc("competitor_id")],
        1,
    )
    return latest.withColumn("census_tract", cleaning.normalize_tract_code()).select(
        *BASE_COLUMNS, "latitude", "longitude"
    )


def _build_review_lookup(raw: RawTables, businesses: Lookup) -> Lookup:
    reviews = score_reviews(raw["place_reviews"], raw["sentiment_words"])
    business_reviews = join_lookup(
        reviews,
        businesses,
        ["place_id"],
        "review_id",
        "inner",
        sample_from=raw["place_reviews"],
    )
    return Lookup.of(
        summarize_reviews(business_reviews, "business_id").select(
            "business_id", *REVIEW_COLUMNS
        )
    )


def _build_site_metrics_lookup(
    competitors: DataFrame, raw: RawTables, reviews: Lookup, tracts: Lookup
) -> Lookup:
    """Build a lookup of the metrics in :data:`FIGURES` for each distinct ``site``."""
    sites = stored(
        competitors.select(*SITE_COLUMNS)
        .distinct()
        .withColumn("site_no", F.monotonically_increasing_id())
    )
    find_nearest = partial(nearest_on_earth, sites, "site_no", k=1)
    stations, traffic_points = run_concurrently(
        raw.spark,
        [
            lambda: find_nearest(raw["transit_stations"], ["station_id"]),
            lambda: find_nearest(
                raw["traffic_points"], ["point_id", "back_aadt", "ahead_aadt"]
            ),
        ],
    )
    sites_with_reviews = join_lookup(sites, reviews, ["business_id"], "site_no")
    return Lookup.of(
        join_lookup(
            sites_with_reviews, tracts, ["census_tract"], "site_no", sample_from=sites
        )
        .join(
            stations.selectExpr("site_no", "distance AS distance_to_station"),
            "site_no",
            "left",
        )
        .join(
            traffic_points.selectExpr(
                "site_no", "back_aadt + ahead_aadt AS total_aadt"
            ),
            "site_no",
            "left",
        )
        .select(F.struct(*SITE_COLUMNS).alias("site"), *FIGURES)
    )


def integrated_competitors(star: Star) -> DataFrame:
    """Return one labelled row per property and business, enriched with review, location and census metrics."""
    raw = star.raw
    raw.check(*SOURCE_TABLES)
    businesses = Lookup.of(resolve_business_ids(raw["competitor_places"]))
    competitors, reviews, tracts = run_concurrently(
        star.spark,
        [
            lambda: stored(_latest_per_property_business(raw, businesses)),
            lambda: _build_review_lookup(raw, businesses),
            lambda: Lookup.of(
                star["dim_demographics"].select("census_tract", *TRACT_COLUMNS)
            ),
        ],
    )
    # Use a struct as the join key so that rows still match when some of its fields are null.
    keyed = competitors.withColumn("site", F.struct(*SITE_COLUMNS)).drop(*SITE_COLUMNS)
    enriched = (
        join_lookup(
            keyed,
            _build_site_metrics_lookup(competitors, raw, reviews, tracts),
            ["site"],
            "competitor_id",
            sample_from=keyed,
        )
        .select("*", "site.*")
        .select(*BASE_COLUMNS, *FIGURES)
    )
    derived_columns = {
        "weighted_rating": measures.weighted_rating(),
        "aggregate_sentiment": measures.aggregate_sentiment(),
        "foot_traffic_proxy": measures.foot_traffic_proxy(
            measures.kilometres("distance_to_station")
        ),
    }
    return enriched.withColumns(derived_columns).withColumn(
        "success_category", success_category()
    )


def integrate_competitor_sources(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Assemble and store labelled competitors from search results, reviews, stations, traffic counts and census."""
    return Store.at(spark, output_dir).write(
        INTEGRATED_TABLE, integrated_competitors(resolve_star_schema(spark, source))
    )
