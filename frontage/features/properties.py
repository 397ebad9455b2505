"""Property features for scoring: one row per property, with its local market metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from frontage.functions import measures
from frontage.functions.labels import POTENTIAL, SUCCESSFUL, success_category_sql
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.scaling import materialize_with_ranges, with_ordinal_codes
from frontage.runtime import run_concurrently, materialize
from frontage.warehouse.star import Source, Star, resolve_star_schema
from frontage.warehouse.tables import MARKET_METRICS

TRAFFIC_SQL = """
    SELECT property_id, traffic_id, nearest_station, distance_to_station_km,
           total_aadt, foot_traffic_proxy, combined_traffic_accessibility
    FROM dim_traffic"""

TRACT_SQL = """
    SELECT census_tract, demographic_id, total_population, population_density, median_household_income,
           total_spending_adjusted AS demographic_spending,
           housing_adjusted AS demographic_housing_spending,
           food_and_beverages_adjusted AS demographic_food_spending,
           healthcare_adjusted AS demographic_healthcare_spending,
           gas_and_energy_adjusted AS demographic_energy_spending
    FROM dim_demographics"""

# Aggregating before the join reduces a property with millions of competitors to one row per map task.
COMPETITION_SQL = f"""
    SELECT property_id, count(*) AS competitor_count, 1 AS has_competitors,
           avg(rating) AS avg_competitor_rating,
           avg(aggregate_sentiment) AS avg_competitor_sentiment,
           avg(business_age) AS avg_competitor_age,
           avg(weighted_rating) AS avg_competitor_weighted_rating,
           count_if(label = '{POTENTIAL}') AS potential_competitors,
           count_if(label = '{SUCCESSFUL}') AS successful_competitors
    FROM (SELECT *, {success_category_sql()} AS label FROM competitors)
    GROUP BY property_id"""

PROPERTY_BASE_COLUMNS = [
    "property_id",
    "latitude",
    "longitude",
    "square_foot",
    "price_per_sqft",
    "size_category",
]
MARKET_COLUMNS = [
    "total_aadt",
    "foot_traffic_proxy",
    "combined_traffic_accessibility",
    "total_population",
    "population_density",
    "median_household_income",
    "demographic_spending",
    "demographic_housing_spending",
    "demographic_food_spending",
    "demographic_healthcare_spending",
    "demographic_energy_spending",
    "competitor_count",
    "has_competitors",
    "avg_competitor_rating",
    "avg_competitor_sentiment",
    "avg_competitor_age",
    "avg_competitor_weighted_rating",
]

# Features available for both competitors and vacant properties, so that one model can score both.
SHARED_FEATURES = (
    "foot_traffic_proxy",
    "spending_adjusted",
    "median_household_income",
    "total_aadt",
    "category_encoded",
    "population_density",
    "competitor_count",
    "spending_per_capita",
    "traffic_weighted_spending",
)
SPENDING_FEATURES = [
    "spending_adjusted",
    "spending_per_capita",
    "traffic_weighted_spending",
]
# Profile columns needed, along with a category, to derive a property's shared features.
LOCATION_CONTEXT_COLUMNS = (
    "competitor_count",
    "foot_traffic_proxy",
    "total_aadt",
    *MARKET_METRICS,
    *measures.SITE_SPENDING.values(),
)


def with_traffic(properties_df: DataFrame, star: Star) -> DataFrame:
    """Add station access and road traffic columns, which are null for properties without a traffic record."""
    return properties_df.join(star.sql(TRAFFIC_SQL), "property_id", "left")


def with_competition(properties_df: DataFrame, star: Star) -> DataFrame:
    """Add competitor counts and averages for each property.

    Properties without competitors get 0 for all but the weighted rating, which stays null to trigger fallback scoring.
    """
    competition_df = star.sql(COMPETITION_SQL)
    zero_fill_columns = competition_df.drop(
        "property_id", "avg_competitor_weighted_rating"
    ).columns
    return properties_df.join(competition_df, "property_id", "left").fillna(
        0, zero_fill_columns
    )


def build_market_profile(
    star: Star, traffic: bool = True, columns: Collection[str] | None = None
) -> DataFrame:
    """Join each property to its tract demographics, competitor aggregates and, optionally, traffic metrics.

    If ``columns`` is given, only those columns plus ``property_id`` and ``census_tract`` are computed.
    """

    def prune_columns(df: DataFrame) -> DataFrame:
        selected_columns = {
            "property_id",
            "census_tract",
            *(df.columns if columns is None else columns),
        }
        return df.select(*(name for name in df.columns if name in selected_columns))

    def enrich_properties() -> DataFrame:
        df = star["dim_properties"].select(
            *PROPERTY_BASE_COLUMNS, "category_name", "city", "state", "census_tract"
        )
        return materialize(
            prune_columns(
                with_competition(with_traffic(df, star) if traffic else df, star)
            )
        )

    properties_df, tract_lookup = run_concurrently(
        star.spark,
        [enrich_properties, lambda: Lookup.of(prune_columns(star.sql(TRACT_SQL)))],
    )
    return join_lookup(properties_df, tract_lookup, ["census_tract"], "property_id")


def build_published_profile(star: Star) -> DataFrame:
    """Select the analyst-facing columns from :func:`build_market_profile`."""
    return build_market_profile(star).selectExpr(
        *PROPERTY_BASE_COLUMNS, "category_name AS property_category", *MARKET_COLUMNS
    )


def with_category_spending(profile_df: DataFrame) -> DataFrame:
    """Add the three spending features that depend on ``category_name``, filling nulls with 0."""
    spending_df = profile_df.withColumn("spending_adjusted", measures.site_spending())
    return spending_df.withColumns(measures.spending_ratios()).fillna(
        0.0, SPENDING_FEATURES
    )


def property_market_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build each property's market profile from traffic, demographic and competitor data."""
    return build_published_profile(resolve_star_schema(spark, source))


def property_model_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the shared features of each property, scaled and encoded over all properties."""
    columns_to_scale = [
        *SPENDING_FEATURES,
        "median_household_income",
        "total_aadt",
        "population_density",
    ]
    features_df = with_category_spending(
        build_market_profile(resolve_star_schema(spark, source))
    )
    features_df = features_df.select(
        "property_id",
        "category_name",
        "foot_traffic_proxy",
        "competitor_count",
        *columns_to_scale,
    )
    features_df, ranges = materialize_with_ranges(features_df, columns_to_scale)
    encoded_df = with_ordinal_codes(
        features_df, {"category_encoded": "category_name"}, "property_id"
    )
    scaled_df = encoded_df.withColumns(
        {name: ranges[name].unit(name) for name in columns_to_scale}
    )
    return scaled_df.select("property_id", *SHARED_FEATURES)
