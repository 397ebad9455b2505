"""Transformations that build the star schema tables from raw data. This module performs no table I/O.

Surrogate keys are derived deterministically from the natural key, so they need no sequence or global
sort and are stable across reruns and incremental loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions import cleaning, measures
from frontage.operators.imputation import fill_mean, fill_median
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.rows import latest_per_key, deduplicate_by_key
from frontage.runtime import materialize_with

# Warehouse column -> SQL expression over the census columns. The Asian count also includes Pacific Islanders.
RESIDENT_COUNTS = {
    "american": "white_alone",
    "african": "black_or_african_american_alone",
    "asian": "try_add(asian_alone, native_hawaiian_and_other_pacific_islander_alone)",
    "indian": "american_indian_and_alaska_native_alone",
    "pacific_islander": "native_hawaiian_and_other_pacific_islander_alone",
    "other_race": "some_other_race_alone",
    "mixed_race": "two_or_more_races",
    "teen": "age_0_17",
    "young_adult": "age_18_34",
    "adult": "age_35_64",
    "senior": "age_65_plus",
}
MARKET_METRICS = ["total_population", "median_household_income", "population_density"]
TRACT_METRICS = [*MARKET_METRICS, *RESIDENT_COUNTS, *measures.SPENDING_RATES]

LISTING_ATTRIBUTE_COLUMNS = [
    "price",
    "square_foot",
    "price_per_sqft",
    "size_category",
    "category_name",
]
LISTING_LOCATION_COLUMNS = [
    "address",
    "city",
    "state",
    "zip_code",
    "property_link",
    "latitude",
    "longitude",
]
PROPERTY_COLUMNS = [
    "property_id",
    *LISTING_ATTRIBUTE_COLUMNS,
    "category_id",
    *LISTING_LOCATION_COLUMNS,
    "census_tract",
    "demographic_id",
]
COMPETITOR_COLUMNS = [
    "competitor_id",
    "property_id",
    "name",
    "business_type_name",
    "business_type_id",
    "rating",
    "user_ratings_total",
    "weighted_rating",
    "aggregate_sentiment",
    "business_age",
    "latitude",
    "longitude",
    "distance_to_station_km",
    "foot_traffic_proxy",
    *measures.SPENDING_RATES,
    "census_tract",
    "total_population",
    "total_aadt",
    "median_household_income",
]


def surrogate_key(column_name: str) -> Column:
    """Return a non-negative 63-bit hash of the column as its surrogate key, or null for null input."""
    return F.when(
        F.isnotnull(column_name), F.shiftrightunsigned(F.xxhash64(column_name), 1)
    )


def demographic_id() -> Column:
    """Return the tract's surrogate key, which is its code cast to long."""
    return F.col("census_tract").cast("long").alias("demographic_id")


def build_categories(listings: DataFrame) -> DataFrame:
    """Build the category dimension from the distinct lowercased categories across all scrapes."""
    category_names = (
        listings.filter("category IS NOT NULL")
        .select(F.lower("category").alias("category_name"))
        .distinct()
    )
    return category_names.withColumn("category_id", surrogate_key("category_name"))


def business_types(
    search_results: DataFrame, taxonomy: DataFrame, category_dim: DataFrame
) -> DataFrame:
    """Build the dimension of competitor business types. The category is null unless it is in ``category_dim``."""
    type_names = (
        search_results.filter("type IS NOT NULL")
        .select(cleaning.normalize_business_type().alias("business_type_name"))
        .distinct()
    )
    business_types = type_names.withColumn(
        "business_type_id", surrogate_key("business_type_name")
    )
    return business_types.join(
        taxonomy.join(category_dim, "category_name"), "business_type_name", "left"
    )


def tract_areas(raw_areas: DataFrame) -> DataFrame:
    """Return the largest valid area for each tract, with source and valid row counts."""
    parsed = raw_areas.select(
        cleaning.normalize_tract_code("geoid").alias("census_tract"),
        cleaning.parse_positive_number("area_sq_miles").alias("area"),
    )
    return (
        parsed.filter("census_tract IS NOT NULL")
        .groupBy("census_tract")
        .agg(
            F.max("area").alias("area_sq_miles"),
            F.count("*").alias("source_rows"),
            F.count("area").alias("valid_rows"),
        )
    )


def _latest_census_per_property(census_lookups: DataFrame) -> DataFrame:
    return latest_per_key(census_lookups, "property_id").select(
        "property_id",
        "fetched_at",
        cleaning.normalize_tract_code().alias("census_tract"),
        "total_population",
        "median_household_income",
        *(
            F.expr(f"{source_expr} AS {name}")
            for name, source_expr in RESIDENT_COUNTS.items()
        ),
    )


def _latest_census_per_tract(census: DataFrame) -> DataFrame:
    return latest_per_key(
        census.filter("census_tract IS NOT NULL"), "census_tract", "property_id"
    )


def get_reported_demographics(census_lookups: DataFrame) -> DataFrame:
    """Return the census lookup that :func:`build_demographics` selects for each tract, without imputation."""
    return _latest_census_per_tract(_latest_census_per_property(census_lookups)).drop(
        "property_id", "fetched_at"
    )


def build_demographics(
    census_lookups: DataFrame, areas: DataFrame | Lookup
) -> DataFrame:
    """Build one row per tract from the latest census lookup of its properties, imputing nulls with medians.

    Density and spending are derived before imputation, so a tract with a null income gets
    the median spending rather than spending computed from the median income.
    """
    latest_census, stats = materialize_with(
        join_lookup(
            _latest_census_per_property(census_lookups),
            areas,
            ["census_tract"],
            "property_id",
        ),
        rows=F.count("*"),
        mean_income=F.avg("median_household_income"),
    )
    mean_income = F.lit(stats["mean_income"]).cast("double")
    metrics = latest_census.withColumns(
        {
            "population_density": measures.population_density(),
            **measures.income_adjusted_spending(mean_income),
        }
    )
    imputed = fill_median(metrics, TRACT_METRICS, "property_id", stats["rows"])
    return _latest_census_per_tract(imputed).select(
        "census_tract", demographic_id(), *TRACT_METRICS
    )


def get_reported_traffic(traffic_lookups: DataFrame) -> DataFrame:
    """Return each property's latest station distance (``km``) and AADT (``back``, ``ahead``), without imputation."""
    return latest_per_key(traffic_lookups, "property_id").select(
        "property_id",
        F.coalesce("nearest_station", F.lit("Unknown")).alias("nearest_station"),
        measures.kilometres("distance_to_station_m").alias("km"),
        F.col("nearest_traffic_back_aadt").alias("back"),
        F.col("nearest_traffic_ahead_aadt").alias("ahead"),
    )


def build_traffic(traffic_lookups: DataFrame) -> DataFrame:
    """Build station access and road traffic metrics from each property's latest lookup, imputing nulls with means."""
    distance_km = F.col("km")
    back_aadt = F.col("back")
    ahead_aadt = F.col("ahead")
    return fill_mean(
        get_reported_traffic(traffic_lookups), ["km", "back", "ahead"]
    ).select(
        "property_id",
        F.col("property_id").alias("traffic_id"),
        "nearest_station",
        distance_km.alias("distance_to_station_km"),
        (back_aadt + ahead_aadt).alias("total_aadt"),
        measures.foot_traffic_proxy(distance_km).alias("foot_traffic_proxy"),
        ((back_aadt + ahead_aadt) / 2).alias("combined_traffic_accessibility"),
    )


def clean_scrapes(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each scrape's price and size as numbers. Price per square foot is computed before filling nulls with 0."""
    return (
        listings.withColumns(
            {
                "price": cleaning.extract_price_digits(),
                "square_foot": cleaning.clean_square_feet(),
            }
        )
        .withColumns(
            {
                "price": cleaning.parse_price("price"),
                "price_per_sqft": cleaning.price_per_sqft("price", "square_foot"),
                "size_category": cleaning.size_category(),
                "category_name": F.lower("category"),
            }
        )
        .fillna(0, ["price", "square_foot", "latitude", "longitude"])
        .select(
            "property_id",
            *LISTING_ATTRIBUTE_COLUMNS,
            *LISTING_LOCATION_COLUMNS,
            "fetched_at",
            *extra_columns,
        )
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest scrape of each property, cleaned."""
    return clean_scrapes(latest_per_key(listings, "property_id"))


def build_properties(
    current_listings: DataFrame, census_lookups: DataFrame
) -> DataFrame:
    """Enrich the output of :func:`current_listings` with the tract from each property's latest census lookup."""
    raw_tracts = census_lookups.groupBy("property_id").agg(
        F.max_by("census_tract", "fetched_at").alias("census_tract")
    )
    properties = current_listings.join(
        raw_tracts.withColumn("census_tract", cleaning.normalize_tract_code()),
        "property_id",
        "left",
    )
    foreign_keys = {
        "category_id": surrogate_key("category_name"),
        "demographic_id": demographic_id(),
    }
    return properties.withColumns(foreign_keys).select(*PROPERTY_COLUMNS)


def with_property_keys(
    properties: DataFrame, category_dim: DataFrame, tract_dim: DataFrame
) -> DataFrame:
    """Resolve the foreign keys of :func:`build_properties` against the stored dimensions; null if unmatched."""
    properties = join_lookup(
        properties.drop("category_id", "demographic_id"),
        category_dim,
        ["category_name"],
        "property_id",
    )
    properties = join_lookup(
        properties,
        tract_dim.select("census_tract", "demographic_id"),
        ["census_tract"],
        "property_id",
    )
    return properties.select(*PROPERTY_COLUMNS)


def clean_search_results(search_results: DataFrame) -> DataFrame:
    """Add the row-level derived columns for each competitor. Also supports streaming DataFrames."""
    station_km = measures.kilometres("distance_to_station")
    return search_results.withColumns(
        {
            "business_type_name": cleaning.normalize_business_type(),
            "census_tract": cleaning.normalize_tract_code(),
            "weighted_rating": measures.weighted_rating(),
            "aggregate_sentiment": measures.aggregate_sentiment(),
            "distance_to_station_km": station_km,
            "foot_traffic_proxy": measures.foot_traffic_proxy(station_km),
        }
    )


def build_competitors(search_results: DataFrame) -> DataFrame:
    """Build one cleaned row per competitor, with spending relative to the mean income across all competitors."""
    incomes = search_results.select(
        "competitor_id", "median_household_income"
    ).distinct()
    return _clean_competitors(
        deduplicate_by_key(search_results, "competitor_id"), incomes
    )


def build_competitors_from_deduplicated(search_results: DataFrame) -> DataFrame:
    """Build the same table as :func:`build_competitors` from search results already deduplicated by competitor."""
    return _clean_competitors(search_results, search_results)


def _clean_competitors(search_results: DataFrame, incomes: DataFrame) -> DataFrame:
    mean_income = incomes.agg(F.avg("median_household_income")).scalar()
    return (
        clean_search_results(search_results)
        .withColumns(
            {
                "mean_income": mean_income,
                "business_type_id": surrogate_key("business_type_name"),
            }
        )
        .withColumns(measures.income_adjusted_spending(F.col("mean_income")))
        .select(*COMPETITOR_COLUMNS)
    )


def with_competitor_keys(
    competitors: DataFrame, business_type_dim: DataFrame
) -> DataFrame:
    """Resolve the business type key of :func:`build_competitors` against the stored dimension; null if unmatched."""
    type_ids = business_type_dim.select("business_type_name", "business_type_id")
    competitors = join_lookup(
        competitors.drop("business_type_id"),
        type_ids,
        ["business_type_name"],
        "competitor_id",
    )
    return competitors.select(*COMPETITOR_COLUMNS)


def with_taxonomy(search_results: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``business_type_name`` and look up its ``category_name`` in the taxonomy; null if unmatched."""
    normalized = search_results.withColumn(
        "business_type_name", cleaning.normalize_business_type()
    )
    return join_lookup(normalized, taxonomy, ["business_type_name"], "competitor_id")


def build_places(search_results: DataFrame) -> DataFrame:
    """Build one cleaned row per business, keeping the latest when it appears in multiple searches."""
    return clean_search_results(
        latest_per_key(search_results, "place_id", F.desc("competitor_id"))
    )
