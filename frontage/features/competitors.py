"""Competitor features for model training: one row per existing business, with its success label."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions import measures
from frontage.functions.labels import success_category, encode_success_label
from frontage.functions.randomness import SEED, held_out
from frontage.operators.imputation import fill_uniform
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.quantiles import column_quantiles, quantile
from frontage.operators.rows import deduplicate_by_key
from frontage.operators.scaling import compute_column_ranges, with_ordinal_codes
from frontage.runtime import run_concurrently, stored
from frontage.sources.raw import RawTables
from frontage.warehouse import tables
from frontage.warehouse.star import Source, Star, resolve_star_schema

# The measures that the success label is derived from.
SUCCESS_MEASURES = [
    "rating",
    "aggregate_sentiment",
    "user_ratings_total",
    "business_age",
]

TRAINING_COLUMNS = [
    "competitor_id",
    "property_id",
    "business_type_name",
    "category_name",
    "rating",
    "user_ratings_total",
    "weighted_rating",
    "aggregate_sentiment",
    "business_age",
    "distance_to_station_km",
    "distance_filled",
    "foot_traffic_proxy",
    "total_population",
    "median_household_income",
    "total_aadt",
    "total_spending_adjusted",
    "spending_adjusted",
    "population_density",
    "competitor_count",
    "success_category",
]
# Columns required to compute competitor count and population density.
MARKET_INPUTS = ["competitor_id", "property_id", "census_tract", "total_population"]
SCALED_COLUMNS = [
    "weighted_rating",
    "business_age",
    "spending_adjusted",
    "total_population",
    "median_household_income",
    "competitor_count",
    "total_aadt",
    "total_spending_adjusted",
]
# Ordinal-encoded column -> source column.
ENCODED_COLUMNS = {
    "business_type_encoded": "business_type_name",
    "category_encoded": "category_name",
}

# If no station was found for a business, its distance is imputed uniformly from this range, in kilometres.
STATION_KM_IMPUTATION_RANGE = (1.0, 5.0)


def get_labelled_competitors(star: Star) -> DataFrame:
    """Return competitors whose business type maps to a category, with their category and success label.

    Null age and foot traffic proxy are filled with 0: they indicate a new business and no nearby station.
    """
    return (
        join_lookup(
            star["competitors"],
            star.type_categories,
            ["business_type_name"],
            "competitor_id",
            "inner",
        )
        .fillna(0.0, ["business_age", "foot_traffic_proxy"])
        .withColumn("success_category", success_category())
    )


def count_competitors_per_property(labelled_df: DataFrame) -> DataFrame:
    """The number of labelled competitors found around each property."""
    return (
        labelled_df.filter("property_id IS NOT NULL")
        .groupBy("property_id")
        .agg(F.count("*").alias("competitor_count"))
    )


def _compute_median_density(
    labelled_df: DataFrame, row_count: int, area_lookup: Lookup
) -> float | None:
    population_df = labelled_df.groupBy("census_tract", "total_population").count()
    density_df = join_lookup(
        population_df, area_lookup, ["census_tract"], "total_population"
    )
    density_df = density_df.withColumn("density", measures.population_density())
    quantiles = column_quantiles(
        density_df, ["density"], {"median": quantile(0.5)}, "count", row_count
    )
    return quantiles["density"]["median"] if quantiles else None


def build_training_table(
    star: Star, columns: Collection[str] = TRAINING_COLUMNS, reuse: bool = False
) -> DataFrame:
    """Enrich :func:`get_labelled_competitors` with competitor count, population density and category spending.

    Only the :data:`TRAINING_COLUMNS` listed in ``columns`` are computed. Set ``reuse`` if the result will be read more
    than once: it is then materialized when a lookup is too large to broadcast, to avoid repeating the shuffle.
    """
    output_columns = [name for name in TRAINING_COLUMNS if name in columns]
    base_df = get_labelled_competitors(star).withColumns(
        {
            "distance_filled": F.isnull("distance_to_station_km"),
            "distance_to_station_km": fill_uniform(
                "distance_to_station_km", "competitor_id", *STATION_KM_IMPUTATION_RANGE
            ),
            "spending_adjusted": measures.business_spending(),
        }
    )
    base_df = base_df.select(
        *(name for name in base_df.columns if name in output_columns + MARKET_INPUTS)
    )

    base_df, area_lookup = run_concurrently(
        star.spark, [lambda: star.rereadable(base_df), lambda: star.tract_areas]
    )
    count_lookup, median_density = run_concurrently(
        star.spark,
        [
            lambda: Lookup.of(count_competitors_per_property(base_df)),
            lambda: _compute_median_density(base_df, base_df.count(), area_lookup),
        ],
    )
    joined_df = join_lookup(base_df, area_lookup, ["census_tract"], "competitor_id")
    joined_df = join_lookup(
        joined_df, count_lookup, ["property_id"], "competitor_id", sample_from=base_df
    )
    density = F.coalesce(measures.population_density(), F.lit(median_density))
    training_df = joined_df.withColumn("population_density", density).select(
        *output_columns
    )
    return (
        stored(training_df)
        if reuse and not (area_lookup.is_small and count_lookup.is_small)
        else training_df
    )


def encode_and_scale_features(training_df: DataFrame) -> DataFrame:
    """Apply ordinal encoding and min-max scaling to the output of :func:`build_training_table`."""
    training_df = stored(training_df)
    ranges = compute_column_ranges(training_df, SCALED_COLUMNS)
    encoded_df = with_ordinal_codes(training_df, ENCODED_COLUMNS, "competitor_id")
    scaled_columns = {
        name: value_range.unit(name) for name, value_range in ranges.items()
    }
    return encoded_df.withColumns(scaled_columns).withColumns(
        measures.spending_ratios()
    )


def label_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every competitor, of any type, as Successful, Potential or Not Successful."""
    places_df = deduplicate_by_key(
        RawTables(spark, data_dir)["competitor_places"], "competitor_id"
    )
    labels_df = tables.clean_search_results(places_df).select(
        "competitor_id", success_category().alias("success_category")
    )
    return labels_df.withColumn("success_code", encode_success_label())


def competitor_training_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the labelled competitor table used for analysis and model training."""
    return build_training_table(resolve_star_schema(spark, source))


def scale_competitor_features(spark: SparkSession, source: Source) -> DataFrame:
    """Encode and scale the full training table for distance-based methods."""
    return encode_and_scale_features(
        build_training_table(resolve_star_schema(spark, source))
    ).select(
        "competitor_id",
        *ENCODED_COLUMNS,
        *SCALED_COLUMNS,
        "aggregate_sentiment",
        "foot_traffic_proxy",
        "population_density",
        "spending_per_capita",
        "traffic_weighted_spending",
    )


def split_train_test(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Mark the fifth of the labelled competitors that no model is trained on."""
    labelled_df = get_labelled_competitors(resolve_star_schema(spark, source))
    return labelled_df.select(
        "competitor_id",
        "success_category",
        held_out("competitor_id", seed).alias("held_out"),
    )
