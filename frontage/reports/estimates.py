"""Approximate statistics from mergeable sketches: single pass, bounded error and no shuffle of the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontage.functions.cleaning import normalize_state, utc_date
from frontage.operators.rows import literal_table, unpivot_features
from frontage.sources.raw import RawTables
from frontage.warehouse import tables

# Each setting is stricter than its job's documented error bound, leaving headroom for merging many partial sketches.
MEDIAN_ACCURACY = 20_000
QUARTILE_ACCURACY = 500
HLL_PRECISION = 14


def approx_demographic_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each census column for imputation, with at most 0.01% rank error.

    Sketches at this accuracy are large, so only one is built per core and column, regardless of the file count.
    Each column's sketches are merged separately.
    """
    demographics_df = RawTables(spark, data_dir)["property_demographics"].drop(
        "property_id", "census_tract", "fetched_at"
    )
    values_df = unpivot_features(
        demographics_df.coalesce(spark.sparkContext.defaultParallelism),
        demographics_df.columns,
    )
    stats_df = values_df.groupBy(F.col("feature").alias("column_name")).agg(
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("missing_count"),
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median_value"),
    )
    column_names_df = literal_table(
        spark, zip(demographics_df.columns), "column_name string"
    )
    return column_names_df.join(stats_df, "column_name", "left").fillna(
        0, ["value_count", "missing_count"]
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of price per square foot by state and category, with at most 1% rank error."""
    listings_df = tables.current_listings(
        RawTables(spark, data_dir)["property_listings"]
    )
    prices_df = listings_df.select(
        normalize_state().alias("state"), "category_name", "price_per_sqft"
    ).dropna()
    quartiles = F.percentile_approx(
        "price_per_sqft", [0.25, 0.5, 0.75], QUARTILE_ACCURACY
    )
    return prices_df.groupBy("state", "category_name").agg(
        F.count("*").alias("property_count"),
        F.min("price_per_sqft").alias("min_value"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "q50", "q75"))
        ),
        F.max("price_per_sqft").alias("max_value"),
    )


def _distinct_estimate(sketch: Column) -> Column:
    # Union the sketch with itself, because the estimate from an unmerged sketch depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct business counts per category."""
    raw = RawTables(spark, data_dir)
    monthly_df = (
        tables.with_taxonomy(raw["competitor_places"], raw["type_taxonomy"])
        .groupBy(
            F.coalesce("category_name", F.lit("unmapped")).alias("category_name"),
            F.trunc(utc_date("fetched_at"), "month").alias("fetch_month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("place_id", HLL_PRECISION).alias("in_month"),
        )
    )
    cumulative_window = Window.partitionBy("category_name").orderBy("fetch_month")
    return monthly_df.withColumn(
        "to_date", F.hll_union_agg("in_month").over(cumulative_window)
    ).select(
        "category_name",
        "fetch_month",
        "row_count",
        _distinct_estimate(F.col("in_month")).alias("places_in_month"),
        _distinct_estimate(F.col("to_date")).alias("places_to_date"),
    )
