"""Data profiling for the analysis tables: null counts, summary statistics, correlations and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import (
    SUCCESS_MEASURES,
    get_labelled_competitors,
    build_training_table,
)
from frontage.features.properties import (
    build_market_profile,
    build_published_profile,
    with_category_spending,
    with_competition,
)
from frontage.operators.rows import unpivot_features, union_all
from frontage.operators.statistics import (
    correlations,
    describe,
    label_counts,
    null_counts,
    with_feature_placeholders,
)
from frontage.runtime import run_concurrently, materialize
from frontage.scoring.formulas import scale_market_profile
from frontage.warehouse.star import Source, resolve_star_schema

DRIFT_FEATURES = [
    "foot_traffic_proxy",
    "spending_adjusted",
    "median_household_income",
    "total_aadt",
    "population_density",
    "competitor_count",
]


def success_label_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Show how the labelled competitors divide among the labels."""
    return label_counts(
        get_labelled_competitors(resolve_star_schema(spark, source)),
        "success_category",
        "competitor_count",
    )


def competition_presence_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count properties with and without competitors. Those without use fallback scores."""
    star = resolve_star_schema(spark, source)
    return label_counts(
        with_competition(star.listings(), star), "has_competitors", "property_count"
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls remaining after cleaning in each column of the competitors table and the property profile."""
    star = resolve_star_schema(spark, source)

    def profile_dataset(dataset: str, df: DataFrame) -> DataFrame:
        return materialize(null_counts(df).select(F.lit(dataset).alias("dataset"), "*"))

    tasks = [
        lambda: profile_dataset("competitors", star["competitors"]),
        lambda: profile_dataset("properties", build_published_profile(star)),
    ]
    return union_all(run_concurrently(spark, tasks))


def summary_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for the success measures and the competitor density around properties."""
    star = resolve_star_schema(spark, source)
    measures_df = unpivot_features(get_labelled_competitors(star), SUCCESS_MEASURES)
    densities_df = unpivot_features(
        scale_market_profile(build_market_profile(star, traffic=False)),
        ["competitor_density"],
    )
    values_df = with_feature_placeholders(
        measures_df.unionByName(densities_df), [*SUCCESS_MEASURES, "competitor_density"]
    )
    return describe(values_df, ["feature"])


def stats_by_success_label(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for the success measures, grouped by success label."""
    values_df = unpivot_features(
        get_labelled_competitors(resolve_star_schema(spark, source)),
        SUCCESS_MEASURES,
        ["success_category"],
    )
    return describe(values_df, ["success_category", "feature"]).selectExpr(
        "success_category",
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "q50 AS median_value",
    )


def competitor_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations between the success measures."""
    return correlations(
        get_labelled_competitors(resolve_star_schema(spark, source)), SUCCESS_MEASURES
    )


def compute_feature_drift(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compute each feature's mean shift, in training standard deviations, and its null rate in both datasets."""

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct('{name}' AS feature, avg({name}) AS {prefix}_mean, avg(int({name} IS NULL)) AS {prefix}_null_share,
                       stddev_samp({name}) * int(min({name}) < max({name})) AS {prefix}_std)"""
            for name in DRIFT_FEATURES
        )
        return df.selectExpr(f"array({stats_sql}) AS features").select(
            F.inline("features")
        )

    return (
        compute_stats(training_df, "train")
        .join(compute_stats(scoring_df, "score"), "feature")
        .selectExpr(
            "feature",
            "train_mean",
            "score_mean",
            "train_std",
            "try_divide(score_mean - train_mean, train_std) AS mean_shift",
            "train_null_share",
            "score_null_share",
        )
    )


def feature_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report feature drift between the competitors used for training and the properties being scored."""
    star = resolve_star_schema(spark, source)
    training_df, profile_df = run_concurrently(
        spark, [lambda: build_training_table(star), lambda: build_market_profile(star)]
    )
    return compute_feature_drift(training_df, with_category_spending(profile_df))
