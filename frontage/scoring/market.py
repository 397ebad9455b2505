"""Scoring jobs that need no trained model. Any probabilities come from the baseline prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.properties import (
    SHARED_FEATURES,
    build_market_profile,
    with_competition,
)
from frontage.functions.cleaning import normalize_city, normalize_state
from frontage.functions.geo import has_valid_coordinates
from frontage.functions.labels import PROBABILITIES
from frontage.operators.rows import top_n_per_key
from frontage.scoring import formulas
from frontage.scoring.formulas import (
    scale_market_profile,
    with_baseline_prediction,
    with_scores,
)
from frontage.warehouse.star import Source, resolve_star_schema

EQUAL_CATEGORY_WEIGHT = 1 / len(SHARED_FEATURES)


def build_baseline_market(
    spark: SparkSession, source: Source, traffic: bool = True
) -> DataFrame:
    """Return each property's scaled market metrics and baseline prediction."""
    return with_baseline_prediction(
        scale_market_profile(
            build_market_profile(resolve_star_schema(spark, source), traffic)
        )
    )


def baseline_property_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each property's success probabilities using only its competitors' labels."""
    star = resolve_star_schema(spark, source)
    property_ids = star.raw["property_listings"].select("property_id").distinct()
    return with_baseline_prediction(with_competition(property_ids, star)).select(
        "property_id",
        "competitor_count",
        *PROBABILITIES,
        "success_prediction",
        "prob_of_predicted_label",
    )


def market_saturation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each property's market saturation index (0 to 10)."""
    return build_baseline_market(spark, source, traffic=False).select(
        "property_id",
        "competitor_count",
        "estimated_area",
        "competitor_density",
        "scaled_density",
        "scaled_sentiment",
        "market_saturation_index",
    )


def foot_traffic_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each property's expected foot traffic (1 to 100)."""
    scored = with_scores(build_baseline_market(spark, source), "expected_foot_traffic")
    return scored.select(
        "property_id", "raw_expected_foot_traffic", "expected_foot_traffic"
    )


def suitability_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each property's business suitability (1 to 100) and longevity (1 to 10)."""
    return with_scores(
        build_baseline_market(spark, source),
        "business_suitability_score",
        "longevity_score",
    ).selectExpr(
        "property_id",
        "successful_prob",
        f"{formulas.TRAFFIC_SQL} AS transformed_traffic",
        "business_score",
        "longevity_score_raw",
        "business_suitability_score",
        "longevity_score",
    )


def category_fit_scores(
    spark: SparkSession, source: Source, category_weight: float = EQUAL_CATEGORY_WEIGHT
) -> DataFrame:
    """Score how well each property's category fits its market (1 to 10).

    ``category_weight`` is the category's share of a model's feature importance. It defaults to an equal share.
    """
    market = build_baseline_market(spark, source, traffic=False).withColumn(
        "category_weight", F.lit(category_weight)
    )
    scored = with_scores(market, "category_fit_score")
    return scored.select("property_id", "raw_category_fit_score", "category_fit_score")


def fallback_scores_clipped(spark: SparkSession, source: Source) -> DataFrame:
    """Score properties without competitors from price, income and traffic, clipped to the published ranges."""
    without_competitors = build_baseline_market(spark, source).filter(
        "competitor_count = 0"
    )
    return without_competitors.withColumns(formulas.fallback_scores()).selectExpr(
        "property_id",
        "business_suitability_score",
        "longevity_score",
        f"{formulas.FALLBACK_FIT_SQL} AS raw_category_fit_score",
        "category_fit_score",
        "market_saturation_index",
    )


def fallback_scores_density(spark: SparkSession, source: Source) -> DataFrame:
    """Score properties without competitors using unclipped fallbacks that also include population density."""
    without_competitors = build_baseline_market(spark, source).filter(
        "competitor_count = 0"
    )
    score_exprs = [
        f"{formula} AS {name}"
        for name, formula in formulas.DENSITY_FALLBACK_FORMULAS.items()
    ]
    return without_competitors.selectExpr("property_id", *score_exprs)


def mean_scores_by_label(scored: DataFrame) -> DataFrame:
    """Compute mean scores per predicted label. More successful labels are expected to score higher."""
    return scored.groupBy("success_prediction").agg(
        F.count("*").alias("property_count"),
        F.count("business_suitability_score").alias("scored_count"),
        F.avg("business_suitability_score").alias("mean_suitability"),
        F.avg("longevity_score").alias("mean_longevity"),
        F.avg("market_saturation_index").alias("mean_saturation"),
    )


def score_means_by_label(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean scores per baseline label as a sanity check."""
    return mean_scores_by_label(
        with_scores(
            build_baseline_market(spark, source),
            "business_suitability_score",
            "longevity_score",
        )
    )


def suitability_heatmap(
    spark: SparkSession, source: Source, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate raw business scores by grid cell and add the coordinates of the map centre."""
    scored = formulas.with_raw_scores(
        build_baseline_market(spark, source), "business_suitability_score"
    )
    valid_df = scored.filter(F.isnotnull("business_score") & has_valid_coordinates())
    cells = valid_df.groupBy(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell"),
    ).agg(
        F.count("*").alias("property_count"),
        F.sum("business_score").alias("score_sum"),
        F.avg("business_score").alias("score_mean"),
    )
    return cells.withColumns(
        {
            f"center_{axis}": valid_df.agg(F.avg(axis)).scalar()
            for axis in ("latitude", "longitude")
        }
    )


def top_sites_per_city(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` properties by suitability score for each city and category."""
    scored = formulas.with_fallbacks(
        with_scores(build_baseline_market(spark, source), "business_suitability_score")
    )
    candidates = scored.withColumns(
        {"state": normalize_state(), "city": normalize_city()}
    ).filter(
        "business_suitability_score IS NOT NULL AND state != '' AND city != '' AND category_name != ''"
    )
    group_keys = ["state", "city", "category_name"]
    # Round so that scores differing only by floating-point summation order are treated as ties.
    order_by = [F.round("business_suitability_score", 6).desc(), "property_id"]
    return top_n_per_key(
        candidates, group_keys, order_by, count, "site_rank"
    ).selectExpr(
        *group_keys,
        "site_rank",
        "property_id",
        "business_suitability_score",
        "competitor_count = 0 AS used_fallback",
    )
