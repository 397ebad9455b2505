"""Datasets for the distribution charts. The dashboard handles rendering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import (
    get_labelled_competitors,
    count_competitors_per_property,
)
from frontage.features.properties import build_market_profile
from frontage.operators import distributions
from frontage.operators.distributions import (
    Bins,
    compute_histograms,
    build_equal_width_bins,
    aggregate_bins,
)
from frontage.operators.quantiles import quantile_edges
from frontage.operators.scaling import compute_column_ranges, materialize_with_ranges
from frontage.runtime import run_concurrently, materialize, materialize_with
from frontage.scoring.formulas import scale_market_profile, with_raw_scores, with_scores
from frontage.scoring.market import EQUAL_CATEGORY_WEIGHT, build_baseline_market
from frontage.warehouse.star import Source, resolve_star_schema

# Feature -> number of bins.
COMPETITOR_BINS = {
    "distance_to_station_km": 20,
    "weighted_rating": 30,
    "business_age": 30,
    "aggregate_sentiment": 30,
}
COMPETITOR_COUNT_BINS = {"competitor_count": 20}
SATURATION_BINS = {"competitor_density": 30, "market_saturation_index": 20}

# Metric column -> axis name.
SCATTER_AXES = {"competitor_density": "density", "business_score": "score"}

CURVE_MEASURES = [
    "weighted_rating",
    "user_ratings_total",
    "business_age",
    "aggregate_sentiment",
]


def competitor_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Bin the labelled competitors by their number of rivals, station distance, rating, age and sentiment."""
    labelled_df = get_labelled_competitors(resolve_star_schema(spark, source)).select(
        "property_id", *COMPETITOR_BINS
    )
    labelled_df, ranges = materialize_with_ranges(labelled_df, list(COMPETITOR_BINS))
    histograms_df = compute_histograms(
        labelled_df, build_equal_width_bins(ranges, COMPETITOR_BINS), {"row_count": "1"}
    )
    # All competitors of a property share the same count, so bin one row per property, weighted by that count.
    counts_df, ranges = materialize_with_ranges(
        count_competitors_per_property(labelled_df), list(COMPETITOR_COUNT_BINS)
    )
    return histograms_df.unionByName(
        compute_histograms(
            counts_df,
            build_equal_width_bins(ranges, COMPETITOR_COUNT_BINS),
            {"row_count": "competitor_count"},
        )
    )


def review_count_histogram(
    spark: SparkSession, source: Source, up_to: int = 500, bins: int = 30
) -> DataFrame:
    """Bin rating counts from 0 to ``up_to``, the range that covers most competitors.

    Shares are relative to all labelled competitors with a non-null rating count.
    """
    non_null_df = get_labelled_competitors(resolve_star_schema(spark, source)).filter(
        "user_ratings_total IS NOT NULL"
    )
    counts_df, metrics = materialize_with(
        non_null_df.groupBy("user_ratings_total").count(), rows=F.sum("count")
    )
    binned_df = counts_df.filter(
        F.col("user_ratings_total").between(0, up_to)
    ).selectExpr(
        "'user_ratings_total' AS feature",
        f"int(least(user_ratings_total * {bins}L div {up_to}, {bins - 1})) AS bin_no",
        "count",
    )
    histogram_df = aggregate_bins(
        binned_df,
        {"user_ratings_total": Bins(0.0, float(up_to), bins)},
        {"row_count": "count"},
    )
    return histogram_df.drop("feature").withColumn(
        "row_share", F.try_divide("row_count", F.lit(metrics["rows"] or 0))
    )


def saturation_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Bin properties by competitor density and saturation, counting those with and without competitors separately."""
    market_df = scale_market_profile(
        build_market_profile(resolve_star_schema(spark, source), traffic=False)
    )
    bins = build_equal_width_bins(
        compute_column_ranges(market_df, list(SATURATION_BINS)), SATURATION_BINS
    )
    count_exprs = {
        "property_count": "1",
        "with_competitors": "has_competitors",
        "without_competitors": "1 - has_competitors",
    }
    return compute_histograms(market_df, bins, count_exprs)


def suitability_by_density(
    spark: SparkSession, source: Source, cells_per_side: int = 20
) -> DataFrame:
    """Build a 2D histogram of raw business score against competitor density, with mean category fit as the colour.

    A scatter plot cannot show millions of properties, so they are aggregated into grid cells. The bin edges are
    quantiles, so a single outlier does not distort the grid. Each cell includes its lower edges and excludes its
    upper edges, except that the last cell on each axis includes the maximum.
    """
    market_df = with_raw_scores(
        build_baseline_market(spark, source), "business_suitability_score"
    )
    scored_df = with_scores(
        market_df.withColumn("category_weight", F.lit(EQUAL_CATEGORY_WEIGHT)),
        "category_fit_score",
    )
    scored_df = scored_df.filter("business_score IS NOT NULL")
    cell_cols, edge_cols = [], []
    for metric, edges in quantile_edges(
        scored_df, list(SCATTER_AXES), cells_per_side
    ).items():
        axis = SCATTER_AXES[metric]
        edges_array = F.lit(edges).cast("array<double>")
        cell_cols.append(
            sum(
                ((F.col(metric) >= edge).cast("int") for edge in edges[1:-1]), F.lit(0)
            ).alias(f"{axis}_cell")
        )
        cell_index = F.col(f"{axis}_cell")
        edge_cols += [
            F.get(edges_array, cell_index).alias(f"{axis}_from"),
            F.get(edges_array, cell_index + 1).alias(f"{axis}_to"),
        ]
    mean_exprs = [
        F.avg(metric).alias(f"mean_{metric}")
        for metric in (*SCATTER_AXES, "category_fit_score")
    ]
    grid_df = scored_df.groupBy(*cell_cols).agg(
        F.count("*").alias("property_count"), *mean_exprs
    )
    return grid_df.select(
        *grid_df.columns[: len(cell_cols)],
        *edge_cols,
        *grid_df.columns[len(cell_cols) :],
    )


def density_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate density curves for the competitor measures and market saturation."""
    star = resolve_star_schema(spark, source)
    measures_df, market_df = run_concurrently(
        spark,
        [
            lambda: materialize(get_labelled_competitors(star).select(*CURVE_MEASURES)),
            lambda: scale_market_profile(build_market_profile(star, traffic=False)),
        ],
    )
    curves_df = distributions.estimate_density_curves(measures_df, CURVE_MEASURES)
    return curves_df.unionByName(
        distributions.estimate_density_curves(market_df, ["market_saturation_index"])
    )
