"""Scoring formulas and the transformations that apply them to a market profile.

Metrics with different units are first min-max scaled to [0, 1] across all properties. A raw score is a weighted
sum of those metrics, and a published score is the raw score rescaled to its output range, also across all properties.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions.labels import most_probable_label
from frontage.functions.measures import clip, site_spending
from frontage.operators.scaling import compute_column_ranges, materialize_with_ranges

# Metric column -> name of its min-max scaled column.
SCALED_METRICS = {
    "competitor_density": "scaled_density",
    "avg_competitor_sentiment": "scaled_sentiment",
    "avg_competitor_age": "scaled_age",
    "spending_adjusted": "scaled_spending",
    "median_household_income": "scaled_income",
    "population_density": "scaled_population_density",
    "total_aadt": "scaled_aadt",
}

# Saturation increases with competitor density and decreases with competitor review sentiment.
SATURATION_SQL = "10 * scaled_density * (1 - scaled_sentiment)"
TRAFFIC_SQL = "log1p(scaled_aadt) * foot_traffic_proxy"
AFFORDABILITY_SQL = "try_divide(1, log1p(price_per_sqft))"


class Score(NamedTuple):
    """A score definition: ``formula`` computes the ``raw`` column, which is rescaled to [1, ``best``]."""

    raw: str
    best: int
    formula: str


SCORES = {
    "business_suitability_score": Score(
        "business_score",
        100,
        f"""successful_prob * (0.3 * {AFFORDABILITY_SQL} + 0.25 * avg_competitor_weighted_rating
                               + 0.2 * double(competitor_count) + 0.15 * (1 - market_saturation_index)
                               + 0.1 * {TRAFFIC_SQL})""",
    ),
    "longevity_score": Score(
        "longevity_score_raw",
        10,
        f"""successful_prob * (0.4 * scaled_age + 0.3 * (1 - market_saturation_index) + 0.2 * scaled_income
                               + 0.1 * {TRAFFIC_SQL})""",
    ),
    "category_fit_score": Score(
        "raw_category_fit_score",
        10,
        "category_weight * scaled_spending + 0.3 * relative_sentiment + 0.2 * relative_competitor_count",
    ),
    "expected_foot_traffic": Score(
        "raw_expected_foot_traffic",
        100,
        """0.4 * foot_traffic_proxy + 0.3 * log1p(scaled_aadt) + 0.2 * scaled_population_density
           + 0.1 * double(competitor_count)""",
    ),
}

# Fallbacks for properties without competitors, based only on price, census tract and traffic metrics.
FALLBACK_FIT_SQL = (
    "0.5 * scaled_spending + 0.3 * foot_traffic_proxy + 0.2 * scaled_income"
)
FALLBACK_FORMULAS = {
    "business_suitability_score": f"100 * (0.4 * {AFFORDABILITY_SQL} + 0.3 * scaled_income + 0.3 * foot_traffic_proxy)",
    "longevity_score": "10 * (0.5 * scaled_income + 0.3 * foot_traffic_proxy + 0.2 * scaled_aadt)",
    "category_fit_score": FALLBACK_FIT_SQL,
    "market_saturation_index": "10 * (0.5 * scaled_population_density + 0.5 * scaled_spending)",
}
DENSITY_FALLBACK_FORMULAS = {
    "raw_business_suitability_score": f"""100 * (0.35 * {AFFORDABILITY_SQL} + 0.25 * scaled_income
                                                 + 0.2 * foot_traffic_proxy + 0.2 * scaled_population_density)""",
    "raw_longevity_score": """10 * (0.4 * scaled_income + 0.3 * foot_traffic_proxy + 0.2 * scaled_aadt
                                    + 0.1 * scaled_population_density)""",
    "raw_category_fit_score": """10 * (0.4 * scaled_spending + 0.3 * foot_traffic_proxy + 0.2 * scaled_income
                                       + 0.1 * scaled_population_density)""",
    "raw_market_saturation_index": "0.5 * scaled_population_density + 0.5 * scaled_spending",
}


def scale_market_profile(profile: DataFrame) -> DataFrame:
    """Materialize a market profile and add the scaled metrics and saturation index used for scoring."""
    area_sql = "coalesce(try_divide(total_population, population_density), 0)"
    df = profile.withColumns(
        {
            "spending_adjusted": F.zeroifnull(site_spending()),
            "estimated_area": F.expr(area_sql),
            "competitor_density": F.expr(
                f"coalesce(try_divide(competitor_count, {area_sql}) * 1000, 0)"
            ),
        }
    )
    metrics = [name for name in df.columns if name in SCALED_METRICS]
    df, ranges = materialize_with_ranges(df, [*metrics, "competitor_count"])
    max_sentiment = 0.0 if ranges["avg_competitor_sentiment"].is_flat else 1.0
    return df.withColumns(
        {SCALED_METRICS[name]: ranges[name].unit(name) for name in metrics}
    ).withColumns(
        {
            "market_saturation_index": F.expr(SATURATION_SQL),
            "relative_sentiment": F.try_divide(
                "scaled_sentiment", F.lit(max_sentiment)
            ),
            "relative_competitor_count": F.try_divide(
                "competitor_count", F.lit(ranges["competitor_count"].high)
            ),
        }
    )


def with_raw_scores(market: DataFrame, *score_names: str) -> DataFrame:
    """Add the raw values of the named :data:`SCORES` to the output of :func:`scale_market_profile`."""
    return market.withColumns(
        {SCORES[name].raw: F.expr(SCORES[name].formula) for name in score_names}
    )


def with_scores(market: DataFrame, *score_names: str) -> DataFrame:
    """Add the named :data:`SCORES`, raw and rescaled, to a scaled market profile. Ranges are computed in one pass."""
    df = with_raw_scores(market, *score_names)
    scores = {name: SCORES[name] for name in score_names}
    ranges = compute_column_ranges(df, [score.raw for score in scores.values()])
    return df.withColumns(
        {
            name: ranges[score.raw].score(score.raw, score.best)
            for name, score in scores.items()
        }
    )


def fallback_scores() -> Mapping[str, Column]:
    """Return :data:`FALLBACK_FORMULAS` as columns, clipping those in :data:`SCORES` to their published range."""
    return {
        name: (
            clip(F.expr(formula), 1, SCORES[name].best)
            if name in SCORES
            else F.expr(formula)
        )
        for name, formula in FALLBACK_FORMULAS.items()
    }


def with_fallbacks(scored: DataFrame) -> DataFrame:
    """For properties without competitors, replace each score with its fallback unless the fallback is null."""
    no_competitors = F.col("competitor_count") == 0
    columns = scored.columns
    fallbacks = {
        name: F.when(no_competitors, score)
        for name, score in fallback_scores().items()
        if name in columns
    }
    return scored.withColumns(
        {name: F.coalesce(fallback, name) for name, fallback in fallbacks.items()}
    )


def with_baseline_prediction(profile: DataFrame) -> DataFrame:
    """Add baseline class probabilities and a prediction from Laplace-smoothed competitor label frequencies."""
    counts = {
        "not_successful_prob": "competitor_count - potential_competitors - successful_competitors",
        "potential_prob": "potential_competitors",
        "successful_prob": "successful_competitors",
    }
    probs = {
        name: F.expr(f"({count} + 1) / (competitor_count + {len(counts)})")
        for name, count in counts.items()
    }
    return profile.withColumns(probs).withColumns(most_probable_label())
