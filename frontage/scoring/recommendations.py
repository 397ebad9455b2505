"""Business category and type recommendations for each property, with plain-language summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontage.features.competitors import get_labelled_competitors
from frontage.functions.cleaning import extract_county_code
from frontage.functions.labels import LABELS, NOT_SUCCESSFUL, POTENTIAL, SUCCESSFUL
from frontage.models.classifiers import BoostedTrees, BoostingSize, SuccessModel
from frontage.operators.joins import Lookup, join_lookup
from frontage.runtime import run_concurrently, materialize
from frontage.scoring.prediction import (
    profile_and_model,
    scored_properties,
    with_prediction,
)
from frontage.sources.store import Store
from frontage.warehouse import tables
from frontage.warehouse.star import Source, Star, resolve_star_schema

OUTLOOKS = {
    SUCCESSFUL: "is likely to succeed",
    POTENTIAL: "shows potential",
    NOT_SUCCESSFUL: "is unlikely to succeed",
}
# Display name of each metric that may be imputed -> the column that is null when it was.
REPORTED_METRICS = {
    "floor area": "reported_size",
    "residents": "reported_population",
    "income": "reported_income",
    "station distance": "reported_km",
    "road traffic": "reported_aadt",
}


def rank_categories(
    profile: DataFrame, model: SuccessModel, taxonomy: DataFrame
) -> DataFrame:
    """Rank every taxonomy category for each property by predicted success probability."""
    categories = taxonomy.agg(F.collect_set("category_name")).scalar()
    properties = profile.withColumnRenamed(
        "category_name", "listed_category"
    ).withColumn("categories", categories)
    candidates = properties.withColumn("category_name", F.explode("categories")).drop(
        "categories"
    )
    predictions = with_prediction(candidates, model).selectExpr(
        "property_id",
        "category_name",
        "category_name <=> listed_category AS is_listed_category",
        "successful_prob",
    )
    rank_window = Window.partitionBy("property_id").orderBy(
        F.desc("successful_prob"), "category_name"
    )
    return predictions.withColumn("category_rank", F.row_number().over(rank_window))


def recommend_categories(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    boosting_size: BoostingSize | None = None,
) -> DataFrame:
    """Rank the business categories for each property with the saved model."""
    star = resolve_star_schema(spark, source)
    profile, model = profile_and_model(star, Store.at(spark, output_dir), boosting_size)
    return rank_categories(profile, model, star.raw["type_taxonomy"])


def rank_business_types(star: Star, count: int) -> DataFrame:
    """Return each property's top business types by county success rate, excluding its competitors' types.

    Candidate and competitor types are both bounded by the taxonomy, so each fits in a small array. Each
    property is therefore joined to its county once rather than to every type.
    """
    labelled = get_labelled_competitors(star).select(
        "property_id",
        extract_county_code().alias("county"),
        "business_type_name",
        "success_category",
    )
    sites = star["dim_properties"].select(
        "property_id", extract_county_code().alias("county")
    )
    labelled, sites = run_concurrently(
        star.spark, [lambda: materialize(labelled), lambda: materialize(sites)]
    )

    type_stats = labelled.groupBy("county", "business_type_name").agg(
        F.count("*").alias("evidence_count"),
        F.expr(
            f"(count_if(success_category = '{SUCCESSFUL}') + 1) / (count(*) + {len(LABELS)}) AS success_rate"
        ),
    )
    sort_key = F.expr(
        "struct(-success_rate AS shortfall, business_type_name, evidence_count, success_rate)"
    )
    by_county = Lookup.of(
        type_stats.groupBy("county").agg(
            F.sort_array(F.collect_list(sort_key)).alias("candidates")
        )
    )
    competitor_types = labelled.groupBy("property_id").agg(
        F.collect_set("business_type_name").alias("taken")
    )

    candidates_sql = f"slice(candidates, 1, {count} + coalesce(array_size(taken), 0))"
    eligible_types_sql = f"filter({candidates_sql}, type -> array_contains(taken, type.business_type_name) IS NOT TRUE)"
    return (
        join_lookup(
            sites.join(competitor_types, "property_id", "left"),
            by_county,
            ["county"],
            "property_id",
            "inner",
        )
        .selectExpr(
            "property_id",
            f"posexplode(slice({eligible_types_sql}, 1, {count})) AS (position, type)",
        )
        .selectExpr("property_id", "position + 1 AS type_rank", "type.*")
        .drop("shortfall")
    )


def recommend_business_types(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Recommend business types for each property based on their success rate in its county."""
    return rank_business_types(resolve_star_schema(spark, source), count)


def with_reported_metrics(profile: DataFrame, star: Star) -> DataFrame:
    """Add the :data:`REPORTED_METRICS`. The warehouse does not flag its imputed means, medians and zeros."""
    traffic = tables.get_reported_traffic(star.raw["property_traffic"])
    traffic = traffic.selectExpr(
        "property_id", "km AS reported_km", "back + ahead AS reported_aadt"
    )
    tracts = tables.get_reported_demographics(
        star.raw["property_demographics"]
    ).selectExpr(
        "census_tract",
        "total_population AS reported_population",
        "median_household_income AS reported_income",
    )
    df = join_lookup(profile, tracts, ["census_tract"], "property_id").join(
        traffic, "property_id", "left"
    )
    return df.withColumn(
        "reported_size", F.expr("if(square_foot > 0, lower(size_category), NULL)")
    )


def _format_sentence(template: str, *exprs: str, only_if: str = "true") -> Column:
    """Format a sentence, or return null (skipped by ``concat_ws``) if any value is null or ``only_if`` is not met."""
    condition = " AND ".join([only_if, *(f"({expr}) IS NOT NULL" for expr in exprs)])
    return F.when(F.expr(condition), F.format_string(template, *map(F.expr, exprs)))


def summary_text() -> Column:
    """Build a short recommendation from a property's scores, reported metrics and ``recommended_category``."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{text}'" for label, text in OUTLOOKS.items()
    )
    outlook_sql = f"CASE success_prediction {when_clauses} END"
    description_sql = "concat_ws(' ', reported_size, nullif(trim(category_name), ''))"
    city_sql = "coalesce(' in ' || initcap(nullif(trim(city), '')), '')"
    missing_sql = ", ".join(
        f"if({column} IS NULL, '{name}', NULL)"
        for name, column in REPORTED_METRICS.items()
    )
    return F.concat_ws(
        " ",
        _format_sentence(
            "A business at this %s property%s %s.",
            description_sql,
            city_sql,
            outlook_sql,
        ),
        _format_sentence(
            "It scores %.1f of 100 for suitability.", "business_suitability_score"
        ),
        _format_sentence("Its staying power is %.1f of 10.", "longevity_score"),
        _format_sentence(
            "No competitors were found, so the scores rest on price, income and traffic.",
            only_if="competitor_count = 0",
        ),
        _format_sentence(
            "It faces %,d %s, and market saturation is %.1f of 10.",
            "competitor_count",
            "if(competitor_count = 1, 'competitor', 'competitors')",
            "market_saturation_index",
            only_if="competitor_count > 0",
        ),
        _format_sentence("Its tract has %,.0f residents.", "reported_population"),
        _format_sentence(
            "The median income in its tract is $%,.0f.", "reported_income"
        ),
        _format_sentence(
            "The nearest station, %s, is about %.1f km away.",
            "nearest_station",
            "reported_km",
            only_if="trim(nearest_station) NOT IN ('', 'Unknown')",
        ),
        _format_sentence(
            "About %,.0f vehicles pass each day.", "round(reported_aadt, -2)"
        ),
        _format_sentence(
            "The most promising use is %s%s, with a %.0f%% chance of success.",
            "recommended_category",
            "if(recommended_category <=> category_name, ', as listed', '')",
            "100 * recommended_prob",
        ),
        _format_sentence(
            "The scores are less certain for lack of: %s.",
            f"nullif(concat_ws(', ', {missing_sql}), '')",
        ),
    )


def site_recommendation_summaries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    boosting_size: BoostingSize | None = None,
) -> DataFrame:
    """Generate a plain-language recommendation for every property, along with its supporting metrics."""
    star = resolve_star_schema(spark, source)
    store = Store.at(spark, output_dir)
    profile, model = profile_and_model(star, store, boosting_size)
    scored = scored_properties(profile, model, BoostedTrees.load_importances(store))
    top_category = (
        rank_categories(profile, model, star.raw["type_taxonomy"])
        .filter("category_rank = 1")
        .selectExpr(
            "property_id",
            "category_name AS recommended_category",
            "successful_prob AS recommended_prob",
        )
    )
    return (
        with_reported_metrics(scored, star)
        .join(top_category, "property_id", "left")
        .select(
            "property_id",
            "success_prediction",
            "business_suitability_score",
            "competitor_count",
            "recommended_category",
            "recommended_prob",
            summary_text().alias("summary"),
        )
    )
