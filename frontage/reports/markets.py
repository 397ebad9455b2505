"""Market opportunity reports by income and traffic, census tract and city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import get_labelled_competitors
from frontage.features.properties import TRACT_SQL, with_competition, with_traffic
from frontage.functions.cleaning import normalize_city, normalize_state
from frontage.functions.labels import POTENTIAL, SUCCESSFUL, label_share
from frontage.functions.measures import SITE_SPENDING, site_spending
from frontage.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    quantile,
    with_ranks,
)
from frontage.operators.rows import literal_table
from frontage.runtime import run_concurrently, materialize
from frontage.spatial.proximity import categorize_places
from frontage.warehouse.star import Source, resolve_star_schema

# Band column -> the metric whose quartiles define it.
BANDS = {"income_band": "median_household_income", "traffic_band": "total_aadt"}
UNKNOWN_AREA, ALL_AREAS = "(unknown)", "(all)"


def _quartile_band(metric: str, cutoffs: dict[str, float]) -> Column:
    """Return the quartile number from 1 (lowest) to 4 (highest), or 0 for null."""
    value = F.col(metric)
    return F.when(value.isNull(), 0).otherwise(
        sum(((value > cutoff).cast("int") for cutoff in cutoffs.values()), F.lit(1))
    )


def success_by_income_and_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize business success by category, local income quartile and road traffic quartile."""
    labelled_df = get_labelled_competitors(resolve_star_schema(spark, source))
    df = materialize(
        labelled_df.select(
            "category_name", "success_category", "weighted_rating", *BANDS.values()
        )
    )
    cutoffs = column_quantiles(
        df,
        list(BANDS.values()),
        {name: quantile(probability) for name, probability in QUARTILES.items()},
    )
    band_cols = [
        _quartile_band(metric, cutoffs.get(metric, {})).alias(band)
        for band, metric in BANDS.items()
    ]
    return df.groupBy("category_name", *band_cols).agg(
        F.count("*").alias("competitor_count"),
        label_share(SUCCESSFUL).alias("successful_share"),
        label_share(POTENTIAL).alias("potential_share"),
        F.avg("weighted_rating").alias("mean_weighted_rating"),
    )


def tract_category_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Find underserved markets by computing spending per business by tract and category, assuming one new entrant."""
    star = resolve_star_schema(spark, source)
    market_keys = ["census_tract", "category_name"]
    counts_df = (
        categorize_places(star.raw)
        .groupBy(*market_keys)
        .agg(F.count("*").alias("place_count"))
    )
    supply_df, tracts_df = run_concurrently(
        spark, [lambda: materialize(counts_df), lambda: star.sql(TRACT_SQL)]
    )
    demand_df = tracts_df.withColumn(
        "category_name", F.explode(F.lit(list(SITE_SPENDING)))
    )
    return (
        demand_df.select(*market_keys, site_spending().alias("spending"))
        .join(supply_df, market_keys, "left")
        .fillna(0, ["place_count"])
        .withColumn("spending_per_business", F.expr("spending / (place_count + 1)"))
    )


def market_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize properties, prices, traffic and competition by city, by state and overall.

    All metrics are pre-aggregated by area and price. This produces the frequency table needed for exact medians,
    and the other metrics are rolled up from it.
    """
    star = resolve_star_schema(spark, source)
    area_exprs = {"state": normalize_state(), "city": normalize_city()}
    sites_df = with_competition(with_traffic(star.listings(), star), star).withColumns(
        {
            level: F.coalesce(F.nullif(expr, F.lit("")), F.lit(UNKNOWN_AREA))
            for level, expr in area_exprs.items()
        }
    )
    levels_sql = f"stack(3, 'city', state, city, 'state', state, '{ALL_AREAS}', 'all', '{ALL_AREAS}', '{ALL_AREAS}')"
    area_keys = ["area_level", "state", "city"]
    agg_exprs = {
        "frequency": "count(value)",
        "sites": "count(*)",
        "contested": "sum(has_competitors)",
        "competitors": "sum(competitor_count)",
        "aadt": "sum(total_aadt)",
        "aadt_known": "count(total_aadt)",
        "proxy": "sum(foot_traffic_proxy)",
        "proxy_known": "count(foot_traffic_proxy)",
    }
    per_price_df = (
        sites_df.selectExpr(
            f"{levels_sql} AS ({', '.join(area_keys)})",
            "price_per_sqft AS value",
            "has_competitors",
            "competitor_count",
            "total_aadt",
            "foot_traffic_proxy",
        )
        .groupBy(*area_keys, "value")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    # Add a placeholder so the grand total row exists even when there are no properties.
    placeholder_df = literal_table(
        spark,
        [("all", ALL_AREAS, ALL_AREAS)],
        "area_level string, state string, city string",
    )
    per_price_df = per_price_df.unionByName(
        placeholder_df.withColumns(dict.fromkeys(agg_exprs, F.lit(0))),
        allowMissingColumns=True,
    )
    return (
        with_ranks(per_price_df, area_keys)
        .groupBy(*area_keys)
        .agg(
            F.expr("sum(sites) AS property_count"),
            F.expr("sum(contested) AS with_competitors"),
            F.expr("sum(sites - contested) AS without_competitors"),
            F.expr("sum(competitors) AS competitor_count"),
            quantile(0.5).alias("median_price_per_sqft"),
            F.expr("try_divide(sum(aadt), sum(aadt_known)) AS mean_total_aadt"),
            F.expr(
                "try_divide(sum(proxy), sum(proxy_known)) AS mean_foot_traffic_proxy"
            ),
        )
    )
