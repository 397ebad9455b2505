"""Data quality checks for the warehouse: input validation, control totals and referential integrity."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions import cleaning
from frontage.functions.cleaning import finite_sql
from frontage.functions.geo import has_valid_coordinates
from frontage.operators.joins import join_lookup
from frontage.operators.rows import union_all, deduplicate_by_key
from frontage.runtime import run_concurrently, materialize
from frontage.sources.raw import RawTables
from frontage.sources.store import Store
from frontage.warehouse import tables
from frontage.warehouse.star import PRIMARY_KEYS, Source, Star, resolve_star_schema

# Table name -> foreign key columns.
FOREIGN_KEYS = {
    "business_types": ["category_id"],
    "dim_properties": ["category_id", "demographic_id"],
    "competitors": ["business_type_id"],
}

# Relationship name -> (child table, parent table, join key).
RELATIONSHIPS = {
    "competitor_property": ("competitors", "dim_properties", "property_id"),
    "competitor_taxonomy": ("competitors", "type_taxonomy", "business_type_name"),
    "competitor_area": ("competitors", "tract_areas", "census_tract"),
    "property_area": ("dim_properties", "tract_areas", "census_tract"),
    "property_traffic": ("dim_properties", "dim_traffic", "property_id"),
    "traffic_property": ("dim_traffic", "dim_properties", "property_id"),
}


def summarize_tables(store: Store) -> DataFrame:
    """Count rows, distinct primary keys and rows with a null foreign key in each stored warehouse table."""

    def summarize_table(table: str, primary_key: str) -> DataFrame:
        has_null_foreign_key = (
            " OR ".join(f"{name} IS NULL" for name in FOREIGN_KEYS.get(table, []))
            or "false"
        )
        return store.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {primary_key}) AS distinct_ids",
            f"count_if({has_null_foreign_key}) AS unlinked_rows",
        )

    return union_all(
        summarize_table(table, primary_key)
        for table, primary_key in PRIMARY_KEYS.items()
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Compute row, null, exact distinct and character counts and absolute sums for every stored warehouse column.

    Lost or altered values should change these totals, so two loads can be reconciled without comparing rows.
    """
    return union_all(_column_totals(store.read(table), table) for table in PRIMARY_KEYS)


def _column_totals(df: DataFrame, table: str) -> DataFrame:
    def build_totals_sql(name: str, dtype: str) -> str:
        total_chars = (
            f"coalesce(sum(length({name})), 0)" if dtype == "string" else "bigint(NULL)"
        )
        abs_sum = (
            f"coalesce(sum(abs(double({name}))), 0)"
            if dtype in ("int", "double")
            else "double(NULL)"
        )
        return f"""struct('{name}' AS column_name, {dtype != "double"} AS is_discrete, count(*) AS row_count,
                          count_if({name} IS NULL) AS null_count, {total_chars} AS total_chars, {abs_sum} AS abs_sum)"""

    totals = df.selectExpr(
        f"array({', '.join(build_totals_sql(*column) for column in df.dtypes)}) AS columns"
    )
    discrete_columns = [
        F.col(name).cast("string") for name, dtype in df.dtypes if dtype != "double"
    ]
    unpivoted = df.select(*discrete_columns).unpivot([], None, "column_name", "value")
    distinct_counts = unpivoted.dropna().distinct().groupBy("column_name").count()
    return (
        totals.select(F.inline("columns"))
        .join(distinct_counts, "column_name", "left")
        .selectExpr(
            f"'{table}' AS table_name",
            "column_name",
            "row_count",
            "null_count",
            "if(is_discrete, coalesce(count, 0), NULL) AS distinct_count",
            "total_chars",
            "abs_sum",
        )
    )


def _any_out_of_range(low: float, high: float, *columns: str) -> Column:
    return F.expr(
        " OR ".join(
            f"{finite_sql(name)} NOT BETWEEN {low} AND double('{high}')"
            for name in columns
        )
    )


def with_rule_violations(
    search_results: DataFrame, listings: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Deduplicate raw competitors and add a ``broken_rules`` array naming the validation rules each one fails."""
    rules = {
        "missing_property": F.isnull("property_id"),
        "unlisted_property": F.isnotnull("property_id") & F.isnull("is_listed"),
        "unmapped_type": F.isnull("category_name"),
        "bad_tract": cleaning.normalize_tract_code().isNull(),
        "bad_rating": _any_out_of_range(1, 5, "rating"),
        "bad_sentiment": _any_out_of_range(
            -1, 1, "top_review_sentiment", "low_review_sentiment"
        ),
        "negative_value": _any_out_of_range(
            0,
            math.inf,
            "double(user_ratings_total)",
            "business_age",
            "distance_to_station",
        ),
        "bad_position": ~has_valid_coordinates(),
    }
    listed_properties = (
        listings.select("property_id").distinct().withColumn("is_listed", F.lit(True))
    )
    competitors = tables.with_taxonomy(
        deduplicate_by_key(search_results, "competitor_id"), taxonomy
    )
    competitors = join_lookup(
        competitors,
        listed_properties,
        ["property_id"],
        "competitor_id",
        sample_from=search_results,
    )
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return competitors.select(*search_results.columns, violations.alias("broken_rules"))


def validate_competitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw competitors into accepted and quarantine tables, and return one row per rule violation."""
    raw = RawTables(spark, data_dir)
    store = Store.at(spark, output_dir)
    raw.check("competitor_places", "property_listings", "type_taxonomy")
    validated = materialize(
        with_rule_violations(
            raw.as_delivered("competitor_places"),
            raw["property_listings"],
            raw["type_taxonomy"],
        )
    )
    is_valid = F.size("broken_rules") == 0
    _, quarantine = run_concurrently(
        spark,
        [
            lambda: store.write(
                "accepted_competitors", validated.filter(is_valid).drop("broken_rules")
            ),
            lambda: store.write("quarantined_competitors", validated.filter(~is_valid)),
        ],
    )
    return quarantine.select(
        "competitor_id", F.explode("broken_rules").alias("rule_name"), "property_id"
    )


def build_referential_integrity_report(star: Star) -> DataFrame:
    """Count matched, unmatched and null-key child rows for each entry in :data:`RELATIONSHIPS`.

    Each table is scanned once and emits the join keys for all of its relationships. Counting child and
    parent rows per key then replaces six joins and pre-aggregates skewed keys.
    """
    tables_by_name = {
        "competitors": star["competitors"],
        "dim_properties": star["dim_properties"],
        "dim_traffic": star["dim_traffic"],
        "type_taxonomy": star.raw["type_taxonomy"],
        "tract_areas": tables.tract_areas(star.raw["tract_areas"]).filter(
            "area_sq_miles IS NOT NULL"
        ),
    }

    def extract_join_keys(table: str) -> DataFrame:
        key_structs = [
            f"struct('{relationship}' AS link_name, string({key}) AS key, {table == child} AS is_child)"
            for relationship, (child, parent, key) in RELATIONSHIPS.items()
            if table in (child, parent)
        ]
        return tables_by_name[table].selectExpr(
            f"inline(array({', '.join(key_structs)}))"
        )

    relationship_placeholders = star.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(RELATIONSHIPS))).alias("link_name"),
        F.lit(None).alias("key"),
        F.lit(False).alias("is_child"),
    )
    key_counts = (
        union_all([*map(extract_join_keys, tables_by_name), relationship_placeholders])
        .groupBy("link_name", "key")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("bool_or(NOT is_child) AS has_parent"),
        )
    )
    return key_counts.groupBy("link_name").agg(
        F.expr("sum(children) AS child_rows"),
        F.expr("sum(if(key IS NULL, children, 0)) AS null_keys"),
        F.expr(
            "sum(if(key IS NOT NULL AND NOT has_parent, children, 0)) AS unmatched_rows"
        ),
        F.expr("sum(if(key IS NOT NULL AND has_parent, children, 0)) AS matched_rows"),
        F.expr("count_if(key IS NOT NULL AND NOT has_parent) AS unmatched_keys"),
    )


def star_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned row counts for each relationship in the star schema."""
    return build_referential_integrity_report(resolve_star_schema(spark, source))
