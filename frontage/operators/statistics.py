"""Descriptive statistics, each computed in a single pass over the data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frontage.operators.joins import join_lookup
from frontage.operators.quantiles import QUARTILES, quantile, rank_values
from frontage.operators.rows import unpivot_features


def describe(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of ``value`` per non-null group."""
    group_cols = list(group_cols)
    ranked_df = rank_values(values_df, group_cols)
    means_df = ranked_df.groupBy(*group_cols).agg(
        F.expr("try_divide(sum(value * frequency), sum(frequency)) AS mean")
    )
    return (
        join_lookup(ranked_df, means_df, group_cols, "value")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.max("mean").alias("mean_value"),
            F.expr(
                "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), sum(frequency) - 1)) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def with_feature_placeholders(
    values_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Append a null row per feature to long-format ``values_df``, so empty input still reports every feature."""
    placeholder_df = values_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *(f"NULL AS {feature}" for feature in features)
    )
    return values_df.unionByName(unpivot_features(placeholder_df, features))


def label_counts(df: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Compute the count, share and frequency rank of each non-null label in a low-cardinality column."""
    counts_df = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias(count_col))
    )
    rank_window = Window.orderBy(F.desc(count_col), label_col)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "label_share": F.col(count_col) / F.sum(count_col).over(total_window),
            "frequency_rank": F.row_number().over(rank_window),
        }
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column, with ``column_name``, ``row_count`` and ``null_count``."""
    columns = df.columns
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        *(f"count(*) - count({name}) AS {name}" for name in columns),
    )
    return counts_df.unpivot("row_count", columns, "column_name", "null_count").select(
        "column_name", "row_count", "null_count"
    )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered feature pair, using rows where both are non-null."""

    def build_pair_sql(a: str, b: str) -> str:
        x, y = sorted([a, b])
        not_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
        # Rounding error can give a constant column a tiny variance, so compare its min and max instead.
        both_vary = f"min({x}) {not_null} < max({x}) {not_null} AND min({y}) {not_null} < max({y}) {not_null}"
        stddev_product = f"stddev_pop({x}) {not_null} * stddev_pop({y}) {not_null}"
        coefficient = (
            "1D" if a == b else f"try_divide(covar_pop({x}, {y}), {stddev_product})"
        )
        return f"""struct('{a}' AS feature_a, '{b}' AS feature_b, count({x}, {y}) AS pair_count,
                          if({both_vary}, {coefficient}, NULL) AS correlation)"""

    matrix_sql = ", ".join(build_pair_sql(a, b) for a, b in product(features, repeat=2))
    return df.selectExpr(f"array({matrix_sql}) AS cells").select(F.inline("cells"))
