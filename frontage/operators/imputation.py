"""Null imputation for numeric columns. All-null columns remain null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions.randomness import uniform
from frontage.operators.quantiles import lower_medians


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with each column's mean. All means are computed in one extra pass over ``df``."""
    means = df.select(F.struct(*(F.avg(name).alias(name) for name in columns))).scalar()
    imputed_columns = {name: F.coalesce(name, f"_means.{name}") for name in columns}
    return df.withColumn("_means", means).withColumns(imputed_columns).drop("_means")


def fill_median(
    df: DataFrame, columns: Sequence[str], key: str, row_count: int
) -> DataFrame:
    """Replace nulls with each column's exact lower median. See :func:`lower_medians` for the arguments."""
    medians = lower_medians(df, columns, key, row_count)
    return df.fillna(medians) if medians else df


def fill_uniform(column: str, key: str, low: float, high: float) -> Column:
    """Replace nulls with a uniform random value between ``low`` and ``high``, deterministic per ``key``."""
    return F.coalesce(column, uniform(f"fill {column}", key) * (high - low) + low)
