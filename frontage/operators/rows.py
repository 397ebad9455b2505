"""Helpers for filtering, validating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"missing columns for {purpose}: {', '.join(missing)}")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_column`` if given.

    Spark applies this limit in each map task before the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows per task.
    """
    row_number_column = rank_column or "_position"
    ranked = df.withColumn(
        row_number_column,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    top_rows = ranked.where(f"{row_number_column} <= {n}")
    return top_rows if rank_column else top_rows.drop(row_number_column)


def latest_per_key(df: DataFrame, key: str, *tie_breakers: str | Column) -> DataFrame:
    """Return the most recently fetched row for each key."""
    return top_n_per_key(df, [key], [F.desc("fetched_at"), *tie_breakers], 1)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical.

    ``dropDuplicates`` would aggregate every other column, which takes nearly twice as long with string columns.
    """
    return top_n_per_key(df, [key], [key], 1)


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Return a deterministic preview: the first ``n`` rows, sorted by all columns."""
    return df.orderBy(*df.columns).limit(n)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scanned table if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (``feature``, ``value``) rows so they can all be processed in one pass."""
    numeric_df = df.selectExpr(
        *id_columns, *(f"double({feature}) AS {feature}" for feature in features)
    )
    return numeric_df.unpivot(list(id_columns), list(features), "feature", "value")


def fingerprint(*columns: str) -> Column:
    """Build an aggregate expression that computes an order-independent checksum of the rows."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    )


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model settings, and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
