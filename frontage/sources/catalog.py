"""Register raw CSV sources as temporary views and compute metrics to reconcile them with the delivered data."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.cleaning import finite_sql
from frontage.operators.rows import literal_table, require_columns, union_all
from frontage.runtime import run_concurrently
from frontage.sources.csv_files import read_csv
from frontage.sources.schemas import get_raw_schema

# Column type -> SQL templates for the (integer, double, string) value slots. Missing values become null.
_VALUE_SLOTS_BY_TYPE = {
    "bigint": ("{}", "NULL", "NULL"),
    "int": ("{}", "NULL", "NULL"),
    "date": ("unix_date({})", "NULL", "NULL"),
    "timestamp": ("unix_micros({})", "NULL", "NULL"),
    "double": ("NULL", finite_sql("{0}"), "NULL"),
    "string": ("NULL", "NULL", "nullif({}, '')"),
}


def register_sources(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Register each CSV directory as a temporary view with its raw table's name and declared schema."""
    dfs = run_concurrently(
        spark, [partial(read_csv, spark, table, path) for table, path in paths.items()]
    )
    for table, df in zip(paths, dfs):
        df.createOrReplaceTempView(table)


def source(spark: SparkSession, table: str) -> DataFrame:
    """Return a registered source. Raise if the table is unknown, unregistered or missing declared columns."""
    schema = get_raw_schema(table)
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table!r} is not registered")
    df = spark.table(table)
    require_columns(df, schema.names, table)
    return df


def build_reconciliation_report(
    spark: SparkSession, tables: Iterable[str]
) -> DataFrame:
    """Count rows, missing values, exact distinct values and characters for each column of the given sources.

    Each table is parsed once. Grouping by column and value pre-aggregates frequent values and distributes
    high-cardinality columns across all tasks.
    """
    columns = [
        (table, field.name, field.dataType.simpleString())
        for table in tables
        for field in get_raw_schema(table)
    ]

    def unpivot_table(table: str) -> DataFrame:
        struct_template = "struct({} AS column_no, bigint({}) AS whole, double({}) AS real, string({}) AS text)"
        struct_exprs = [
            struct_template.format(
                index, *(slot.format(name) for slot in _VALUE_SLOTS_BY_TYPE[dtype])
            )
            for index, (column_table, name, dtype) in enumerate(columns)
            if column_table == table
        ]
        return source(spark, table).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        )

    is_missing = "whole IS NULL AND real IS NULL AND text IS NULL"
    column_stats = (
        union_all(map(unpivot_table, dict.fromkeys(table for table, _, _ in columns)))
        .groupBy("column_no", "whole", "real", "text")
        .agg(F.count("*").alias("cells"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr(f"sum(if({is_missing}, cells, 0)) AS missing_count"),
            F.expr(f"count_if(NOT ({is_missing})) AS distinct_count"),
            F.expr("sum(cells * length(text)) AS chars"),
        )
    )
    column_metadata = literal_table(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, kind string",
    )
    return (
        column_metadata.join(column_stats, "column_no", "left")
        .fillna(0)
        .withColumn("total_chars", F.expr("if(kind = 'string', chars, NULL)"))
        .select(
            "table_name",
            "column_name",
            "row_count",
            "missing_count",
            "distinct_count",
            "total_chars",
        )
    )
