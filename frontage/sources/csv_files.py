"""Read and write CSV files with headers (RFC 4180), round-tripping any text without loss."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from frontage.sources.schemas import DISPLAY_HEADERS, SchemaError, get_raw_schema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark reads any field equal to nullValue as null, so the sentinel must never match real data.
NULL_SENTINEL = "\ufdd0"

# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 500_000


def write_csv(
    df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a raw table's rows to a new directory as CSV, using the supplier's headers."""
    (
        df.withColumnsRenamed(DISPLAY_HEADERS.get(table, {}))
        .write.options(
            **CSV_OPTIONS,
            timestampFormat=TIMESTAMP_FORMAT,
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        .partitionBy(*partition_by)
        .csv(folder)
    )


def read_csv(
    spark: SparkSession, table: str, folder: str, empty_as_null: bool = False
) -> DataFrame:
    """Recursively read all files under ``folder`` using the declared schema of the raw table ``table``.

    Columns are matched by name against the first header found, ignoring case, order and extra columns.
    A mismatched header or a value of the wrong type fails the task instead of shifting or nulling data.
    An empty field is read as null, and a quoted empty field as an empty string unless ``empty_as_null`` is set.
    """
    reader = partial(
        spark.read.options(**CSV_OPTIONS).csv, recursiveFileLookup=True, multiLine=True
    )
    schema = get_raw_schema(table)
    unvalidated = reader(folder, schema)
    header_rows = (
        spark.read.options(**CSV_OPTIONS).csv(unquote(file)).columns
        for file in sorted(unvalidated.inputFiles())
    )
    file_columns = [header.lower() for header in next(filter(None, header_rows), [])]
    if not file_columns:
        return unvalidated

    fields = {
        DISPLAY_HEADERS.get(table, {}).get(field.name, field.name): field
        for field in schema
    }
    if missing := [
        f"column {header} is missing"
        for header in fields
        if header.lower() not in file_columns
    ]:
        raise SchemaError(f"{table}: {', '.join(missing)}")
    file_schema = StructType(
        [StructField(header, StringType()) for header in file_columns]
    )
    df = reader(
        folder,
        file_schema,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=NULL_SENTINEL,
    )
    return df.selectExpr(
        *(
            _cast_field_sql(f"`{header.lower()}`", field, empty_as_null)
            for header, field in fields.items()
        )
    )


def _cast_field_sql(column: str, field: StructField, empty_as_null: bool) -> str:
    """Build SQL to cast a column. Spark's CSV parser cannot read a quoted empty field as a null number."""
    value_sql = (
        column
        if field.dataType == StringType() and not empty_as_null
        else f"nullif({column}, '')"
    )
    dtype = field.dataType.simpleString()
    error_sql = f"raise_error('column {field.name} is not {dtype}: ' || {column})"
    return f"coalesce(try_cast({value_sql} AS {dtype}), if({column} != '', {error_sql}, NULL)) AS {field.name}"
