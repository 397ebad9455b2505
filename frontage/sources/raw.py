"""Access to the raw input tables that every job reads."""

import hashlib
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.cleaning import finite_sql
from frontage.operators.joins import Lookup
from frontage.runtime import run_concurrently, resolve_hadoop_path
from frontage.sources.csv_files import read_csv
from frontage.sources.schemas import SchemaError, validate_schema, get_raw_schema


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities, which suppliers use for missing values, with null."""
    return df.selectExpr(
        *(
            f"{finite_sql(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


class RawTables:
    """A directory of raw tables, each stored as a ``<name>.parquet`` or ``<name>.csv`` file or directory.

    Each table's files are listed and its schema validated on first use, so all steps of a job see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}
        self._unique: dict[tuple[str, str], DataFrame | None] = {}
        self._finding_repeats = threading.Lock()

    def path(self, table: str, file_format: str) -> str:
        return f"{self.folder}/{table}.{file_format}"

    def as_delivered(self, table: str) -> DataFrame:
        """Return a table with its declared schema and unmodified values."""
        if table not in self._opened:
            self._opened.setdefault(table, self._open(table))
        return self._opened[table]

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table with its declared schema, replacing NaN and infinities with null."""
        return with_missing_as_null(self.as_delivered(table))

    def skipping_repeats(self, table: str, key: str) -> DataFrame | None:
        """Deduplicate a table by ``key`` without shuffling full rows, assuming rows that share a key are identical.

        Only the keys are shuffled to find duplicates, and the result is reused across callers. Return None if a
        full shuffle is needed: the file format has no row index, there are too few partitions to keep the cores
        busy, or there are too many duplicate keys to broadcast.
        """
        with self._finding_repeats:
            if (table, key) not in self._unique:
                self._unique[table, key] = self._skip_repeats(table, key)
            return self._unique[table, key]

    def check(self, *tables: str) -> None:
        """Validate the tables' schemas and raise a single error listing every missing or mistyped column."""
        errors = run_concurrently(
            self.spark, [partial(self._fault, table) for table in tables]
        )
        if any(errors):
            raise SchemaError("; ".join(filter(None, errors)))

    def fingerprint(self, table: str) -> str:
        """Hash a table's file paths, total size and modification time for change detection."""
        if table not in self._fingerprints:
            file_system, path = resolve_hadoop_path(
                self.spark, self.path(table, self._format(table))
            )
            summary = file_system.getContentSummary(path)
            status = file_system.getFileStatus(path)
            state = (
                sorted(self.as_delivered(table).inputFiles()),
                summary.getLength(),
                status.getModificationTime(),
            )
            self._fingerprints.setdefault(
                table, hashlib.sha256(repr(state).encode()).hexdigest()[:16]
            )
        return self._fingerprints[table]

    def _format(self, table: str) -> str:
        file_system, csv_path = resolve_hadoop_path(self.spark, self.path(table, "csv"))
        return "csv" if file_system.exists(csv_path) else "parquet"

    def _skip_repeats(self, table: str, key: str) -> DataFrame | None:
        df = self[table]
        cores = self.spark.sparkContext.defaultParallelism
        if self._format(table) != "parquet" or df.rdd.getNumPartitions() <= max(
            cores // 2, 1
        ):
            return None
        indexed = df.withColumn(
            "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        keys = indexed.groupBy(F.col(key).alias("_key")).agg(
            F.count("*").alias("_rows"), F.min("_place").alias("_kept")
        )
        duplicates = Lookup.of(keys.filter("_rows > 1").drop("_rows"))
        if not duplicates.is_small:
            return None
        return indexed.join(
            duplicates.hinted(), F.expr(f"{key} <=> _key AND _place != _kept"), "anti"
        ).drop("_place")

    def _fault(self, table: str) -> str | None:
        try:
            self.as_delivered(table)
        except SchemaError as error:
            return str(error)
        return None

    def _open(self, table: str) -> DataFrame:
        declared_schema = get_raw_schema(table)
        if self._format(table) == "csv":
            return read_csv(self.spark, table, self.path(table, "csv"))
        # Validate the stored schema first: applying the declared schema would read a missing column as nulls.
        path = self.path(table, "parquet")
        df = self.spark.read.parquet(path)
        validate_schema(table, df.schema)
        return (
            df
            if df.schema == declared_schema
            else self.spark.read.schema(declared_schema).parquet(path)
        )
