"""Min-max scaling and ordinal encoding."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.quantiles import with_ranks
from frontage.runtime import run_concurrently, materialize_with


class Range(NamedTuple):
    """The minimum and maximum of a column. Both are None if it has no non-null values."""

    low: float | None
    high: float | None

    @property
    def is_flat(self) -> bool:
        return self.low == self.high

    def unit(self, column: str | Column) -> Column:
        """Scale the column to [0, 1], preserving nulls. A zero-width range yields 0."""
        value = F.col(column) if isinstance(column, str) else column
        if self.is_flat:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.low) / (self.high - self.low)

    def score(self, column: str, max_score: int) -> Column:
        """Scale the column to [1, ``max_score``]. A zero-width range cannot rank values, so it yields null."""
        return (
            F.lit(None).cast("double")
            if self.is_flat
            else self.unit(column) * (max_score - 1) + 1
        )


def _min_max_exprs(columns: Sequence[str]) -> dict[str, Column]:
    return {
        column: F.expr(f"array(double(min({column})), double(max({column})))")
        for column in columns
    }


def compute_column_ranges(rows: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute the range of each column in a single pass."""
    min_max_row = rows.agg(*_min_max_exprs(columns).values()).first()
    return {column: Range(*bounds) for column, bounds in zip(columns, min_max_row)}


def materialize_with_ranges(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Range]]:
    """Materialize an expensive DataFrame and collect its column ranges for scaling in the same pass."""
    materialized_df, metrics = materialize_with(rows, **_min_max_exprs(columns))
    return materialized_df, {column: Range(*metrics[column]) for column in columns}


def index_in(column: str, values: Sequence[str]) -> Column:
    """Return the 0-based index of the column's value in a short list, or null if it is not found."""
    values_array = F.lit(list(values)).cast("array<string>")
    return (F.nullif(F.array_position(values_array, F.col(column)), F.lit(0)) - 1).cast(
        "int"
    )


def build_ordinal_codes(rows: DataFrame, column: str, code: str) -> DataFrame:
    """Map each distinct value of ``column`` to its 0-based index in sorted order. Supports any cardinality."""
    values_df = (
        rows.select(column)
        .dropna()
        .distinct()
        .withColumns({"feature": F.lit(column), "frequency": F.lit(1)})
    )
    return with_ranks(values_df, ["feature"], column).select(
        column, F.col("rows_before").cast("int").alias(code)
    )


def with_ordinal_codes(
    rows: DataFrame, columns: Mapping[str, str], salt_col: str
) -> DataFrame:
    """Add ordinal codes from :func:`build_ordinal_codes` to ``rows``, which should already be materialized.

    ``columns`` maps each output column name to its source column.
    """
    lookup_tasks = [
        partial(_build_code_lookup, rows, column, code)
        for code, column in columns.items()
    ]
    encoded_df = rows
    for column, lookup in zip(
        columns.values(), run_concurrently(rows.sparkSession, lookup_tasks)
    ):
        encoded_df = join_lookup(
            encoded_df, lookup, [column], salt_col, sample_from=rows
        )
    return encoded_df


def _build_code_lookup(rows: DataFrame, column: str, code: str) -> Lookup:
    return Lookup.of(build_ordinal_codes(rows, column, code))
