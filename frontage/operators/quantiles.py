"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all of a group's values in one task. This module counts
the frequency of each value first, then ranks the distinct values with a range-partitioned sort.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frontage.functions.randomness import uniform
from frontage.operators.rows import unpivot_features
from frontage.runtime import ROWS_PER_TASK, materialize, materialize_with

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# At this sample size, these quantiles are six standard errors below and above the median.
BRACKET_SAMPLE, BRACKET = 10_000, (0.47, 0.53)


def with_ranks(
    counts: DataFrame,
    group_by: Sequence[str],
    order_by: str = "value",
    at_most: int | None = None,
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows``: the sum of ``frequency`` over preceding rows and over the whole group.

    ``order_by`` must be unique within a group. ``at_most`` is an upper bound on group size; if omitted, rows are counted.
    """
    if at_most is None:
        counts, metrics = materialize_with(counts, rows=F.count("*"))
        at_most = metrics["rows"]
    group_window = Window.partitionBy(*group_by)
    if at_most <= ROWS_PER_TASK.of(counts.sparkSession):
        return counts.withColumns(_running_sums(group_window, order_by))

    partitioned = materialize(
        counts.repartitionByRange(*group_by, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_run", F.struct(*group_by, "_slice"))
    run_totals = partitioned.groupBy(*group_by, "_slice", "_run").agg(
        F.sum("frequency").alias("frequency")
    )
    run_offsets = run_totals.withColumns(_running_sums(group_window, "_slice")).select(
        "_run", "rows_before", "group_rows"
    )
    local_offset = _running_sums(Window.partitionBy("_run"), order_by)["rows_before"]
    ranked = partitioned.join(run_offsets, "_run").withColumn(
        "rows_before", F.col("rows_before") + local_offset
    )
    return ranked.drop("_run", "_slice")


def _running_sums(group: WindowSpec, order_by: str) -> dict[str, Column]:
    running_window = group.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("frequency")
    return {
        "rows_before": total.over(running_window) - F.col("frequency"),
        "group_rows": total.over(full_window),
    }


def rank_values(
    values: DataFrame,
    group_by: Sequence[str],
    weight: str = "1",
    row_count: int | None = None,
) -> DataFrame:
    """Return one ranked row per group and distinct ``value``, for aggregation with :func:`quantile`.

    ``weight`` is the number of observations each input row represents. Nulls are kept with a
    frequency of 0, so an all-null group still has a row. Passing the ``row_count`` of the largest
    group avoids an extra pass on small inputs.
    """
    frequency = F.expr(f"sum(if(value IS NULL, 0, {weight}))").alias("frequency")
    is_small = row_count is not None and row_count <= ROWS_PER_TASK.of(
        values.sparkSession
    )
    return with_ranks(
        values.groupBy(*group_by, "value").agg(frequency),
        group_by,
        at_most=row_count if is_small else None,
    )


def _value_at(position: str) -> str:
    return f"max(if(rows_before <= {position}, value, NULL))"


def quantile(share: float) -> Column:
    """Aggregate :func:`rank_values` output to a quantile, interpolating linearly between adjacent values."""
    position = f"{share}D * (group_rows - 1)"
    lower = _value_at(f"floor({position})")
    upper = _value_at(f"ceil({position})")
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def lower_median() -> Column:
    """Aggregate :func:`rank_values` output to the lower median, which is always an observed value."""
    return F.expr(_value_at("(group_rows - 1) div 2"))


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantile_exprs: Mapping[str, Column],
    weight: str | None = None,
    row_count: int | None = None,
) -> dict[str, dict[str, float]]:
    """Compute ``quantile_exprs`` for each column, keyed by column and quantile name. All-null columns are omitted."""
    values = unpivot_features(rows, columns, [weight] if weight else []).filter(
        "value IS NOT NULL"
    )
    quantiles = (
        rank_values(values, ["feature"], weight or "1", row_count)
        .groupBy("feature")
        .agg(*(expr.alias(name) for name, expr in quantile_exprs.items()))
    )
    return {
        row.feature: {name: row[name] for name in quantile_exprs}
        for row in quantiles.collect()
    }


def quantile_edges(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each column's lower edges for up to ``bins`` equal-frequency bins, followed by its maximum.

    Equal values share a bin, so a frequent value can reduce the bin count. All-null columns have no edges.
    """
    ranked = rank_values(
        unpivot_features(rows, columns).filter("value IS NOT NULL"), ["feature"]
    )
    bin_no = F.expr(f"rows_before * {bins} div group_rows")
    bin_ranges = ranked.groupBy("feature", bin_no).agg(F.min("value"), F.max("value"))
    edges = {column: [] for column in columns}
    for column, _, bin_min, bin_max in sorted(bin_ranges.collect()):
        edges[column][-1:] = [bin_min, bin_max]
    return edges


def lower_medians(
    rows: DataFrame, columns: Sequence[str], key: str, row_count: int
) -> dict[str, float]:
    """Compute the exact lower median of each column, omitting all-null columns.

    Values must be finite, and ``rows`` is scanned more than once. For large tables, each median is first bracketed
    using a sample on the unique ``key``. Values outside the bracket only need counting, so they are mapped to
    +/- infinity to minimize the shuffle. If a median falls outside its bracket, the whole column is ranked.
    """

    def compute_medians(values: DataFrame, names: Sequence[str]) -> dict[str, float]:
        quantiles = column_quantiles(
            values, names, {"median": lower_median()}, row_count=row_count
        )
        return {name: stats["median"] for name, stats in quantiles.items()}

    if row_count <= 4 * BRACKET_SAMPLE:
        return compute_medians(rows, columns)
    sample = rows.filter(uniform("median bracket", key) < BRACKET_SAMPLE / row_count)
    brackets = sample.select(
        *(F.percentile_approx(name, list(BRACKET), 1000) for name in columns)
    ).first()
    bracketed_columns = {
        name: F.when(F.col(name) < bounds[0], -math.inf)
        .when(F.col(name) > bounds[1], math.inf)
        .otherwise(F.col(name))
        for name, bounds in zip(columns, brackets)
        if bounds
    }
    medians = compute_medians(rows.withColumns(bracketed_columns), columns)
    fallback_columns = [name for name, median in medians.items() if math.isinf(median)]
    return (
        medians | compute_medians(rows, fallback_columns)
        if fallback_columns
        else medians
    )
