"""Histograms and kernel density estimates for distribution charts."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.operators.rows import literal_table, unpivot_features
from frontage.operators.scaling import Range

CURVE_POINTS = 200
# Values are pre-aggregated into cells 1/50 of the bandwidth wide, which changes a density by less than 0.5%.
GRID_CELLS_PER_BANDWIDTH = 50


class Bins(NamedTuple):
    """``count`` equal-width bins from ``low`` to ``high``. The last bin includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, value_range: Range, count: int) -> Self:
        margin = 0.5 if value_range.is_flat else 0.0
        return cls(
            (value_range.low or 0.0) - margin, (value_range.high or 0.0) + margin, count
        )

    def number_of(self, column: str) -> Column:
        bin_no = F.floor(
            (F.col(column) - self.low) / (self.high - self.low) * self.count
        )
        return (
            F.when(bin_no >= self.count, self.count - 1).otherwise(bin_no).cast("int")
        )

    def edge(self, bin_no: int) -> float:
        return self.low + (self.high - self.low) * bin_no / self.count


def build_equal_width_bins(
    ranges: Mapping[str, Range], num_bins: Mapping[str, int]
) -> dict[str, Bins]:
    """Build equal-width bins over each feature's full range, skipping features with no values."""
    return {
        name: Bins.spanning(ranges[name], count)
        for name, count in num_bins.items()
        if ranges[name].low is not None
    }


def compute_histograms(
    df: DataFrame, bins: Mapping[str, Bins], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per feature and bin, with each SQL expression in ``sum_exprs`` summed over the bin's rows."""
    bin_structs = [
        F.struct(F.lit(name), feature_bins.number_of(name))
        for name, feature_bins in bins.items()
    ]
    binned = df.select(
        "*",
        F.inline(
            F.array(*bin_structs).cast("array<struct<feature: string, bin_no: int>>")
        ),
    )
    return aggregate_bins(binned, bins, sum_exprs)


def aggregate_bins(
    binned: DataFrame, bins: Mapping[str, Bins], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum ``sum_exprs`` by ``feature`` and ``bin_no``, then add the bin edges and zero-fill empty bins."""
    agg_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()]
    sums = binned.groupBy("feature", "bin_no").agg(*agg_exprs)
    edges = literal_table(
        binned.sparkSession,
        [
            (name, i, spec.edge(i), spec.edge(i + 1))
            for name, spec in bins.items()
            for i in range(spec.count)
        ],
        "feature string, bin_no int, bin_low double, bin_high double",
    )
    return edges.join(sums, ["feature", "bin_no"], "left").fillna(0, list(sum_exprs))


def estimate_density_curves(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature on an evenly spaced grid, using Scott's bandwidth.

    Nearby values are aggregated to their mean before the kernels are evaluated, so evaluation cost is
    independent of the row count. ``df`` is scanned twice. Constant features produce no curve.
    """
    values = unpivot_features(df, features).filter("value IS NOT NULL")
    feature_stats = values.groupBy("feature").agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.expr("pow(count(*), -0.2D) * stddev_samp(value) AS bandwidth"),
    )
    feature_stats = feature_stats.filter("low < high AND bandwidth > 0")
    cell_idx = F.expr(f"floor((value - low) / bandwidth * {GRID_CELLS_PER_BANDWIDTH})")
    # The statistics have one row per feature, so they are safe to broadcast.
    cells = (
        values.join(F.broadcast(feature_stats), "feature")
        .groupBy(*feature_stats.columns, cell_idx)
        .agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))
    )
    last_point_no = CURVE_POINTS - 1
    kernel = f"exp(-pow((grid_x - centre) / bandwidth, 2) / 2) / (bandwidth * {math.sqrt(2 * math.pi)}D)"
    return (
        cells.withColumn("point_no", F.expr(f"explode(sequence(0, {last_point_no}))"))
        .withColumn(
            "grid_x", F.expr(f"low + (high - low) * point_no / {last_point_no}")
        )
        .groupBy("feature", "point_no", "grid_x")
        .agg(F.expr(f"sum(weight / n * {kernel}) AS density"))
    )
