"""Feature encoding, scaling and imputation, fitted once on the training set and applied to any dataset."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.features.competitors import ENCODED_COLUMNS
from frontage.operators.rows import require_columns
from frontage.operators.scaling import Range, index_in

UNSEEN_CODE = -1


def input_columns(features: Sequence[str]) -> list[str]:
    """Return the source column name for each feature."""
    return [ENCODED_COLUMNS.get(feature, feature) for feature in features]


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Count the sorted ``edges`` that are less than ``value``, using binary search."""
    levels = len(edges).bit_length()
    # Spark orders NaN above every number, so the padding is never counted.
    padded_edges = [
        *(f"{edge!r}D" for edge in edges),
        *["double('NaN')"] * (2**levels - len(edges)),
    ]
    edge_array = F.expr(f"array({', '.join(padded_edges)})")
    steps = F.lit([2**level for level in reversed(range(levels))]).cast("array<int>")

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.element_at(edge_array, index + step) < value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Ordinal-encodes categorical features, and mean-imputes and min-max scales numeric ones, using
    training set statistics. Saving it with the model keeps scoring consistent with training.
    """

    features: Sequence[str]
    names: dict[str, list[str]]
    ranges: dict[str, Range]
    means: dict[str, float]
    edges: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        """Learn the categories, ranges and means. Categories come from the taxonomy, so cardinality is low."""
        require_columns(train_df, input_columns(features), "training")
        categorical = [name for name in features if name in ENCODED_COLUMNS]
        numeric = [name for name in features if name not in ENCODED_COLUMNS]
        # Collecting the categories in the same aggregation as the statistics would disable codegen for both.
        categories = {
            name: train_df.select(ENCODED_COLUMNS[name]).dropna().distinct().collect()
            for name in categorical
        }
        stat_exprs = [
            f"array(double(min({name})), double(max({name})), avg({name})) AS {name}"
            for name in numeric
        ]
        stats = train_df.selectExpr(*stat_exprs).first()
        return cls(
            features=list(features),
            names={
                name: sorted(value for (value,) in rows)
                for name, rows in categories.items()
            },
            ranges={name: Range(*stats[name][:2]) for name in numeric},
            means={name: stats[name][2] or 0.0 for name in numeric},
        )

    @property
    def most_codes(self) -> int:
        return max(map(len, self.names.values()), default=0)

    def binned(self, sample_df: DataFrame, bins: int) -> Self:
        """Return a copy that discretizes numeric features into quantile bins estimated from a small sample."""
        values = sample_df.select(
            *(self._prepared(name).alias(name) for name in self.ranges)
        ).toArrow()
        quantiles = {
            name: np.quantile(values[name], np.arange(1, bins) / bins, method="lower")
            for name in self.ranges
        }
        return replace(
            self,
            edges={
                name: np.unique(cut_points).tolist()
                for name, cut_points in quantiles.items()
            },
        )

    def columns(self) -> list[Column]:
        """Return the preprocessed features as non-null double columns."""
        return [
            self._prepared(name).cast("double").alias(name) for name in self.features
        ]

    def _prepared(self, name: str) -> Column:
        if name in self.names:
            return F.coalesce(
                index_in(ENCODED_COLUMNS[name], self.names[name]), F.lit(UNSEEN_CODE)
            )
        scaled = self.ranges[name].unit(F.coalesce(name, F.lit(self.means[name])))
        return bin_index(scaled, self.edges[name]) if name in self.edges else scaled

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        return cls(
            **data
            | {
                "ranges": {
                    name: Range(*bounds) for name, bounds in data["ranges"].items()
                }
            }
        )
