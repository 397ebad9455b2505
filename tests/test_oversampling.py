"""Tests for oversampling, validating synthetic rows against a brute-force nearest-neighbour search."""

import numpy as np
import pandas as pd
import pytest

from frontage.features.competitors import split_train_test
from frontage.functions.labels import LABELS
from frontage.models.oversampling import (
    NEIGHBOURS,
    oversample,
    oversample_minority_labels,
)
from frontage.operators.rows import literal_table
from frontage.runtime import ROWS_PER_TASK, TILE_POINTS
from tests.comparison import to_indexed_pandas
from tests.test_query_plans import explain_plan

FEATURES = ["a", "b", "c"]
KEY_COLUMNS = ["base_id", "copy_no"]


def make_labelled_df(spark, class_sizes: tuple[int, int, int]):
    """Return a DataFrame with the given row count per label. A third of the rows share the same feature vector."""
    rng = np.random.default_rng(1)
    labels = [label for label, size in zip(LABELS, class_sizes) for _ in range(size)]
    records = [
        (key, label, *(rng.random(3) * bool(key % 3)))
        for key, label in enumerate(labels)
    ]
    return literal_table(
        spark,
        records,
        "competitor_id long, success_category string, a double, b double, c double",
    )


def assert_interpolated(balanced_df: pd.DataFrame, features: list[str]) -> None:
    for _, class_df in balanced_df.groupby("success_category"):
        originals, synthetic = (
            class_df.xs(0, level="copy_no")[features],
            class_df.query("copy_no > 0").reset_index(),
        )
        copy_stats = (
            class_df.reset_index().groupby("base_id")["copy_no"].agg(["max", "count"])
        )
        assert (copy_stats["max"] == copy_stats["count"] - 1).all() and np.ptp(
            copy_stats["max"]
        ) <= 1
        assert (synthetic["base_id"] != synthetic["neighbour_id"]).all() and synthetic[
            "gap"
        ].between(0, 1).all()

        bases, neighbours = (
            originals.loc[synthetic[id_column]].to_numpy()
            for id_column in ("base_id", "neighbour_id")
        )
        np.testing.assert_allclose(
            synthetic[features],
            bases + synthetic[["gap"]].to_numpy() * (neighbours - bases),
        )
        original_vectors = originals.to_numpy()
        for base, neighbour in zip(bases, neighbours):
            nearest_distances = np.sort(
                np.linalg.norm(original_vectors - base, axis=1)
            )[: NEIGHBOURS + 1]
            assert np.linalg.norm(neighbour - base) <= nearest_distances[-1] + 1e-12


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ((300, 290, 40), (300, 300, 300)),
        ((2500, 1, 2), (2500, 1, 2500)),
        ((30, 0, 30), (30, 0, 30)),
    ],
)
def test_minority_classes_are_oversampled_to_majority_size_by_interpolation(
    spark, configure, before, after
):
    configure(TILE_POINTS, 50)
    configure(ROWS_PER_TASK, 100)
    balanced_df, counts = oversample(make_labelled_df(spark, before), FEATURES)
    balanced_df = to_indexed_pandas(balanced_df, KEY_COLUMNS)
    assert counts == dict(zip(LABELS, zip(before, after)))
    assert (
        tuple((balanced_df["success_category"] == label).sum() for label in LABELS)
        == after
    )
    assert_interpolated(balanced_df, FEATURES)


def test_oversample_is_independent_of_partitioning(spark):
    df = make_labelled_df(spark, (90, 60, 9))
    first, second = (
        to_indexed_pandas(
            oversample(df.repartition(num_partitions), FEATURES)[0], KEY_COLUMNS
        )
        for num_partitions in (1, 5)
    )
    pd.testing.assert_frame_equal(first, second, check_exact=True)


def test_scan_of_original_rows_uses_predicate_pushdown_and_column_pruning(spark):
    balanced_df, _ = oversample(make_labelled_df(spark, (4, 4, 4)), FEATURES)
    plan = explain_plan(
        balanced_df.where("success_category = 'Potential'").select("base_id")
    )
    assert "EqualTo(success_category,Potential)" in plan
    assert "ReadSchema: struct<competitor_id:bigint,success_category:string>" in plan
