"""Tests for the end-to-end run from raw tables to the fact table, and the jobs that use its saved model."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from frontage.features.competitors import competitor_training_table
from frontage.functions.labels import PROBABILITIES
from frontage.models.classifiers import SAVED_MODEL, BoostingSize
from frontage.models.training import (
    PREDICTIONS_TABLE,
    competitor_success_model,
    held_out_leakage_report,
)
from frontage.scoring.recommendations import (
    recommend_categories,
    site_recommendation_summaries,
)
from tests.comparison import to_indexed_pandas

RUN_TIME = datetime(2025, 3, 1, 6, tzinfo=UTC)
TINY_BOOSTING_SIZE = BoostingSize(rounds=2, depth=3)


def min_max_scale(raw_scores: pd.Series, max_score: int) -> pd.Series:
    return 1 + (max_score - 1) * (raw_scores - raw_scores.min()) / (
        raw_scores.max() - raw_scores.min()
    )


def test_standalone_training_saves_model_and_holdout_predictions(
    spark, awkward_dir, store
):
    predictions = to_indexed_pandas(
        competitor_success_model(spark, awkward_dir, store.root, TINY_BOOSTING_SIZE),
        "competitor_id",
    )
    stored = to_indexed_pandas(store.read(PREDICTIONS_TABLE), "competitor_id")
    pd.testing.assert_frame_equal(
        stored, predictions.query("held_out")[["success_label", "success_label_prob"]]
    )
    assert store.notes(SAVED_MODEL)["size"] == {"rounds": 2, "depth": 3, "bins": 32}
    assert store.notes(SAVED_MODEL)["layout"] == {"partitions": 1, "max_bins": 32}
