"""Tests that jobs with an intermediate training step materialize only the columns used downstream."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from frontage.models.classifiers import BoostingSize
from frontage.scoring.recommendations import site_recommendation_summaries

TINY_BOOSTING_SIZE = BoostingSize(rounds=2, depth=2)
COMPETITOR_MEASURES = {
    "rating",
    "weighted_rating",
    "aggregate_sentiment",
    "business_age",
}


@pytest.fixture
def copied(monkeypatch) -> set[str]:
    """Record the column names of every DataFrame checkpointed or written during the test."""
    columns = set()
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: columns.update(df.columns) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: columns.update(df.columns) or write(df))
    )
    return columns


def test_summaries_materialize_only_aggregated_competitor_ratings(
    spark, awkward_dir, copied
):
    site_recommendation_summaries(spark, awkward_dir, boosting_size=TINY_BOOSTING_SIZE)
    assert {"success_category", "avg_competitor_rating"} <= copied
    assert not copied & COMPETITOR_MEASURES
