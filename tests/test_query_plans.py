"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from frontage.features.competitors import label_competitors, split_train_test
from frontage.reports.documents import build_site_documents
from frontage.reports.estimates import approx_demographic_medians
from frontage.reviews.lexicon import review_sentiment
from frontage.runtime import materialize, get_shared_dir
from frontage.scoring.market import baseline_property_labels
from frontage.sources.raw import RawTables
from frontage.warehouse import tables
from frontage.warehouse.star import resolve_star_schema


def explain_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_labelling_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", explain_plan(label_competitors(spark, sample_dir))
    )
    rating_cols = {"rating", "user_ratings_total"}
    sentiment_cols = {"top_review_sentiment", "low_review_sentiment"}
    assert (
        set(re.findall(r"(\w+):", read_schema))
        == {"competitor_id", "business_age"} | rating_cols | sentiment_cols
    )


def test_mean_income_is_not_computed_when_spending_is_unused(spark, sample_dir):
    assert "median_household_income" not in explain_plan(
        split_train_test(spark, sample_dir)
    )


def test_delivery_date_filter_is_pushed_down(spark, sample_dir):
    batch_df = RawTables(spark, sample_dir)["property_listings"].filter(
        "delivered_on >= DATE '2024-10-01'"
    )
    assert "GreaterThanOrEqual(delivered_on" in explain_plan(
        tables.current_listings(batch_df)
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(label_competitors(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_competitors_are_aggregated_before_property_join(spark, sample_dir):
    operators = get_plan_operators(baseline_property_labels(spark, sample_dir))
    (join_index,) = (
        i for i, operator in enumerate(operators) if operator.endswith("Join")
    )
    assert (
        "HashAggregate" in operators[:join_index]
        and "HashAggregate" not in operators[join_index:]
    )


def test_exploded_review_tokens_are_not_shuffled(spark, sample_dir):
    operators = get_plan_operators(review_sentiment(spark, sample_dir))
    assert "Exchange" not in operators[operators.index("Generate") :]


def test_site_documents_reuse_deduplicated_competitors(spark, sample_dir):
    assert not any(
        "competitor_places" in file
        for file in build_site_documents(
            resolve_star_schema(spark, sample_dir), 5
        ).inputFiles()
    )


def test_approx_medians_coalesce_input_and_avoid_single_partition_merge(
    spark, sample_dir
):
    medians_df = approx_demographic_medians(spark, sample_dir)
    assert "Coalesce" in get_plan_operators(
        medians_df
    ) and "SinglePartition" not in explain_plan(medians_df)


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
