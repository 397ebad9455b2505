"""Tests for model training and tuning, evaluated on the competitor holdout set."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from frontage.features.competitors import competitor_training_table, split_train_test
from frontage.features.properties import SHARED_FEATURES
from frontage.functions.labels import LABELS, PROBABILITIES
from frontage.models import training
from frontage.models.classifiers import (
    SAVED_MODEL,
    BoostedTrees,
    BoostingSize,
    Forest,
    ForestSize,
)
from frontage.models.preparation import UNSEEN_CODE, FeaturePreprocessor, bin_index
from frontage.operators.rows import literal_table
from frontage.sources.store import Store
from frontage.warehouse.star import resolve_star_schema
from tests.comparison import to_indexed_pandas, run_reference_query

TINY_BOOSTING_SIZE = BoostingSize(rounds=2, depth=2)


@pytest.fixture(scope="module")
def split(spark, sample_dir) -> pd.DataFrame:
    return to_indexed_pandas(split_train_test(spark, sample_dir), "competitor_id")


@pytest.fixture(scope="module")
def majority_share(split) -> float:
    return (
        split.query("held_out")["success_category"].value_counts(normalize=True).max()
    )


@pytest.fixture(scope="module")
def awkward_data(spark, awkward_dir) -> training.Dataset:
    return training.Dataset.of(resolve_star_schema(spark, awkward_dir))


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> Store:
    return Store(spark, str(tmp_path_factory.mktemp("reports")))


def holdout_correctness(predictions_df, split: pd.DataFrame) -> pd.Series:
    """Return whether each holdout prediction is correct, indexed by true label. Every competitor must have a prediction."""
    actual = to_indexed_pandas(predictions_df, "competitor_id")
    pd.testing.assert_frame_equal(actual[split.columns], split)
    assert actual["success_label_prob"].between(1 / 3, 1).all()
    holdout = actual.query("held_out")
    return (holdout["success_label"] == holdout["success_category"]).set_axis(
        holdout["success_category"]
    )


def record_fit_events(monkeypatch, estimator_cls: type, num_cores: int) -> list[str]:
    """Record the start and end of each subsequent fit call. Training data is partitioned as if it were very large."""
    events, original_fit = [], estimator_cls.fit

    def spy_fit(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(estimator_cls, "fit", spy_fit)
    monkeypatch.setattr("frontage.models.classifiers.USUAL_PARTITIONS", 4 * num_cores)
    for model_cls in (Forest, BoostedTrees):
        monkeypatch.setattr(model_cls, "FEWEST_EXAMPLES_PER_TASK", 1)
    return events


def test_missing_station_distances_are_imputed_uniformly_from_1_to_5_km(
    spark, sample_dir
):
    table = to_indexed_pandas(
        competitor_training_table(spark, sample_dir), "competitor_id"
    )
    imputed = table.query("distance_filled")["distance_to_station_km"]
    observed = table.query("not distance_filled")["distance_to_station_km"]
    assert imputed.between(1, 5).all()
    assert imputed.quantile([0.25, 0.5, 0.75]).tolist() == pytest.approx(
        [2, 3, 4], abs=0.15
    )
    assert observed.equals(
        run_reference_query("competitor_details", sample_dir, "competitor_id").loc[
            observed.index, observed.name
        ]
    )


def test_feature_importance_ranking_does_not_modify_saved_model(
    spark, awkward_dir, awkward_data, store
):
    awkward_data.fit_boosted(TINY_BOOSTING_SIZE).save(store)
    saved_version = store.current(SAVED_MODEL)
    ranking_df = training.feature_importance_ranking(
        spark, awkward_dir, store.root, ForestSize(2, 2)
    )
    importances = to_indexed_pandas(
        ranking_df.where("model_name = 'gradient_boosting'"), "feature"
    )["importance"]
    assert importances.to_dict() == pytest.approx(BoostedTrees.load_importances(store))
    assert store.current(SAVED_MODEL) == saved_version


def test_shallow_forest_is_identical_without_node_id_caching(awkward_data):
    train_df, preprocessor = awkward_data.examples(
        Forest, training.SITE_FEATURES, bins=32
    )
    uncached = Forest.fit(train_df, preprocessor, ForestSize(2, 8)).trees
    cached = RandomForestClassifier(
        numTrees=2, maxDepth=8, cacheNodeIds=True, seed=42
    ).fit(train_df)
    assert not uncached.getCacheNodeIds()
    assert (
        uncached.toDebugString.splitlines()[1:] == cached.toDebugString.splitlines()[1:]
    )


def test_preprocessor_fits_on_training_data_and_never_returns_null(spark):
    schema = "category_name string, total_aadt double, population_density double"
    train_df = literal_table(
        spark,
        [("retail", 10.0, None), ("office", 30.0, None), (None, None, None)],
        schema,
    )
    preprocessor = FeaturePreprocessor.fit(
        train_df, ["category_encoded", "total_aadt", "population_density"]
    )
    test_df = literal_table(
        spark, [("retail", 50.0, 7.0), ("marina", None, None)], schema
    )
    assert test_df.select(*preprocessor.columns()).collect() == [
        (1, 2, 0),
        (UNSEEN_CODE, 0.5, 0),
    ]


def test_binning_produces_equal_frequency_bins(spark):
    df = spark.range(400).selectExpr("exp(id / 10) AS total_aadt")
    preprocessor = FeaturePreprocessor.fit(df, ["total_aadt"]).binned(df, 4)
    binned_df = df.select(
        *FeaturePreprocessor.from_json(preprocessor.to_json()).columns()
    )
    assert dict(binned_df.groupBy("total_aadt").count().collect()) == dict.fromkeys(
        range(4), 100
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5, 31, 32])
def test_bin_index_matches_numpy_searchsorted(spark, count):
    edges = np.arange(count, dtype=float)
    values = [*np.arange(-1, 34, 0.5), -np.inf, np.inf, np.nan]
    df = literal_table(spark, [(value,) for value in values], "value double")
    actual = df.select("value", bin_index(F.col("value"), edges.tolist())).collect()
    assert [index for _, index in actual] == np.searchsorted(
        edges, [value for value, _ in actual]
    ).tolist()


def test_holdout_rows_do_not_affect_model(awkward_data):
    corrupted_df = awkward_data.rows.withColumns(
        {
            "total_aadt": F.expr("if(held_out, 1e9, total_aadt)"),
            "success_category": F.expr("if(held_out, 'Successful', success_category)"),
        }
    )
    corrupted_data = training.Dataset(
        corrupted_df.repartition(5),
        awkward_data.row_count,
        awkward_data.training_counts,
    )
    first, second = (
        awkward_data.predictions(data.fit_boosted(TINY_BOOSTING_SIZE))
        for data in (awkward_data, corrupted_data)
    )
    pd.testing.assert_frame_equal(
        to_indexed_pandas(first, "competitor_id"),
        to_indexed_pandas(second, "competitor_id"),
    )


def test_boosted_ensembles_are_fitted_sequentially_on_large_inputs(
    spark, awkward_data, monkeypatch
):
    events = record_fit_events(
        monkeypatch, GBTClassifier, spark.sparkContext.defaultParallelism
    )
    awkward_data.fit_boosted(BoostingSize(rounds=1, depth=1))
    assert events == ["start", "end"] * 2


def test_boosted_model_with_few_rounds_is_identical_without_checkpointing(awkward_data):
    train_df, preprocessor = awkward_data.examples(
        BoostedTrees, SHARED_FEATURES, bins=32
    )
    actual = BoostedTrees.fit(
        train_df, preprocessor, BoostingSize(rounds=20, depth=1)
    ).ensembles[0]
    binary_df = train_df.selectExpr("features", "double(label > 0) AS label")
    checkpointed = GBTClassifier(
        maxIter=20, maxDepth=1, checkpointInterval=10, seed=42
    ).fit(binary_df)
    assert actual.getCheckpointInterval() > actual.getNumTrees
    assert (
        actual.toDebugString.splitlines()[1:]
        == checkpointed.toDebugString.splitlines()[1:]
    )


def test_save_and_load_preserves_predictions(awkward_data, store):
    model = awkward_data.fit_boosted(TINY_BOOSTING_SIZE)
    model.save(store)
    reloaded = BoostedTrees.load(store)
    before, after = (
        to_indexed_pandas(m.predict(awkward_data.rows), "competitor_id")
        for m in (model, reloaded)
    )
    pd.testing.assert_frame_equal(before, after, check_exact=True)
    np.testing.assert_allclose(after[list(PROBABILITIES)].sum(axis=1), 1)
    assert reloaded.size == TINY_BOOSTING_SIZE
    with pytest.raises(ValueError, match="total_aadt, category_name"):
        reloaded.predict(awkward_data.rows.drop("total_aadt", "category_name"))


@pytest.mark.parametrize("label", LABELS)
def test_single_class_model_predicts_that_class_and_has_no_importances(
    awkward_data, store, label
):
    df = awkward_data.rows.withColumn("success_category", F.lit(label))
    data = training.Dataset(df, awkward_data.row_count, awkward_data.training_counts)
    model = data.fit_boosted(BoostingSize(rounds=1, depth=2))
    assert data.predictions(model).select("success_label").distinct().collect() == [
        (label,)
    ]
    model.save(store)
    with pytest.raises(ValueError, match="no feature importances"):
        BoostedTrees.load_importances(store)


def test_leakage_report_scores_only_holdout_rows(
    spark, awkward_dir, awkward_data, store, monkeypatch
):
    model = awkward_data.fit_boosted(TINY_BOOSTING_SIZE)
    model.save(store)
    all_predictions_df = training.with_place_id(
        awkward_data.predictions(model), resolve_star_schema(spark, awkward_dir)
    )
    prediction_count = spark.sparkContext.accumulator(0)
    predict = BoostedTrees.predict
    counting_column = F.udf(lambda label: prediction_count.add(1) or label)(
        "success_prediction"
    )
    monkeypatch.setattr(
        BoostedTrees,
        "predict",
        lambda *args: predict(*args).withColumn("success_prediction", counting_column),
    )

    report = training.held_out_leakage_report(spark, awkward_dir, store.root).collect()

    assert sorted(report) == sorted(
        training.accuracy_by_training_overlap(all_predictions_df).collect()
    )
    assert prediction_count.value == awkward_data.rows.where("held_out").count()


def test_training_without_competitors_raises_clear_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled competitors"):
        training.competitor_success_model(spark, empty_dir)
