"""Tests that multi-pass training and scoring jobs compute their expensive steps only once."""

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from frontage.features.properties import SHARED_FEATURES
from frontage.models.classifiers import BoostedTrees, BoostingSize
from frontage.models.training import Dataset, split_training_rows
from frontage.runtime import BROADCAST_BYTES, run_concurrently
from frontage.sources.csv_files import write_csv
from frontage.sources.raw import RawTables
from frontage.warehouse import tables
from frontage.warehouse.star import resolve_star_schema
from tests.comparison import assert_same_rows, to_indexed_pandas
from tests.made_up import make_dirty_tables, write_table
from tests.test_query_plans import get_plan_operators

SMALL_BOOSTING_SIZE = BoostingSize(rounds=2, depth=3)


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory) -> str:
    """Write synthetic search results to more files than there are cores, with duplicates within and across files."""
    input_dir = tmp_path_factory.mktemp("many_files")
    rows = make_dirty_tables()["competitor_places"]
    num_files = 2 * spark.sparkContext.defaultParallelism
    table_dir = input_dir / "competitor_places.parquet"
    common_rows = [*rows[:3], rows[3] | {"competitor_id": None}]
    table_dir.mkdir()
    for i in range(num_files):
        file_rows = rows[i::num_files]
        write_table(
            table_dir / f"part-{i}.parquet",
            "competitor_places",
            [*common_rows, *file_rows, *file_rows[-1:]],
        )
    return str(input_dir)


@pytest.fixture
def a_task_per_file(configure) -> None:
    configure("spark.sql.files.maxPartitionBytes", 2**20)


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> Dataset:
    return Dataset.of(resolve_star_schema(spark, awkward_dir))


@pytest.mark.parametrize(("broadcast_bytes", "shuffled"), [(2**20, False), (0, True)])
def test_competitors_are_shuffled_only_if_duplicates_cannot_be_broadcast(
    spark, many_files_dir, a_task_per_file, configure, broadcast_bytes, shuffled
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    star = resolve_star_schema(spark, many_files_dir)
    assert ("Window" in get_plan_operators(star["competitors"])) == shuffled
    assert_same_rows(
        star["competitors"], tables.build_competitors(star.raw["competitor_places"])
    )


def test_concurrent_steps_run_duplicate_detection_once(
    spark, many_files_dir, a_task_per_file, monkeypatch
):
    star = resolve_star_schema(spark, many_files_dir)
    checkpoint_calls = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or checkpoint(df),
    )
    run_concurrently(spark, [lambda: star["competitors"]] * 3)
    assert len(checkpoint_calls) == 1


def test_competitors_are_deduplicated_across_csv_files(
    spark, many_files_dir, a_task_per_file, tmp_path
):
    table = "competitor_places"
    star = resolve_star_schema(spark, str(tmp_path))
    source_df = RawTables(spark, many_files_dir)[table].where(
        "competitor_id IS NOT NULL"
    )
    write_csv(source_df, table, star.raw.path(table, "csv"))
    assert_same_rows(star["competitors"], tables.build_competitors(source_df))


def test_training_rows_are_materialized_when_join_requires_shuffle(
    spark, awkward_dir, configure
):
    expected = split_training_rows(
        resolve_star_schema(spark, awkward_dir), SHARED_FEATURES
    ).toArrow()
    configure(BROADCAST_BYTES, 0)
    training_df = Dataset.for_one_fit(
        resolve_star_schema(spark, awkward_dir), SHARED_FEATURES
    ).rows
    assert not any(
        operator.endswith(("Join", "Exchange"))
        for operator in get_plan_operators(training_df)
    )
    assert_same_rows(training_df, expected)


def test_boosting_fits_identical_trees_from_disk_cached_examples(data, monkeypatch):
    monkeypatch.setattr(
        BoostedTrees,
        "FEWEST_EXAMPLES_PER_TASK",
        sum(data.training_counts.values()) // 3,
    )
    fit, calls = BoostedTrees.fit, []
    expected = fit(
        *data.examples(BoostedTrees, SHARED_FEATURES, SMALL_BOOSTING_SIZE.bins),
        SMALL_BOOSTING_SIZE,
    )
    monkeypatch.setattr(
        BoostedTrees,
        "fit",
        lambda df, *args: calls.append((df, df.storageLevel)) or fit(df, *args),
    )
    actual = data.fit_boosted(SMALL_BOOSTING_SIZE)
    ((examples_df, storage_level),) = calls
    assert (
        storage_level.useDisk
        and not storage_level.useMemory
        and not examples_df.storageLevel.useDisk
    )
    assert actual.layout == expected.layout and actual.layout.partitions > 1
    for actual_ensemble, expected_ensemble in zip(
        actual.ensembles, expected.ensembles, strict=True
    ):
        assert (
            actual_ensemble.toDebugString.splitlines()[1:]
            == expected_ensemble.toDebugString.splitlines()[1:]
        )


def test_omitting_raw_predictions_preserves_probabilities(data):
    model = data.fit_boosted(SMALL_BOOSTING_SIZE)
    predictions_df = model.predict(data.rows)
    assert (
        "rawPrediction"
        not in predictions_df._jdf.queryExecution().analyzed().toString()
    )
    features_df = data.rows.withColumn(
        "features", array_to_vector(F.array(*model.preparation.columns()))
    )
    positive_prob = vector_to_array(F.col("probability"))[1].alias("goes_on")
    stage_dfs = (
        ensemble.transform(features_df).select("competitor_id", positive_prob)
        for ensemble in model.ensembles
    )
    first_prob, second_prob = (
        to_indexed_pandas(stage_df, "competitor_id")["goes_on"]
        for stage_df in stage_dfs
    )
    assert to_indexed_pandas(predictions_df, "competitor_id")["successful_prob"].equals(
        first_prob * second_prob
    )
