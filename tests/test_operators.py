"""Tests for join, ranking, scaling and statistics operators, using native Spark and NumPy as references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frontage.operators import quantiles
from frontage.operators.distributions import Bins, compute_histograms
from frontage.operators.imputation import fill_mean, fill_median
from frontage.operators.joins import Lookup, join_lookup, salted_join, sparse_join
from frontage.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    lower_median,
    quantile,
)
from frontage.operators.rows import preview_rows, literal_table, require_columns
from frontage.operators.scaling import Range, compute_column_ranges, with_ordinal_codes
from frontage.operators.statistics import correlations
from frontage.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.comparison import assert_same_rows, to_indexed_pandas


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_native_join(spark, configure, how, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, 100)
    df = make_skewed_df(spark, 3000)
    lookup_df = literal_table(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (8, None), (9999, "d")],
        "key long, value string",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], "id", how), df.join(lookup_df, "key", how)
    )


def test_large_lookup_is_not_broadcast_and_hot_keys_are_salted(spark, configure):
    configure(BROADCAST_BYTES, 1000)
    configure(ROWS_PER_TASK, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = join_lookup(
        make_skewed_df(spark, 30_000),
        spark.range(500).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "id",
    )
    hot_keys_df = joined_df.withColumn("task", F.spark_partition_id()).where(
        "key = 7 OR key IS NULL"
    )
    assert (
        hot_keys_df.groupBy("key", "task").count().agg(F.max("count")).first()[0] < 3000
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_evaluates_expensive_input_once(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    df = make_skewed_df(spark, 3000).mapInArrow(count_rows, "id long, key long")
    for name in ("first", "second"):
        df = salted_join(
            df,
            spark.range(500).selectExpr("id AS key", f"-id AS {name}"),
            ["key"],
            "id",
        )
    assert len(df.collect()) == rows_evaluated.value == 3000


@pytest.mark.parametrize(
    ("how", "spread_by"),
    [("left", "id"), ("inner", None), ("semi", "id"), ("anti", None)],
)
def test_sparse_join_matches_native_join(spark, configure, how, spread_by):
    configure(BROADCAST_BYTES, 100)
    df = make_skewed_df(spark, 3000)
    lookup_df = literal_table(
        spark,
        [(key, "a") for key in (7, 7, None, *range(0, 900, 9))],
        "key long, value string",
    )
    assert_same_rows(
        sparse_join(df, lookup_df, ["key"], how, spread_by),
        df.join(lookup_df, "key", how),
    )


def test_sparse_join_avoids_shuffling_most_rows(spark, configure):
    configure(BROADCAST_BYTES, 5000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    unmatched_df = sparse_join(
        spark.range(50_000, numPartitions=1), spark.range(0, 50_000, 50), ["id"], "anti"
    )
    partition_sizes = [
        count
        for _, count in unmatched_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 49_000 and max(partition_sizes) > 44_000


def test_sparse_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        sparse_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], "semi"
        )


def test_lookup_size_includes_nested_string_bytes(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('é', 1000) AS text)) AS nested"
    )
    assert 20_000 < Lookup.of(df).size_bytes == Lookup.of_stored(df).size_bytes < 21_000


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_quantiles_are_exact(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    continuous = np.random.default_rng(1).normal(size=1000)
    tied = np.where(continuous > 0.4, 0.0, continuous.round(1))
    records = [(a, b, None) for a, b in zip(continuous, tied)] + [
        (None, None, None)
    ] * 50
    df = literal_table(spark, records, "spread double, lumpy double, absent double")
    quantile_specs = {
        name: quantile(probability) for name, probability in QUARTILES.items()
    } | {"lower": lower_median()}

    actual = column_quantiles(df, df.columns, quantile_specs)

    assert set(actual) == {"spread", "lumpy"}
    for name, values in {"spread": continuous, "lumpy": tied}.items():
        expected = dict(
            zip(QUARTILES, np.quantile(values, list(QUARTILES.values())))
        ) | {"lower": np.sort(values)[499]}
        assert actual[name] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("bracket", [quantiles.BRACKET, (0.1, 0.2), (0.8, 0.9)])
def test_large_table_medians_are_exact_even_outside_bracket(
    spark, monkeypatch, bracket
):
    monkeypatch.setattr(quantiles, "BRACKET", bracket)
    df = spark.range(50_000).selectExpr(
        "id",
        "sin(id) AS spread",
        "int(id % 2) AS halves",
        "if(id < 3, id, NULL) AS rare",
        "double(NULL) AS absent",
    )
    expected = df.toPandas().quantile(0.5, interpolation="lower").dropna().to_dict()
    assert quantiles.lower_medians(df, df.columns, "id", 50_000) == expected


def test_nulls_are_imputed_with_mean_or_lower_median(spark):
    df = literal_table(
        spark,
        [(0, 1, None), (1, 4, None), (2, None, None)],
        "id int, x int, absent double",
    )
    assert sorted(fill_mean(df, ["x", "absent"]).collect()) == [
        (0, 1, None),
        (1, 4, None),
        (2, 2.5, None),
    ]
    assert sorted(fill_median(df, ["x", "absent"], "id", 3).collect()) == [
        (0, 1, None),
        (1, 4, None),
        (2, 1, None),
    ]


def test_scaling_preserves_nulls_and_handles_constant_columns(spark):
    df = literal_table(
        spark,
        [(2.0, 5), (4.0, 5), (10.0, 5), (None, None)],
        "varied double, constant int",
    )
    ranges = compute_column_ranges(df, df.columns)
    scaled_df = df.select(
        *(
            column
            for name, bounds in ranges.items()
            for column in (bounds.unit(name), bounds.score(name, 10))
        )
    )
    assert scaled_df.collect() == [
        (0, 1, 0, None),
        (0.25, 3.25, 0, None),
        (1, 10, 0, None),
        (None, None, None, None),
    ]


def test_ordinal_codes_follow_code_point_order(spark):
    names = ["b", "É", "10", "2", None, "", "b", "￮", "🙂"]
    df = literal_table(spark, enumerate(names), "id int, name string")
    codes = dict(
        with_ordinal_codes(df, {"code": "name"}, "id").select("name", "code").collect()
    )
    assert codes == {
        name: code for code, name in enumerate(sorted(set(names) - {None}))
    } | {None: None}


def test_histogram_puts_max_in_last_bin_and_includes_empty_bins(spark):
    df = literal_table(
        spark, [(0.0, 3), (1.0, 3), (4.0, 3), (None, None)], "x double, constant int"
    )
    bins = {"x": Bins(0.0, 4.0, 4), "constant": Bins.spanning(Range(3.0, 3.0), 2)}
    actual = to_indexed_pandas(
        compute_histograms(df, bins, {"rows": "1"}), ["feature", "bin_no"]
    )
    assert actual.loc["x", "rows"].tolist() == [1, 1, 0, 1]
    assert actual.loc["constant"].to_numpy().tolist() == [[2.5, 3, 0], [3, 3.5, 3]]


def test_correlations_use_pairwise_complete_rows(spark):
    records = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 9.0, 0.1),
        (None, 50.0, 0.1),
        (7.0, None, None),
    ]
    df = literal_table(spark, records, "a double, b double, constant double")
    actual = to_indexed_pandas(correlations(df, df.columns), ["feature_a", "feature_b"])
    assert actual.loc["a", "b"].tolist() == pytest.approx(
        [3, np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1]]
    )
    assert actual.loc["constant", "correlation"].isna().all()


def test_preview_rows_is_independent_of_partitioning(spark):
    assert [
        row.id for row in preview_rows(spark.range(100).repartition(7), 3).collect()
    ] == [0, 1, 2]


def test_ordinal_codes_support_high_cardinality(spark, configure):
    configure(ROWS_PER_TASK, 5000)
    df = spark.range(30_000).selectExpr("id", "format_string('type %05d', id) AS name")
    assert (
        with_ordinal_codes(df, {"code": "name"}, "id").where("code = id").count()
        == 30_000
    )


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="scoring: price, area"):
        require_columns(spark.range(1), ["price", "id", "area"], "scoring")
