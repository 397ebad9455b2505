"""Edge-case tests for row-level column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from frontage.functions import cleaning, geo, labels, measures
from frontage.functions.randomness import held_out, uniform
from frontage.operators.rows import literal_table


@pytest.fixture
def check(spark):
    """Provide a function that checks a column expression against (*inputs, expected) test cases."""

    def assert_cases(expr, schema: str, cases: list[tuple]) -> None:
        input_df = literal_table(spark, [case[:-1] for case in cases], schema)
        assert [
            (*case[:-1], row[0])
            for case, row in zip(cases, input_df.select(expr).collect())
        ] == cases

    return assert_cases


def test_normalize_tract_code(check):
    equivalent = [
        "01001002037",
        "1001002037",
        "1001002037.0",
        "1.001002037e+09",
        "1001002037E0",
        " 1001002037 ",
    ]
    invalid = [
        None,
        "",
        "N/A",
        "1001002037.00",
        "1001002037\n",
        "\t1001002037",
        "-1",
        "1e-1",
        "1.5e0",
        "1e11",
        "١٢",
    ]
    edge_cases = [
        ("6.037e+09", "06037000000"),
        ("6037.0", "00000006037"),
        ("123456789012", "12345678901"),
    ]
    cases = (
        [(text, "01001002037") for text in equivalent]
        + [(text, None) for text in invalid]
        + edge_cases
    )
    check(
        cleaning.normalize_tract_code(),
        "census_tract string",
        cases + [("1.00000000000000000001e+09", None)],
    )


def test_unpad_tract_code(check):
    check(
        cleaning.unpad_tract_code(),
        "census_tract string",
        [("01001002030", "1001002030"), ("000", ""), (None, None)],
    )


def test_extract_price_digits(check):
    valid_cases = [("$1,250,000", "1250000"), (" $ 12.50 ", "12.50"), ("$0", "0")]
    invalid = ["Unpriced", "$1.2M", "$28/SF/yr", "-5", "1e5", "5.", "5\n", "", None]
    check(
        cleaning.extract_price_digits(),
        "price string",
        valid_cases + [(text, None) for text in invalid],
    )


def test_price_per_sqft_rounds_half_up(check):
    cases = [
        ("1005", 1000, 1.01),
        ("1004.9999", 1000, 1.0),
        ("10", 0, None),
        (None, 5, None),
        (str(10**30), 1, 1e30),
    ]
    check(cleaning.price_per_sqft("digits", "area"), "digits string, area int", cases)


def test_square_feet_and_size_categories(check):
    check(
        cleaning.clean_square_feet(),
        "square_foot double",
        [(-3000.9, 3000), (2147483647.9, 2**31 - 1), (3e9, None)],
    )
    size_cases = [
        (None, "Small"),
        (3000, "Small"),
        (3001, "Medium"),
        (5000, "Medium"),
        (5001, "Large"),
    ]
    check(cleaning.size_category(), "square_foot int", size_cases)


def test_normalize_business_name_preserves_letters_digits_and_accents(check):
    check(
        cleaning.normalize_business_name(),
        "name string",
        [("JOE'S Café #2", "joescafé2"), ("東京 ²", "東京"), ("***", None)],
    )


def test_utc_date_uses_utc_day_boundaries(check):
    cases = [
        (datetime(2024, 3, 1, 0, 0, tzinfo=UTC), date(2024, 3, 1)),
        (datetime(1969, 12, 31, 23, 59, tzinfo=UTC), date(1969, 12, 31)),
    ]
    check(cleaning.utc_date("moment"), "moment timestamp", cases)


def test_success_thresholds(check):
    cases = [
        (4.4, 50, 0.7, 0.5, "Successful"),
        (4.4, 49, 0.7, 0.5, "Potential"),
        (4.5, None, 0.6, None, "Successful"),
        (4.5, 0, 0.6, 0.2, "Not Successful"),
        (4.2, 200, 0.65, 0.3, "Successful"),
        (4.2, 199, 0.65, 0.3, "Potential"),
        (3.5, 11, 0.35, 0.4, "Potential"),
        (3.5, 10, 0.35, 0.4, "Not Successful"),
        (4.4, 11, 0.35, 0.4, "Not Successful"),
        (4.4, 0, 0.3, 0.29, "Potential"),
        (3.8, 20, -1.0, 0.5, "Potential"),
        (None, 30, 0.45, 1.0, "Potential"),
        (None, None, 1.0, None, "Not Successful"),
    ]
    schema = "rating double, user_ratings_total int, aggregate_sentiment double, business_age double"
    check(labels.success_category(), schema, cases)


def test_probability_ties_resolve_to_more_conservative_label(check):
    cases = [
        (0.4, 0.4, 0.2, "Not Successful"),
        (0.2, 0.4, 0.4, "Potential"),
        (0.3, 0.3, 0.4, "Successful"),
    ]
    schema = ", ".join(f"{name} double" for name in labels.PROBABILITIES)
    check(labels.most_probable_label()["success_prediction"], schema, cases)


def test_weighted_rating(check):
    cases = [
        (4.0, 3, 3.0),
        (None, 3, 0.0),
        (4.0, None, 0.0),
        (4.0, -1, None),
        (4.0, 2**31 - 1, 4 - 2**-29),
    ]
    check(measures.weighted_rating(), "rating double, user_ratings_total int", cases)


def test_aggregate_sentiment(check):
    cases = [(1.0, 0.5, 0.75), (None, 0.5, 0.5), (1.0, None, 1.0), (None, None, 0.0)]
    check(
        measures.aggregate_sentiment(),
        "top_review_sentiment double, low_review_sentiment double",
        cases,
    )


def test_clip_preserves_nulls(check):
    check(
        measures.clip(F.col("x"), 1, 10),
        "x double",
        [(0.5, 1.0), (5.0, 5.0), (11.0, 10.0), (None, None)],
    )


def test_has_valid_coordinates(check):
    cases = [
        (90.0, -180.0, True),
        (0.0, 5.0, False),
        (90.1, 5.0, False),
        (None, 5.0, False),
        (5.0, math.nan, False),
    ]
    check(geo.has_valid_coordinates(), "latitude double, longitude double", cases)


def test_haversine_distance_across_antimeridian(check):
    cases = [
        (0.0, 179.5, 0.0, -179.5, 111195.0),
        (10.0, 20.0, -10.0, -160.0, 20015087.0),
    ]
    check(
        F.round(geo.haversine_distance_m("a", "b", "c", "d")),
        "a double, b double, c double, d double",
        cases,
    )


def test_holdout_split_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(df, seed=42):
        return {row.id for row in df.filter(held_out("id", seed)).collect()}

    ids_df = spark.range(10_000)
    holdout_ids = get_holdout_ids(ids_df)
    assert len(holdout_ids) == pytest.approx(2000, abs=200)
    assert get_holdout_ids(ids_df.filter("id < 5000").repartition(7)) == {
        key for key in holdout_ids if key < 5000
    }
    assert len(holdout_ids & get_holdout_ids(ids_df, seed=1)) == pytest.approx(
        400, abs=100
    )


def test_uniform_samples_with_different_salts_are_uncorrelated(spark):
    assert (
        abs(
            spark.range(10_000)
            .select(F.corr(uniform("a", "id"), uniform("b", "id")))
            .first()[0]
        )
        < 0.04
    )
