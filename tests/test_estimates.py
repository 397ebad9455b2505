"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from frontage.reports import estimates
from frontage.reports.charts import density_curves, suitability_by_density
from tests.comparison import to_indexed_pandas, run_reference_query
from tests.made_up import write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "blank_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_error(
    values, estimate: float, probability: float, relative_error: float
) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert (
        np.abs(ranks - probability * len(values)).min()
        <= relative_error * len(values) + 1
    )


def test_approx_demographic_medians(spark, folder):
    demographics = pq.read_table(f"{folder}/property_demographics.parquet").to_pandas()
    actual = estimates.approx_demographic_medians(spark, folder).collect()
    assert len(actual) == 13
    for name, value_count, missing_count, median in actual:
        values = demographics[name][np.isfinite(demographics[name])]
        assert (value_count, missing_count) == (
            len(values),
            len(demographics) - len(values),
        )
        if len(values):
            assert_rank_error(values, median, 0.5, 0.0001)
        else:
            assert median is None


def test_approx_price_quartiles(spark, folder):
    priced = run_reference_query("property_details", folder, "property_id").dropna(
        subset="price_per_sqft"
    )
    groups = priced.groupby(
        [priced["state"].str.strip(" ").str.upper(), "category_name"]
    )["price_per_sqft"]
    actual = to_indexed_pandas(
        estimates.approx_price_quartiles(spark, folder), ["state", "category_name"]
    )
    assert actual["property_count"].to_dict() == groups.size().to_dict()
    for group, values in groups:
        assert actual.loc[group, ["min_value", "max_value"]].tolist() == [
            values.min(),
            values.max(),
        ]
        for name, probability in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert_rank_error(values, actual.loc[group, name], probability, 0.01)


def test_approx_distinct_places(spark, folder):
    keys = ["category_name", "fetch_month"]
    actual = to_indexed_pandas(estimates.approx_distinct_places(spark, folder), keys)
    expected = run_reference_query("distinct_places", folder, keys)
    assert actual["row_count"].to_dict() == expected["row_count"].to_dict()
    for column in ("places_in_month", "places_to_date"):
        assert actual[column].to_dict() == pytest.approx(
            expected[column].to_dict(), rel=0.05, abs=2
        )


def test_scatter_grid_is_robust_to_single_outlier(spark, tmp_path):
    properties = [
        {
            "property_id": i,
            "price": f"{10 + i * 37 % 100}",
            "square_foot": 1.0,
            "total_population": 500.0,
        }
        | {
            "census_tract": f"{1001000100 + i}",
            "geoid": f"{1001000100 + i}",
            "area_sq_miles": f"{1 + i}",
        }
        for i in range(100)
    ]
    competitors = [
        {"competitor_id": i, "property_id": min(i, 99), "rating": 4.0}
        for i in range(5000)
    ]
    tables = dict.fromkeys(
        ["property_listings", "property_demographics", "tract_areas"], properties
    )
    traffic = {
        "distance_to_station_m": 1.0,
        "nearest_traffic_back_aadt": 1.0,
        "nearest_traffic_ahead_aadt": 1.0,
    }
    input_dir = write_tables(
        tmp_path,
        **tables,
        competitor_places=competitors,
        property_traffic=[row | traffic for row in properties],
    )

    cells = to_indexed_pandas(
        suitability_by_density(spark, input_dir, cells_per_side=10),
        ["density_cell", "score_cell"],
    )

    assert (
        cells["property_count"].sum() == 100
        and len(cells) > 50
        and cells["property_count"].max() <= 5
    )
    assert (
        cells["mean_competitor_density"]
        .between(cells["density_from"], cells["density_to"])
        .all()
    )
    assert (
        cells["mean_business_score"]
        .between(cells["score_from"], cells["score_to"])
        .all()
    )
