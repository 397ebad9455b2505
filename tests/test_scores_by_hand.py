"""Tests that compare every score and fallback for four synthetic properties with hand-calculated values.

With only two tracts, every scaled tract metric is 0 or 1. Properties 1 to 3 have competitors, and 4 has none.

    property   tract   price/sqft   km   vehicles   competitors   sentiment   age   weighted rating   success prob
           1     low            1    0          0             1        0.00     1               1.5            1/4
           2    high            3    1      2,000             2        0.80     4              4.95            3/5
           3    high            7    3      1,000             1        0.40     2               3.8            1/4
           4    high           15    1        500             0           -     -                 -            1/3
"""

from math import log

import pytest

from frontage.scoring import market
from tests.comparison import to_indexed_pandas
from tests.made_up import write_tables

LOW_INCOME_TRACT = {
    "census_tract": "01001000100",
    "total_population": 1000.0,
    "median_household_income": 40_000.0,
}
HIGH_INCOME_TRACT = {
    "census_tract": "01001000200",
    "total_population": 8000.0,
    "median_household_income": 80_000.0,
}

# Competitor densities per thousand square miles are 1000, 500, 250 and 0, and sentiment scales to 0, 1, 1/2 and 0.
EXPECTED_SATURATION = [10 * 1 * 1, 10 * 0.5 * 0, 10 * 0.25 * 0.5, 0]
# Vehicle counts scale to 0, 1, 1/2 and 1/4, and the foot traffic proxies are 1, 1/2, 1/4 and 1/2.
EXPECTED_TRAFFIC = [0, log(2) / 2, log(1.5) / 4, log(1.25) / 2]
RAW_BUSINESS_SCORES = [
    (0.3 / log(2) + 0.375 + 0.2 - 1.35 + 0) / 4,
    (0.3 / log(4) + 1.2375 + 0.4 + 0.15 + 0.05 * log(2)) * 3 / 5,
    (0.3 / log(8) + 0.95 + 0.2 - 0.0375 + 0.025 * log(1.5)) / 4,
]
RAW_LONGEVITY_SCORES = [
    (0.1 - 2.7 + 0 + 0) / 4,
    (0.4 + 0.3 + 0.2 + 0.05 * log(2)) * 3 / 5,
    (0.2 - 0.075 + 0.2 + 0.025 * log(1.5)) / 4,
    (0 + 0.3 + 0.2 + 0.05 * log(1.25)) / 3,
]
RAW_FOOT_TRAFFIC_SCORES = [
    0.4 + 0 + 0 + 0.1,
    0.2 + 0.3 * log(2) + 0.2 + 0.2,
    0.1 + 0.3 * log(1.5) + 0.2 + 0.1,
    0.2 + 0.3 * log(1.25) + 0.2 + 0,
]

EXPECTED = {
    market.market_saturation: {
        "competitor_density": [1000, 500, 250, 0],
        "market_saturation_index": EXPECTED_SATURATION,
    },
    market.suitability_scores: {
        "successful_prob": [1 / 4, 3 / 5, 1 / 4, 1 / 3],
        "transformed_traffic": EXPECTED_TRAFFIC,
        "business_score": RAW_BUSINESS_SCORES,
        "business_suitability_score": [1, 100, 31.4314],
        "longevity_score_raw": RAW_LONGEVITY_SCORES,
        "longevity_score": [1, 10, 6.4543, 7.0980],
    },
    market.foot_traffic_scores: {
        "raw_expected_foot_traffic": RAW_FOOT_TRAFFIC_SCORES,
        "expected_foot_traffic": [10.5971, 100, 16.8796, 1],
    },
    market.category_fit_scores: {
        "raw_category_fit_score": [0.1, 1 / 9 + 0.3 + 0.2, 1 / 9 + 0.15 + 0.1, 1 / 9],
        "category_fit_score": [1, 10, 1 + 9 * 47 / 92, 1 + 9 / 46],
    },
    market.fallback_scores_clipped: {
        "business_suitability_score": [40 / log(16) + 30 + 15],
        "longevity_score": [5 + 1.5 + 0.5],
        "raw_category_fit_score": [0.5 + 0.15 + 0.2],
        "category_fit_score": [1],
        "market_saturation_index": [5 + 5],
    },
    market.fallback_scores_density: {
        "raw_business_suitability_score": [35 / log(16) + 25 + 10 + 20],
        "raw_longevity_score": [4 + 1.5 + 0.5 + 1],
        "raw_category_fit_score": [4 + 1.5 + 2 + 1],
        "raw_market_saturation_index": [0.5 + 0.5],
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    properties = {
        1: (LOW_INCOME_TRACT, 1, 0, 0),
        2: (HIGH_INCOME_TRACT, 3, 1, 2000),
        3: (HIGH_INCOME_TRACT, 7, 3, 1000),
        4: (HIGH_INCOME_TRACT, 15, 1, 500),
    }
    competitors = [
        (1, 3.0, 1, 0.0, 1.0),
        (2, 5.0, 99, 0.8, 3.0),
        (2, 5.0, 99, 0.8, 5.0),
        (3, 4.0, 19, 0.4, 2.0),
    ]
    competitor_cols = [
        "property_id",
        "rating",
        "user_ratings_total",
        "top_review_sentiment",
        "business_age",
    ]
    traffic_cols = [
        "distance_to_station_m",
        "nearest_traffic_back_aadt",
        "nearest_traffic_ahead_aadt",
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        property_listings=[
            {
                "property_id": property_id,
                "category": "Retail",
                "price": f"${1000 * price_per_sqft:,}",
                "square_foot": 1000.0,
            }
            for property_id, (_, price_per_sqft, _, _) in properties.items()
        ],
        property_demographics=[
            {"property_id": property_id, **tract}
            for property_id, (tract, *_) in properties.items()
        ],
        property_traffic=[
            {
                "property_id": property_id,
                **dict(zip(traffic_cols, (1000.0 * km, vehicles / 2, vehicles / 2))),
            }
            for property_id, (_, _, km, vehicles) in properties.items()
        ],
        tract_areas=[
            {"geoid": "1001000100", "area_sq_miles": "1"},
            {"geoid": "1001000200", "area_sq_miles": "4"},
        ],
        competitor_places=[
            {"competitor_id": i, **dict(zip(competitor_cols, row))}
            for i, row in enumerate(competitors)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_scores_match_hand_calculated_values(spark, folder, job):
    actual = to_indexed_pandas(job(spark, folder), "property_id")
    for column, expected in EXPECTED[job].items():
        assert actual[column].dropna().tolist() == pytest.approx(
            expected, abs=1e-4
        ), column
