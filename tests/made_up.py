"""Synthetic raw tables for tests. All names, addresses, reviews and invalid values are fictitious."""

import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from frontage.sources.schemas import RAW_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
REQUIRED_DEFAULTS = {
    "fetched_at": BASE_TIMESTAMP,
    "posted_at": BASE_TIMESTAMP,
    "delivered_on": date(2024, 1, 1),
    "place_id": 1,
}

MISSING_VALUES = [None, nan, inf, -inf]
TRACTS = [
    *(
        "01001002037",
        "1001002037",
        "1001002037.0",
        "1.001002037e+09",
        " 1001002038 ",
        "010010020389",
    ),
    *(
        "6037000100",
        "6.0370001E+09",
        "6037000200.0",
        "6037000300",
        "1.0010e+09",
        "0",
        "1.5e+00",
        "N/A",
        "",
        None,
    ),
]
TEXTS = [
    '#1 "A" & B, rear',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "null",
    "Café 東京 🙂",
    "",
    None,
]
# Town (latitude, longitude) pairs, including one on the antimeridian and one at a pole.
TOWN_COORDINATES = [
    (34.05, -118.25),
    (34.06, -118.26),
    (-16.8, 179.9995),
    (89.9995, 10.0),
]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (None, -118.0),
    (34.0, nan),
    (91.0, 10.0),
    (34.0, -181.0),
    (inf, 1.0),
]
TAXONOMY = {
    "cafe": "restaurant",
    "diner": "restaurant",
    "shop": "retail",
    "épicerie": "retail",
    "barber": "services",
    "notary": "office",
    "arcade": "mixed use",
    "kiln": "industrial",
    "marina": "never listed",
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write a raw table to Parquet. Omitted columns get a default if required and are null otherwise."""
    schema = to_arrow_schema(RAW_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([REQUIRED_DEFAULTS | row for row in rows], schema), path
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to a directory and return its path. Tables not provided are written empty."""
    for table in RAW_SCHEMAS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


class _DirtyRowGenerator(random.Random):
    """Generates random rows in which about 20% of the values are dirty."""

    def number(self, low: float, high: float, *edge_cases: float) -> float | None:
        return (
            self.choice([*MISSING_VALUES, *edge_cases])
            if self.random() < 0.2
            else round(self.uniform(low, high), 2)
        )

    def count(self, high: int, *edge_cases: int) -> int | None:
        return (
            self.choice([None, *edge_cases])
            if self.random() < 0.2
            else self.randrange(high)
        )

    def position(self) -> dict:
        latitude, longitude = self.choice(TOWN_COORDINATES)
        if self.random() < 0.15:
            latitude, longitude = self.choice(INVALID_COORDINATES)
        elif self.random() < 0.9:
            latitude -= self.uniform(0, 0.004)
            longitude = (longitude + self.uniform(-0.002, 0.002) + 180) % 360 - 180
        return {"latitude": latitude, "longitude": longitude}

    def arrival(self) -> dict:
        fetched_at = BASE_TIMESTAMP + timedelta(
            microseconds=self.randrange(365 * 86_400_000_000)
        )
        return {
            "fetched_at": fetched_at,
            "delivered_on": fetched_at.date()
            + timedelta(self.choice([0, 1, 7, 8, 60])),
        }

    def listing(self) -> dict:
        prices = [
            f"${self.randrange(10**7):,}",
            "$1,005",
            "$0",
            " 250000.50 ",
            "Unpriced",
            "$1.2M",
            "$28/SF/yr",
            None,
        ]
        categories = [
            "Retail",
            "RETAIL",
            "restaurant",
            "Services",
            "Office",
            "Mixed Use",
            "industrial",
            " retail",
            "",
        ]
        return {
            "property_id": self.randrange(60),
            "price": self.choices(prices, [12, 1, 1, 1, 1, 1, 1, 1])[0],
            "square_foot": self.number(
                -2000, 9000, 0.0, 0.9, 1000.0, 3000.0, 5000.9, 3e9
            ),
            "category": self.choice([*categories, None]),
            "address": self.choice(TEXTS),
            "city": self.choice(["Avon", " avon ", "ÉLAN", "élan", "", None]),
            "state": self.choice(["CA", "CA", " ca", "NV", "", None]),
            "zip_code": self.choice(["00501", "90001", None]),
            **self.position(),
            **self.arrival(),
        }

    def search_result(self, competitor_id: int) -> dict:
        return {
            "competitor_id": competitor_id,
            "property_id": self.choices([20, self.randrange(15, 65), None], [6, 11, 1])[
                0
            ],
            "place_id": self.randrange(150),
            "name": self.choice(
                [
                    "Joe's Café",
                    "JOES CAFÉ",
                    "joes cafe",
                    "Mart 24",
                    "mart-24",
                    "***",
                    *TEXTS[-3:],
                ]
            ),
            "type": self.choice(
                [*TAXONOMY, " Cafe ", "ÉPICERIE", "unlisted", "", None]
            ),
            "rating": self.number(3, 5, 0.0, 3.5, 4.4, 7.0),
            "user_ratings_total": self.count(600, -1, 0, 50, 500, 2**31 - 1),
            "top_review_sentiment": self.number(0.3, 1, 0.7, 1.5),
            "low_review_sentiment": self.number(-0.3, 1, 0.7, -2.0),
            "business_age": self.number(0, 2, -0.1, 0.5),
            "distance_to_station": self.number(0, 4000, -1000.0, -0.0),
            "total_aadt": self.number(0, 90_000),
            **self.tract(),
            **self.position(),
            **self.arrival(),
        }

    def tract(self) -> dict:
        return {
            "census_tract": self.choice(TRACTS),
            "total_population": self.number(500, 9000, 0.0, -1.0),
            "median_household_income": self.number(20_000, 150_000, 0.0),
        }

    def census_lookup(self) -> dict:
        population_counts = {
            name: self.count(3000)
            for name in RAW_SCHEMAS["property_demographics"].names[4:-1]
        }
        return {
            "property_id": self.randrange(5, 65),
            **self.tract(),
            **population_counts,
            **self.arrival(),
        }

    def traffic_lookup(self) -> dict:
        return {
            "property_id": self.randrange(3, 65),
            "nearest_station": self.choice(TEXTS),
            "distance_to_station_m": self.number(0, 5000, -1000.0),
            "nearest_traffic_back_aadt": self.number(0, 50_000),
            "nearest_traffic_ahead_aadt": self.number(0, 50_000),
            **self.arrival(),
        }

    def review(self, review_id: int) -> dict:
        texts = [
            "GOOD, good; goodbye",
            "not bad'good4you",
            "DÉÇU",
            "plain",
            "123 !?",
            "東京",
            "ok " * 5000 + "bad",
        ]
        return {
            "review_id": review_id,
            "place_id": self.choice([7, self.randrange(20)]),
            "stars": self.choice([None, 0, 1, 2, 3, 4, 5]),
            "review_text": self.choice([*texts, "", None]),
            "posted_at": BASE_TIMESTAMP
            - timedelta(days=self.randrange(4), hours=self.choice([0, 23])),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with some duplicated and one repeated many times to add skew."""
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _DirtyRowGenerator(seed)
    areas = [
        "0.25",
        " 2.5e-01 ",
        "1.5",
        "3",
        "0",
        "-1",
        "N/A",
        "NaN",
        "1e999",
        "1d",
        None,
    ]
    return {
        "property_listings": rng.with_repeats([rng.listing() for _ in range(130)]),
        "competitor_places": rng.with_repeats(
            [rng.search_result(i) for i in range(500)]
        ),
        "property_demographics": rng.with_repeats(
            [rng.census_lookup() for _ in range(110)]
        ),
        "property_traffic": rng.with_repeats(
            [rng.traffic_lookup() for _ in range(110)]
        ),
        "place_reviews": rng.with_repeats([rng.review(i) for i in range(80)]),
        "tract_areas": [
            {"geoid": rng.choice(TRACTS), "area_sq_miles": rng.choice(areas)}
            for _ in range(30)
        ],
        "type_taxonomy": [
            {"business_type_name": name, "category_name": category}
            for name, category in TAXONOMY.items()
        ],
        "transit_stations": [
            {"station_id": i, "station_name": rng.choice(TEXTS), **rng.position()}
            for i in range(12)
        ],
        "traffic_points": [
            {
                "point_id": i,
                "back_aadt": rng.number(0, 9e4),
                "ahead_aadt": rng.number(0, 9e4),
                **rng.position(),
            }
            for i in range(40)
        ],
        "sentiment_words": [
            {"word": word, "polarity": polarity}
            for word, polarity in {"good": 0.6, "bad": -0.5, "déçu": -1.0}.items()
        ],
    }


def make_blank_tables() -> dict[str, list[dict]]:
    """Return the dirty tables with only their key, time, type, category and sentiment lexicon columns."""
    retained_columns = {
        "category",
        "type",
        "business_type_name",
        "category_name",
        "word",
        "polarity",
        *REQUIRED_DEFAULTS,
    }
    return {
        table: [
            {
                name: value
                for name, value in row.items()
                if name in retained_columns or name.endswith("_id")
            }
            for row in rows
        ]
        for table, rows in make_dirty_tables().items()
    }


def make_single_row_tables() -> dict[str, list[dict]]:
    """Return one valid row per table, so that every column is constant."""
    defaults_by_type = {"string": "retail", "long": 1, "integer": 7, "double": 4.5}
    overrides = {
        **REQUIRED_DEFAULTS,
        "census_tract": "1001002037",
        "geoid": "1001002037",
        "area_sq_miles": "2",
        "price": "$900",
    }
    return {
        table: [
            {
                field.name: defaults_by_type.get(field.dataType.typeName())
                for field in schema
            }
            | overrides
        ]
        for table, schema in RAW_SCHEMAS.items()
    }


def make_learnable_tables() -> dict[str, list[dict]]:
    """Return the dirty tables plus three times as many extra competitors whose success depends on local income."""
    rng = _DirtyRowGenerator(11)
    tables = make_dirty_tables()
    for competitor_id in range(1000, 2500):
        income = rng.uniform(20_000, 150_000)
        rating, sentiment = (
            (2.0, 0.0)
            if income < 75_000
            else (4.0, 0.5) if income < 130_000 else (4.8, 0.9)
        )
        outcome = {
            "rating": rating,
            "top_review_sentiment": sentiment,
            "low_review_sentiment": sentiment,
        }
        market = {
            "type": "cafe",
            "median_household_income": income,
            "user_ratings_total": 300,
        }
        tables["competitor_places"].append(
            rng.search_result(competitor_id) | outcome | market
        )
    return tables
