"""Declared schemas and supplier CSV headers for the raw tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
# Declared type -> other stored types that Spark can convert to it losslessly on read.
COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz",),
}


def _build_schema(**columns: str) -> StructType:
    return StructType(
        [StructField(name, _SPARK_TYPES[dtype]) for name, dtype in columns.items()]
    )


RAW_SCHEMAS = {
    "property_listings": _build_schema(
        property_id="bigint",
        price="string",
        square_foot="double",
        latitude="double",
        longitude="double",
        category="string",
        address="string",
        city="string",
        state="string",
        zip_code="string",
        property_link="string",
        fetched_at="timestamp",
        delivered_on="date",
    ),
    "competitor_places": _build_schema(
        competitor_id="bigint",
        property_id="bigint",
        place_id="bigint",
        name="string",
        type="string",
        rating="double",
        user_ratings_total="int",
        top_review_sentiment="double",
        low_review_sentiment="double",
        business_age="double",
        latitude="double",
        longitude="double",
        distance_to_station="double",
        total_aadt="double",
        census_tract="string",
        total_population="double",
        median_household_income="double",
        fetched_at="timestamp",
        delivered_on="date",
    ),
    "property_demographics": _build_schema(
        property_id="bigint",
        census_tract="string",
        total_population="double",
        median_household_income="double",
        white_alone="int",
        black_or_african_american_alone="int",
        american_indian_and_alaska_native_alone="int",
        asian_alone="int",
        native_hawaiian_and_other_pacific_islander_alone="int",
        some_other_race_alone="int",
        two_or_more_races="int",
        age_0_17="int",
        age_18_34="int",
        age_35_64="int",
        age_65_plus="int",
        fetched_at="timestamp",
    ),
    "property_traffic": _build_schema(
        property_id="bigint",
        nearest_station="string",
        distance_to_station_m="double",
        distance_to_nearest_traffic_point_m="double",
        nearest_traffic_back_aadt="double",
        nearest_traffic_ahead_aadt="double",
        fetched_at="timestamp",
    ),
    "tract_areas": _build_schema(geoid="string", area_sq_miles="string"),
    "type_taxonomy": _build_schema(business_type_name="string", category_name="string"),
    "listing_csv_lines": _build_schema(
        file_path="string", line_no="bigint", line_text="string"
    ),
    "transit_stations": _build_schema(
        station_id="bigint",
        station_name="string",
        latitude="double",
        longitude="double",
    ),
    "traffic_points": _build_schema(
        point_id="bigint",
        latitude="double",
        longitude="double",
        back_aadt="double",
        ahead_aadt="double",
    ),
    "place_reviews": _build_schema(
        review_id="bigint",
        place_id="bigint",
        stars="int",
        review_text="string",
        posted_at="timestamp",
    ),
    "sentiment_words": _build_schema(word="string", polarity="double"),
}

# Column name -> CSV header, for the columns whose header differs from their name.
_CENSUS_HEADERS = {
    "census_tract": "Census Tract",
    "total_population": "Total Population",
    "median_household_income": "Median Household Income",
}
DISPLAY_HEADERS = {
    "property_listings": {"zip_code": "zip code"},
    "competitor_places": _CENSUS_HEADERS,
    "property_demographics": {
        "property_id": "Property_id",
        **_CENSUS_HEADERS,
        "white_alone": "White alone",
        "black_or_african_american_alone": "Black or African American alone",
        "american_indian_and_alaska_native_alone": "American Indian and Alaska Native alone",
        "asian_alone": "Asian alone",
        "native_hawaiian_and_other_pacific_islander_alone": "Native Hawaiian and Other Pacific Islander alone",
        "some_other_race_alone": "Some other race alone",
        "two_or_more_races": "Two or more races",
        "age_0_17": "Age 0-17",
        "age_18_34": "Age 18-34",
        "age_35_64": "Age 35-64",
        "age_65_plus": "Age 65+",
        "fetched_at": "Fetched At",
    },
    "property_traffic": {
        "property_id": "Property_ID",
        "nearest_station": "Nearest_Station",
        "distance_to_station_m": "Distance_to_Station_m",
        "distance_to_nearest_traffic_point_m": "Distance to Nearest Traffic Point (m)",
        "nearest_traffic_back_aadt": "Nearest Traffic BACK_AADT",
        "nearest_traffic_ahead_aadt": "Nearest Traffic AHEAD_AADT",
    },
    "tract_areas": {"geoid": "GEOID", "area_sq_miles": "Area (sq miles)"},
}


class SchemaError(ValueError):
    """Raised when input data does not match its declared schema."""


def get_raw_schema(table: str) -> StructType:
    """Return the declared schema of a raw table. Raise ``ValueError`` if the table is unknown."""
    if table not in RAW_SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; the raw tables are {', '.join(RAW_SCHEMAS)}"
        )
    return RAW_SCHEMAS[table]


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` listing any declared columns that are missing or have an incompatible type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in get_raw_schema(table):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and actual not in COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {', '.join(errors)}")
