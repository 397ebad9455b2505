"""Tests for the store, CSV files, the catalog and the database."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from frontage.sources.catalog import (
    build_reconciliation_report,
    register_sources,
    source,
)
from frontage.sources.csv_files import write_csv
from frontage.sources.raw import RawTables
from frontage.sources.schemas import RAW_SCHEMAS
from frontage.sources.store import Store
from tests.comparison import assert_same_rows

CSV_TABLES = [
    "property_listings",
    "competitor_places",
    "property_demographics",
    "property_traffic",
    "tract_areas",
]


@pytest.fixture(scope="module")
def csv_delivery(spark, awkward_dir, tmp_path_factory) -> RawTables:
    """Write the dirty test tables as CSV files in nested directories."""
    csv_tables = RawTables(spark, str(tmp_path_factory.mktemp("csv")))
    for table in CSV_TABLES:
        write_csv(
            RawTables(spark, awkward_dir).as_delivered(table),
            table,
            f"{csv_tables.path(table, 'csv')}/2024/01",
        )
    return csv_tables


def with_empty_text_as_null(spark, input_dir: str, table: str):
    return RawTables(spark, input_dir)[table].replace("", None)


def test_write_can_overwrite_its_source_table(spark, store):
    store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted(row.id for row in store.read("numbers").collect()) == [10, 11, 12]


def test_uncommitted_write_is_not_visible(spark, store):
    def write_then_fail(output_dir: str) -> None:
        spark.range(99).write.parquet(output_dir)
        raise InterruptedError

    store.write("numbers", spark.range(3), source="first")
    for table in ("numbers", "other"):
        with pytest.raises(InterruptedError):
            store.publish(table, write_then_fail)
    assert (store.read("numbers").count(), store.notes("numbers")["source"]) == (
        3,
        "first",
    )
    with pytest.raises(FileNotFoundError, match="other"):
        store.read("other")


def test_latest_version_lookup_scales_logarithmically(store, monkeypatch):
    for number in range(70):
        store.record("counter", number=number)
        assert store.notes("counter")["number"] == number
    is_committed, calls = Store._is_committed, []
    monkeypatch.setattr(
        Store, "_is_committed", lambda *args: calls.append(args) or is_committed(*args)
    )
    assert store.notes("counter")["number"] == 69 and len(calls) <= 14


@pytest.mark.parametrize("table", CSV_TABLES)
def test_csv_round_trip_preserves_values(spark, awkward_dir, csv_delivery, table):
    csv_delivery.check(table)
    assert_same_rows(csv_delivery[table], RawTables(spark, awkward_dir)[table])


def write_tract_area_files(spark, base_dir: Path, *contents: str) -> RawTables:
    table_dir = base_dir / "new delivery" / "tract_areas.csv"
    table_dir.mkdir(parents=True)
    for i, content in enumerate(contents):
        (table_dir / f"{i}.csv").write_text(content)
    return RawTables(spark, str(table_dir.parent))


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    raw = write_tract_area_files(
        spark, tmp_path, "", "Water,AREA (SQ MILES),geoid\n9,0.5,01001002037\n"
    )
    assert raw["tract_areas"].collect() == [("01001002037", "0.5")]


def test_schema_check_reports_missing_csv_column(spark, tmp_path):
    with pytest.raises(ValueError, match=r"Area \(sq miles\) is missing"):
        write_tract_area_files(spark, tmp_path, "GEOID,Water\n1,9\n").check(
            "tract_areas"
        )


def test_csv_read_fails_on_header_mismatch_between_files(spark, tmp_path):
    raw = write_tract_area_files(
        spark, tmp_path, "GEOID,Area (sq miles)\n1,0.5\n", "GEOID,Water\n2,9\n"
    )
    with pytest.raises(Exception, match="header"):
        raw["tract_areas"].collect()


def test_csv_parses_quoted_empty_fields_by_type_and_rejects_type_mismatches(
    spark, tmp_path
):
    header = "station_id,station_name,latitude,longitude\n"
    (tmp_path / "transit_stations.csv").write_text(
        f'{header}"1","","",\n2,,1e1,-Infinity\n'
    )
    assert RawTables(spark, str(tmp_path))["transit_stations"].collect() == [
        (1, "", None, None),
        (2, None, 10, None),
    ]
    (tmp_path / "transit_stations.csv").write_text(f"{header}1.5,Avon,,\n")
    with pytest.raises(Exception, match="station_id is not bigint: 1.5"):
        RawTables(spark, str(tmp_path))["transit_stations"].collect()


def test_narrower_parquet_types_are_upcast_to_declared_schema(spark, tmp_path):
    columns = {"station_id": pa.array([1], pa.int32()), "station_name": ["Avon"]}
    coordinates = {
        "latitude": pa.array([1.5], pa.float32()),
        "longitude": pa.array([2], pa.int16()),
    }
    pq.write_table(
        pa.table(columns | coordinates), tmp_path / "transit_stations.parquet"
    )
    assert RawTables(spark, str(tmp_path))["transit_stations"].collect() == [
        (1, "Avon", 1.5, 2.0)
    ]


def test_schema_check_reports_missing_and_mistyped_parquet_columns(spark, tmp_path):
    pq.write_table(pa.table({"geoid": [1001002037]}), tmp_path / "tract_areas.parquet")
    with pytest.raises(
        ValueError, match="geoid is bigint, not string.*area_sq_miles is missing"
    ):
        RawTables(spark, str(tmp_path)).check("tract_areas")


def test_reconciliation_report_matches_source_data(spark, awkward_dir, csv_delivery):
    register_sources(
        spark, {table: csv_delivery.path(table, "csv") for table in CSV_TABLES}
    )
    expected = []
    for table in CSV_TABLES:
        for column, values in (
            with_empty_text_as_null(spark, awkward_dir, table)
            .toArrow()
            .to_pydict()
            .items()
        ):
            non_null = [value for value in values if value is not None]
            char_count = (
                sum(map(len, non_null))
                if RAW_SCHEMAS[table][column].dataType.typeName() == "string"
                else None
            )
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    len(values) - len(non_null),
                    len(set(non_null)),
                    char_count,
                )
            )
    assert sorted(build_reconciliation_report(spark, CSV_TABLES).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("table", ["weather", "transit_stations"])
def test_unknown_or_unregistered_source_raises_with_table_name(spark, table):
    with pytest.raises(ValueError, match=table):
        source(spark, table)
