"""Tests for warehouse loads, resumed runs, updates and queries."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from frontage.features.competitors import competitor_training_table
from frontage.features.properties import property_market_profile
from frontage.sources.raw import RawTables
from frontage.warehouse import updates
from frontage.warehouse.quality import validate_competitors
from tests.comparison import assert_same_rows, collect_records
from tests.made_up import write_tables


@pytest.fixture(scope="module")
def raw(spark, awkward_dir) -> RawTables:
    return RawTables(spark, awkward_dir)


def raise_interrupted(run) -> None:
    raise InterruptedError


def test_each_competitor_is_either_accepted_or_quarantined(spark, raw, store):
    invalid_ids = {
        row.competitor_id
        for row in validate_competitors(spark, raw.folder, store.root).collect()
    }
    accepted, quarantined = (
        collect_records(store.read(f"{status}_competitors"))
        for status in ("accepted", "quarantined")
    )
    assert {row["competitor_id"] for row in quarantined} == invalid_ids
    all_ids = {
        row["competitor_id"] for row in collect_records(raw["competitor_places"])
    }
    assert sorted(row["competitor_id"] for row in accepted + quarantined) == sorted(
        all_ids
    )


def test_upsert_listings_is_idempotent(spark, raw, store):
    updates.backfill_properties(spark, raw.folder, store.root)
    before_df = store.read(updates.PROPERTIES_TABLE)
    batch_df = raw["property_listings"].filter("delivered_on >= DATE '2024-10-01'")
    assert_same_rows(updates.upsert_listings(store, batch_df), before_df)


def test_late_arriving_scrape_does_not_overwrite_newer_record(spark, tmp_path):
    def make_listing(
        property_id: int, fetched_month: int, delivered_month: int, price: str | None
    ) -> dict:
        timestamps = {
            "fetched_at": datetime(2024, fetched_month, 1, tzinfo=UTC),
            "delivered_on": date(2024, delivered_month, 1),
        }
        return {"property_id": property_id, "price": price, **timestamps}

    existing = [
        make_listing(1, 9, 9, "$10"),
        make_listing(2, 9, 9, "$10"),
        make_listing(3, 9, 9, "$10"),
    ]
    incoming = [
        make_listing(1, 8, 10, "$20"),
        make_listing(2, 10, 10, None),
        make_listing(4, 8, 10, "$20"),
    ]
    merged_df = updates.backfill_properties(
        spark, write_tables(tmp_path, property_listings=existing + incoming)
    )
    expected = [
        (1, 10, "stale"),
        (2, 0, "updated"),
        (3, 10, "untouched"),
        (4, 20, "inserted"),
    ]
    assert (
        sorted(merged_df.select("property_id", "price", "merge_action").collect())
        == expected
    )


def test_add_tract_keys_is_idempotent(raw, store):
    first_run_df = updates.add_tract_keys(store, raw["property_demographics"])
    assert_same_rows(
        updates.add_tract_keys(store, raw["property_demographics"]), first_run_df
    )


def test_repeated_fact_refresh_preserves_timestamps(spark, raw, store):
    before_df = updates.backfill_competition_fact(spark, raw.folder, store.root)
    rerun_time = datetime(2030, 1, 1, tzinfo=UTC)
    after_df = updates.refresh_competition_fact(
        store, raw["property_listings"], raw["competitor_places"], rerun_time
    )
    assert_same_rows(after_df, before_df)


def test_load_deliveries_is_incremental_and_idempotent(raw, store):
    source_df = raw["competitor_places"]
    assert updates.load_deliveries(store, source_df, at_most=2) == [
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    initial_files = set(store.read(updates.DELIVERIES_TABLE).inputFiles())
    assert updates.load_deliveries(store, source_df)[0] == date(2024, 3, 1)
    assert updates.load_deliveries(store, source_df) == []
    stored_df = store.read(updates.DELIVERIES_TABLE)
    assert initial_files < set(stored_df.inputFiles())
    assert stored_df.count() == source_df.select("competitor_id").distinct().count()
