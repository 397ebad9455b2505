"""Tests for rerunning jobs against an existing store with the same or different inputs and settings."""

import inspect
from datetime import UTC, date, datetime
from functools import partial

import pytest

from frontage.jobs import JOBS
from frontage.models.classifiers import BoostingSize, ForestSize
from frontage.runtime import run_concurrently
from frontage.sources.raw import RawTables
from frontage.warehouse import updates
from tests.comparison import assert_same_rows
from tests.made_up import write_table

TINY_BOOSTING_SIZE = BoostingSize(rounds=1, depth=2)
MODEL_SIZES = {
    "boosting_size": TINY_BOOSTING_SIZE,
    "forest_size": ForestSize(2, 2),
    "forest_sizes": [ForestSize(2, 2)],
}
WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
]
RUN_TIME = datetime(2025, 3, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def run_twice(spark, awkward_dir, tmp_path_factory) -> dict[str, list]:
    """Run each output-writing job twice against the same directory and return both results by job name."""

    def run_job_twice(name: str, output_dir: str) -> list:
        sizes = {
            param: MODEL_SIZES[param]
            for param in MODEL_SIZES.keys() & inspect.signature(JOBS[name]).parameters
        }
        return [
            JOBS[name](spark, awkward_dir, output_dir, **sizes).toArrow()
            for _ in range(2)
        ]

    runs = [
        partial(run_job_twice, name, str(tmp_path_factory.mktemp("used")))
        for name in WRITING_JOBS
    ]
    return dict(zip(WRITING_JOBS, run_concurrently(spark, runs)))


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_returns_same_rows(run_twice, name):
    assert_same_rows(*run_twice[name])


@pytest.mark.parametrize(
    "second_offer", ["true", "NOT ({})"], ids=["everything", "the rest"]
)
def test_month_split_across_two_batches_is_fully_loaded(
    spark, awkward_dir, store, second_offer
):
    source_df = RawTables(spark, awkward_dir)["competitor_places"]
    first_filter = "delivered_on < DATE '2024-06-10' OR delivered_on < DATE '2024-06-20' AND competitor_id % 2 = 0"
    assert updates.load_deliveries(store, source_df.filter(first_filter))[-1] == date(
        2024, 6, 1
    )
    assert updates.load_deliveries(
        store, source_df.filter(second_offer.format(first_filter))
    )[0] == date(2024, 6, 1)
    assert_same_rows(
        store.read(updates.DELIVERIES_TABLE).select("competitor_id"),
        source_df.select("competitor_id").distinct(),
    )


def test_stale_refresh_does_not_revert_fact_table(spark, awkward_dir, store):
    raw = RawTables(spark, awkward_dir)
    current_df = updates.backfill_competition_fact(spark, awkward_dir, store.root)
    listings_df = raw["property_listings"]
    empty_df = raw["competitor_places"].limit(0)
    assert_same_rows(
        updates.refresh_competition_fact(
            store, listings_df, empty_df, RUN_TIME.replace(year=2024)
        ),
        current_df,
    )
