"""Tests that streaming jobs match their batch definitions regardless of micro-batch boundaries or restarts."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frontage.definitions import build_definition_sql
from frontage.operators.rows import literal_table
from frontage.runtime import materialize_with
from frontage.streaming.competitors import (
    CompetitorLoad,
    CompetitorRollup,
    DailyLabelCounts,
)
from frontage.streaming.job import StreamJob
from frontage.streaming.listings import CurrentListings
from frontage.streaming.live_table import LiveTable
from frontage.streaming.seen_keys import SeenKeys
from frontage.warehouse.star import resolve_star_schema
from tests.comparison import assert_same_rows, to_indexed_pandas, run_sql
from tests.made_up import write_table
from tests.test_query_plans import get_plan_operators


@pytest.fixture
def feed(spark, awkward_dir, store, tmp_path):
    """Stream a job's source table as three files, spreading duplicates and scrapes across micro-batches.

    Simulate a worst-case failure after the second file: the output is written but the checkpoint is not committed.
    """

    def run_stream(job_cls: type[StreamJob]):
        source_table = pq.read_table(f"{awkward_dir}/{job_cls.source}.parquet")
        landing_dir = tmp_path / "inbox"
        landing_dir.mkdir()
        for i, row_indices in enumerate(
            np.array_split(np.arange(source_table.num_rows), 3)
        ):
            pq.write_table(source_table.take(row_indices), landing_dir / f"{i}.parquet")
            if i > 0:
                job_cls(store, resolve_star_schema(spark, awkward_dir)).start(
                    str(landing_dir), 1
                ).awaitTermination()
            if i == 1:
                for commit_file in ("1", ".1.crc"):
                    Path(
                        store.root, "_progress", job_cls.name, "commits", commit_file
                    ).unlink()
        return job_cls.stored(store)

    return run_stream


def test_each_competitor_is_appended_once(awkward_dir, feed):
    assert_same_rows(
        feed(CompetitorLoad),
        run_sql(build_definition_sql("categorized_competitors"), awkward_dir),
    )


def test_rollup_counts_each_competitor_once(awkward_dir, feed):
    assert_same_rows(
        feed(CompetitorRollup),
        run_sql(build_definition_sql("competitor_averages"), awkward_dir),
    )


def test_late_rows_are_counted_separately_and_stored_once(awkward_dir, store, feed):
    expected = run_sql(build_definition_sql("labels_per_day"), awkward_dir)
    assert_same_rows(feed(DailyLabelCounts), expected)
    late_rows = to_indexed_pandas(
        DailyLabelCounts.LATE_ROWS.read(store), "competitor_id"
    )
    assert len(late_rows) == sum(expected["late_count"].to_pylist()) > 0


def test_listings_keep_latest_and_previous_scrape(awkward_dir, feed):
    assert_same_rows(
        feed(CurrentListings),
        run_sql(build_definition_sql("listing_histories"), awkward_dir),
    )


def test_duplicates_are_dropped_before_shuffle(
    spark, awkward_dir, store, tmp_path, monkeypatch
):
    def materialize_spy(df, **metrics):
        operators.extend(get_plan_operators(df))
        return materialize_with(df, **metrics)

    operators = []
    monkeypatch.setattr("frontage.streaming.job.materialize_with", materialize_spy)
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox" / "copies.parquet",
        CompetitorLoad.source,
        [{"competitor_id": 1}] * 30_000,
    )
    query = CompetitorLoad(store, resolve_star_schema(spark, awkward_dir)).start(
        str(tmp_path / "inbox")
    )
    query.awaitTermination()
    assert CompetitorLoad.stored(store).count() == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert (
        "Arrow" not in query._jsq.explainInternal(False)
        and not query.lastProgress.stateOperators
    )


def test_seen_keys_lookup_reads_only_earlier_batches_in_matching_month_partitions(
    spark, tmp_path
):
    seen_keys = SeenKeys(str(tmp_path / "seen"), ["id"])
    dates = [date(2024, month, 9) for month in (1, 2, 3)]
    seen_keys.add(
        literal_table(spark, enumerate(dates), "id int, delivered_on date"), 0
    )
    batch_df = literal_table(
        spark, [(0, dates[0]), (7, dates[0])], "id int, delivered_on date"
    )
    seen_keys.add(batch_df, 500)
    unseen_df = seen_keys.unseen(batch_df, dates[:1], 500)
    assert unseen_df.collect() == [(7, dates[0])]
    assert {Path(file).parent.name for file in unseen_df.inputFiles()} == {
        "month=2024-01-01"
    }


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, awkward_dir, store, tmp_path
):
    landing_dir = tmp_path / "inbox"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    query = CompetitorRollup(store, resolve_star_schema(spark, awkward_dir)).start(
        str(landing_dir), 1, every="1 second"
    )
    try:
        for count in (1, 2):
            write_table(
                tmp_path / "next.parquet",
                "competitor_places",
                [{"competitor_id": count, "property_id": 7}],
            )
            (tmp_path / "next.parquet").rename(landing_dir / f"{count}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert CompetitorRollup.stored(store).first().competitor_count == count
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_live_table_compacts_recent_files_and_ignores_replayed_batches(spark, store):
    table = LiveTable("totals", lambda df: df.agg(F.sum("id").alias("id")), fan_in=2)
    file_sets = []
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5):
        table.upsert(
            store,
            spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1),
            batch_id,
        )
        file_sets.append(set(table.read(store).inputFiles()))
    assert table.read(store).first().id == 111_111
    assert (
        list(map(len, file_sets)) == [1, 1, 1, 2, 2, 1, 2, 2]
        and file_sets[5] < file_sets[7]
    )
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.upsert(store, spark.range(1), 0)
