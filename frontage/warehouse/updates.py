"""Incremental updates to stored tables between full loads.

Each update is idempotent and commits a new version, so an interrupted run leaves the previous
state intact. The ``backfill`` jobs rebuild a table by replaying the raw history in batches, in
arrival order.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontage.functions.cleaning import normalize_tract_code, utc_date
from frontage.functions.measures import aggregate_sentiment
from frontage.operators.merge import merge_newer, merge_with_audit, stamped
from frontage.operators.rows import fingerprint, deduplicate_by_key
from frontage.runtime import materialize
from frontage.sources.raw import RawTables
from frontage.sources.store import Store
from frontage.warehouse import tables

PROPERTIES_TABLE = "current_properties"
TRACT_KEYS_TABLE = "tract_keys"
DELIVERIES_TABLE = "competitor_deliveries"
COMPETITION_FACT_TABLE = "property_competition_fact"


def _resolve_batch_number(
    store: Store, table: str, batch: DataFrame, *columns: str
) -> tuple[int, list[str] | None]:
    """Return the batch's 1-based number in ``table`` and the ``batches`` list to commit (None if already applied).

    Batches are identified by content fingerprint, so a replay is detected regardless of how many batches followed it.
    """
    applied_batches = store.notes(table).get("batches", [])
    batch_fingerprint = batch.agg(fingerprint(*columns)).first()[0]
    return (
        (applied_batches.index(batch_fingerprint) + 1, None)
        if batch_fingerprint in applied_batches
        else (len(applied_batches) + 1, [*applied_batches, batch_fingerprint])
    )


def upsert_listings(store: Store, batch: DataFrame) -> DataFrame:
    """Upsert raw scrapes into the properties table, ignoring stale scrapes and replayed batches."""
    batch_number, batches = _resolve_batch_number(
        store, PROPERTIES_TABLE, batch, "property_id", "fetched_at"
    )
    if batches is None:
        return store.read(PROPERTIES_TABLE)
    incoming = tables.current_listings(batch)
    if batch_number == 1:
        merged = incoming.withColumn("merge_action", F.lit("inserted"))
    else:
        merged = merge_newer(
            store.read(PROPERTIES_TABLE), incoming, "property_id", "fetched_at"
        )
    return store.write(PROPERTIES_TABLE, merged, batches=batches)


def backfill_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: date = date(2024, 10, 1),
) -> DataFrame:
    """Load listings delivered before ``batch_from``, upsert the rest, and return each row with its merge action."""
    listings = RawTables(spark, data_dir)["property_listings"]
    store = Store.at(spark, output_dir)
    in_batch = F.col("delivered_on") >= batch_from
    upsert_listings(store, listings.filter(~in_batch))
    merged = upsert_listings(store, listings.filter(in_batch))
    return merged.select(
        "property_id", *tables.LISTING_ATTRIBUTE_COLUMNS, "fetched_at", "merge_action"
    )


def add_tract_keys(store: Store, census_lookups: DataFrame) -> DataFrame:
    """Append surrogate keys for new tracts in the raw census lookups and return all keys as of this load.

    Each key is stored with the number of the load that added it, so replaying a load returns its original result.
    """
    raw_tracts = materialize(census_lookups.select("census_tract").distinct())
    batch_number, batches = _resolve_batch_number(
        store, TRACT_KEYS_TABLE, raw_tracts, "census_tract"
    )
    if batches:
        codes = (
            raw_tracts.select(normalize_tract_code().alias("census_tract"))
            .dropna()
            .distinct()
        )
        new_codes = (
            codes
            if batch_number == 1
            else codes.join(store.read(TRACT_KEYS_TABLE), "census_tract", "anti")
        )
        new_keys = new_codes.select(
            "census_tract",
            tables.demographic_id(),
            F.lit(batch_number).alias("load_no"),
        )
        store.append(TRACT_KEYS_TABLE, new_keys, batches=batches)
    return (
        store.read(TRACT_KEYS_TABLE)
        .filter(F.col("load_no") <= batch_number)
        .drop("load_no")
    )


def backfill_tract_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Assign tract keys in two loads and return them side by side to show that existing keys are stable."""
    census_lookups = RawTables(spark, data_dir)["property_demographics"]
    store = Store.at(spark, output_dir)
    in_first_load = F.col("fetched_at") < second_load_from
    first_load_keys = add_tract_keys(
        store, census_lookups.filter(in_first_load)
    ).withColumnRenamed("demographic_id", "first_load_id")
    second_load_keys = add_tract_keys(store, census_lookups.filter(~in_first_load))
    return second_load_keys.join(first_load_keys, "census_tract", "left").selectExpr(
        "census_tract",
        "first_load_id IS NULL AS is_new",
        "first_load_id",
        "demographic_id",
    )


def _with_delivery_month(search_results: DataFrame) -> DataFrame:
    return search_results.withColumn("delivery_month", F.trunc("delivered_on", "month"))


def load_deliveries(
    store: Store, search_results: DataFrame, at_most: int | None = None
) -> list[date]:
    """Append new rows from up to ``at_most`` pending monthly deliveries, oldest first, and return the months loaded.

    Rows are written in one pass, partitioned by month, and committed together with a fingerprint per month. Unchanged
    deliveries are not reloaded or rewritten. A changed delivery, such as a previously incomplete month, is anti-joined
    against the stored ids of that month only, because duplicates of a competitor share the same delivery date.
    """
    incoming = _with_delivery_month(search_results)
    stored_fingerprints = store.notes(DELIVERIES_TABLE).get("months", {})
    incoming_fingerprints = dict(
        incoming.groupBy("delivery_month").agg(fingerprint("competitor_id")).collect()
    )
    months = sorted(
        month
        for month in incoming_fingerprints
        if stored_fingerprints.get(month.isoformat()) != incoming_fingerprints[month]
    )[:at_most]
    if months:
        in_date_range = F.col("delivered_on").between(
            months[0], F.last_day(F.lit(months[-1]))
        )
        new_rows = deduplicate_by_key(
            incoming.filter(in_date_range & F.col("delivery_month").isin(months)),
            "competitor_id",
        )
        if existing_months := [
            month for month in months if month.isoformat() in stored_fingerprints
        ]:
            new_rows = new_rows.join(
                store.read(DELIVERIES_TABLE).filter(
                    F.col("delivery_month").isin(existing_months)
                ),
                "competitor_id",
                "anti",
            )
        updated_fingerprints = stored_fingerprints | {
            month.isoformat(): incoming_fingerprints[month] for month in months
        }
        store.append(
            DELIVERIES_TABLE,
            new_rows,
            split_by=["delivery_month"],
            months=updated_fingerprints,
        )
    return months


def summarize_delivery_history(deliveries: DataFrame) -> DataFrame:
    """Return loaded and late-arriving row counts per delivery month, with the cumulative row count and mean income."""
    is_late = utc_date("fetched_at") < F.col("delivery_month")
    monthly_stats = deliveries.groupBy("delivery_month").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(is_late).alias("late_rows"),
        F.sum("median_household_income").alias("income_sum"),
        F.count("median_household_income").alias("incomes"),
    )
    cumulative_window = Window.orderBy("delivery_month")
    return monthly_stats.select(
        "delivery_month",
        "rows_loaded",
        "late_rows",
        F.sum("rows_loaded").over(cumulative_window).alias("total_rows"),
        F.try_divide(
            F.sum("income_sum").over(cumulative_window),
            F.sum("incomes").over(cumulative_window),
        ).alias("mean_income"),
    )


def backfill_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_sitting: int = 1,
) -> DataFrame:
    """Load ``first_sitting`` monthly competitor deliveries, resume with the rest, and return the load history."""
    search_results = RawTables(spark, data_dir)["competitor_places"]
    store = Store.at(spark, output_dir)
    load_deliveries(store, search_results, at_most=first_sitting)
    load_deliveries(store, search_results)
    # The table is missing only when the source is empty.
    deliveries = (
        store.read(DELIVERIES_TABLE)
        if store.exists(DELIVERIES_TABLE)
        else _with_delivery_month(search_results)
    )
    return summarize_delivery_history(deliveries)


def refresh_competition_fact(
    store: Store, listings: DataFrame, search_results: DataFrame, run_time: datetime
) -> DataFrame:
    """Recompute each property's competitor measures, setting ``updated_at`` where the competitor count changed.

    A run older than the last committed one is skipped, as it would overwrite the table with stale data.
    """
    last_run = store.notes(COMPETITION_FACT_TABLE).get("run_time")
    if last_run is not None and run_time.timestamp() < last_run:
        return store.read(COMPETITION_FACT_TABLE)
    competitor_metrics = (
        deduplicate_by_key(search_results, "competitor_id")
        .groupBy("property_id")
        .agg(
            F.count("*").alias("competitor_count"),
            F.avg(aggregate_sentiment()).alias("avg_competitor_sentiment"),
        )
    )
    incoming = (
        listings.select("property_id")
        .distinct()
        .join(competitor_metrics, "property_id", "left")
        .fillna(0)
    )
    run_timestamp = F.lit(run_time)
    if last_run is None:
        merged = incoming.withColumns(stamped(run_timestamp))
    else:
        merged = merge_with_audit(
            store.read(COMPETITION_FACT_TABLE),
            incoming,
            "property_id",
            "competitor_count",
            run_timestamp,
        )
    return store.write(COMPETITION_FACT_TABLE, merged, run_time=run_time.timestamp())


def backfill_competition_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_runs: Sequence[datetime] = (datetime(2024, 10, 1, tzinfo=UTC),),
    run_time: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Replay each earlier refresh on the data delivered before its run date, then refresh on the full dataset."""
    raw = RawTables(spark, data_dir)
    store = Store.at(spark, output_dir)
    listings = raw["property_listings"]
    search_results = raw["competitor_places"]
    for earlier_run in earlier_runs:
        delivered_before_run = F.col("delivered_on") < earlier_run.date()
        refresh_competition_fact(
            store,
            listings.filter(delivered_before_run),
            search_results.filter(delivered_before_run),
            earlier_run,
        )
    return refresh_competition_fact(store, listings, search_results, run_time)
