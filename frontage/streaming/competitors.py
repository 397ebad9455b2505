"""Streaming jobs for competitor search results. Each job deduplicates its input by ``competitor_id``."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.functions.cleaning import utc_date
from frontage.functions.labels import success_category
from frontage.operators.joins import Lookup, join_lookup
from frontage.sources.store import Store
from frontage.streaming.job import DeduplicatingStreamJob
from frontage.streaming.live_table import LiveTable
from frontage.warehouse.star import Star
from frontage.warehouse.tables import clean_search_results

# Maps each average column in the rollup to its source column.
AVERAGES = {
    "avg_competitor_rating": "rating",
    "avg_competitor_sentiment": "aggregate_sentiment",
    "avg_competitor_age": "business_age",
    "avg_competitor_weighted_rating": "weighted_rating",
}


class CompetitorJob(DeduplicatingStreamJob):
    """Works on cleaned, labelled competitors, which are cut down to ``columns`` before they are shuffled."""

    source, key = "competitor_places", ["competitor_id"]
    columns: ClassVar[tuple[str, ...]]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        labelled = clean_search_results(stream_df).withColumn(
            "success_category", success_category()
        )
        return labelled.select("competitor_id", *self.columns, "delivered_on")


class CompetitorLoad(CompetitorJob):
    """Appends each new competitor with its category and success label."""

    FIGURES = (
        "census_tract",
        "weighted_rating",
        "aggregate_sentiment",
        "foot_traffic_proxy",
        "success_category",
    )
    name, columns = "streamed_competitors", (
        "property_id",
        "business_type_name",
        *FIGURES,
    )

    def __init__(self, store: Store, star: Star):
        super().__init__(store, star)
        self.taxonomy = Lookup.of_stored(star.raw["type_taxonomy"])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        categorized = join_lookup(
            batch_df, self.taxonomy, ["business_type_name"], "competitor_id"
        )
        return categorized.select(
            "competitor_id",
            "property_id",
            "business_type_name",
            "category_name",
            *self.FIGURES,
        )


class CompetitorRollup(CompetitorJob):
    """Maintains competitor counts and averages per property, stored as sums and counts that merge across batches."""

    name, columns = "competitor_rollup", (
        "property_id",
        "fetched_at",
        *AVERAGES.values(),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df.filter("property_id IS NOT NULL"))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        non_null_flags = [
            f"bigint({metric} IS NOT NULL) AS with_{metric}"
            for metric in AVERAGES.values()
        ]
        base_exprs = [
            "property_id",
            "fetched_at AS last_fetched_at",
            "1L AS competitor_count",
        ]
        return self.merge(
            batch_df.selectExpr(*base_exprs, *AVERAGES.values(), *non_null_flags)
        )

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in df.drop("property_id", "last_fetched_at").columns
        ]
        return df.groupBy("property_id").agg(
            F.max("last_fetched_at").alias("last_fetched_at"), *totals
        )

    @classmethod
    def stored(cls, store: Store) -> DataFrame:
        averages = [
            f"try_divide({metric}, with_{metric}) AS {name}"
            for name, metric in AVERAGES.items()
        ]
        return (
            super()
            .stored(store)
            .selectExpr("property_id", "competitor_count", *averages, "last_fetched_at")
        )


class DailyLabelCounts(CompetitorJob):
    """Counts competitors by fetch date and label, and writes late-arriving rows to a separate table.

    Lateness is computed from each row's dates rather than a watermark, so it is independent of batch boundaries.
    """

    name, columns = "daily_label_counts", (
        "property_id",
        "place_id",
        "success_category",
        "fetched_at",
    )
    LATE_ROWS = LiveTable("late_competitors", CompetitorJob.merge)

    def __init__(self, store: Store, star: Star, allowed_delay_days: int = 7):
        super().__init__(store, star)
        self.is_late = F.datediff("delivered_on", "fetch_day") > allowed_delay_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            super().prepare(stream_df).withColumn("fetch_day", utc_date("fetched_at"))
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        count_columns = {
            "on_time_count": (~self.is_late).cast("long"),
            "late_count": self.is_late.cast("long"),
        }
        return self.merge(batch_df.withColumns(count_columns))

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("on_time_count", "late_count"))
        return df.groupBy("fetch_day", "success_category").agg(*totals)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        super().commit(batch_df, batch_id)
        self.LATE_ROWS.upsert(self.store, batch_df.filter(self.is_late), batch_id)
