"""Streaming jobs for listing scrapes, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.features.properties import LOCATION_CONTEXT_COLUMNS, build_market_profile
from frontage.models.classifiers import BoostedTrees
from frontage.operators.joins import Lookup
from frontage.operators.rows import latest_per_key, top_n_per_key
from frontage.runtime import ROWS_PER_TASK, run_concurrently, materialize_with
from frontage.scoring.prediction import with_prediction
from frontage.sources.store import Store
from frontage.streaming.job import DeduplicatingStreamJob, StreamJob
from frontage.warehouse.star import Star
from frontage.warehouse.tables import LISTING_ATTRIBUTE_COLUMNS, clean_scrapes


class CurrentListings(DeduplicatingStreamJob):
    """Maintains each property's latest cleaned scrape, scrape count and previous price."""

    name, source, key = (
        "current_listings",
        "property_listings",
        ["property_id", "fetched_at"],
    )

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        """Merge partial aggregates over disjoint sets of scrapes into one row per property.

        Each aggregate holds the latest scrape, the previous scrape's timestamp and price, and totals. The two
        latest scrapes overall are always contained in the two most recent aggregates.
        """
        recent = (
            top_n_per_key(df, ["property_id"], [F.desc("fetched_at")], 2, "recency")
            .groupBy("property_id")
            .agg(
                F.max_by(
                    F.struct(*LISTING_ATTRIBUTE_COLUMNS, "fetched_at"), "fetched_at"
                ).alias("latest"),
                F.expr(
                    "max(if(recency = 1, previous, struct(fetched_at, price))) AS previous"
                ),
            )
        )
        totals = df.groupBy("property_id").agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.sum("scrape_count").alias("scrape_count"),
        )
        merged = recent.join(totals, "property_id")
        return merged.select(
            "property_id", "latest.*", "first_fetched_at", "scrape_count", "previous"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_scrapes(stream_df, "delivered_on").select(
            *self.key, *LISTING_ATTRIBUTE_COLUMNS, "delivered_on"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.drop("delivered_on").selectExpr(
            "*",
            "fetched_at AS first_fetched_at",
            "1L AS scrape_count",
            "CAST(NULL AS struct<fetched_at: timestamp, price: double>) AS previous",
        )

    @classmethod
    def stored(cls, store: Store) -> DataFrame:
        return (
            super()
            .stored(store)
            .withColumn("previous_price", F.col("previous.price"))
            .drop("previous")
        )


class ListingScores(StreamJob):
    """Predicts each scraped listing's success in its own category, using the saved model and a static warehouse.

    A property that is not yet in the warehouse is scored with zero competitors and otherwise null location features.
    Location features are partitioned by a hash bucket of ``property_id``, so a batch reads only the buckets it needs.
    """

    name, source = "listing_scores", "property_listings"

    def __init__(self, store: Store, star: Star):
        super().__init__(store, star)
        tasks = [
            lambda: BoostedTrees.load(store),
            lambda: build_market_profile(star, columns=LOCATION_CONTEXT_COLUMNS),
            star.listings().count,
        ]
        self.model, profile, property_count = run_concurrently(store.spark, tasks)
        self.bucket = F.pmod(
            F.xxhash64("property_id"),
            F.lit(1 + property_count // ROWS_PER_TASK.of(store.spark)),
        )
        bucketed = profile.select(
            "property_id", *LOCATION_CONTEXT_COLUMNS, self.bucket.alias("bucket")
        ).repartition("bucket")
        self.surroundings = Store.at(store.spark).write(
            "surroundings", bucketed, split_by=["bucket"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_scrapes(stream_df).select(
            "property_id", "fetched_at", "category_name"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        latest, batch_stats = materialize_with(
            latest_per_key(batch_df, "property_id"), buckets=F.collect_set(self.bucket)
        )
        bucket_features = self.surroundings.filter(
            F.col("bucket").isin(batch_stats["buckets"])
        )
        # Semi join on the batch's properties first, so a small batch does not shuffle entire buckets.
        batch_features = bucket_features.join(
            Lookup.of_stored(latest.select("property_id")).hinted(),
            "property_id",
            "semi",
        )
        sites = latest.join(batch_features, "property_id", "left")
        scored = with_prediction(sites.fillna(0, ["competitor_count"]), self.model)
        return scored.select(
            *batch_df.columns,
            "competitor_count",
            "success_prediction",
            "successful_prob"
        )

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        return latest_per_key(df, "property_id")
