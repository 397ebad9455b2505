"""Streaming deduplication state, partitioned so that lookup cost does not grow as history accumulates."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.runtime import resolve_hadoop_path


@dataclass(frozen=True)
class SeenKeys:
    """Persistent set of the keys that a stream has already processed.

    Duplicates can arrive arbitrarily late, so keys cannot be expired with a watermark. However, a duplicate has
    the same ``delivered_on`` as its original. Keys are therefore partitioned by delivery month and sorted by
    delivery date, and a batch lists only the partitions for its months and reads only the keys for its dates.

    Each key is stored with its batch ID and applies only to later batches, so a batch replayed after a restart
    does not treat its own rows as duplicates.
    """

    folder: str
    key: list[str]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self._entries(batch_df, batch_id).withColumn(
            "month", F.trunc("delivered_on", "month")
        )
        entries.sortWithinPartitions("month", "delivered_on").write.partitionBy(
            "month"
        ).parquet(self.folder, "append")

    def unseen(
        self, batch_df: DataFrame, delivery_dates: Collection[date], batch_id: int
    ) -> DataFrame:
        """Return rows whose key is in no earlier batch. ``delivery_dates`` must cover all dates in ``batch_df``."""
        spark = batch_df.sparkSession
        file_system, root = resolve_hadoop_path(spark, self.folder)
        partition_suffixes = sorted(
            {f"/month={day.replace(day=1)}" for day in delivery_dates}
        )
        partition_paths = [
            self.folder + suffix
            for suffix in partition_suffixes
            if file_system.exists(root.suffix(suffix))
        ]
        if not partition_paths:
            return batch_df
        entries = spark.read.schema(self._entries(batch_df, batch_id).schema).parquet(
            *partition_paths
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in delivery_dates)
        return batch_df.join(
            entries.filter(
                f"batch_id < {batch_id} AND delivered_on IN ({date_literals})"
            ),
            self.key,
            "anti",
        )

    def _entries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.select(
            *self.key, "delivered_on", F.lit(batch_id).cast("long").alias("batch_id")
        )
