"""Base classes for streaming jobs: file source, checkpointing, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frontage.operators.rows import top_n_per_key
from frontage.runtime import run_concurrently, materialize_with
from frontage.sources.raw import with_missing_as_null
from frontage.sources.schemas import get_raw_schema
from frontage.sources.store import Store
from frontage.streaming.live_table import LiveTable
from frontage.streaming.seen_keys import SeenKeys
from frontage.warehouse.star import Star

# Default maxFilesPerTrigger, which caps the micro-batch size when processing a backlog.
FILES_PER_BATCH = 1000


def read_inbox(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, using the raw schema for ``table``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return with_missing_as_null(reader.schema(get_raw_schema(table)).parquet(input_dir))


class StreamJob(ABC):
    """Incrementally updates the stored table ``name`` from a stream of the raw table ``source``.

    The checkpoint is stored alongside the table, so a restarted job resumes where it stopped.
    ``star`` provides the tables that are static while the job runs. Jobs do not use Spark's state store.
    """

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, store: Store, star: Star):
        self.store = store
        self.star = star

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream and select only the columns the job needs."""

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the change records for a micro-batch of prepared rows."""

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        """Merge change records from any number of batches into the table's rows."""
        return df

    @classmethod
    def stored(cls, store: Store) -> DataFrame:
        """Read the current state of the table, whether or not the job is running."""
        return LiveTable(cls.name, cls.merge).read(store)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.commit(batch_df, batch_id)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        LiveTable(self.name, self.merge).upsert(
            self.store, self.changes(batch_df), batch_id
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Poll ``input_dir`` at interval ``every`` (e.g. "5 minutes"). If unset, process available files and stop."""
        stream_df = read_inbox(
            self.store.spark, self.source, input_dir, files_per_batch
        )
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.take_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{self.store.root}/_progress/{self.name}"
        )


class DeduplicatingStreamJob(StreamJob):
    """Streaming job that deduplicates by ``key`` across batches, however late a duplicate arrives.

    Rows with the same key are assumed to be identical. Prepared rows must retain ``delivered_on``,
    which is used to look up previously seen keys.
    """

    key: ClassVar[list[str]]

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_keys = SeenKeys(f"{self.store.root}/{self.name}/seen", self.key)
        batch_df, batch_stats = materialize_with(
            top_n_per_key(batch_df, self.key, self.key, 1),
            days=F.collect_set("delivered_on"),
        )
        new_rows = seen_keys.unseen(batch_df, batch_stats["days"], batch_id)
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(self.commit, new_rows, batch_id),
                partial(seen_keys.add, batch_df, batch_id),
            ],
        )
