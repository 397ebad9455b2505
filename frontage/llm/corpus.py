"""Helpers for hashing, fetching and sampling corpus rows while shuffling as little text as possible."""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions.randomness import uniform
from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    slice_by_bytes,
    sanitize_text,
)
from frontage.operators.joins import Lookup, join_lookup, sparse_join
from frontage.operators.rows import ensure_min_partitions
from frontage.runtime import materialize_with

BUCKETS_PER_BATCH = 2**17

Featurizer = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def content_hash() -> Column:
    """Return the SHA-256 digest of a row's text as 32 bytes."""
    return F.unhex(F.sha2(sanitize_text(), 256))


def fetch_texts(
    docs: DataFrame, lookup: DataFrame | Lookup, row_key: Column
) -> DataFrame:
    """Add the ``text`` of each ``digest`` to ``lookup``, from the document whose ``row_key`` equals ``holder``.

    Including ``holder`` in the join key excludes all other copies of a text, which avoids hot keys. A text is
    returned more than once only if its entire row is duplicated.
    """
    texts = docs.select(
        content_hash().alias("digest"),
        row_key.alias("holder"),
        sanitize_text().alias("text"),
    )
    return sparse_join(texts, lookup, ["digest", "holder"], "inner").drop("holder")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return each ``doc_id`` and its 0/1 ``label``, dropping other values, null ids and ids with conflicting labels."""
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of labelled documents, given the output of :func:`get_consistent_labels`.

    A label with more than ``rows_per_label`` ids is downsampled to approximately that many by hashing the id.
    """
    labels, counts = materialize_with(
        labels, ones=F.expr("count_if(label = 1)"), zeros=F.expr("count_if(label = 0)")
    )
    label_count = F.when(F.col("label") == 1, counts["ones"]).otherwise(counts["zeros"])
    sample = labels.filter(
        uniform("labelled sample", "doc_id") * label_count < rows_per_label
    )
    texts = ensure_min_partitions(docs.select("doc_id", sanitize_text().alias("text")))
    return join_lookup(texts, sample, ["doc_id"], "text", "inner").drop("doc_id")


def aggregate_bucket_counts(
    texts: DataFrame, buckets_in: Featurizer, size: int
) -> DataFrame:
    """Return the total ``count`` of each ``bucket`` below ``size``. Counts are pre-aggregated within each task."""
    partial_counts = map_arrow_batches(
        texts, partial(_count_buckets, buckets_in, size), "bucket int, count long"
    )
    # Repartition first to skip a redundant map-side hash aggregation: buckets are already unique within a task.
    return (
        partial_counts.repartition("bucket")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
    )


def _count_buckets(buckets_in: Featurizer, size: int, batches: Batches) -> Batches:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            for buckets in buckets_in(batch[rows]):
                np.add.at(counts, buckets, 1)
    for start in range(0, size, BUCKETS_PER_BATCH):
        nonzero_buckets = start + np.flatnonzero(
            counts[start : start + BUCKETS_PER_BATCH]
        )
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets.astype(np.int32),
                "count": counts[nonzero_buckets],
            }
        )
