"""Toxicity scoring with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

This is NB-SVM (Wang and Manning, 2012) with a logistic loss. Each feature is a hashed n-gram's sublinear term frequency
times the log ratio of its frequency in toxic and non-toxic texts. Character n-grams catch inflected and misspelled
insults. The term frequency is at least 1 for any n-gram present, so a long text does not dilute an insult. It grows
with the log of the occurrences per passage, which distinguishes abuse from a similar-looking harmless word.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    make_text_udf,
    slice_by_bytes,
    sanitize_text,
)
from frontage.llm.corpus import (
    get_consistent_labels,
    aggregate_bucket_counts,
    sample_labelled_texts,
)
from frontage.llm.ragged import Ragged
from frontage.llm.words import GOLDEN_RATIO_64, hash_to_bucket, to_code_points
from frontage.operators.rows import ensure_min_partitions
from frontage.runtime import stored, store_with_metrics

EXAMPLES_PER_TASK = 20_000
# Very long texts are hashed in overlapping chunks of this length to bound memory usage.
CHARACTERS_AT_ONCE = 2**20
LABELLED_VECTOR_SCHEMA = (
    StructType().add("label", "integer").add("features", VectorUDT())
)


@dataclass(frozen=True)
class ToxicitySettings:
    """``rows_per_label`` caps the training sample. Feature selection keeps the ``max_features`` most significant
    n-grams whose absolute log ratio reaches ``min_log_ratio`` and whose G statistic reaches ``min_evidence`` (10.8 is
    p = 0.001). For texts longer than ``passage_characters``, counts are averaged over passages of that length.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 22
    rows_per_label: int = 50_000
    passage_characters: int = 2000
    min_log_ratio: float = 1.0
    min_evidence: float = 10.8
    max_features: int = 100_000
    regularization: float = 0.01


@dataclass(frozen=True)
class ScaledNgrams:
    """The hash ``buckets`` selected as features, and their log-count ratios."""

    settings: ToxicitySettings
    buckets: np.ndarray
    ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, settings: ToxicitySettings) -> Self:
        counts_df = aggregate_bucket_counts(
            examples, partial(_labelled_buckets, settings), 2 << settings.hash_bits
        )
        label_counts_df = counts_df.groupBy(F.expr("bucket div 2").alias("ngram")).agg(
            F.expr("sum(if(bucket % 2 = 1, count, 0)) AS toxic"),
            F.expr("sum(if(bucket % 2 = 0, count, 0)) AS other"),
        )
        label_counts_df, totals = store_with_metrics(
            label_counts_df, toxic=F.sum("toxic"), other=F.sum("other")
        )
        if not (totals["toxic"] and totals["other"]):
            return cls(settings, np.zeros(0, np.int64), np.zeros(0))

        # Smooth with one pseudocount, split in proportion to the label totals, so uninformative n-grams get log ratio 0.
        priors = {
            label: total / sum(totals.values()) for label, total in totals.items()
        }
        log_toxic, log_other = (
            F.log1p(F.col(label) / priors[label]) for label in ("toxic", "other")
        )
        g_statistic = sum(
            2
            * F.col(label)
            * F.log(F.greatest(label, F.lit(1)) / F.expr("toxic + other") / prior)
            for label, prior in priors.items()
        )
        scored_df = label_counts_df.select(
            "ngram",
            (log_toxic - log_other).alias("ratio"),
            g_statistic.alias("evidence"),
        )
        significant_df = scored_df.filter(
            f"abs(ratio) >= {settings.min_log_ratio} AND evidence >= {settings.min_evidence}"
        )
        selected = (
            significant_df.orderBy(F.desc("evidence"), "ngram")
            .limit(settings.max_features)
            .toArrow()
        )
        return cls(settings, selected["ngram"].to_numpy(), selected["ratio"].to_numpy())

    @cached_property
    def _feature_of_bucket(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-bucket lookup tables: a mask for fast membership checks, and the feature index (-1 if not selected)."""
        feature_indices = np.full(1 << self.settings.hash_bits, -1, np.int32)
        feature_indices[self.buckets] = np.arange(len(self.buckets))
        return feature_indices >= 0, feature_indices

    def found_in(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the sorted indices and the values of the features present in each text."""
        is_feature, feature_indices = self._feature_of_bucket
        code_points = to_code_points(texts)
        rows, buckets, counts = _count_ngram_buckets(
            code_points, self.settings, is_feature
        )
        num_passages = np.maximum(
            code_points.lengths / self.settings.passage_characters, 1
        )
        values = self.ratios[feature_indices[buckets]] * (
            1 + np.log(np.maximum(counts / num_passages[rows], 1))
        )
        order = np.argsort(rows * len(self.buckets) + feature_indices[buckets])
        return (
            Ragged(
                feature_indices[buckets[order]],
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
            values[order],
        )

    def as_vectors(self, batches: Batches) -> Batches:
        """Convert labelled texts to sparse vectors in Spark ML's ``VectorUDT`` storage format."""
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                indices, values = self.found_in(batch["text"][row_slice])
                fields = {
                    "type": np.zeros(len(indices), np.int8),
                    "size": np.full(len(indices), len(self.buckets), np.int32),
                    "indices": indices.to_arrow(),
                    "values": Ragged(values, indices.bounds).to_arrow(),
                }
                vectors = pa.record_batch(fields).to_struct_array()
                yield pa.record_batch(
                    {"label": batch["label"][row_slice], "features": vectors}
                )


@dataclass(frozen=True)
class ToxicityModel:
    features: ScaledNgrams
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1, using balanced class weights.

        Null and conflicting labels are ignored. If no n-gram is discriminative (e.g. one or both classes are empty),
        every text is scored with the smoothed fraction of toxic examples, or 0.5 if there are no examples at all.
        """
        examples = sample_labelled_texts(
            docs_df, get_consistent_labels(labels_df, "toxic"), settings.rows_per_label
        )
        examples, class_counts = store_with_metrics(
            examples,
            toxic=F.expr("count_if(label = 1)"),
            other=F.expr("count_if(label = 0)"),
        )
        features = ScaledNgrams.fit(examples, settings)
        if len(features.buckets) == 0:
            return cls(
                features,
                np.zeros(0),
                float(
                    np.log((class_counts["toxic"] + 1) / (class_counts["other"] + 1))
                ),
            )

        vectors_df = map_arrow_batches(
            examples, features.as_vectors, LABELLED_VECTOR_SCHEMA
        )
        class_weight = 1 / F.when(F.col("label") == 1, class_counts["toxic"]).otherwise(
            class_counts["other"]
        )
        vectors_df = (
            stored(vectors_df)
            .withColumn("weight", class_weight)
            .coalesce(1 + sum(class_counts.values()) // EXAMPLES_PER_TASK)
        )
        # Standardizing the features would undo their log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=settings.regularization, weightCol="weight", standardization=False
        )
        model = estimator.fit(vectors_df)
        return cls(features, model.coefficients.toArray(), model.intercept)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        indices, values = self.features.found_in(texts)
        margins = np.bincount(
            indices.rows(), values * self.weights[indices.values], len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh((margins + self.intercept) / 2))

    def score(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) for every row.

        Duplicates are kept. Scores depend only on the full text. Null or empty text scores like text with no features.
        """
        probability_udf = make_text_udf(
            docs_df.sparkSession, self.probabilities, "double"
        )
        scored_df = ensure_min_partitions(docs_df.select("doc_id", "text")).select(
            "doc_id", probability_udf(sanitize_text()).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _count_ngram_buckets(
    code_points: Ragged,
    settings: ToxicitySettings,
    bucket_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, bucket and n-gram count, optionally filtered by ``bucket_mask``."""
    keys = counts = np.zeros(0, np.int64)
    for offset in range(0, len(code_points.values), CHARACTERS_AT_ONCE):
        chunk_keys, chunk_counts = np.unique(
            _encode_chunk_ngrams(code_points, offset, settings, bucket_mask),
            return_counts=True,
        )
        if offset == 0:
            keys, counts = chunk_keys, chunk_counts
        else:
            keys, key_indices = np.unique(
                np.append(keys, chunk_keys), return_inverse=True
            )
            counts = np.bincount(key_indices, np.append(counts, chunk_counts))
    return keys >> settings.hash_bits, keys & ((1 << settings.hash_bits) - 1), counts


def _encode_chunk_ngrams(
    code_points: Ragged,
    offset: int,
    settings: ToxicitySettings,
    bucket_mask: np.ndarray | None,
) -> np.ndarray:
    """Return a packed (text index, bucket) integer key for each n-gram that starts in the chunk at ``offset``."""
    chunk = code_points.values[
        offset : offset + CHARACTERS_AT_ONCE + max(settings.ngram_sizes)
    ].astype(np.uint64)
    row_ids = Ragged(chunk, np.clip(code_points.bounds - offset, 0, len(chunk))).rows()
    hashes = np.full(min(len(chunk), CHARACTERS_AT_ONCE), GOLDEN_RATIO_64)
    key_arrays = []
    for size in range(1, max(settings.ngram_sizes) + 1):
        # Compute each n-gram's hash incrementally from the hash of its prefix.
        last_chars = chunk[size - 1 :][:CHARACTERS_AT_ONCE]
        hashes = hashes[: len(last_chars)]
        hashes += last_chars
        hashes *= GOLDEN_RATIO_64
        if size in settings.ngram_sizes:
            buckets = hash_to_bucket(hashes, settings.hash_bits)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            rows = row_ids.take(starts)
            keys = rows << settings.hash_bits | buckets.take(starts)
            key_arrays.append(keys[rows == row_ids[size - 1 :].take(starts)])
    return np.concatenate(key_arrays)


def _labelled_buckets(
    settings: ToxicitySettings, examples: pa.RecordBatch
) -> list[np.ndarray]:
    rows, buckets, _ = _count_ngram_buckets(to_code_points(examples["text"]), settings)
    return [2 * buckets + examples["label"].to_numpy()[rows]]
