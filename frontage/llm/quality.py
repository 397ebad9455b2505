"""Quality filtering by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the target text and one on the full raw
corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.functions.randomness import SEED, uniform
from frontage.llm.batches import make_text_udf, sanitize_text
from frontage.llm.corpus import (
    get_consistent_labels,
    aggregate_bucket_counts,
    sample_labelled_texts,
)
from frontage.llm.ragged import Ragged
from frontage.llm.words import hash_to_bucket, hash_ngrams, hash_words_and_punctuation
from frontage.operators.quantiles import rank_values
from frontage.operators.rows import ensure_min_partitions
from frontage.runtime import store_with_metrics

# Log ratios are summed as fixed-point integers at this scale, so weights are identical across batches and machines.
UNITS_PER_NAT = 2**20


@dataclass(frozen=True)
class QualitySettings:
    """Settings for importance resampling.

    ``prior_count`` smooths the ratios of rare buckets towards 1. Documents with more than ``passage_ngrams`` n-grams
    are weighted as an average passage of that size, to avoid length bias. ``target_rows`` caps the sample of
    labelled documents used to fit the target model.
    """

    hash_bits: int = 18
    prior_count: float = 10.0
    passage_ngrams: int = 512
    target_rows: int = 1_000_000
    seed: int = SEED


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    settings: QualitySettings
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> Self:
        """Fit both models on the full ``text`` of every row. If either input has no words, all weights are equal."""
        target_counts = _count_ngrams(target_df, settings)
        raw_counts = _count_ngrams(raw_df, settings)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        ratios = (target_counts * raw_counts.any() + settings.prior_count) / (
            expected_counts + settings.prior_count
        )
        return cls(settings, np.round(np.log(ratios) * UNITS_PER_NAT).astype(np.int32))

    def log_weights(self, texts: pa.Array) -> pa.Array:
        features = _ngram_buckets(texts, self.settings)
        total = (
            sum(
                buckets.sums(self.log_ratios.take(buckets.values))
                for buckets in features
            )
            / UNITS_PER_NAT
        )
        num_passages = (
            sum(buckets.lengths for buckets in features) / self.settings.passage_ngrams
        )
        return pa.array(total / np.maximum(num_passages, 1))

    def log_weight(self, docs: DataFrame) -> Column:
        return make_text_udf(docs.sparkSession, self.log_weights, "double")(
            sanitize_text()
        )

    def noise(self) -> Column:
        """Return standard Gumbel noise derived deterministically from the row's id and text."""
        uniform_sample = uniform(
            "importance resampling", "doc_id", sanitize_text(), seed=self.settings.seed
        )
        return -F.log(-F.log(F.greatest(uniform_sample, F.lit(2.0**-54))))


@dataclass(frozen=True)
class Resampling:
    """A weighted sample of ``docs``: the rows whose key (log weight plus noise) is at least ``cutoff``.

    Null or empty text has a log weight of 0, and null ids are treated like any other id. Rows with the same id and
    text tie and are selected or rejected together; only then can the sample exceed k rows. Empty input produces an
    empty sample.
    """

    docs: DataFrame
    model: ImportanceModel
    keys: DataFrame
    cutoff: float

    @classmethod
    def draw(cls, docs: DataFrame, model: ImportanceModel, share: float) -> Self:
        """Sample a fraction ``share`` of the rows, finding the exact k-th largest key without a single-partition sort."""
        texts_df = ensure_min_partitions(docs.select("doc_id", "text"))
        weighted_df = texts_df.select(
            "doc_id",
            model.log_weight(docs).alias("log_weight"),
            model.noise().alias("noise"),
        )
        keys_df = weighted_df.selectExpr(
            "doc_id", "log_weight", "log_weight + noise AS key"
        )
        keys_df, metrics = store_with_metrics(keys_df, rows=F.count("*"))
        num_rejected = metrics["rows"] - round(share * metrics["rows"])
        if num_rejected >= metrics["rows"]:
            return cls(docs, model, keys_df, math.inf)
        ranked_df = rank_values(
            keys_df.selectExpr("key AS value", "0 AS corpus"),
            ["corpus"],
            row_count=metrics["rows"],
        )
        return cls(
            docs,
            model,
            keys_df,
            ranked_df.filter(f"rows_before <= {max(num_rejected, 0)}")
            .agg(F.max("value"))
            .first()[0],
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``key`` and the ``kept`` flag for every row."""
        return self.keys.withColumn("kept", F.col("key") >= self.cutoff)

    def kept(self) -> DataFrame:
        """Return the sampled rows with all columns. Recomputing the weights is cheaper than shuffling the corpus."""
        return ensure_min_partitions(self.docs).filter(
            self.model.log_weight(self.docs) + self.model.noise() >= self.cutoff
        )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    settings: QualitySettings = QualitySettings(),
) -> Resampling:
    """Resample ``docs``, using the documents whose ``quality`` label is 1 as the target distribution.

    ``share`` defaults to the fraction of labels equal to 1, which estimates how much of the corpus is worth keeping.
    Null and conflicting labels are ignored. If there are no labels, all rows are kept.
    """
    labels, metrics = store_with_metrics(
        get_consistent_labels(labels, "quality"),
        good=F.coalesce(F.avg("label"), F.lit(1.0)),
    )
    target_df = sample_labelled_texts(
        docs, labels.filter("label = 1"), settings.target_rows
    )
    model = ImportanceModel.fit(
        target_df, ensure_min_partitions(docs.select("text")), settings
    )
    return Resampling.draw(docs, model, metrics["good"] if share is None else share)


def _ngram_buckets(texts: pa.Array, settings: QualitySettings) -> list[Ragged]:
    tokens = hash_words_and_punctuation(texts)
    return [
        Ragged(hash_to_bucket(ngrams.values, settings.hash_bits), ngrams.bounds)
        for ngrams in (tokens, hash_ngrams(tokens, 2))
    ]


def _featurize_batch(
    settings: QualitySettings, rows: pa.RecordBatch
) -> list[np.ndarray]:
    return [buckets.values for buckets in _ngram_buckets(rows["text"], settings)]


def _count_ngrams(docs: DataFrame, settings: QualitySettings) -> np.ndarray:
    counts = np.zeros(1 << settings.hash_bits, np.int64)
    bucket_counts = aggregate_bucket_counts(
        docs.select(sanitize_text().alias("text")),
        partial(_featurize_batch, settings),
        len(counts),
    ).toArrow()
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return counts
