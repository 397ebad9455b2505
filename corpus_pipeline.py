"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
All stages except the last preserve their input columns. Null text is treated as an empty string; see the individual
operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.llm.bpe import BpeCodec
from frontage.llm.decontamination import decontaminate, split_questions_and_answers
from frontage.llm.near_duplicates import deduplicate_documents
from frontage.llm.pieces import TokenizerFile
from frontage.llm.quality import resample_by_quality
from frontage.llm.queries import WORD_TOKENIZER, table, with_token_digests
from frontage.llm.secret_scan import SecretLedger
from frontage.runtime import stored
from frontage.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled as high quality."""
    return resample_by_quality(docs, table(spark, sf_dir, "labels")).kept()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that overlap with a benchmark item."""
    return decontaminate(
        docs, split_questions_and_answers(table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return (
        SecretLedger(Store.at(spark))
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and token count, with digests of the ids and the decoded text."""
    return with_token_digests(
        BpeCodec(TokenizerFile.named(WORD_TOKENIZER)).round_trip(docs)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode_and_decode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
