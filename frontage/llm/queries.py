"""Queries that run each corpus operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.llm.bpe import BpeCodec
from frontage.llm.decontamination import find_contamination, split_questions_and_answers
from frontage.llm.embedding_duplicates import cluster_embeddings
from frontage.llm.extraction import extract_main_text
from frontage.llm.near_duplicates import cluster_near_duplicates
from frontage.llm.pieces import TokenizerFile
from frontage.llm.quality import resample_by_quality
from frontage.llm.secret_rules import BASE_RULES, REPORT_RULES
from frontage.llm.secret_scan import SecretLedger
from frontage.llm.token_counts import count_tokens
from frontage.llm.token_shards import read_token_shards, write_token_shards
from frontage.llm.toxicity import ToxicityModel
from frontage.runtime import new_scratch_dir
from frontage.sources.store import Store

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best-match metrics."""
    items_df = split_questions_and_answers(table(spark, folder, "benchmark"))
    matches_df = find_contamination(table(spark, folder, "documents"), items_df)
    best_match_sql = "array_max(transform(leaks, it -> struct(it.question_overlap, it.answer_overlap, it.score, it.item_id)))"
    summary_df = matches_df.selectExpr(
        "doc_id", "size(leaks) AS n_items", f"{best_match_sql} AS closest"
    )
    return summary_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "closest.*"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. One third of the ids are excluded from training and flagged ``held_out``."""
    is_holdout = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = table(spark, folder, "documents")
    model = ToxicityModel.fit(docs, table(spark, folder, "labels").filter(~is_holdout))
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and ``kept`` flag, targeting documents labelled as high quality."""
    return resample_by_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    ).decisions()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(table(spark, folder, "documents"))


def secret_findings(
    spark: SparkSession, folder: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets: counts and a digest of the base-rule findings, and the spans of all findings.

    Pass the ``ledger_dir`` of a previous run to scan incrementally, covering only new texts and changed rules.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings_df = SecretLedger(Store.at(spark, ledger_dir), REPORT_RULES).scan(
        table(spark, folder, "documents")
    )
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page and add its length in characters."""
    return extract_main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and connected component, and flag the one to keep in each component."""
    return cluster_embeddings(table(spark, folder, "embeddings")).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BpeCodec(TokenizerFile.named(WORD_TOKENIZER, tokenizer_dir))
    return with_token_digests(codec.round_trip(table(spark, folder, "documents"))).drop(
        "ids"
    )


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Replace the decoded text in the output of :meth:`BpeCodec.round_trip` with a token count and digests."""
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts_df = count_tokens(
        table(spark, folder, "documents"),
        TokenizerFile.named(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_token_ids(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, then read them back and return each one's offset, length and checksum."""
    output_dir = output_dir or new_scratch_dir(spark, "token-shards")
    tokenizer = TokenizerFile.named(BYTE_TOKENIZER, tokenizer_dir)
    write_token_shards(
        table(spark, folder, "documents"), tokenizer, output_dir, END_OF_DOCUMENT
    )
    tokens_df = read_token_shards(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
