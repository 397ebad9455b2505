"""Lexicon-based review sentiment and per-business review summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.cleaning import utc_date
from frontage.functions.measures import aggregate_sentiment
from frontage.operators.joins import join_lookup
from frontage.operators.rows import deduplicate_by_key
from frontage.sources.raw import RawTables

DAYS_PER_YEAR = 365.25
DEFAULT_AS_OF = date(2025, 2, 1)


def tokenize(text: str | Column = "review_text") -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def score_reviews(reviews_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Deduplicate reviews and score each by the mean polarity of its words found in the lexicon.

    The score is 0 if no words match, and null if the review has no words. Deduplication partitions the
    reviews by ID, so their words are aggregated without another shuffle.
    """
    review_cols = ["review_id", "place_id", "stars", "posted_at"]
    tokens_df = deduplicate_by_key(reviews_df, "review_id").select(
        *review_cols, F.explode_outer(tokenize()).alias("word")
    )
    return (
        join_lookup(tokens_df, lexicon_df, ["word"], "review_id")
        .groupBy(*review_cols)
        .agg(
            F.expr("int(count(polarity)) AS matched_words"),
            F.expr(
                "if(count(word) > 0, coalesce(avg(polarity), 0), NULL) AS sentiment"
            ),
        )
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text of every review from -1 to 1."""
    raw = RawTables(spark, data_dir)
    return score_reviews(raw["place_reviews"], raw["sentiment_words"]).drop(
        "stars", "posted_at"
    )


def summarize_reviews(
    scored_df: DataFrame, business_id_col: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the output of :func:`score_reviews` into a rating, sentiment and age per ``business_id_col``."""
    is_rated = "stars BETWEEN 1 AND 5"
    valid_filter = f"FILTER (WHERE {is_rated} AND sentiment IS NOT NULL)"
    businesses_df = scored_df.groupBy(business_id_col).agg(
        F.count("*").alias("review_count"),
        F.expr(
            f"sum(if({is_rated}, stars, 0)) / (count_if({is_rated}) + 1) AS weighted_rating"
        ),
        F.expr(
            f"max_by(sentiment, (stars, posted_at, review_id)) {valid_filter} AS top_review_sentiment"
        ),
        F.expr(
            f"max_by(sentiment, (-bigint(stars), posted_at, review_id)) {valid_filter} AS low_review_sentiment"
        ),
        F.min("posted_at").alias("first_posted_at"),
    )
    age_years = F.datediff(F.lit(as_of), utc_date("first_posted_at")) / DAYS_PER_YEAR
    summaries_df = businesses_df.withColumns(
        {"aggregate_sentiment": aggregate_sentiment(), "business_age": age_years}
    )
    return summaries_df.drop("first_posted_at")


def place_review_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Derive each business's rating, sentiment and age from its reviews instead of using vendor-supplied values."""
    raw = RawTables(spark, data_dir)
    return summarize_reviews(
        score_reviews(raw["place_reviews"], raw["sentiment_words"]), "place_id", as_of
    )
