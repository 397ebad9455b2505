"""Review sentiment model trained on star ratings, without a lexicon.

The model is naive Bayes over the distinct words of a review. It is a table with one weight per word, so
training is a single aggregation and scoring is a single join, regardless of vocabulary size.
"""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.randomness import held_out
from frontage.operators.joins import join_lookup
from frontage.operators.rows import literal_table, deduplicate_by_key
from frontage.reviews.lexicon import tokenize
from frontage.runtime import materialize, materialize_with
from frontage.sources.raw import RawTables
from frontage.sources.store import Store

# Weights are fixed-point integers in this unit, so their sum does not depend on summation order.
WEIGHT_UNIT = 1e-9


def fit_word_weights(training_df: DataFrame) -> DataFrame:
    """Compute each word's contribution to the log odds of a positive review, with Laplace smoothing."""
    counts_df, totals = materialize_with(
        training_df.select("is_positive", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(is_positive) AS positive"),
            F.expr("count_if(NOT is_positive) AS negative"),
        ),
        positive=F.expr("coalesce(sum(positive + 1), 1)"),
        negative=F.expr("coalesce(sum(negative + 1), 1)"),
    )
    log_prob_pos, log_prob_neg = (
        F.log((F.col(label) + 1) / totals[label]) for label in ("positive", "negative")
    )
    return counts_df.select(
        "word",
        ((log_prob_pos - log_prob_neg) / WEIGHT_UNIT).cast("long").alias("weight"),
    )


def predict_sentiment(reviews_df: DataFrame) -> DataFrame:
    """Predict ``sentiment`` in [-1, 1], defined as ``2 * P(positive) - 1``, for each review with non-empty text.

    The model is trained on positive (4-5 stars) and negative (1-2 stars) reviews outside the holdout set.
    """
    tokenized_df, class_counts = materialize_with(
        deduplicate_by_key(reviews_df.filter("review_text != ''"), "review_id").select(
            "review_id",
            F.expr(
                "CASE WHEN stars IN (4, 5) THEN true WHEN stars IN (1, 2) THEN false END AS is_positive"
            ),
            held_out("review_id").alias("held_out"),
            # Uppercase first so that "ß" and "SS" normalize to the same token.
            F.array_distinct(tokenize(F.upper("review_text"))).alias("words"),
        ),
        positive=F.expr("count_if(is_positive AND NOT held_out)"),
        negative=F.expr("count_if(NOT is_positive AND NOT held_out)"),
    )
    weights_df = fit_word_weights(
        tokenized_df.filter("NOT held_out AND is_positive IS NOT NULL")
    )
    prior_log_odds = math.log(
        (class_counts["positive"] + 1) / (class_counts["negative"] + 1)
    )
    review_cols = ["review_id", "is_positive", "held_out"]
    weighted_df = join_lookup(
        tokenized_df.select(*review_cols, F.explode_outer("words").alias("word")),
        weights_df,
        ["word"],
        "review_id",
    )
    log_odds = F.zeroifnull(F.sum("weight")) * WEIGHT_UNIT + prior_log_odds
    return weighted_df.groupBy(*review_cols).agg(
        F.tanh(log_odds / 2).alias("sentiment")
    )


def held_out_auc(scored_df: DataFrame) -> float:
    """Compute the ROC AUC on the labelled reviews in the holdout set."""
    holdout_df = scored_df.filter("held_out AND is_positive IS NOT NULL")
    evaluation_df = holdout_df.selectExpr("sentiment", "double(is_positive) AS label")
    return BinaryClassificationEvaluator(rawPredictionCol="sentiment").evaluate(
        evaluation_df
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every review text with a model trained on the rated reviews, and write a holdout AUC report."""
    scored_df = materialize(
        predict_sentiment(RawTables(spark, data_dir)["place_reviews"])
    )
    auc = held_out_auc(scored_df)
    Store.at(spark, output_dir).report(
        "review_model_report", literal_table(spark, [(auc,)], "held_out_auc double")
    )
    return scored_df
