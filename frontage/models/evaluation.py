"""Classification metrics for the success models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import get_labelled_competitors
from frontage.functions.labels import LABELS, label_by_rating
from frontage.warehouse.star import Source, resolve_star_schema

METRIC_COLUMNS = ["precision_score", "recall_score", "f1_score"]
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def build_classification_report(
    df: DataFrame,
    label_col: str = "success_category",
    prediction_col: str = "success_label",
    weight: str = "1",
) -> DataFrame:
    """Compute per-class and average precision, recall and F1, plus support and accuracy. 0/0 is treated as 0.

    ``weight`` is a SQL expression for the number of predictions each row represents.
    """

    def weighted_count(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"

    class_counts_sql = ", ".join(
        f"""struct('{label}' AS label, {weighted_count(f"{label_col} = '{label}'")} AS support,
                   {weighted_count(f"{prediction_col} = '{label}'")} AS predicted,
                   {weighted_count(f"{label_col} = '{label}' AND {prediction_col} = '{label}'")} AS hits)"""
        for label in LABELS
    )
    accuracy_sql = _safe_divide_sql(
        weighted_count(f"{label_col} = {prediction_col}"), weighted_count("true")
    )
    summary_df = df.selectExpr(
        f"array({class_counts_sql}) AS tallies", f"{accuracy_sql} AS accuracy"
    )
    class_counts_df = summary_df.select(F.inline("tallies"), "accuracy")
    metrics_df = class_counts_df.selectExpr(
        f"{_safe_divide_sql('hits', 'predicted')} AS precision_score",
        f"{_safe_divide_sql('hits', 'support')} AS recall_score",
        f"{_safe_divide_sql('2 * hits', 'predicted + support')} AS f1_score",
        "support",
        "accuracy",
        f"stack(3, label, 1L, '{MACRO_AVERAGE}', 1L, '{WEIGHTED_AVERAGE}', support) AS (report_line, weight)",
    )
    return metrics_df.groupBy("report_line").agg(
        *(
            F.expr(_safe_divide_sql(f"sum({metric} * weight)", "sum(weight)")).alias(
                metric
            )
            for metric in METRIC_COLUMNS
        ),
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )


def accuracy_by_training_overlap(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy separately for businesses seen and unseen in training.

    ``predictions`` must include both training and holdout rows, with their ``place_id``.
    """
    businesses = predictions.groupBy("place_id").agg(
        F.expr("bool_or(NOT held_out) AS seen_in_training"),
        F.count_if("held_out").alias("tested"),
        F.expr("count_if(held_out AND success_label = success_category) AS hits"),
    )
    return (
        businesses.filter("tested > 0")
        .groupBy("seen_in_training")
        .agg(
            F.count("*").alias("place_count"),
            F.sum("tested").alias("held_out_rows"),
            F.expr("sum(hits) / sum(tested) AS accuracy"),
        )
    )


def classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate a baseline that predicts a competitor's label from its rating alone."""
    labelled_df = get_labelled_competitors(resolve_star_schema(spark, source))
    return build_classification_report(
        labelled_df.withColumn("success_label", label_by_rating())
    )
