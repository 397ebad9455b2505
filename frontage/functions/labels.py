"""Rule-based business success labels, and label selection from class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SUCCESSFUL, POTENTIAL, SUCCESSFUL = LABELS = (
    "Not Successful",
    "Potential",
    "Successful",
)
PROBABILITIES = ("not_successful_prob", "potential_prob", "successful_prob")

# Rules for each label, in priority order. A business gets the first label with any matching rule.
SUCCESS_RULES = {
    SUCCESSFUL: [
        "rating >= 4.4 AND user_ratings_total >= 50 AND aggregate_sentiment >= 0.7 AND {age} >= 0.5",
        "rating >= 4.5 AND aggregate_sentiment >= 0.6 AND {age} < 0.2",
        "rating >= 4.2 AND user_ratings_total >= 200 AND aggregate_sentiment >= 0.65",
    ],
    POTENTIAL: [
        "rating >= 3.5 AND rating < 4.4 AND aggregate_sentiment >= 0.35 AND user_ratings_total > 10",
        "{age} < 0.3 AND rating >= 3.5 AND rating < 4.5 AND aggregate_sentiment >= 0.3",
        "{age} >= 0.5 AND rating >= 3.8 AND user_ratings_total >= 20",
        "aggregate_sentiment >= 0.45 AND user_ratings_total >= 30",
    ],
}


def success_category_sql() -> str:
    """Build the SQL CASE for the success label. Null age counts as 0 (a new business); other nulls fail their rule."""
    branches = " ".join(
        f"WHEN {' OR '.join(rules)} THEN '{label}'"
        for label, rules in SUCCESS_RULES.items()
    )
    return f"CASE {branches} ELSE '{NOT_SUCCESSFUL}' END".format(
        age="coalesce(business_age, 0)"
    )


def success_category() -> Column:
    """Return a business's success label according to :data:`SUCCESS_RULES`."""
    return F.expr(success_category_sql())


def encode_success_label(label_column: str = "success_category") -> Column:
    """Encode a label as its zero-based index in :data:`LABELS`."""
    return (F.array_position(F.lit(list(LABELS)), F.col(label_column)) - 1).cast("int")


def label_by_rating() -> Column:
    """Predict the label from the rating alone, as a baseline for model evaluation."""
    rating = F.col("rating")
    return (
        F.when(rating >= 4.4, SUCCESSFUL)
        .when(rating >= 3.5, POTENTIAL)
        .otherwise(NOT_SUCCESSFUL)
    )


def label_share(label: str) -> Column:
    """Return an aggregate expression for the fraction of a group's rows with the given ``label``."""
    return F.avg((F.col("success_category") == label).cast("double"))


def most_probable_label() -> dict[str, Column]:
    """Return the argmax label of :data:`PROBABILITIES` and its probability. Ties go to the less successful label."""
    max_probability = F.greatest(*PROBABILITIES)
    candidates = [
        F.when(F.col(column) == max_probability, label)
        for label, column in zip(LABELS, PROBABILITIES)
    ]
    return {
        "success_prediction": F.coalesce(*candidates),
        "prob_of_predicted_label": max_probability,
    }
