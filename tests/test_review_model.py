"""Tests for the sentiment model trained on star ratings. All review texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from frontage.reviews.learned import review_sentiment_model
from tests.comparison import to_indexed_pandas
from tests.made_up import write_tables


def run_sentiment_model(spark, tmp_path, reviews: list[tuple]):
    rows = [
        {"review_id": i, "stars": stars, "review_text": text}
        for i, (stars, text) in enumerate(reviews)
    ]
    input_dir = write_tables(tmp_path, place_reviews=rows + rows[:2])
    return to_indexed_pandas(review_sentiment_model(spark, input_dir), "review_id")[
        "sentiment"
    ]


def test_holdout_auc_meets_threshold_and_matches_report(spark, sample_dir, store):
    actual = to_indexed_pandas(
        review_sentiment_model(spark, sample_dir, store.root), "review_id"
    )
    reviews = pq.read_table(f"{sample_dir}/place_reviews.parquet").to_pylist()
    assert set(actual.index) == {
        review["review_id"] for review in reviews if review["review_text"]
    }
    assert actual["sentiment"].between(-1, 1).all() and actual[
        "held_out"
    ].mean() == pytest.approx(0.2, abs=0.03)

    neg_scores, pos_scores = (
        group.to_numpy()
        for _, group in actual.query("held_out").groupby("is_positive")["sentiment"]
    )
    auc = (pos_scores[:, None] > neg_scores).mean() + (
        pos_scores[:, None] == neg_scores
    ).mean() / 2
    assert auc >= 0.85
    assert store.read("review_model_report").first().held_out_auc == pytest.approx(
        auc, abs=0.005
    )


def test_unlabelled_reviews_are_scored_case_insensitively_without_truncation(
    spark, tmp_path
):
    edge_cases = [
        (None, "Lovely"),
        (3, "LOVELY!"),
        (0, "so " * 9000 + "awful"),
        (None, "123"),
        (5, ""),
        (1, None),
    ]
    scores = run_sentiment_model(
        spark, tmp_path, edge_cases + [(5, "so lovely"), (1, "so awful")] * 20
    )
    assert scores[0] == scores[1] > 0.5 > scores[3] > -0.5 > scores[2]
    assert not {4, 5} & set(scores.index)


@pytest.mark.parametrize("reviews", [[], [(5, "lovely")] * 10, [(3, "plain")]])
def test_returns_scores_with_insufficient_training_data(spark, tmp_path, reviews):
    scores = run_sentiment_model(spark, tmp_path, reviews)
    assert len(scores) == len(reviews) and scores.between(0, 1).all()
