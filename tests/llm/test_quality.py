"""Test importance weights against reference n-gram counts, and resampling of synthetic high- and low-quality text."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from frontage.llm.quality import (
    UNITS_PER_NAT,
    ImportanceModel,
    QualitySettings,
    Resampling,
    resample_by_quality,
)
from frontage.llm.queries import table
from frontage.operators.rows import literal_table
from frontage.runtime import ROWS_PER_TASK
from tests.comparison import to_indexed_pandas
from tests.llm.made_up import (
    make_documents,
    sorted_tuples,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_weights_match_reference_unigram_and_bigram_counts(spark):
    def extract_ngrams(text: str) -> list:
        return [*text.split(), *pairwise(text.split())]

    target = ["a b c", "a b"]
    low_quality = ["x x x !!", "a x"]
    target_counts, raw_counts = (
        Counter(sum(map(extract_ngrams, texts), []))
        for texts in (target, target + low_quality)
    )
    scale = target_counts.total() / raw_counts.total()
    training_dfs = (
        make_documents(spark, enumerate(texts))
        for texts in (target, target + low_quality)
    )
    model = ImportanceModel.fit(
        *training_dfs, QualitySettings(prior_count=1, passage_ngrams=6)
    )
    for text in ["a b", "x x !! a b c", "unseen", ""]:
        total = sum(
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(text)
        )
        expected = total / max(len(extract_ngrams(text)) / 6, 1)
        assert model.log_weights(pa.array([text]))[0].as_py() == pytest.approx(
            expected, abs=1e-5
        )


def test_samples_exactly_k_rows_in_proportion_to_weights(spark, configure):
    configure(ROWS_PER_TASK, 1000)
    # Every n-gram has an importance ratio of 3, so a one-word text has three times the weight of an empty one.
    model = ImportanceModel(
        QualitySettings(hash_bits=1), np.full(2, round(math.log(3) * UNITS_PER_NAT))
    )
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    resampling = Resampling.draw(docs, model, share=0.025)
    decisions = to_indexed_pandas(resampling.decisions(), "doc_id")
    sampled_ids = decisions.query("kept").index
    assert (
        set(sampled_ids)
        == set(decisions["key"].nlargest(1000).index)
        == {row.doc_id for row in resampling.kept().collect()}
    )
    assert np.mean(sampled_ids % 2 == 0) == pytest.approx(0.75, abs=0.045)


def test_drops_unlabelled_low_quality_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(6)
    high_quality = [random_text(rng, rng.choice([5, 100, 3000])) for _ in range(160)]
    low_quality = [
        rng.choice(["!! ", " | ", "$$$ "]).join(random_text(rng, 150).upper().split())
        for _ in range(40)
    ]
    labels = [(doc_id, int(doc_id < 160)) for doc_id in range(0, 200, 4)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (2, 1),
    ]
    labels = with_conflicting_columns(literal_table(spark, labels, LABEL_SCHEMA))
    sampled_df = resample_by_quality(
        make_documents(spark, enumerate(high_quality + low_quality)), labels
    ).kept()
    assert sorted_tuples(sampled_df) == sorted_tuples(
        make_documents(spark, enumerate(high_quality))
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_all_rows_without_labels_and_none_with_zero_share(spark, rows):
    docs = make_documents(spark, rows)
    labels = literal_table(spark, [], LABEL_SCHEMA)
    resampling = resample_by_quality(docs, labels)
    assert sorted_tuples(resampling.kept()) == sorted_tuples(docs)
    assert sorted_tuples(resampling.decisions().drop("key")) == sorted_tuples(
        (doc_id, 0.0, True) for doc_id, _ in rows
    )
    assert Resampling.draw(docs, resampling.model, share=0).kept().collect() == []


def test_duplicate_rows_tie_and_are_sampled_together(spark):
    docs = make_documents(spark, [(1, "twice")] * 2)
    assert (
        resample_by_quality(
            docs, literal_table(spark, [(1, 1)], LABEL_SCHEMA), share=0.5
        )
        .kept()
        .count()
        == 2
    )


def test_decisions_agree_with_holdout_labels_on_sample_documents(spark, sample_dir):
    labels = table(spark, sample_dir, "labels")
    decisions = resample_by_quality(
        table(spark, sample_dir, "documents"), labels.where("doc_id % 3 != 0")
    ).decisions()
    holdout = to_indexed_pandas(
        decisions.join(labels.where("doc_id % 3 = 0"), "doc_id"), "doc_id"
    )
    assert holdout.query("quality == 1")["kept"].mean() >= 0.95
    assert holdout.query("quality == 0")["kept"].mean() <= 0.2
