"""Test the toxicity classifier against holdout labels. The toxic words in these tests are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from frontage.llm.queries import table, toxicity_scores
from frontage.llm.toxicity import ScaledNgrams, ToxicityModel, ToxicitySettings
from frontage.operators.rows import literal_table
from tests.comparison import to_indexed_pandas
from tests.llm.made_up import (
    make_documents,
    sorted_tuples,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng: random.Random, suffix: str) -> str:
    return f"{random_text(rng, rng.randrange(80))} {rng.choice(['grawx', 'zubbq'])}{suffix} {random_text(rng, 30)}"


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str, int]]:
    rng = random.Random(4)
    return [
        (
            (doc_id, random_text(rng, 70), 0)
            if doc_id % 5
            else (doc_id, make_toxic_text(rng, rng.choice("aeo")), 1)
        )
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    docs = make_documents(spark, [*(row[:2] for row in corpus), *make_edge_case_rows()])
    edge_case_labels = [
        (None, 1),
        (1000, 0),
        (1001, None),
        (1002, 0),
        (1002, 1),
        (1003, 7),
        (99_999, 1),
        (0, 1),
    ]
    labels = literal_table(
        spark, [*(row[::2] for row in corpus), *edge_case_labels], LABEL_SCHEMA
    )
    return ToxicityModel.fit(docs, with_conflicting_columns(labels))


def test_log_ratios_match_reference_ngram_counts(spark):
    examples = literal_table(
        spark, [("abab", 1), ("ab", 1), ("b", 0)], "text string, label int"
    )
    features = ScaledNgrams.fit(
        examples, ToxicitySettings(ngram_sizes=(2,), min_log_ratio=0, min_evidence=0)
    )
    # Toxic texts account for 7 of the 9 (text, bigram) pairs. " b" occurs in no toxic text; "b " occurs in all three texts.
    expected = [
        math.log(1 + toxic * 9 / 7) - math.log(1 + clean * 9 / 2)
        for toxic, clean in [(0, 1), (2, 1)]
    ]
    assert sorted(features.found_in(pa.array(["B"]))[1]) == pytest.approx(expected)
    assert len(features.buckets) == 5


@pytest.mark.parametrize(
    ("text", "strength"),
    [
        ("x", 1),
        ("xxx", 1 + math.log(3)),
        ("x" * 8 + "." * 10, 1 + math.log(4)),
        ("xx" + "." * 99, 1),
    ],
)
def test_feature_value_scales_with_frequency_per_passage_floored_at_one(
    spark, text, strength
):
    examples = literal_table(spark, [("x", 1), ("y", 0)], "text string, label int")
    settings = ToxicitySettings(ngram_sizes=(1,), passage_characters=10, min_evidence=0)
    _, values = ScaledNgrams.fit(examples, settings).found_in(pa.array([text]))
    assert values.tolist() == pytest.approx([math.log(3) * strength])


def test_detects_unseen_toxic_word_variants_even_at_end_of_long_text(spark, model):
    rng = random.Random(5)
    toxic = [
        make_toxic_text(rng, "ung").upper(),
        f"{random_text(rng, 100_000)} zubbqish",
    ]
    clean = [random_text(rng, size) for size in (1, 50, 100_000)]
    predictions = to_indexed_pandas(
        model.score(make_documents(spark, enumerate(toxic + clean))), "doc_id"
    )
    assert predictions["predicted"].tolist() == [1, 1, 0, 0, 0]


def test_chunked_hashing_does_not_change_scores(corpus, model, monkeypatch):
    texts = pa.array([text for _, text, _ in corpus[:20]])
    expected = model.probabilities(texts)
    monkeypatch.setattr("frontage.llm.toxicity.CHARACTERS_AT_ONCE", 7)
    assert model.probabilities(texts) == expected


def test_scores_all_edge_case_rows_and_treats_null_as_empty(spark, model):
    predictions = model.score(make_documents(spark, make_edge_case_rows())).collect()
    assert sorted_tuples(row[:1] for row in predictions) == sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in predictions)
    assert len({row.score for row in predictions if row.doc_id in (1000, 1001)}) == 1
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = ToxicityModel.fit(docs, literal_table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score, score]
    )


def test_holdout_labels_do_not_affect_scores(spark, corpus, tmp_path):
    scores = []
    for flipped in (False, True):
        labels = [
            (doc_id, toxic ^ (flipped and zlib.crc32(b"%d" % doc_id) % 3 == 1))
            for doc_id, _, toxic in corpus
        ]
        make_documents(spark, (row[:2] for row in corpus)).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        literal_table(spark, labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        scores.append(
            to_indexed_pandas(
                toxicity_scores(spark, f"{tmp_path}/{flipped}"), "doc_id"
            )["score"]
        )
    np.testing.assert_allclose(*scores, atol=1e-6)


def test_meets_precision_and_recall_thresholds_on_sample_holdout(spark, sample_dir):
    labels = table(spark, sample_dir, "labels")
    predictions = to_indexed_pandas(
        toxicity_scores(spark, sample_dir).join(labels, "doc_id"), "doc_id"
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.index
    ]
    holdout = predictions.query("held_out")
    assert holdout.query("predicted == 1")["toxic"].mean() >= 0.85
    assert holdout.query("toxic == 1")["predicted"].mean() >= 0.7
