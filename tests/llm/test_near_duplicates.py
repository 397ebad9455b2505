"""Test ProbMinHash and near-duplicate clustering against brute-force pairwise comparison of synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frontage.llm import near_duplicates
from frontage.llm.near_duplicates import (
    MinHashSettings,
    cluster_near_duplicates,
    deduplicate_documents,
)
from frontage.llm.probminhash import (
    probability_jaccard,
    minhash_signatures,
    similarity_upper_bounds,
)
from frontage.llm.ragged import Ragged
from frontage.llm.words import GOLDEN_RATIO_64, mix64
from tests.llm.made_up import (
    make_documents,
    mutate_text,
    sorted_tuples,
    reference_connected_components,
    make_edge_case_rows,
    plain_words,
    random_text,
)


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    all_keys = x.keys() | y.keys()
    weights = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        count / sum(max(x[j] / xi, y[j] / yi) for j in all_keys)
        for (xi, yi), count in weights.items()
    )


def make_hashed_bags(*rows: list[int]) -> Ragged:
    bags = Ragged.of_lists(rows, np.uint64)
    return Ragged(mix64(bags.values + np.uint64(1)), bags.bounds)


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Return texts with loose and tight clusters, a chain, a shared passage, and repeats that change shingle weights."""
    rng = random.Random(7)
    loose_base, tight_base, passage, repeated_phrase = (
        random_text(rng, size) for size in (120, 200, 100, 6)
    )
    texts = [
        loose_base,
        *(mutate_text(rng, loose_base, rng.randint(1, 4)) for _ in range(60)),
    ]
    texts += [mutate_text(rng, tight_base, 1) for _ in range(30)]
    for _ in range(15):
        texts.append(mutate_text(rng, texts[-1], 3))
    texts += [f"{passage} {random_text(rng, rng.randint(8, 40))}" for _ in range(40)]
    texts += [
        f"{loose_base} {f'{repeated_phrase} ' * repeats}" for repeats in (2, 40, 44)
    ]
    texts += [random_text(rng, 60) for _ in range(20)] + [
        tight_base.upper(),
        tight_base,
        tight_base,
    ]
    return rng.sample(texts, len(texts))


@pytest.fixture(scope="module")
def true_classes(families) -> dict[int, int]:
    shingle_counts = [
        Counter(zip(*(words[offset:] for offset in range(5))))
        for words in map(plain_words, families)
    ]
    pairs = combinations(range(len(families)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    return reference_connected_components(range(len(families)), edges)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 8), max_size=25)] * 2)
def test_probability_jaccard_matches_reference(left, right):
    assert probability_jaccard(*make_hashed_bags(left, right)) == pytest.approx(
        reference_probability_jaccard(Counter(left), Counter(right))
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 8), min_size=1, max_size=25)] * 2)
def test_similarity_upper_bound_holds_and_is_exact_without_duplicates(left, right):
    left_bags = make_hashed_bags(left, list(set(left)))
    right_bags = make_hashed_bags(right, list(set(right)))
    weighted_bound, unweighted_bound = similarity_upper_bounds(
        left_bags, right_bags, np.arange(2), np.arange(2)
    )
    assert weighted_bound >= probability_jaccard(left_bags[0], right_bags[0]) - 1e-12
    assert unweighted_bound == pytest.approx(
        probability_jaccard(left_bags[1], right_bags[1])
    )


def test_signature_match_rate_estimates_weighted_similarity():
    left = [*range(100), *[0] * 60]
    right = [*range(20, 110), *[0] * 5, *[30] * 20]
    signatures = minhash_signatures(make_hashed_bags(left, right), 20_000)
    similarity = reference_probability_jaccard(Counter(left), Counter(right))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity + (1 - similarity) / 256, abs=0.012
    )


def test_early_stopping_does_not_change_signatures():
    rows = make_hashed_bags([5], [*range(300), 1, 1, 1], [])
    for row, signature in zip(rows, minhash_signatures(rows, 16)):
        first_arrivals = dict.fromkeys(range(16), (np.inf, 0))
        for shingle, weight in Counter(row.tolist()).items():
            random_bits = mix64(
                np.uint64(shingle)
                + np.arange(1, 300, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            arrival_times = (
                -np.log(((random_bits >> 32) + 0.5) / 2**32).cumsum() / weight
            )
            for register, time in zip(
                ((random_bits & 2**32 - 1) >> 28).tolist(), arrival_times
            ):
                first_arrivals[register] = min(
                    first_arrivals[register], (time, shingle % 256)
                )
        assert signature.tolist() == [byte for _, byte in first_arrivals.values()]


@pytest.mark.parametrize(
    ("session", "tuning"),
    [("spark", MinHashSettings()), ("spark_at_scale", MinHashSettings(block_size=8))],
)
def test_clusters_match_brute_force(request, families, true_classes, session, tuning):
    actual = cluster_near_duplicates(
        make_documents(request.getfixturevalue(session), enumerate(families)), tuning
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in true_classes.items()
    )
    assert 30 < len(set(true_classes.values())) < len(families) - 60


# With five edits, every member meets the similarity threshold with the original, but rarely with another member.
@pytest.mark.parametrize(("edits", "checks_per_member"), [(1, 2), (5, 3)])
def test_large_cluster_is_connected_using_only_hub_comparisons(
    spark, monkeypatch, edits, checks_per_member
):
    rng = random.Random(8)
    verify_pairs = near_duplicates._checked
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_checked",
        lambda *args: pair_counts.append(args[0].count()) or verify_pairs(*args),
    )
    original = random_text(rng, 300)
    texts = [mutate_text(rng, original, edits) for _ in range(1500)] + [original] * 1500
    actual = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert sorted_tuples(actual.groupBy("class_id", "kept").count()) == [
        (0, False, 2999),
        (0, True, 1),
    ]
    assert len(pair_counts) == 1 and pair_counts[0] < checks_per_member * 1500


def test_deduplicates_edge_case_rows_to_one_full_row_per_cluster(spark):
    rows = [*make_edge_case_rows(), (2000, "ONE!"), (2001, "?!"), (2002, "!?")]
    # Null is treated as empty, and "ONE!" normalizes to "one". Texts without words match only exact duplicates.
    expected = set(rows) - {(1001, ""), (None, None), (2000, "ONE!"), (2001, "?!")}
    assert sorted_tuples(
        deduplicate_documents(make_documents(spark, rows))
    ) == sorted_tuples(make_documents(spark, expected))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
