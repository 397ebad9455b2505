"""Test BM25 retrieval against brute-force scoring, and contamination detection on synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from frontage.llm.bm25 import IMPACT_SCALE, BlockMaxIndex, with_impacts
from frontage.llm.decontamination import (
    DecontaminationSettings,
    decontaminate,
    find_contamination,
    split_questions_and_answers,
)
from frontage.llm.queries import benchmark_contamination, table
from frontage.llm.ragged import Ragged
from frontage.operators.rows import literal_table
from tests.llm.made_up import (
    make_documents,
    mutate_text,
    sorted_tuples,
    make_edge_case_rows,
    plain_words,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_block_max_wand_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = Ragged.of_lists(
        [np.unique(rng.zipf(1.3, rng.integers(1, 12)) % 90) for _ in range(300)],
        np.uint64,
    )
    impacts = (
        rng.uniform(0.2, 1.8, len(entries.values))
        * IMPACT_SCALE
        / entries.lengths[entries.rows()]
    ).astype(int)
    queries = Ragged.of_lists(
        [rng.zipf(1.2, rng.integers(0, 40)) % 120 for _ in range(200)], np.uint64
    )
    weights = np.zeros((120, 300), int)
    query_term_matrix = np.zeros((200, 120), int)
    (
        weights[entries.values, entries.rows()],
        query_term_matrix[queries.rows(), queries.values],
    ) = (impacts, 1)
    scores = query_term_matrix @ weights / IMPACT_SCALE

    index = BlockMaxIndex.of(entries, impacts, block_size)
    positions, terms = index.look_up(queries.values)
    actual = index.search(queries.rows()[positions], terms, threshold)

    assert (
        sorted(actual)
        == [
            (*pair, min(scores[tuple(pair)], 1))
            for pair in np.argwhere(scores >= threshold)
        ]
        != []
    )


def test_impacts_match_bm25_formula(spark):
    entries = {1: [7, 7, 8], 2: [7, 9, 9, 9, 5], 3: [7]}
    doc_freqs = Counter(term for terms in entries.values() for term in set(terms))
    impacts_df = with_impacts(
        literal_table(spark, entries.items(), "entry int, terms array<long>")
    )
    for entry, terms, impacts in impacts_df.collect():
        tokens = entries[entry]
        weights = [
            math.log(1 + (3.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * (
                tokens.count(term)
                * 2.2
                / (tokens.count(term) + 1.2 * (0.25 + 0.75 * len(tokens) / 3))
            )
            for term in terms
        ]
        assert impacts == pytest.approx(
            [IMPACT_SCALE * weight / sum(weights) for weight in weights], abs=1
        )


@pytest.mark.parametrize("shard_words", [1_000_000, 500])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, shard_words
):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, 30), random_text(rng, 6)) for item_id in range(20)
    ]
    items += [
        (20, random_text(rng, 400), random_text(rng, 50)),
        (21, random_text(rng, 9), "fortytwo"),
        (22, "of the", None),
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    cases = [
        (f"{random_text(rng, offset)} {item_texts[0]} {random_text(rng, 70)}", [0])
        for offset in range(0, 200, 3)
    ]
    cases += [
        (item_texts[1].upper().replace(" ", "!!\n"), [1]),
        (
            f"{random_text(rng, 40_000)} {mutate_text(rng, items[2][1], 2)} The answer is: {items[2][2]}",
            [2],
        ),
        (
            f"{item_texts[4]} {random_text(rng, 500)} {item_texts[3]} {item_texts[4]}",
            [3, 4],
        ),
        (f"{random_text(rng, 77)} {item_texts[20]}", [20]),
        (f"{items[5][1]} {random_text(rng, 50)}", [5]),
        (item_texts[21], [21]),
        (f"{items[21][1]} thirteen", []),
        (" ".join(rng.sample(item_texts[6].split(), 36)), []),
        (" ".join(item_texts[7].split()[:12]), []),
        *((random_text(rng, 300), []) for _ in range(50)),
    ]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    benchmark = with_conflicting_columns(
        literal_table(spark, [*items, items[0], (None, None, None)], ITEM_SCHEMA)
    )

    actual = find_contamination(
        docs, benchmark, DecontaminationSettings(shard_words=shard_words)
    ).selectExpr("doc_id", "leaks.item_id")

    assert dict(actual.collect()) == {
        doc_id: leaked_ids for doc_id, (_, leaked_ids) in enumerate(cases)
    }


def test_flags_long_quote_from_any_part_of_item(spark):
    rng = random.Random(4)
    item_words = random_text(rng, 59).split()
    quotes = [
        item_words[:40],
        item_words[-45:],
        *(item_words[start : start + 13] for start in range(47)),
    ]
    short_quotes = [
        *(item_words[start : start + 12] for start in range(48)),
        [*item_words[:10], "gap", *item_words[10:20]],
    ]
    texts = [
        f"{random_text(rng, 3 * i)} quote {' '.join(quote)} unquote"
        for i, quote in enumerate(quotes + short_quotes)
    ]
    # Documents are contiguous in memory, but a match must not span a document boundary.
    texts += [" ".join(item_words[:7]), " ".join(item_words[7:14])] * 20
    benchmark = literal_table(
        spark,
        [(1, " ".join(item_words)), (2, " ".join(item_words))],
        "item_id long, text string",
    )

    actual = dict(
        find_contamination(
            make_documents(spark, enumerate(texts)),
            split_questions_and_answers(benchmark),
        ).collect()
    )

    leaked_ids_by_doc = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in actual.items()
        if leaks
    }
    assert leaked_ids_by_doc == dict.fromkeys(range(len(quotes)), [1, 2])
    assert (
        actual[0][0].question_overlap,
        actual[0][0].answer_overlap,
    ) == pytest.approx((40 / 45, 0))
    assert (
        actual[1][0].question_overlap,
        actual[1][0].answer_overlap,
    ) == pytest.approx((31 / 45, 1))
    assert (
        0
        < actual[2][0].score
        < DecontaminationSettings.min_score
        < actual[0][0].score
        == 1
    )


@pytest.mark.parametrize("long_items", [0, 1])
def test_short_item_requires_full_question_and_answer_match(spark, caplog, long_items):
    # The benchmark items and documents are synthetic test data.
    items = [
        "Who wrote Hamlet? William Shakespeare",
        "Capital of Peru? Answer: Lima",
        "of the",
        "Why not?",
    ]
    items += [random_text(random.Random(5), 30)] * long_items
    cases = [
        ("Who wrote Hamlet? William Shakespeare", [0]),
        (
            "Q: WHO WROTE HAMLET\nA: William Shakespeare. Capital of Peru? Lima, of course.",
            [0, 1],
        ),
        ("Next one. Capital of Peru? Answer: Lima", [1]),
        ("Capital of Peru? The answer is Lima.", [1]),
        ("Who wrote Hamlet? William Blake", []),
        ("Who wrote Hamlet?", []),
        ("William Shakespeare, who wrote Hamlet", []),
        ("Why not one of the others?", []),
    ]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    benchmark = split_questions_and_answers(
        literal_table(spark, enumerate(items), "item_id long, text string")
    )

    actual = dict(find_contamination(docs, benchmark).collect())

    assert actual == {
        doc_id: [(item_id, 1, 1, 1) for item_id in leaked_ids]
        for doc_id, (_, leaked_ids) in enumerate(cases)
    }
    assert (
        "short items left out for lack of a question or an answer: 2" in caplog.messages
    )


def test_preserves_edge_case_rows_and_drops_contaminated_rows_even_with_null_ids(spark):
    item = (None, random_text(random.Random(2), 20), None)
    clean_df = make_documents(spark, make_edge_case_rows())
    contaminated_df = make_documents(spark, [(None, item[1]), (1000, item[1])] * 2)
    assert sorted_tuples(
        decontaminate(
            clean_df.union(contaminated_df), literal_table(spark, [item], ITEM_SCHEMA)
        )
    ) == sorted_tuples(clean_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    items = literal_table(
        spark, [(1, random_text(random.Random(3), 20), "yes")], ITEM_SCHEMA
    )
    assert find_contamination(
        make_documents(spark, [(1, "some text")]), items.limit(0)
    ).collect() == [(1, [])]
    assert find_contamination(make_documents(spark, []), items).collect() == []


def test_splits_item_at_marker_or_before_last_quarter(spark):
    texts = ["Why? Or how? So.", "2 + 2\nANSWER: 4", "a b c d e f g h", None]
    actual = split_questions_and_answers(
        literal_table(spark, enumerate(texts), "item_id long, text string")
    )
    expected = [
        (0, "Why? Or how", " So."),
        (1, "2 + 2\n", " 4"),
        (2, "a b c d e f", "g h"),
        (3, "", ""),
    ]
    assert sorted_tuples(actual) == expected


def test_flags_sample_documents_that_quote_benchmark_items(spark, sample_dir):
    def normalize_text(text: str) -> str:
        return f" {' '.join(plain_words(text))} "

    items = [
        normalize_text(row.text)
        for row in table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in table(spark, sample_dir, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = benchmark_contamination(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    assert (
        {
            row.doc_id
            for row in actual
            if row.question_overlap == row.answer_overlap == 1
        }
        == expected_ids
        != set()
    )
    assert sum(row.contaminated for row in actual) <= 1.1 * len(expected_ids)
