"""Test token counts from merged chunks against tokenizing each synthetic text in full."""

import random

import pytest

from frontage.llm import token_counts
from frontage.llm.pieces import TokenizerFile
from frontage.llm.queries import WORD_TOKENIZER, table
from frontage.llm.queries import token_counts as counts_of_documents
from frontage.llm.token_counts import Chunking, count_tokens
from tests.llm.made_up import (
    make_documents,
    sorted_tuples,
    make_edge_case_rows,
    random_text,
)
from tests.llm.test_bpe import FRAGMENTS


def reference_token_counts(tokenizer: TokenizerFile, rows: list[tuple]) -> list[tuple]:
    texts = [(doc_id, text or "") for doc_id, text in rows]
    encode = tokenizer.library.encode
    return [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]


@pytest.fixture
def texts_per_attempt(monkeypatch) -> list[int]:
    splice_chunks = token_counts._spliced
    text_counts = []
    monkeypatch.setattr(
        token_counts,
        "_spliced",
        lambda *args: text_counts.append(args[0].count()) or splice_chunks(*args),
    )
    return text_counts


def test_chunk_boundaries_in_accents_contractions_and_special_tokens_preserve_counts(
    spark, tokenizer, texts_per_attempt
):
    rng = random.Random(3)
    boundary_fragments = [
        "'",
        "l",
        "s",
        "e",
        "́",
        "̣",
        " ",
        "\n",
        "1",
        "<|endoftext|>",
        "<|",
        "!",
        "İ",
        "ᄀ",
        "ᅡ",
    ]
    rows = [
        (
            doc_id,
            "".join(
                rng.choices(boundary_fragments if doc_id % 2 else FRAGMENTS, k=400)
            ),
        )
        for doc_id in range(400)
    ]
    actual = count_tokens(
        make_documents(spark, rows), tokenizer, Chunking(step=83, overlap=64)
    )
    assert sorted_tuples(actual) == sorted_tuples(
        reference_token_counts(tokenizer, rows)
    )
    assert texts_per_attempt[0] == 400 > 2 * sum(texts_per_attempt[1:])


def test_retries_only_unaligned_texts_with_larger_overlap(
    spark, tokenizer, texts_per_attempt
):
    rng = random.Random(4)
    rows = [
        (1, random_text(rng, 2000)),
        (2, f"{random_text(rng, 500)} {'z' * 400} {random_text(rng, 500)}"),
        (3, "y" * 9000),
    ]
    rows.append((4, "東京は首都です。" * 500))
    actual = count_tokens(
        make_documents(spark, rows), tokenizer, Chunking(step=200, overlap=100)
    )
    assert sorted_tuples(actual) == sorted_tuples(
        reference_token_counts(tokenizer, rows)
    )
    assert texts_per_attempt == [4, 2, 1]


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), *[(None, " " * 70_000)] * 2], []],
    ids=["odd", "empty"],
)
def test_counts_tokens_for_every_row(spark, tokenizer, rows):
    assert sorted_tuples(
        count_tokens(make_documents(spark, rows), tokenizer)
    ) == sorted_tuples(reference_token_counts(tokenizer, rows))


def test_sample_document_counts_match_reference_tokenizer(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row, row[-1] > 2048)
        for row in reference_token_counts(TokenizerFile.named(WORD_TOKENIZER), rows)
    ]
    assert sorted_tuples(counts_of_documents(spark, sample_dir)) == sorted_tuples(
        expected
    )
