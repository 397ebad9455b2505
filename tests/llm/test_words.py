"""Tests that hashed words and n-grams are consistent with their plain-text equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from frontage.llm.batches import slice_by_bytes, sanitize_text
from frontage.llm.words import (
    to_code_points,
    hash_ngrams,
    hash_shingles,
    hash_words,
    hash_words_and_punctuation,
)
from tests.llm.made_up import plain_words


@settings(deadline=None)
@given(
    st.lists(
        st.text("abAB1_ ,\n—éÉß東", max_size=40)
        | st.text("ab", min_size=7, max_size=30),
        max_size=8,
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashed = hash_words(pa.array(["skipped", *texts])[1:])
    expected_words = list(map(plain_words, texts))
    assert hashed.lengths.tolist() == list(map(len, expected_words))
    pairs = set(zip(hashed.values.tolist(), sum(expected_words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_hash_words_and_punctuation_preserves_punctuation_and_case():
    tokens = hash_words_and_punctuation(pa.array(["Stop!! now", "stop now"]))
    assert tokens.lengths.tolist() == [3, 2]
    assert tokens[0][0] != tokens[1][0] and tokens[0][2] == tokens[1][1]


def test_ngrams_do_not_span_texts_and_short_text_yields_one_shingle():
    tokens = hash_words(pa.array(["a b c d", "", "c d", "b c d", "d c"]))
    assert hash_ngrams(tokens, 3).lengths.tolist() == [2, 0, 0, 1, 0]
    shingles = hash_shingles(tokens, 3)
    assert shingles.lengths.tolist() == [2, 0, 1, 1, 1]
    assert shingles[0][1] == shingles[3][0] and len(np.unique(shingles.values)) == 4


def test_to_code_points_normalizes_and_pads_with_spaces():
    assert [
        "".join(map(chr, row)) for row in to_code_points(pa.array(["É\n🙂", ""]))
    ] == [" é 🙂 ", "  "]


def test_slice_by_bytes_covers_all_rows_without_splitting_texts():
    assert slice_by_bytes(pa.array(["aa", "bb", "c" * 20, "", "d"]), size=4) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert slice_by_bytes(pa.array([], pa.string())) == []


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT cast(X'61FF62' AS string) AS text")
        .select(sanitize_text())
        .first()[0]
        == "a�b"
    )
