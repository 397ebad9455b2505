"""Test the backtracking encoder and lookup-table decoder against a reference BPE and the tokenizers library."""

import hashlib
import json
import random
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frontage.llm.bpe import CHAR_TO_BYTE, BacktrackingEncoder, BpeCodec
from frontage.llm.pieces import PieceCache, TokenizerFile
from frontage.llm.queries import WORD_TOKENIZER, bpe_round_trip, table
from frontage.llm.ragged import Ragged
from frontage.operators.rows import literal_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    sorted_tuples,
    make_edge_case_rows,
    random_text,
)

FRAGMENTS = sorted(
    {
        *"".join(EDGE_CASE_TEXTS[1:11]),
        "<|endoftext|>",
        "'ll",
        "'s",
        " the",
        "ing",
        "</w>",
        "  ",
    }
)
TEXTS = st.lists(
    st.text(max_size=30)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec(tokenizer) -> BpeCodec:
    return BpeCodec(tokenizer)


def library_round_trip(
    tokenizer: TokenizerFile, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.library.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.library.decode(ids, skip_special_tokens=False)


def apply_reference_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_encoder_matches_reference_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens[:8])
        if "".join(pair := tuple(rng.sample(pair, 2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = [*CHAR_TO_BYTE, *tokens[3:]]
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for word in ("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(100)):
        assert [
            vocab[token_id] for token_id in encoder.encode(word)
        ] == apply_reference_merges(word, merges)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_round_trip_matches_library_on_arbitrary_text(codec, texts):
    ids = codec.ids_of(pa.array(texts, pa.string()))
    actual = zip(ids.to_arrow().to_pylist(), codec.texts_of(ids).to_pylist())
    assert list(actual) == [library_round_trip(codec.tokenizer, text) for text in texts]


def test_encode_matches_library_on_full_vocabulary(codec):
    library = codec.tokenizer.library
    texts = [
        library.decode([token_id]).removesuffix("</w>")
        for token_id in range(library.get_vocab_size())
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.ids_of(pa.array(texts)).to_arrow().to_pylist() == expected


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=12))
def test_decode_matches_library_on_arbitrary_ids(codec, ids):
    expected = codec.tokenizer.library.decode(ids, skip_special_tokens=False)
    assert codec.texts_of(Ragged.of_lists([ids], np.int32)).to_pylist() == [expected]


def test_encodes_long_word_in_linear_time(codec):
    word = "".join(random.Random(1).choices("aeinrst", k=200_000)) + "a" * 200_000
    start_time = time.process_time()
    assert (
        codec.ids_of(pa.array([word]))[0].tolist()
        == library_round_trip(codec.tokenizer, word)[0]
    )
    assert time.process_time() - start_time < 20


def test_full_cache_evicts_pieces_without_changing_token_ids(tokenizer):
    rng = random.Random(2)
    cache = PieceCache(tokenizer.encode_pieces, max_bytes=3000)
    for text in [*EDGE_CASE_TEXTS[1:], *(random_text(rng, 60) for _ in range(30))]:
        assert (
            cache.encode(pa.array([text]))[0].tolist()
            == library_round_trip(tokenizer, text)[0]
        )
    assert len(cache) < 200


def test_rejects_tokenizer_with_steps_that_may_span_whitespace(tokenizer):
    config = json.loads(tokenizer.content) | {
        "normalizer": {"type": "Strip"},
        "pre_tokenizer": None,
    }
    with pytest.raises(ValueError, match="normalizer, pre_tokenizer"):
        TokenizerFile(json.dumps(config))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_round_trip_matches_library_for_every_row(spark, codec, rows):
    docs = make_documents(spark, rows)
    expected = [
        (doc_id, *library_round_trip(codec.tokenizer, text)) for doc_id, text in rows
    ]
    assert sorted_tuples(codec.round_trip(docs)) == sorted_tuples(expected)
    invalid_ids_df = literal_table(
        spark, [(1, None), (2, [None, -1])], "doc_id long, ids array<int>"
    )
    encoded = codec.encode(docs).union(invalid_ids_df)
    assert sorted_tuples(codec.decode(encoded)) == sorted_tuples(
        [*(row[::2] for row in expected), (1, ""), (2, "")]
    )


def test_sample_document_digests_match_library(spark, sample_dir):
    tokenizer = TokenizerFile.named(WORD_TOKENIZER)
    expected = []
    for row in table(spark, sample_dir, "documents").collect():
        ids, decoded = library_round_trip(tokenizer, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted_tuples(expected)
