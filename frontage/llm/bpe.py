"""Linear-time backtracking byte-pair encoding (van Antwerpen and Neubeck, 2024) and lookup-table decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's text alone yields the same two tokens. Merges therefore never need to be replayed. The encoder takes the longest
token at each position, found with an Aho-Corasick automaton, and falls back to shorter ones while the pair is
incompatible. If none fits, it marks the position as a dead end and backtracks. It never advances to a position twice.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    make_text_udf,
    sanitize_text,
)
from frontage.llm.pieces import CACHE_SLICE_BYTES, PieceCache, TokenizerFile
from frontage.llm.ragged import Ragged, bounds_of
from frontage.operators.rows import ensure_min_partitions

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from 256 up.
VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}
# Code point offset that makes a word's last byte a distinct symbol in vocabularies with an end-of-word suffix.
WORD_END_SHIFT = 0x1000
NO_MERGE = 2**31


class BacktrackingEncoder:
    """BPE encoder for single words. Tokens are numbered by rank: base symbols first, then in merge order."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_suffix: str = ""
    ):
        self._shift = WORD_END_SHIFT if word_suffix else 0
        symbols = {char: char for char in CHAR_TO_BYTE} | {
            char + word_suffix: chr(ord(char) + self._shift) for char in CHAR_TO_BYTE
        }
        if not symbols.keys() <= vocabulary.keys():
            raise ValueError("the vocabulary lacks a token for some byte")
        ranks = {token: rank for rank, token in enumerate(symbols)}
        patterns = list(symbols.values())
        self._symbols = len(symbols)
        self._parts = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}

        known_tokens = set(ranks)
        for left, right in merges:
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} comes before that of one of its parts"
                )
            known_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, which are always preempted by earlier ones.
            if None not in pair and self.compatible(*pair):
                self._merged[pair] = ranks[left + right] = len(patterns)
                self._parts.append(pair)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])

        self._ids = [vocabulary[token] for token in ranks]
        self._lengths = [len(pattern) for pattern in patterns]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self._matcher.add_word(pattern, rank)
        self._shorter = [self._longest_prefix(pattern[:-1]) for pattern in patterns]
        self._matcher.make_automaton()

    def _longest_prefix(self, text: str) -> int | None:
        prefixes = (text[:end] for end in range(len(text), 0, -1))
        return next(
            (
                self._matcher.get(prefix)
                for prefix in prefixes
                if prefix in self._matcher
            ),
            None,
        )

    def compatible(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the token boundary by undoing both tokens' merges in reverse order."""
        merge_ranks = self._merged
        parts = self._parts
        num_symbols = self._symbols
        rank_limit = NO_MERGE
        while merge_ranks.get((left, right), NO_MERGE) >= rank_limit:
            if left > right:
                if left < num_symbols:
                    return True
                rank_limit, left = left, parts[left][1]
            elif right < num_symbols:
                return True
            else:
                # Equal-rank merges apply left to right, so here the merge across the boundary wins a tie.
                rank_limit, right = right + 1, parts[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word written in the byte-level alphabet."""
        lengths = self._lengths
        shorter = self._shorter
        compatible = self.compatible
        size = len(word)
        longest_match = [None] * (size + 1)
        for last_pos, token in self._matcher.iter(
            word[:-1] + chr(ord(word[-1]) + self._shift)
        ):
            longest_match[last_pos + 1 - lengths[token]] = token

        tokens, is_dead_end, pos, token = [], bytearray(size + 1), 0, longest_match[0]
        while pos < size:
            end = pos + lengths[token]
            if not is_dead_end[end] and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif (token := shorter[token]) is None:
                is_dead_end[pos] = True
                token = tokens.pop()
                pos -= lengths[token]
        return [self._ids[token] for token in tokens]


class BpeCodec:
    """BPE codec that exactly matches the tokenizers library, using it only for normalization and pre-tokenization.

    Special tokens are neither added nor skipped; any that appear in a text are encoded as their ids. Null text is
    treated as empty and has no tokens. Each input row yields one output row, even if its id is null or duplicated.
    """

    def __init__(self, tokenizer: TokenizerFile):
        self.tokenizer = tokenizer

    def __getstate__(self) -> dict:
        return {"tokenizer": self.tokenizer}

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each document's full text."""
        return self._applied(docs, self._encoded, "struct<ids: array<int>>")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but also return the text ``decoded`` from the ids in the same pass."""
        return self._applied(
            docs, self._encoded_and_decoded, "struct<ids: array<int>, decoded: string>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the text ``decoded`` from ``ids``. Null and unknown token ids are skipped."""
        rows = encoded.select("doc_id", F.array_compact("ids").alias("ids"))
        return map_arrow_batches(
            rows,
            self._decoded,
            f"{rows.select('doc_id').schema.toDDL()}, decoded string",
        )

    def ids_of(self, texts: pa.Array) -> Ragged:
        return self._memo.encode(texts)

    def texts_of(self, ids: Ragged) -> pa.Array:
        """Decode token ids by copying each token's bytes from a single buffer, using an offset table."""
        table, separator = self._decoding
        is_known = (ids.values >= 0) & (ids.values < len(table))
        if not is_known.all():
            ids = Ragged(ids.values[is_known], bounds_of(ids.sums(is_known)))
        tokens = pa.ListArray.from_arrays(
            pa.array(ids.bounds, pa.int32()), table.take(ids.values)
        )
        joined = pc.binary_join(tokens, separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _applied(
        self, docs: DataFrame, kernel: Callable[[pa.Array], pa.Array], return_type: str
    ) -> DataFrame:
        result = make_text_udf(
            docs.sparkSession, kernel, return_type, CACHE_SLICE_BYTES
        )(sanitize_text())
        return (
            ensure_min_partitions(docs.select("doc_id", "text"))
            .withColumn("result", result)
            .select("doc_id", "result.*")
        )

    def _encoded(self, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([self.ids_of(texts).to_arrow()], ["ids"])

    def _encoded_and_decoded(self, texts: pa.Array) -> pa.Array:
        ids = self.ids_of(texts)
        return pa.StructArray.from_arrays(
            [ids.to_arrow(), self.texts_of(ids)], ["ids", "decoded"]
        )

    def _decoded(self, batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": self.texts_of(Ragged.of_arrow(batch["ids"])),
                }
            )

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        model = json.loads(self.tokenizer.content)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )

    @cached_property
    def _decoding(self) -> tuple[pa.BinaryArray, bytes]:
        """The id-to-bytes lookup table and the token separator. Without a decoder, token strings are used as is."""
        tokenizer = self.tokenizer.library
        decoder = json.loads(self.tokenizer.content)["decoder"]
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        if decoder is None:
            return pa.array([token.encode() for token in tokens]), b" "
        if decoder["type"] != "ByteLevel":
            raise ValueError(f"a {decoder['type']} decoder is not supported")
        token_bytes = [
            (
                bytes(map(CHAR_TO_BYTE.get, token))
                if set(token) <= CHAR_TO_BYTE.keys()
                else token.encode()
            )
            for token in tokens
        ]
        return pa.array(token_bytes), b""

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        tokenizer = self.tokenizer.library
        added_tokens = self.tokenizer.added_tokens
        encode = self._encoder.encode
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        ).split
        ids, bounds = [], [0]
        for piece in pieces:
            for part in split_on_added(piece):
                if part in added_tokens:
                    ids.append(added_tokens[part])
                else:
                    for word, _ in pre_tokenize(normalize(part)):
                        ids += encode(word)
            bounds.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(bounds))
