"""Corpus tokenization with a cache, so that each distinct piece of text is encoded once.

In the supported tokenizers, neither a token nor a normalization step can cross the boundary from a visible character
to whitespace, or from a letter to punctuation. Splitting a text at those boundaries yields pieces (usually a space
plus a word) whose concatenated encodings exactly match the encoding of the full text. On a large corpus, the cache
hit rate exceeds 90%.
"""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from frontage.llm.ragged import Ragged, bounds_of

# Each slice lookup scans the whole cache, so slices are larger than for other kernels.
CACHE_SLICE_BYTES = 2**22
MAX_CACHE_BYTES = 48 * 2**20
BYTES_PER_ENTRY = 20

# Tokenizer steps that are known not to cross piece boundaries.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Per-byte flags for the boundary types at which a byte can end or start a piece.
# The characters | > ] and _ are excluded because they occur inside special tokens.
AT_SPACE, AT_MARK = 1, 2
PIECE_END_FLAGS = bytes(
    AT_SPACE * (byte > 32) + AT_MARK * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
PIECE_START_FLAGS = bytes(
    AT_SPACE * (chr(byte) in " \t\r\n")
    + AT_MARK * (chr(byte) in set(string.punctuation) - set("|>]_"))
    for byte in range(256)
)
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class TokenizerFile:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format. Only the JSON is serialized to executors."""

    def __init__(self, content: str):
        self.content = content
        _check_supported(json.loads(content))

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> Self:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def added_tokens(self) -> dict[str, int]:
        return {
            token.content: token_id
            for token_id, token in self.library.get_added_tokens_decoder().items()
        }

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        """Encode each piece to token ids with the ``tokenizers`` library."""
        ids, lengths = [], []
        for batch in batched(pieces, 512):
            encoding = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return Ragged(np.array(ids, np.int32), bounds_of(np.concatenate(lengths)))


def _check_supported(config: dict) -> None:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(step in LOCAL_NORMALIZERS for step in normalizers),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if byte_level["use_regex"] else [WORD_SPLIT]),
        "added_tokens": all(
            _is_single_piece(token["content"])
            and not any(map(token.get, token_options))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"this tokenizer cannot be applied piece by piece, because of its {', '.join(unsupported)}"
        )


def _is_single_piece(token: str) -> bool:
    return len(split_into_pieces(pa.array([token]))[0]) == 1


def split_into_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a zero-copy array of all pieces in ``texts`` and the index of each text's first piece."""
    text_bytes = Ragged.of_bytes(texts)
    content = text_bytes.values
    is_boundary = np.zeros(len(content) + 1, bool)
    end_flags, start_flags = (
        np.frombuffer(content.tobytes().translate(flags), np.uint8)
        for flags in (PIECE_END_FLAGS, PIECE_START_FLAGS)
    )
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (content > 127)) + 1
    is_boundary[
        after_multibyte[IS_UNICODE_SPACE_BYTE[content[after_multibyte - 2]]]
    ] = False
    is_boundary[text_bytes.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(content, boundaries).to_binary(), np.searchsorted(
        boundaries, text_bytes.bounds
    )


class PieceCache:
    """Encodes texts with ``encode_pieces``, caching up to ``max_bytes`` of the most frequently used pieces."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Ragged],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = Ragged.of_lists([], np.int32)
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._pieces)

    def encode(self, texts: pa.Array) -> Ragged:
        entries = self._entries(texts)
        ids = self._ids.take(entries.values)
        return Ragged(ids.values, ids.bounds[entries.bounds])

    def count(self, texts: pa.Array) -> pa.Array:
        entries = self._entries(texts)
        return pa.array(entries.sums(self._ids.lengths.take(entries.values)))

    def _entries(self, texts: pa.Array) -> Ragged:
        """Return the cache index of every piece in each text, encoding and inserting any cache misses."""
        self._make_room()
        pieces, bounds = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        self._uses[hits] += 1
        entries = np.full(len(dict_encoded.dictionary), -1, np.int32)
        entries[dict_indices[hits]] = hits
        if len(misses := np.flatnonzero(entries < 0)):
            entries[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = dict_encoded.dictionary.take(misses)
            self._ids += self._encode_pieces(
                new_pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int64))
        return Ragged(entries.take(dict_encoded.indices.to_numpy()), bounds)

    def _make_room(self) -> None:
        if (
            self._pieces.nbytes
            + self._ids.values.nbytes
            + BYTES_PER_ENTRY * len(self._pieces)
            > self._max_bytes
        ):
            by_frequency = np.argsort(-self._uses, kind="stable")
            sizes = (
                pc.binary_length(self._pieces).to_numpy()
                + 4 * self._ids.lengths
                + BYTES_PER_ENTRY
            )
            retained = by_frequency[
                np.cumsum(sizes[by_frequency]) <= self._max_bytes // 2
            ]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )
