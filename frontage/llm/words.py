"""Vectorized 64-bit hashing of words, characters and their n-grams over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frontage.llm.ragged import Ragged, bounds_of, ranges, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

SPACE, WORD, MARK = 0, 1, 2
BYTE_KINDS = bytes(
    WORD if byte > 127 or chr(byte).isalnum() else MARK if byte > 32 else SPACE
    for byte in range(256)
)
NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
BLANK, LINE_BREAK = b" \n"
NORMALIZE_BYTES_TABLE = bytes(
    byte if kind == WORD or byte == LINE_BREAK else BLANK
    for byte, kind in enumerate(BYTE_KINDS)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that any output bits can be used as pseudorandom bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace the German sharp s with "ss", so that it matches its uppercase form."""
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the alphanumeric runs in each text, ignoring case, punctuation and whitespace."""
    return _tokenize_and_hash(fold_case(texts), with_marks=False)


def normalize_lines(texts: pa.Array) -> list[bytes]:
    """Normalize each text to case-folded, space-separated words, preserving line breaks."""
    normalized = pc.replace_substring_regex(
        fold_case(texts), NON_ASCII_SEPARATOR, " "
    ).cast(pa.binary())
    return [
        text.translate(NORMALIZE_BYTES_TABLE).replace(b"  ", b" ")
        for text in normalized.to_pylist()
    ]


def hash_words_by_line(lines: bytes) -> Ragged:
    """Faster per-line :func:`hash_words` for :func:`normalize_lines` output. Every line must end with a newline."""
    content = np.frombuffer(lines, np.uint8)
    ends = np.flatnonzero(content <= BLANK)
    starts = np.append(0, ends + 1)[:-1]
    line_ends = ends[content[ends] == LINE_BREAK]
    is_word = starts < ends
    starts = starts[is_word]
    return Ragged(
        _hash_spans(lines, starts, ends[is_word]),
        np.append(0, np.searchsorted(starts, line_ends)),
    )


def hash_words_and_punctuation(texts: pa.Array) -> Ragged:
    """Hash the words (case-sensitive) and the runs of ASCII punctuation in each text."""
    return _tokenize_and_hash(texts, with_marks=True)


def to_code_points(texts: pa.Array) -> Ragged:
    """Return each text's lowercased code points, padded with a space at both ends and with newlines as spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    joined = Ragged.of_bytes(padded).values.tobytes().replace(b"\n", b" ").decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged(code_points, bounds_of(pc.utf8_length(padded).to_numpy()))


def hash_windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` tokens."""
    num_windows = max(len(tokens) - size + 1, 0)
    hashes = tokens[:num_windows].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset : offset + num_windows]
    return mix64(hashes)


def hash_windows_at(tokens: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """Like :func:`hash_windows`, but only for the windows that begin at ``starts``."""
    hashes = tokens[starts]
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset:][starts]
    return mix64(hashes)


def hash_ngrams(tokens: Ragged, size: int) -> Ragged:
    """Apply :func:`hash_windows` within each row. Rows shorter than ``size`` produce no n-grams."""
    counts = np.maximum(tokens.lengths - size + 1, 0)
    return Ragged(
        hash_windows(tokens.values, size)[ranges(tokens.bounds[:-1], counts)],
        bounds_of(counts),
    )


def hash_shingles(tokens: Ragged, size: int) -> Ragged:
    """Like :func:`hash_ngrams`, but non-empty rows shorter than ``size`` are zero-padded to produce one shingle."""
    padding = np.where(tokens.lengths > 0, np.maximum(size - tokens.lengths, 0), 0)
    padded = np.insert(tokens.values, np.repeat(tokens.bounds[1:], padding), 0)
    return hash_ngrams(Ragged(padded, bounds_of(tokens.lengths + padding)), size)


def _tokenize_and_hash(texts: pa.Array, with_marks: bool) -> Ragged:
    text_bytes = Ragged.of_bytes(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR, " ")
    )
    content = text_bytes.values.tobytes()
    kinds = np.frombuffer(content.translate(BYTE_KINDS), np.uint8)
    is_boundary = np.append(run_starts(kinds), True)
    is_boundary[text_bytes.bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    run_kinds = kinds[run_bounds[:-1]]
    token_runs = np.flatnonzero(run_kinds != SPACE if with_marks else run_kinds == WORD)
    starts = run_bounds[token_runs]
    ends = run_bounds[token_runs + 1]
    return Ragged(
        _hash_spans(content, starts, ends), np.searchsorted(starts, text_bytes.bounds)
    )


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte lanes. Most words fit in a single lane."""
    lanes = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))

    def read_lane(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        return lanes[offset] << (np.maximum(offset + 8 - end, 0) * 8).view(np.uint64)

    hashes = mix64(read_lane(starts, ends))
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_lanes = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_lanes)
    lane_idx = ranges(1, extra_lanes)
    np.add.at(
        hashes,
        span_idx,
        mix64(
            read_lane(starts[span_idx] + 8 * lane_idx, ends[span_idx])
            + lane_idx.view(np.uint64) * GOLDEN_RATIO_64
        ),
    )
    return hashes
