"""Exact token counts for documents of any length, without encoding an oversized one in a single call or task.

Oversized texts are split into overlapping chunks, distributed across the cluster and encoded with offsets. Tokens near
a chunk boundary may be wrong, but tokens never span pre-tokenized words, and pre-tokenization is stateless. So if two
adjacent chunks share a word with the same offsets and ids, far enough from their boundaries, the left chunk is correct
up to that word and the right chunk is correct from it onward. The chunks are spliced at that word. If an overlap
contains no such word, the text is re-chunked with wider overlaps.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    make_text_udf,
    sanitize_text,
)
from frontage.llm.pieces import CACHE_SLICE_BYTES, PieceCache, TokenizerFile
from frontage.llm.ragged import ranges, run_starts
from frontage.llm.words import mix64
from frontage.operators.rows import ensure_min_partitions, union_all
from frontage.runtime import materialize_with, get_shuffle_partitions, stored

OVERLAP_GROWTH_FACTOR = 8
# A chunk boundary can change the word it splits and, by displacing an accent or apostrophe, the adjacent word.
UNSTABLE_WORDS = 2
ENCODED_CHUNK_SCHEMA = pa.schema(
    {"row": pa.int64(), "start": pa.int64(), "tokens": pa.int64()}
    | dict.fromkeys(
        ["head_words", "tokens_before", "tail_words", "tokens_from"],
        pa.list_(pa.int64()),
    )
)


@dataclass(frozen=True)
class Chunking:
    """Chunks start every ``step`` characters and overlap the next by ``overlap``. Neither affects token counts."""

    step: int = 2**15
    overlap: int = 256

    def widened(self) -> "Chunking":
        return Chunking(
            max(self.step, OVERLAP_GROWTH_FACTOR * self.overlap),
            OVERLAP_GROWTH_FACTOR * max(self.overlap, 1),
        )


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including null and duplicate ids.

    Counts match the tokenizer library's for the full text, without added special tokens. Null text is treated as empty.
    """
    count_udf = make_text_udf(
        docs_df.sparkSession,
        PieceCache(tokenizer.encode_pieces).count,
        "long",
        CACHE_SLICE_BYTES,
    )
    texts = ensure_min_partitions(
        docs_df.select("doc_id", sanitize_text().alias("text"))
    )
    is_oversized = F.octet_length("text") > chunking.step + chunking.overlap
    sizes_df = texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        count_udf(F.when(is_oversized, "").otherwise(F.col("text"))).alias("n_tokens"),
        F.when(is_oversized, F.col("text")).alias("text"),
    )
    sizes_df = stored(
        sizes_df.withColumn(
            "row", F.when(F.col("text").isNotNull(), F.monotonically_increasing_id())
        )
    )

    oversized_df = pending_df = sizes_df.where("row IS NOT NULL").drop("n_tokens")
    aligned_dfs = []
    while True:
        spliced_df, metrics = materialize_with(
            _spliced(pending_df, tokenizer, chunking),
            failed=F.expr("count_if(NOT aligned)"),
        )
        aligned_dfs.append(spliced_df.where("aligned"))
        if not metrics["failed"]:
            break
        pending_df = oversized_df.join(spliced_df.where("NOT aligned"), "row", "semi")
        chunking = chunking.widened()
    result_dfs = sizes_df.where("row IS NULL"), oversized_df.join(
        union_all(aligned_dfs), "row"
    )
    return union_all(df.select("doc_id", "n_bytes", "n_tokens") for df in result_dfs)


def _spliced(
    texts: DataFrame, tokenizer: TokenizerFile, chunking: Chunking
) -> DataFrame:
    """Count tokens per ``row`` by splicing its chunks. ``n_tokens`` is valid only if all chunks are ``aligned``."""
    chunks_df = map_arrow_batches(
        texts.select("row", "text"),
        partial(_split_into_chunks, chunking),
        "row long, start long, text string",
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )
    encoded_df = map_arrow_batches(
        chunks_df,
        partial(_encode_chunks, tokenizer, chunking),
        from_arrow_schema(ENCODED_CHUNK_SCHEMA),
    )

    chunk_window = Window.partitionBy("row").orderBy("start")
    overlaps_df = encoded_df.withColumns(
        {name: F.lag(name).over(chunk_window) for name in ("tail_words", "tokens_from")}
    )
    overlaps_df = overlaps_df.withColumn(
        "common", F.expr("try_element_at(array_intersect(tail_words, head_words), 1)")
    )
    overlap_tokens = F.expr(
        "get(tokens_from, int(array_position(tail_words, common)) - 1)"
        " + get(tokens_before, int(array_position(head_words, common)) - 1)"
    )
    return overlaps_df.groupBy("row").agg(
        F.expr("bool_and(start = 0 OR common IS NOT NULL) AS aligned"),
        F.sum(F.col("tokens") - F.zeroifnull(overlap_tokens)).alias("n_tokens"),
    )


def _split_into_chunks(chunking: Chunking, batches: Batches) -> Batches:
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"]):
            text = text.as_py()
            for starts in batched(
                range(0, max(len(text) - chunking.overlap, 1), chunking.step), 64
            ):
                chunks = [
                    text[start : start + chunking.step + chunking.overlap]
                    for start in starts
                ]
                yield pa.record_batch(
                    {"row": [row] * len(starts), "start": starts, "text": chunks}
                )


def _encode_chunks(
    tokenizer: TokenizerFile, chunking: Chunking, batches: Batches
) -> Batches:
    for batch in batches:
        encoded = [
            _encode_chunk(tokenizer, chunking, **chunk.as_py())
            for chunk in batch.to_struct_array()
        ]
        yield pa.RecordBatch.from_pylist(encoded, ENCODED_CHUNK_SCHEMA)


def _encode_chunk(
    tokenizer: TokenizerFile, chunking: Chunking, row: int, start: int, text: str
) -> dict:
    """Return a chunk's token count, plus the fingerprint and position of each stable word in its two overlaps."""
    encoding = tokenizer.library.encode(text, add_special_tokens=False)
    ids = np.array(encoding.ids, np.int64)
    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
    word_bounds = np.append(
        np.flatnonzero(run_starts(np.array(encoding.word_ids, np.int64))), len(ids)
    )
    token_starts = word_bounds[:-1]
    char_starts = offsets[word_bounds[:-1], 0]
    char_ends = offsets[word_bounds[1:] - 1, 1]
    token_hashes = mix64((ranges(0, np.diff(word_bounds)) << 32 | ids).view(np.uint64))
    span_hashes = mix64(
        ((char_starts + start) << 32 | char_ends + start).view(np.uint64)
    )
    fingerprints = (
        mix64(span_hashes) + np.add.reduceat(token_hashes, token_starts)
    ).view(np.int64)

    # A special token split by a chunk boundary is encoded as plain text, so skip words within its length of a boundary.
    margin = 1 + max(map(len, tokenizer.added_tokens), default=0)
    interior = np.arange(len(token_starts))[UNSTABLE_WORDS:-UNSTABLE_WORDS]
    head, tail = (
        interior[
            (char_starts[interior] >= boundary + margin)
            & (char_ends[interior] <= boundary + chunking.overlap - margin)
        ]
        for boundary in (0, chunking.step)
    )
    values = (
        row,
        start,
        len(ids),
        fingerprints[head],
        token_starts[head],
        fingerprints[tail],
        len(ids) - token_starts[tail],
    )
    return dict(zip(ENCODED_CHUNK_SCHEMA.names, values))
