"""Read and write a tokenized training corpus as Simple-8b encoded binary shards.

A shard is a sequence of little-endian 64-bit cells:

    words       the encoded blocks, concatenated
    blocks + 1  the word offset of each block, plus the end offset
    blocks + 1  the token offset of each block, plus the end offset
    docs + 1    the token offset of each document, plus the end offset
    docs        each document's ``doc_id``
    docs        null mask: 1 where ``doc_id`` is null
    4           trailer: the word, block and document counts, and ``MAGIC``

The ``manifest`` Parquet table next to the shards lists them in order and is committed last. Each task attempt writes
its own files, so files from failed attempts are never listed or read. Executors access the directory through
Arrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    slice_by_bytes,
    sanitize_text,
)
from frontage.llm.pieces import CACHE_SLICE_BYTES, PieceCache, TokenizerFile
from frontage.llm.ragged import Ragged, bounds_of, run_starts
from frontage.llm.simple8b import pack, unpack
from frontage.runtime import resolve_hadoop_path

MAGIC = int.from_bytes(b"S8BIDS01", "little")
CELL, TRAILER_CELLS = 8, 4
IDS_PER_BATCH = 2**18


def write_token_shards(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    shard_dir: str,
    end_id: int,
    shard_ids: int = 2**28,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write the shards in ``doc_id`` order and return the manifest.

    Each shard holds whole documents, up to roughly ``shard_ids`` tokens. Null text is treated as empty and yields only
    ``end_id``. Duplicate rows are kept; rows with the same ``doc_id`` are ordered by text hash, and null ids sort last.
    Empty input produces an empty manifest. Fails if ``shard_dir`` already contains a manifest.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample the bounds.
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    writer = partial(
        _write_shards,
        _resolve_uri(spark, shard_dir),
        PieceCache(tokenizer.encode_pieces),
        end_id,
        shard_ids,
    )
    shards_df = map_arrow_batches(
        sorted_df, writer, "file string, documents long, tokens long"
    )

    # The manifest has only one row per shard, so a single-partition window is fine for the running total.
    preceding_window = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    indexed_df = shards_df.withColumn("place", F.monotonically_increasing_id())
    manifest_df = indexed_df.withColumn(
        "start", F.zeroifnull(F.sum("tokens").over(preceding_window))
    ).drop("place")
    manifest_df.write.parquet(f"{shard_dir}/manifest")
    return spark.read.parquet(f"{shard_dir}/manifest")


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids`` (32-bit little-endian)."""
    manifest_df = spark.read.parquet(f"{shard_dir}/manifest").select("file", "start")
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_arrow_batches(
        partitioned_df,
        partial(_read_shards, _resolve_uri(spark, shard_dir)),
        "doc_id long, start long, ids binary",
    )


class ShardReader:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        num_cells = file.size() // CELL
        num_words, num_blocks, num_docs, magic = (
            self._cells(num_cells - TRAILER_CELLS, num_cells)
            if num_cells >= TRAILER_CELLS
            else [0] * 4
        )
        if magic != MAGIC:
            raise ValueError("not a complete token shard")
        index = np.split(
            self._cells(num_words, num_cells - TRAILER_CELLS),
            np.cumsum([num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs]),
        )
        self._block_words, self._block_ids, self.doc_bounds = index[:3]
        self.doc_ids = pa.array(index[3], mask=index[4] == 1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the blocks that contain them."""
        first_block = np.searchsorted(self._block_ids, start, "right") - 1
        end_block = np.searchsorted(self._block_ids, end)
        ids = unpack(
            self._cells(
                self._block_words[first_block], self._block_words[end_block]
            ).view("<u8")
        )
        return ids[
            start - self._block_ids[first_block] : end - self._block_ids[first_block]
        ]

    def _cells(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(CELL * (end - start), CELL * start), "<i8"
        )


def write_shard(
    file: pa.NativeFile, doc_batches: Iterable[tuple[pa.Array, Ragged]]
) -> tuple[int, int]:
    """Write a shard from one or more (document ids, token ids) batches and return the document and token counts."""
    index_parts = []
    for doc_ids, token_ids in doc_batches:
        blocks, token_counts = pack(token_ids.values)
        file.write(blocks.values.astype("<u8", copy=False))
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        index_parts.append(
            (
                blocks.lengths,
                token_counts,
                token_ids.lengths,
                doc_ids.fill_null(0).to_numpy().copy(),
                is_null,
            )
        )
    word_counts, token_counts, doc_lengths, doc_ids, is_null = map(
        np.concatenate, zip(*index_parts)
    )
    trailer = [word_counts.sum(), len(word_counts), len(doc_lengths), MAGIC]
    file.write(
        np.concatenate(
            [
                *map(bounds_of, (word_counts, token_counts, doc_lengths)),
                doc_ids,
                is_null,
                trailer,
            ],
            dtype="<i8",
        )
    )
    return len(doc_lengths), int(doc_lengths.sum())


def _resolve_uri(spark: SparkSession, shard_dir: str) -> str:
    file_system, path = resolve_hadoop_path(spark, shard_dir)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_shards(
    uri: str, memo: PieceCache, end_id: int, shard_ids: int, batches: Batches
) -> Batches:
    def encode_batches() -> Iterator[tuple[int, pa.Array, Ragged]]:
        token_offset = 0
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["text"], size=min(CACHE_SLICE_BYTES, shard_ids)
            ):
                token_ids = memo.encode(batch["text"][row_slice])
                terminated_ids = np.insert(
                    token_ids.values.view(np.uint32), token_ids.bounds[1:], end_id
                )
                yield token_offset // shard_ids, batch["doc_id"][row_slice], Ragged(
                    terminated_ids, bounds_of(token_ids.lengths + 1)
                )
                token_offset += len(terminated_ids)

    file_system, shard_dir = FileSystem.from_uri(uri)
    file_system.create_dir(shard_dir)
    for _, shard_batches in groupby(encode_batches(), key=lambda item: item[0]):
        file_name = f"ids-{uuid.uuid4().hex}.s8b"
        with file_system.open_output_stream(f"{shard_dir}/{file_name}") as file:
            num_docs, num_tokens = write_shard(
                file, (item[1:] for item in shard_batches)
            )
        yield pa.record_batch(
            {"file": [file_name], "documents": [num_docs], "tokens": [num_tokens]}
        )


def _read_shards(uri: str, batches: Batches) -> Batches:
    file_system, shard_dir = FileSystem.from_uri(uri)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{shard_dir}/{manifest_row['file']}") as file:
            reader = ShardReader(file)
            batch_starts = np.flatnonzero(
                run_starts(reader.doc_bounds[:-1] // IDS_PER_BATCH)
            )
            for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                bounds = reader.doc_bounds[start : end + 1]
                token_ids = Ragged(
                    reader.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ).to_binary()
                doc_offsets = manifest_row["start"] + bounds[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": doc_offsets,
                        "ids": token_ids,
                    }
                )
