"""Test lossless round trips for Simple-8b encoding and token shards."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frontage.llm.pieces import TokenizerFile
from frontage.llm.queries import BYTE_TOKENIZER, packed_token_ids, table
from frontage.llm.ragged import Ragged
from frontage.llm.simple8b import LAYOUTS, pack, unpack
from frontage.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_shard,
    write_token_shards,
)
from tests.llm.made_up import make_documents, sorted_tuples, make_edge_case_rows

TOKEN_SEQUENCES = st.integers(0, 32).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=70)
)


def max_packable_count(ids: list[int]) -> int:
    def fits(layout) -> bool:
        *other_ids, max_id = sorted(ids[: layout.count])
        max_bits = layout.escaped_bits if layout.escape_place_bits else layout.bits
        return (
            len(ids) >= layout.count
            and max(other_ids, default=0) < 2**layout.bits
            and max_id < 2**max_bits
        )

    return max(layout.count for layout in LAYOUTS if fits(layout))


@settings(deadline=None)
@given(st.lists(TOKEN_SEQUENCES, max_size=6), st.sampled_from([1, 7, 64, 1024]))
def test_pack_round_trips_and_fills_words_greedily(sequences, block_size):
    ids = sum(sequences, [])
    blocks, sizes = pack(np.array(ids, np.uint32), block_size)
    assert unpack(blocks.values).tolist() == ids and sizes.sum() == len(ids)
    for block_index, words in enumerate(blocks):
        remaining_ids = ids[block_index * block_size : (block_index + 1) * block_size]
        assert unpack(words).tolist() == remaining_ids
        for word in words:
            assert LAYOUTS[word >> 60].count == max_packable_count(remaining_ids)
            remaining_ids = remaining_ids[max_packable_count(remaining_ids) :]


@pytest.mark.parametrize(
    ("ids", "word"),
    [
        ([1] * 60, 2 << 60 | 2**60 - 1),
        ([2**19, 2**19, 3], 13 << 60 | 3 << 40 | 2**19 << 20 | 2**19),
        (
            [1, 2, 50_000, 4, 5],
            1 << 60 | (48 << 3 | 2) << 50 | 5 << 40 | 4 << 30 | 848 << 20 | 2 << 10 | 1,
        ),
        ([2**32 - 1], 15 << 60 | 2**32 - 1),
    ],
)
def test_packed_words_match_documented_bit_layout(ids, word):
    assert pack(np.array(ids))[0].values.tolist() == [word]


def test_shard_reader_supports_range_reads_and_rejects_truncated_shards():
    ids = np.random.default_rng(1).zipf(1.2, 5000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([7, None]), Ragged(part, np.array([0, 1, len(part)])))
        for part in np.split(ids, [1500])
    ]
    assert write_shard(sink, batches) == (4, 5000)
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [
        7,
        None,
    ] * 2 and reader.doc_bounds.tolist() == [0, 1, 1500, 1501, 5000]
    for start, end in [
        (0, 5000),
        (1023, 1025),
        (1024, 1500),
        (1499, 1501),
        (4999, 5000),
        (9, 9),
    ]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete token shard"):
        ShardReader(pa.BufferReader(content[:-8]))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows()[::-1], []], ids=["odd", "empty"]
)
def test_reads_all_rows_in_order_and_ignores_orphaned_files(
    spark_at_scale, tokenizer, tmp_path, rows
):
    spark = spark_at_scale
    output_dir = tmp_path / "with space"
    manifest = write_token_shards(
        make_documents(spark, rows),
        tokenizer,
        str(output_dir),
        end_id=2**32 - 1,
        shard_ids=40,
    )
    (output_dir / "ids-lost.s8b").write_bytes(b"half a shard")

    actual = read_token_shards(spark, str(output_dir)).orderBy("start").collect()

    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    encode = tokenizer.library.encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2**32 - 1])
        for doc_id, text in rows
    ]
    assert sorted_tuples(zip((row.doc_id for row in actual), ids)) == sorted_tuples(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [0, *accumulate(map(len, ids))][:-1]
    assert manifest.count() >= len(rows) // 4
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(
            make_documents(spark, rows), tokenizer, str(output_dir), end_id=2
        )


def test_sample_document_checksums_match_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = TokenizerFile.named(BYTE_TOKENIZER).library
    expected = []
    start = 0
    for row in table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(
            [*reference_tokenizer.encode(row.text, add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_tuples(packed_token_ids(spark, sample_dir)) == sorted_tuples(expected)
