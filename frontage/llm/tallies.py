"""Aggregate counts across all shards of a host and return to each shard the totals for its own keys.

Each shard range-partitions its sorted keys, and one task sums one key range of one host. Larger hosts get more ranges,
which bounds task size. Totals are returned in the order the keys were sent, so keys are shuffled only once.
A shard may attach intermediate state (``memo``), which gets its own negative key range and passes through unchanged.
"""

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frontage.llm.ragged import Ragged, bounds_of, run_starts
from frontage.runtime import get_shuffle_partitions

PARTIAL_COUNTS_SCHEMA = (
    "host string, shard long, key_range long, size long, key_gaps binary, counts binary"
)
HOST_TOTALS_SCHEMA = "host string, shard long, key_range long, size long, totals binary"
SHARDS_PER_RANGE = 4


@dataclass(frozen=True)
class PartialCounts:
    """One shard's ``counts`` for ``keys`` (uint64 hashes), plus its state in ``memo`` (non-negative integers)."""

    keys: np.ndarray
    counts: np.ndarray
    memo: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def sent(self, host: str, shard: int, num_shards: int) -> pa.Table:
        """Serialize one of a host's ``num_shards`` shards into input rows for :func:`aggregate_host_totals`."""
        order = np.argsort(self.keys, kind="stable")
        keys, counts = self.keys[order], self.counts[order]
        key_ranges = ((keys >> 32) * (num_shards // SHARDS_PER_RANGE + 1) >> 32).view(
            np.int64
        )
        rows = [
            (
                key_ranges[start],
                end - start,
                np.diff(keys[start:end], prepend=np.uint64(0)),
                counts[start:end],
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(key_ranges)), len(keys)]
            )
        ]
        key_ranges, sizes, key_gaps, counts = zip(
            *rows, (-1 - shard, len(self.memo), keys[:0], self.memo)
        )
        return pa.table(
            {
                "host": pa.repeat(host, len(sizes)),
                "shard": pa.repeat(shard, len(sizes)),
                "key_range": pa.array(key_ranges, pa.int64()),
                "size": pa.array(sizes, pa.int64()),
                "key_gaps": pa.array(map(_pack_integers, key_gaps), pa.binary()),
                "counts": pa.array(map(_pack_integers, counts), pa.binary()),
            }
        )


def lookup_totals(keys: np.ndarray, shard_rows: pa.Table) -> np.ndarray:
    """Return the host total for each key a shard sent, given its rows from :func:`aggregate_host_totals`."""
    total_rows = shard_rows.filter(
        pc.greater_equal(shard_rows["key_range"], 0)
    ).sort_by("key_range")
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys, kind="stable")] = _unpack_integers(total_rows, "totals")
    return totals


def read_shard_state(shard_rows: pa.Table) -> np.ndarray:
    """Return the state (``memo``) a shard attached, given its rows from :func:`aggregate_host_totals`."""
    return _unpack_integers(
        shard_rows.filter(pc.less(shard_rows["key_range"], 0)), "totals"
    ).view(np.int64)


def aggregate_host_totals(sent: DataFrame) -> DataFrame:
    """Compute the host-wide totals for the keys in each row produced by :meth:`PartialCounts.sent`."""
    by_range = sent.repartition(
        get_shuffle_partitions(sent.sparkSession), "host", "key_range"
    ).groupBy("host", "key_range")
    return by_range.applyInArrow(_sum_key_range, HOST_TOTALS_SCHEMA)


def _sum_key_range(sent: pa.Table) -> pa.Table:
    metadata = sent.select(["host", "shard", "key_range", "size"])
    is_state = pc.less(sent["key_range"], 0)
    results = [metadata.append_column("totals", sent["counts"]).filter(is_state)]
    if len(count_rows := sent.filter(pc.invert(is_state))):
        results.append(
            count_rows.select(metadata.column_names).append_column(
                "totals", _sum_counts(count_rows)
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _sum_counts(sent: pa.Table) -> pa.Array:
    sizes = sent["size"].to_numpy()
    bounds = bounds_of(sizes)
    prefix_sums = np.cumsum(np.append(np.uint64(0), _unpack_integers(sent, "key_gaps")))
    _, key_indices = np.unique(
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], sizes),
        return_inverse=True,
    )
    totals = Ragged(
        np.bincount(key_indices, _unpack_integers(sent, "counts"))[key_indices], bounds
    )
    return pa.array(
        [_pack_integers(row_totals) for row_totals in totals], sent["counts"].type
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Encode integers as the byte width of the largest value, followed by zstd-compressed byte planes."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return bytes([width]) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack_integers(table: pa.Table, column: str) -> np.ndarray:
    bounds = bounds_of(table["size"].to_numpy()).tolist()
    values = np.zeros((bounds[-1], 8), np.uint8)
    for (start, end), packed in zip(pairwise(bounds), table[column].to_pylist()):
        if width := packed[0]:
            planes = pa.decompress(packed[1:], width * (end - start), "zstd")
            values[start:end, :width] = (
                np.frombuffer(planes, np.uint8).reshape(width, -1).T
            )
    return values.view("<u8").ravel()
