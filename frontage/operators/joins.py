"""Equi-joins for large tables with skewed join keys (including null) or a low match rate."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from frontage.functions.randomness import uniform
from frontage.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    materialize,
    materialize_with,
    get_shuffle_partitions,
    stored,
)

# Any hot key beyond this limit accounts for less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Salt buckets are hash-partitioned, so each task needs several for the load to balance.
SHARES_PER_TASK = 8
SAMPLED_PER_TASK = 400
# Each bitmap row stores a word index and the 64-bit word.
BYTES_PER_BITMAP_ROW = 24
# Logical plan operators that cost more to recompute than to materialize.
EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(Join|Aggregate|Window|\w*(Python|Arrow))\b", re.MULTILINE
)


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("element", data_type.elementType)
        return f"16L + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    return "8L"


def _total_size_bytes(df: DataFrame) -> Column:
    row_bytes = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum(8L + {row_bytes}), 0)")


@dataclass(frozen=True)
class Lookup:
    """The materialized lookup side of a join (few rows per key) and its estimated size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        df, metrics = materialize_with(df, size=_total_size_bytes(df))
        return cls(df, metrics["size"])

    @classmethod
    def of_stored(cls, df: DataFrame) -> Self:
        """Build a lookup from a stored table, estimating its size without materializing it again."""
        return cls(df, df.agg(_total_size_bytes(df)).first()[0])

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` onto ``df`` without sending all rows of a hot key to one task.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling ``df``.
    Larger lookups fall back to :func:`salted_join`.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.is_small:
        return df.join(lookup.hinted(), list(keys), how)
    return salted_join(df, lookup.rows, keys, salt_by, how, sample_from)


def sparse_join(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str,
    salt_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` onto a wide ``df`` with a low match rate, avoiding a shuffle for most unmatched rows.

    If the lookup is too large to broadcast, a fixed-size bitmap of its key hashes is broadcast as a Bloom filter.
    Only rows whose bit is set are shuffled for the exact join; false positives increase as the bitmap fills.
    ``how`` must be inner, semi, left or anti; the last two scan ``df`` twice. Pass ``salt_by`` if keys may be skewed.
    See :func:`salted_join` for ``salt_by`` and ``sample_from``.
    """
    keys = list(keys)
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if df.select(keys).dtypes != lookup.rows.select(keys).dtypes:
        raise ValueError(
            f"{', '.join(keys)} must have the same types on both sides, to have the same hashes"
        )
    if lookup.is_small:
        return df.join(lookup.hinted(), keys, how)

    key_hash = F.xxhash64(*keys)
    num_words = max(BROADCAST_BYTES.of(df.sparkSession) // BYTES_PER_BITMAP_ROW, 1)
    word_idx = F.shiftrightunsigned(key_hash, 6) % num_words
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx))
    bitmap = materialize(
        lookup.rows.groupBy(word_idx.alias("_word")).agg(bitmask.alias("_bits"))
    )
    with_bitmap = df.withColumn("_word", word_idx).join(
        F.broadcast(bitmap), "_word", "left"
    )
    unmatched, candidates = (
        with_bitmap.filter(F.getbit(F.zeroifnull("_bits"), bit_idx) == bit).drop(
            "_word", "_bits"
        )
        for bit in (0, 1)
    )
    if salt_by:
        joined = salted_join(candidates, lookup.rows, keys, salt_by, how, sample_from)
    else:
        joined = candidates.join(lookup.rows, keys, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    The salt is a hash of ``salt_by``, a column that varies within a key. Only the lookup rows of hot keys are
    replicated, once per salt bucket. ``how`` must not preserve unmatched lookup rows: use left, inner, semi or anti.

    Hot keys are detected in ``sample_from``, a stored table with a similar key distribution, such as the source
    of ``df``. If it is omitted and ``df`` is expensive, ``df`` is materialized first to avoid computing it twice.
    """
    keys = list(keys)
    if sample_from is None:
        is_expensive = EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
        sample_from = df = stored(df) if is_expensive else df
    hot_keys = _estimate_hot_keys(sample_from, keys, salt_by)
    salted = _with_salt_counts(df, hot_keys, keys).withColumn(
        "_share", F.pmod(F.xxhash64(salt_by), "_shares")
    )
    replicated = _with_salt_counts(lookup, hot_keys, keys).withColumn(
        "_share", F.expr("explode(sequence(0L, _shares - 1))")
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_share"], how)
        .drop("_share")
    )


def _estimate_hot_keys(df: DataFrame, keys: list[str], salt_by: str) -> DataFrame:
    """Return the hash and salt bucket count of each key that is too frequent for one task.

    Frequencies are estimated from a sample. They only affect partitioning, never the join result.
    """
    spark = df.sparkSession
    rows_per_task = ROWS_PER_TASK.of(spark)
    sample_rate = min(SAMPLED_PER_TASK / rows_per_task, 1.0)
    num_tasks = F.least(
        F.count("*") / (sample_rate * rows_per_task),
        F.lit(get_shuffle_partitions(spark)),
    )
    sample = df.filter(uniform("hot keys", salt_by) < sample_rate)
    salt_counts = sample.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.ceil(num_tasks * SHARES_PER_TASK).alias("_shares")
    )
    return materialize(
        salt_counts.filter("_shares > 1")
        .orderBy(F.desc("_shares"), "_key")
        .limit(MAX_HOT_KEYS)
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    joined = df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )
    return joined.drop("_key").fillna({"_shares": 1})
