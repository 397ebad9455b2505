"""Helpers for running NumPy kernels on executors over size-limited batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frontage.llm.ragged import bounds_of, run_starts
from frontage.runtime import ship_library

# Small enough for a kernel's arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Sanitize operator input by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_by_bytes(*columns: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Group rows into contiguous slices of about ``size`` bytes of text. A single row is never split."""
    row_bytes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    starts = np.flatnonzero(run_starts(bounds_of(row_bytes)[:-1] // size))
    return [
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_bytes)])
    ]


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a non-null text column. Other columns stay in the JVM.

    The kernel is broadcast along with any model it is bound to, so each worker loads it once for all its tasks.
    """
    ship_library(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, size=size):
                yield broadcast_kernel.value(texts[row_slice])

    # Kernels are deterministic, but asNondeterministic() stops Spark from duplicating the call in a filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def map_arrow_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Broadcast ``kernel`` and apply it to ``df`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)
    return df.mapInArrow(lambda batches: broadcast_kernel.value(batches), schema)
