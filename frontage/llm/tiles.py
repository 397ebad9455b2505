"""Tiled pairwise comparison within arbitrarily large groups, with bounded task size.

Each group is split into blocks, and each pair of blocks to compare forms a tile. Row pairs are materialized only inside
a tile's kernel, which returns its matches rather than every compared pair.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.runtime import ship_library, get_shuffle_partitions

TileKernel = Callable[[pa.Table, pa.Table, np.ndarray], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    num_blocks: Column,
    kernel: TileKernel,
    output_schema: str,
) -> DataFrame:
    """Run ``kernel(left, right, pair_mask)`` per tile, pairing each ``block`` with the first ``num_blocks`` blocks.

    ``pair_mask`` selects the (left, right) row pairs to compare in the tile. No pair is selected more than once.
    """
    ship_library(df.sparkSession)
    exploded_df = df.withColumn("_block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tiled_df = exploded_df.withColumns(
        {"_left": F.least("_block", "_other"), "_right": F.greatest("_block", "_other")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(tile["_block"].to_numpy() == tile[side][0].as_py())
            for side in ("_left", "_right")
        )
        pair_mask = np.ones((len(left), len(right)), bool)
        return kernel(
            left,
            right,
            (
                np.triu(pair_mask, 1)
                if tile["_left"][0] == tile["_right"][0]
                else pair_mask
            ),
        )

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    keys = [*group_cols, "_left", "_right"]
    partitioned_df = tiled_df.drop("_other").repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    return partitioned_df.groupBy(*keys).applyInArrow(compare_tile, output_schema)
