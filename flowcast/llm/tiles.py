"""Partition the members of each index cell into task-sized tiles for pairwise comparison.

A normal-sized cell is a single tile. An oversized cell is split into parts, and each pair of parts
forms a tile, so every pair of members is compared exactly once and no cell is truncated.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowcast.llm.batches import Batches, find_run_starts, align_batches_to_groups
from flowcast.llm.joins import salted_join, get_shuffle_partitions
from flowcast.workspace import materialize

TILE_KEYS = ("cell", "low_part", "high_part")

Tile = tuple[slice, slice]


def with_cell_sizes(postings: DataFrame) -> DataFrame:
    """Add the size of each posting's `cell` as `members`, dropping singleton cells."""
    sizes = (
        postings.groupBy("cell").agg(count("*").alias("members")).filter("members > 1")
    )
    return salted_join(postings, materialize(sizes), ["cell"], "members")


def assign_tiles(postings: DataFrame, id_col: str, tile_size: int) -> DataFrame:
    """Explode the output of `with_cell_sizes` into one row per posting and tile it belongs to.

    `id_col` names the member ID column. A tile has up to about `tile_size` members.
    """
    cell_size = col("members")
    n_parts = (
        when(cell_size > tile_size, ceil(2 * cell_size / tile_size))
        .otherwise(1)
        .cast("int")
    )
    return (
        postings.withColumn("part", pmod(xxhash64(id_col), n_parts).cast("int"))
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumn("low_part", least("part", "other"))
        .withColumn("high_part", greatest("part", "other"))
        .drop("members", "other")
    )


def repartition_by_tile(postings: DataFrame) -> DataFrame:
    """Shuffle and sort tiled postings into the order that `read_tiles` expects."""
    n_partitions = get_shuffle_partitions(postings.sparkSession)
    return postings.repartition(n_partitions, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "part"
    )


def read_tiles(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Yield batches aligned to tile boundaries, each with its list of tiles.

    A tile is a pair of row slices, which are equal if the tile has only one part.
    """
    for batch in align_batches_to_groups(batches, _tile_starts):
        part = batch["part"].to_numpy()
        low = batch["low_part"].to_numpy()
        high = batch["high_part"].to_numpy()
        tiles = []
        for start, end in pairwise([*_tile_starts(batch).tolist(), len(batch)]):
            if low[start] == high[start]:
                tiles.append((slice(start, end), slice(start, end)))
            elif part[start] != part[end - 1]:
                split = start + int(np.searchsorted(part[start:end], high[start]))
                tiles.append((slice(start, split), slice(split, end)))
        yield batch, tiles


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(*(batch[name].to_numpy() for name in TILE_KEYS))
