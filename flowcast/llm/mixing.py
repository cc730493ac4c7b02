"""Mix sources to target weights, using fixed-size token blocks apportioned by Sainte-Laguë.

Each source's documents are concatenated in a seeded order into a circular sequence (a ring). The
blocks of every output shard are apportioned to sources by highest quotient. A source fills its
quotas with consecutive blocks from a seeded offset, wrapping around if it is upsampled. All tokens
of a source are therefore equally likely to be sampled, and very few documents are split.

Only one row per source is collected to the driver. Documents are joined and sorted within hash
buckets (lanes), so no task processes an entire source.
"""

import math
import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from flowcast.llm.apportionment import allocate_capped_shares, sainte_lague
from flowcast.llm.documents import doc_id, unpack_rows, pack_row
from flowcast.workspace import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Each source is split into 2^LANE_BITS hash buckets to spread large sources across many tasks.
LANE_BITS = 12
MIN_BLOCKS_PER_SOURCE = 200

_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "origin": pa.int64(),
        "borders": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MixSettings:
    """Settings to sample `budget` times the corpus's tokens, each at most `max_epochs` times.

    The block size is `block_tokens`. It is reduced if the smallest target would otherwise span fewer
    than `MIN_BLOCKS_PER_SOURCE` blocks, which is too coarse to meet that target accurately.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    shards: int = 16
    block_tokens: int = 1024
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that can be read as quotas, token ranges or whole documents.

    `sources` holds each source's size, target and shard boundaries (`borders`). `placed` holds each
    document with its start offset in every epoch (`starts`). Boundaries and start offsets are
    relative to the source's sampled token stream.
    """

    block_tokens: int
    sources: DataFrame
    placed: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` that each `source` contributes to each `shard`."""
        return self.sources.selectExpr(
            "source",
            "explode(sequence(0, size(borders) - 2)) AS shard",
            "borders",
        ).selectExpr(
            "source",
            "shard",
            f"(borders[shard + 1] - borders[shard]) DIV {self.block_tokens} AS blocks",
        )

    def excerpts(self) -> DataFrame:
        """Return sampled token ranges: `doc_id`, `source`, `shard`, `first_token` and `tokens`."""
        return self.placed.select("doc_id", "source", inline(_block_overlaps()))

    def usage(self) -> DataFrame:
        """Return tokens `taken` per document, with `doc_id`, `size`, `source_size`, `target`, `source`."""
        sampled_tokens = aggregate(
            _block_overlaps(),
            lit(0).cast("long"),
            lambda acc, overlap: acc + overlap["tokens"],
        )
        return self.placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every time its middle token is sampled."""

        def is_sampled(start: Column) -> Column:
            midpoint = start + shiftright("size", 1)
            return (midpoint >= 0) & (midpoint < element_at("borders", -1))

        return unpack_rows(
            self.placed.select("row", explode(F.filter("starts", is_sampled)))
        )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    weights: Weights,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix of `docs` by `source`, where each document has `token_count` tokens.

    `weights` is a mapping from source to weight, or a function that builds one from the sources,
    sorted by code point with null last. Null is treated as a separate source, and sources without a
    weight are not sampled. Targets are capped at `max_epochs` times the source size, and the excess
    is redistributed by weight. Documents with a null or zero token count are never sampled.
    Duplicate rows and rows without an id are placed consecutively. The result is deterministic
    regardless of input partitioning.
    """
    sort_key = xxhash64(lit(settings.seed), "doc_id")
    bucketed_df = docs.select(
        doc_id(),
        struct(col("source").cast("string").alias("name")).alias("ring"),
        greatest(token_count.cast("long"), lit(0)).alias("size"),
        pack_row(),
    ).withColumns({"draw": sort_key, "lane": shiftright(sort_key, 64 - LANE_BITS)})

    bucket_sizes_df = materialize(
        bucketed_df.groupBy("ring", "lane").agg(F.sum("size").alias("size"))
    )
    source_sizes = dict(
        bucket_sizes_df.groupBy("ring.name").agg(F.sum("size")).collect()
    )
    block_tokens, source_plan = _plan_sources(source_sizes, weights, settings)
    sources_df = docs.sparkSession.createDataFrame(source_plan)

    bucket_offsets_df = bucket_sizes_df.select(
        "ring", "lane", _tokens_before(["ring"], ["lane"]).alias("before")
    )
    position = col("before") + _tokens_before(
        ["ring", "lane"], ["draw", "doc_id", "size"]
    )
    keyed_sources_df = sources_df.withColumn(
        "ring", struct(col("source").alias("name"))
    )
    doc_offsets_df = bucketed_df.join(
        bucket_offsets_df.join(keyed_sources_df, "ring"), ["ring", "lane"]
    )
    doc_offsets_df = doc_offsets_df.withColumn("position", position)
    # Epoch -1 is needed for the one document that straddles the origin.
    first_start = pmod(col("position") - col("origin"), col("source_size"))
    epochs = range(-1, math.ceil(settings.max_epochs))
    starts = array([first_start + epoch * col("source_size") for epoch in epochs])
    starts = when(col("size") > 0, starts).otherwise(array())
    return MixPlan(
        block_tokens, sources_df, doc_offsets_df.withColumn("starts", starts)
    )


def _plan_sources(
    source_sizes: dict[Source, int], weights: Weights, settings: MixSettings
) -> tuple[int, pa.Table]:
    """Return the block size and a `_SOURCES_SCHEMA` table with one row per source."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = [Fraction(weight_by_source.get(name, 0)) for name in names]
    if any(weight < 0 for weight in source_weights):
        raise ValueError("Weights must not be negative")
    token_limits = [
        Fraction(settings.max_epochs) * source_sizes[name] for name in names
    ]
    targets = allocate_capped_shares(
        Fraction(settings.budget) * sum(source_sizes.values()),
        source_weights,
        token_limits,
    )

    max_block_size = min(filter(None, targets), default=0) // MIN_BLOCKS_PER_SOURCE
    block_size = max(1, min(settings.block_tokens, max_block_size))
    capacities = [limit // block_size for limit in token_limits]
    total_blocks = round(
        sum(
            min(target / block_size, capacity)
            for target, capacity in zip(targets, capacities)
        )
    )
    # Allocations never shrink as the total grows, so shard quotas are successive differences.
    cumulative_allocations = [
        sainte_lague(
            total_blocks * shard // settings.shards, source_weights, capacities
        )
        for shard in range(settings.shards + 1)
    ]

    def choose_start_block(name: Source) -> int:
        return random.Random(f"{settings.seed}:{name!r}").randrange(
            source_sizes[name] // block_size + 1
        )

    rows = [
        {
            "source": name,
            "source_size": source_sizes[name],
            "target": float(targets[source_idx]),
            "origin": choose_start_block(name) * block_size,
            "borders": [
                allocation[source_idx] * block_size
                for allocation in cumulative_allocations
            ],
        }
        for source_idx, name in enumerate(names)
    ]
    return block_size, pa.Table.from_pylist(rows, _SOURCES_SCHEMA)


def _tokens_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _block_overlaps() -> Column:
    """Return the non-empty overlaps between a document's per-epoch token ranges and the shards."""
    boundaries = col("borders")

    def compute_overlap(start: Column, shard: Column) -> Column:
        overlap_start = greatest(start, boundaries[shard])
        overlap_end = least(start + col("size"), boundaries[shard + 1])
        return struct(
            shard.alias("shard"),
            (overlap_start - start).alias("first_token"),
            (overlap_end - overlap_start).alias("tokens"),
        )

    shards = sequence(lit(0), size(boundaries) - 2)
    overlaps = transform(
        "starts",
        lambda start: transform(shards, lambda shard: compute_overlap(start, shard)),
    )
    return F.filter(flatten(overlaps), lambda overlap: overlap["tokens"] > 0)
