"""Quantile binning: compute candidate split thresholds and map feature values to bin indices."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from flowcast.functions.packing import pack, unpack

# Each feature's distinct values are hashed into _NUM_SHARDS shards, and each shard is summarized
# in at most max_bins * _RESOLUTION_FACTOR buckets.
_NUM_SHARDS = 16
_RESOLUTION_FACTOR = 8


@dataclass(frozen=True)
class Binning:
    """Ascending thresholds per feature. A value's bin is the number of thresholds below it."""

    thresholds: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int) -> "Binning":
        """Fit approximately equal-frequency bins on all values in the `features` array column."""
        return cls.fit_packed(pack_row_batches(df.select("features")), max_bins)

    @classmethod
    def fit_packed(cls, packed_df: DataFrame, max_bins: int) -> "Binning":
        """Fit bins as in `fit`, using the output of `pack_row_batches`."""

        def summarize_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("value")
            cum_counts = shard["rows"].to_numpy().cumsum()
            bounds = _compute_bin_upper_bounds(
                cum_counts, max_bins * _RESOLUTION_FACTOR
            )
            quantiles = shard.select(["feature", "value"]).take(bounds)
            return quantiles.append_column(
                "rows", pa.array(np.diff(cum_counts[bounds], prepend=0))
            )

        schema = "feature long, value double, rows long"
        summary_df = (
            packed_df.select("size", "features")
            .mapInArrow(_count_values, schema)
            .groupBy("feature", "value")
            .agg(F.sum("rows").alias("rows"))
            .withColumn("shard", pmod(xxhash64("value"), lit(_NUM_SHARDS)))
            .groupBy("feature", "shard")
            .applyInArrow(summarize_shard, schema)
        )
        thresholds = []
        for _, group in (
            summary_df.toArrow().sort_by("value").to_pandas().groupby("feature")
        ):
            values = group["value"].to_numpy()
            bounds = _compute_bin_upper_bounds(
                group["rows"].to_numpy().cumsum(), max_bins
            )[:-1]
            thresholds.append((values[bounds] / 2 + values[bounds + 1] / 2).tolist())
        return cls(thresholds)

    @property
    def width(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.thresholds)) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.width - 1)

    def bins(self, features: pa.Array) -> np.ndarray:
        """Convert feature arrays to bin indices of shape (num_features, num_rows)."""
        return self.bins_of_lines(_to_feature_major(features))

    def bins_of_lines(self, matrix: np.ndarray) -> np.ndarray:
        """Convert a matrix of shape (num_features, num_rows) to bin indices."""
        pairs = zip(self.thresholds, matrix, strict=True)
        return np.array(
            [np.searchsorted(edges, values) for edges, values in pairs], self.dtype
        )

    def encode(self, features: Column) -> Column:
        """Encode each row's bin indices as a compact binary value."""

        @arrow_udf("binary")
        def encode_bins(values: pa.Array) -> pa.Array:
            row_type = pa.binary(len(self.thresholds) * self.dtype.itemsize)
            data = pa.py_buffer(self.bins(values).T.tobytes())
            return pa.Array.from_buffers(row_type, len(values), [None, data]).cast(
                pa.binary()
            )

        return encode_bins(features)

    def decode(self, encoded: pa.ChunkedArray) -> np.ndarray:
        """Decode the output of `encode` into bin indices of shape (num_features, num_rows)."""
        flat_bins = np.frombuffer(b"".join(encoded.to_numpy()), self.dtype)
        return np.ascontiguousarray(flat_bins.reshape(-1, len(self.thresholds)).T)


def pack_row_batches(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one row with its `size` and a binary value per input column.

    Packed batches are much cheaper to rescan than plain rows, which Spark converts value by value.
    """
    other_columns = [name for name in df.columns if name != "features"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = np.ascontiguousarray(_to_feature_major(batch["features"]), float)
            packed = {name: [pack(batch[name].to_numpy())] for name in other_columns}
            yield pa.record_batch(
                {"size": [len(batch)], "features": [pack(matrix)], **packed}
            )

    binary_fields = ", ".join(f"{name} binary" for name in ("features", *other_columns))
    return df.mapInArrow(pack_batches, f"size long, {binary_fields}")


def unpack_feature_matrix(record: dict) -> np.ndarray:
    """Unpack a `pack_row_batches` record into a matrix of shape (num_features, num_rows)."""
    return unpack(record["features"], float).reshape(-1, record["size"])


def _to_feature_major(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).T


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in (record for batch in batches for record in batch.to_pylist()):
        values, counts = zip(
            *(
                np.unique(column, return_counts=True)
                for column in unpack_feature_matrix(record)
            )
        )
        feature_ids = np.repeat(np.arange(len(counts)), list(map(len, counts)))
        value_counts = {"value": np.concatenate(values), "rows": np.concatenate(counts)}
        yield pa.record_batch({"feature": feature_ids, **value_counts})


def _compute_bin_upper_bounds(cum_counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the index of each bin's last value, given cumulative row counts. No bin is empty."""
    if len(cum_counts) <= num_bins:
        return np.arange(len(cum_counts))
    bin_ids = np.arange(num_bins)
    bounds = np.searchsorted(cum_counts, cum_counts[-1] * (bin_ids + 1) / num_bins)
    return (
        np.maximum.accumulate(bounds - bin_ids).clip(max=len(cum_counts) - num_bins)
        + bin_ids
    )
