"""Compressed array serialization, for shuffles where one row per element is too expensive."""

import numpy as np
import pyarrow as pa


def pack(array: np.ndarray) -> bytes:
    """Serialize `array` to compressed bytes. The dtype and shape are not stored."""
    return array.nbytes.to_bytes(8, "little") + pa.compress(
        array.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize the output of `pack` into a flat, read-only array."""
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), dtype)
