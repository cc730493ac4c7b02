"""Per-task steps of the repeat search: splitting texts at anchors and scanning a bucket.

The scan is a bottom-up traversal of the longest common prefix (LCP) intervals of an enhanced suffix
array (Abouelhoda, Kurtz and Ohlebusch, 2004). Anchors are minimizers (Roberts et al., 2004).
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from flowcast.llm.batches import find_run_starts

# Compute anchors in chunks that fit in the CPU cache.
CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Segment(NamedTuple):
    """The bytes of consecutive windows that share an anchor, which starts at offset `lead`."""

    digest: int
    copies: int
    lead: int
    content: bytes


class Repeat(NamedTuple):
    """A repeated string of `length` bytes that starts `reach` bytes before each member's anchor."""

    reach: int
    length: int
    members: list[Segment]


def split_at_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segment the texts delimited by `offsets`, returning text index, start, end and anchor position.

    A window's anchor is its leftmost substring of `anchor_length` bytes with the minimum hash. It
    depends only on the window's bytes, so equal windows have the same anchor at the same offset.
    """
    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + CHUNK_BYTES + window_size - 1].astype(
            np.uint32
        )
        hashes = (
            _reduce_sliding_window(chunk, anchor_length, _combine_hashes)
            * _HASH_MULTIPLIER
        )
        sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        minimizers = _reduce_sliding_window(
            sort_keys, window_size - anchor_length + 1, np.minimum
        )
        run_starts = find_run_starts(minimizers)
        start_chunks.append(chunk_start + run_starts)
        anchor_chunks.append(chunk_start + (minimizers[run_starts] & (1 << 31) - 1))
    window_start = np.concatenate(start_chunks)
    anchor_pos = np.concatenate(anchor_chunks)
    unique_idx = find_run_starts(anchor_pos)
    window_start = window_start[unique_idx]
    anchor_pos = anchor_pos[unique_idx]

    text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
    start = np.maximum(window_start, offsets[text_idx])
    end = np.minimum(
        np.append(window_start, len(data))[1:] + window_size - 1, offsets[text_idx + 1]
    )
    fits_window = end - start >= window_size
    return (
        text_idx[fits_window],
        start[fits_window],
        end[fits_window],
        anchor_pos[fits_window],
    )


def find_maximal_repeats(bucket: list[Segment], min_length: int) -> Iterator[Repeat]:
    """Yield the repeats that cannot be extended within a bucket of segments sharing one anchor.

    A repeat can only start where the bytes before the anchor diverge, so only suffixes starting at
    those positions are sorted. A segment that has duplicates is included twice.
    """
    segments = [segment for segment in bucket for _ in range(min(segment.copies, 2))]
    reversed_prefixes, segments = _sort_by_keys(
        [s.content[: s.lead][::-1] for s in segments], segments
    )
    for anchor_offset, start, end in _lcp_intervals(reversed_prefixes, 0):
        candidates = [
            s
            for s in segments[start:end]
            if len(s.content) - s.lead + anchor_offset >= min_length
        ]
        suffixes, candidates = _sort_by_keys(
            [s.content[s.lead - anchor_offset :] for s in candidates], candidates
        )
        prev_bytes = [
            s.content[s.lead - anchor_offset - 1] if s.lead > anchor_offset else None
            for s in candidates
        ]
        change_counts = [
            0,
            *accumulate(a is None or a != b for a, b in pairwise(prev_bytes)),
        ]
        for length, low, high in _lcp_intervals(suffixes, min_length):
            is_left_diverse = change_counts[high - 1] > change_counts[low]
            if is_left_diverse:
                yield Repeat(anchor_offset, length, candidates[low:high])


def _lcp_intervals(
    sorted_strings: list[bytes], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start, end) for each LCP interval, children before parents."""
    lcp = [_common_prefix_length(a, b) for a, b in pairwise(sorted_strings)]
    stack: list[tuple[int, int]] = []
    for end, length in enumerate([*lcp, -1], start=1):
        start = end - 1
        while stack and stack[-1][0] > length:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, end
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the common prefix of `a` and `b`, assuming `a <= b`."""
    if b.startswith(a):
        return len(a)
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def _sort_by_keys(
    keys: list[bytes], segments: list[Segment]
) -> tuple[list[bytes], list[Segment]]:
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return [keys[i] for i in order], [segments[i] for i in order]


def _reduce_sliding_window(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the span per entry."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 15
    mixed += right
    return mixed
