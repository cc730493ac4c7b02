"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np
import xxhash


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_reachable_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in rows if ids[r] is not None), default=None)
        for rows in components
    ]


def min_id_per_component(ids: list, edges: list[tuple[int, int]]) -> list:
    roots = min_reachable_ids(list(range(len(ids))), edges)
    return list(dict(zip(roots, min_reachable_ids(ids, edges))).values())


def find_hamming_pairs(
    hashes: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(hashes)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_repeated_runs(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    runs = []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = b"x" * length
        runs.append([match.span() for match in re.finditer(b"x+", covered)])
    return runs


def find_maximal_repeats(
    texts: list[bytes], min_length: int
) -> set[tuple[int, frozenset]]:
    """Return the length and all (text index, start) occurrences of each maximal repeat."""
    occurrences = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                before = text[start - 1] if start else (text_index, "start")
                after = text[end] if end < len(text) else (text_index, "end")
                occurrences[text[start:end]].append(
                    ((text_index, start), before, after)
                )
    return {
        (len(substring), frozenset(position for position, _, _ in matches))
        for substring, matches in occurrences.items()
        if len({before for _, before, _ in matches}) > 1
        and len({after for *_, after in matches}) > 1
    }


def allocate_by_highest_quotient(
    seats: int, weights: list[Fraction], limits: list[int]
) -> list[int]:
    allocation = [0] * len(weights)
    for _ in range(seats):
        eligible = [
            i
            for i, weight in enumerate(weights)
            if weight and allocation[i] < limits[i]
        ]
        if eligible:
            allocation[
                max(eligible, key=lambda i: weights[i] / (2 * allocation[i] + 1))
            ] += 1
    return allocation


def redistribute_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets: dict = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value: str) -> bool:
        terms = [d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))]
        return (
            13 <= len(terms) <= 19
            and sum(t - 9 if t > 9 else t for t in terms) % 10 == 0
        )

    def is_ip(value: str) -> bool:
        return max(map(int, value.split("."))) <= 255

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def cosine_adjacency_matrix(vectors: list, threshold: float) -> np.ndarray:
    """Flag pairs with cosine similarity >= `threshold`. Expects valid, equal-length vectors."""
    matrix = np.array(vectors, float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix @ matrix.T >= threshold) & ~np.eye(len(matrix), dtype=bool)
