"""Weighted apportionment of a total among parties, with a cap per party."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction | int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to the other parties."""
    shares = [Fraction(0)] * len(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            Fraction(caps[party]), total * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(
    seats: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest quotient, weight / (2 * its seats + 1).

    Parties at their cap are skipped, and ties are broken by input order. Increasing `seats` never
    reduces a party's allocation. Runtime is independent of the number of seats.
    """
    # Rounding the shares of a slightly smaller total allocates all seats with a quotient above
    # some threshold, so only the last few seats need to be assigned individually.
    initial_shares = allocate_capped_shares(
        Fraction(max(0, seats - len(weights))), weights, caps
    )
    allocated = [math.floor(share + Fraction(1, 2)) for share in initial_shares]

    def get_heap_entries(party: int) -> list[tuple[Fraction, int]]:
        is_eligible = weights[party] > 0 and allocated[party] < caps[party]
        return (
            [(-weights[party] / (2 * allocated[party] + 1), party)]
            if is_eligible
            else []
        )

    heap = sorted(
        entry for party in range(len(weights)) for entry in get_heap_entries(party)
    )
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        for entry in get_heap_entries(party):
            heapq.heappush(heap, entry)
    return allocated
