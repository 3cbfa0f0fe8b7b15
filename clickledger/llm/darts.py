"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

For each element, a hash-seeded Poisson process generates reproducible points ("darts") in the (weight, rank) plane.
A dart hits a weighted set if its weight is below the element's weight. Darts are hashed to signature slots, and each
slot keeps the hit of lowest rank. Two signatures match in a slot if and only if the lowest-rank dart in that slot
that hits either set hits both.

The weight axis is split into regions of doubling width, and each region is split along the rank axis into areas with
one expected dart each. Only the areas below a set's weights are scanned, up to the rank that yields about ``k log k``
hits for a signature of length ``k``. A set of ``n`` elements therefore costs about ``k log k + n``, not ``k * n``.
"""

from math import log

import numpy as np

from clickledger.llm.arrays import RaggedArray, hash_combine, expand, mix64

# The Poisson(1) CDF scaled to the uint64 range, used to map an area's hash to its dart count.
_POISSON_CDF = (
    np.cumsum(np.cumprod([np.exp(-1), *(1 / np.arange(1, 14))])) * 2.0**64
).astype(np.uint64)


def dart_signatures(
    elements: RaggedArray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one row of ``num_hashes`` dart fingerprints per set. Empty sets get an all-zero signature.

    Args:
        elements: The distinct 64-bit hashes of each set.
        weights: The positive weight of each element.
    """
    total_weights = np.bincount(elements.owners, weights, len(elements))
    element_indices, levels = expand(np.ceil(np.log2(weights + 1)).astype(np.intp))
    region_hashes = hash_combine(elements.values[element_indices], levels)
    widths = np.ldexp(1.0, levels)
    set_indices = elements.owners[element_indices]
    coverage = (weights[element_indices] + 1) / widths - 1

    signatures = np.zeros(len(elements) * num_hashes, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    target_hits = num_hashes * (log(num_hashes) + 2)
    while len(region_hashes):
        region_indices, fingerprints, ranks = _hits(
            region_hashes,
            widths,
            coverage,
            horizons=target_hits / total_weights[set_indices],
        )
        slots = set_indices[region_indices] * num_hashes + (
            (fingerprints >> 32) * np.uint64(num_hashes) >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        is_min_rank = ranks == min_ranks[slots]
        signatures[slots[is_min_rank]] = fingerprints[is_min_rank]
        # Retry the few sets that still have an empty slot with double the rank limit.
        needs_retry = (
            np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_indices]
        )
        region_hashes = region_hashes[needs_retry]
        widths = widths[needs_retry]
        coverage = coverage[needs_retry]
        set_indices = set_indices[needs_retry]
        target_hits *= 2
    return signatures.reshape(-1, num_hashes)


def _hits(
    region_hashes: np.ndarray,
    widths: np.ndarray,
    coverage: np.ndarray,
    horizons: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region index, fingerprint and rank of each dart within its region's weight and rank limits.

    Args:
        coverage: The fraction of each region's width below the element's weight; 1 or more covers the whole region.
        horizons: The exclusive upper bound on rank for each region.
    """
    region_indices, rank_steps = expand(np.ceil(horizons * widths).astype(np.intp))
    area_hashes = hash_combine(region_hashes[region_indices], rank_steps)
    area_indices, dart_indices = expand(np.searchsorted(_POISSON_CDF, area_hashes))
    dart_hashes = hash_combine(area_hashes[area_indices], dart_indices)
    region_indices = region_indices[area_indices]
    weight_offsets, rank_offsets = (
        dart_hashes.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    )
    ranks = (rank_steps[area_indices] + rank_offsets) / widths[region_indices]
    hit_indices = np.flatnonzero(
        (weight_offsets < coverage[region_indices]) & (ranks < horizons[region_indices])
    )
    return (
        region_indices[hit_indices],
        mix64(dart_hashes[hit_indices]),
        ranks[hit_indices],
    )
