"""LSH banding: convert MinHash signatures into bucket keys that similar sets share with high probability."""

from math import ceil, log, log1p

import numpy as np

from clickledger.llm.arrays import hash_combine


def min_band_count(
    similarity: float, rows_per_band: int, max_false_negative_rate: float
) -> int:
    """Return the minimum number of bands that satisfies ``max_false_negative_rate`` at the given similarity."""
    if not (0 < similarity <= 1 and 0 < max_false_negative_rate < 1):
        raise ValueError(
            "the similarity must lie in (0, 1] and the chance of a miss in (0, 1)"
        )
    return (
        1
        if similarity == 1
        else ceil(log(max_false_negative_rate) / log1p(-(similarity**rows_per_band)))
    )


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band together with its index, returning one row of keys per signature."""
    keys = np.arange(signatures.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = hash_combine(keys, signatures[:, row::rows_per_band])
    return keys
