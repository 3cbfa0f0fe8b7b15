import random

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm.arrays import RaggedArray
from clickledger.llm.memo import MemoCache


@pytest.mark.parametrize("capacity", [1, 40, 10_000])
def test_results_are_exact_for_similar_strings_and_memory_is_bounded(capacity):
    pool = [
        filler * size + suffix
        for filler in (b"a", b"\0")
        for size in range(20)
        for suffix in (b"", b"\0", b"\x10")
    ]
    cache = MemoCache(
        lambda strings: RaggedArray(strings.values.astype(np.int32), strings.bounds),
        capacity,
    )
    rng = random.Random(0)
    for _ in range(200):
        strings = rng.choices(pool, k=rng.randrange(20))
        indices, table = cache.look_up(
            RaggedArray.of_bytes(pa.array(strings, pa.binary()))
        )
        results = [bytes(result.tolist()) for result in table]
        assert [results[index] for index in indices] == strings
        assert len(table) <= capacity + len(strings)
