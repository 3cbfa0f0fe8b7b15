"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing (Ding et al., 2024) with bins of variable size and cost (Crainic et al., 2011). Only documents
that exceed the maximum length are split. Pieces are hash-partitioned into shards of bounded size, each a representative
sample of the corpus, and the shards are packed independently. Duplicate rows, which hash identically, are counted and
distributed round-robin across the shards. Only lengths are shuffled, never text.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.llm.batches import Columns, map_groups
from clickledger.plans.checkpoints import settle_sized

# The cost in tokens of one sequence of each allowed length: fixed overhead, token count and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 4096


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents, given as ``(doc_id, n_tokens)``, so that every token is in exactly one sequence.

    A document with a zero or null token count gets one row of length 0 that belongs to no sequence. Duplicate rows and
    null ids are packed like any others. Pieces of equal length are ordered by id, so the result does not depend on the
    order or partitioning of the input.

    Args:
        costs: The cost per sequence for each allowed sequence length.
        pieces_per_shard: The approximate number of pieces packed together. Each shard wastes about one final sequence.

    Returns:
        One row per piece: ``doc_id``; the ``token_start`` of the piece in its document and its ``n_tokens``; its
        ``sequence_id``, that sequence's ``capacity``, and the piece's ``offset`` in it. Sequence ids have gaps.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    lengths = lengths.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(bigint(n_tokens), 0) AS total"
    )
    counts_df = settle_sized(
        lengths.groupBy("doc_id", "total").agg(*exprs("count(*) AS copies"))
    )
    pieces = counts_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L)) AS token_start",
    )
    [num_pieces] = pieces.selectExpr("coalesce(sum(copies), 0)").first()
    num_shards = max(1, ceil(num_pieces / pieces_per_shard))
    assigned_df = pieces.selectExpr(
        "*", f"explode(sequence(0, int(least(copies, {num_shards})) - 1)) AS turn"
    ).selectExpr(
        f"(pmod(xxhash64(doc_id, total, token_start), {num_shards}) + turn) % {num_shards} AS shard",
        f"int((copies - turn - 1) DIV {num_shards} + 1) AS share",
        "doc_id",
        "token_start",
        f"least(total - token_start, {max_length}) AS n_tokens",
    )

    def pack_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        sizes = batch["n_tokens"].to_numpy()
        placements = [
            item
            for start, end in pairwise(bounds)
            for item in best_fit_decreasing(sizes[start:end].tolist(), costs)
        ]
        bin_ids, capacities, offsets = np.array(placements).T
        columns = {
            "sequence_id": bin_ids * num_shards + batch["shard"].to_numpy(),
            "capacity": capacities,
            "offset": offsets,
        }
        return {
            name: pa.array(values, mask=sizes == 0) for name, values in columns.items()
        }

    sharded_df = assigned_df.repartition("shard").selectExpr(
        "* EXCEPT (share)", "explode(sequence(1, share)) AS copy"
    )
    sorted_df = sharded_df.drop("copy").sortWithinPartitions(
        "shard", *exprs("-n_tokens"), "doc_id", "token_start"
    )
    schema = "doc_id BIGINT, token_start BIGINT, n_tokens BIGINT, sequence_id BIGINT, capacity BIGINT, offset BIGINT"
    return map_groups(sorted_df, ["shard"], pack_shards, schema)


def training_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``capacity``, ``padding`` and ordered ``pieces``."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, token_start, n_tokens))) AS pieces"
    sequences = packed_df.filter("sequence_id IS NOT NULL").groupBy(
        "sequence_id", "capacity"
    )
    return sequences.agg(*exprs("capacity - sum(n_tokens) AS padding", pieces_expr))


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return each item's bin id, final bin capacity and offset. ``sizes`` must be in descending order.

    Each item goes in the open bin with the least free space that fits it. If none fits, a new bin is opened with the
    lowest cost per remaining token it can hold. Finally, each bin is resized to the cheapest length that fits its load.
    """
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            candidates = (length for length in sorted(costs) if length >= size)
            free_space, bin_id = min(
                candidates,
                key=lambda length: costs[length]
                / max(1, min(length, remaining_tokens)),
            ), len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_tokens -= size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]
