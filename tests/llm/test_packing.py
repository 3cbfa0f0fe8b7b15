import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.packing import (
    best_fit_decreasing,
    pack_sequences,
    training_sequences,
)
from tests.support import get_data_dir

# Sequence length 10 has the lowest cost per token.
COSTS = {4: 6.0, 10: 11.0, 20: 30.0}


def make_lengths_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, n_tokens BIGINT")


def test_best_fit_opens_cheapest_bin_and_downsizes_last_bin():
    assert best_fit_decreasing([15, 9, 7, 5, 4, 3, 1], COSTS) == [
        *(
            (0, 20, 0),
            (1, 10, 0),
            (2, 10, 0),
            (0, 20, 15),
            (3, 4, 0),
            (2, 10, 7),
            (1, 10, 9),
        )
    ]


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_with_single_capacity_picks_fullest_bin_that_fits(sizes):
    sizes = sorted(sizes, reverse=True)
    loads = Counter()
    for size, (bin_id, capacity, offset) in zip(
        sizes, best_fit_decreasing(sizes, {20: 1}), strict=True
    ):
        assert (
            offset
            == loads[bin_id]
            == max(
                (load for load in loads.values() if load + size <= capacity), default=0
            )
        )
        loads[bin_id] += size


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [(n, rng.choice([1, 3, 7, 7, 7, 12, 20, 21, 95])) for n in range(400)]
    packed_df = pack_sequences(make_lengths_df(spark, rows), COSTS, pieces_per_shard=50)
    pieces = sorted(packed_df.collect())
    expected = [
        (doc_id, start, min(20, size - start))
        for doc_id, size in rows
        for start in range(0, size, 20)
    ]
    assert [piece[:3] for piece in pieces] == expected
    for sequence in training_sequences(packed_df).collect():
        positions = [
            piece.offset + i for piece in sequence.pieces for i in range(piece.n_tokens)
        ]
        assert positions == list(range(sequence.capacity - sequence.padding))
        assert sequence.capacity == min(
            length for length in COSTS if length >= len(positions)
        )
    assert (
        sorted(
            pack_sequences(
                make_lengths_df(spark, rows[::-1]).repartition(5), COSTS, 50
            ).collect()
        )
        == pieces
    )


def test_leaves_empty_documents_unassigned_and_packs_duplicate_rows(spark):
    rows = pack_sequences(
        make_lengths_df(spark, [(1, 0), (2, None), (3, 5), (3, 5), (None, 4)]), COSTS
    ).collect()
    assert Counter(rows) == Counter(
        [
            (1, 0, 0, None, None, None),
            (2, 0, 0, None, None, None),
            (3, 0, 5, 0, 10, 0),
            (3, 0, 5, 0, 10, 5),
        ]
        + [(None, 0, 4, 1, 4, 0)]
    )


def test_distributes_identical_rows_evenly_across_shards(spark):
    packed_df = pack_sequences(
        make_lengths_df(spark, [(None, 1)] * 95), {20: 1.0}, pieces_per_shard=10
    )
    assert (
        sorted(
            len(sequence.pieces) for sequence in training_sequences(packed_df).collect()
        )
        == [9] * 5 + [10] * 5
    )


def test_padding_is_under_one_percent_on_shared_documents(spark):
    packed_df = queries.packed_sequences(spark, get_data_dir("sf0.01"))
    sequences = training_sequences(packed_df).collect()
    total_tokens = sum(
        row.n_tokens
        for row in queries.token_round_trip(spark, get_data_dir("sf0.01")).collect()
    )
    assert sum(row.capacity - row.padding for row in sequences) == total_tokens
    assert sum(row.padding for row in sequences) < 0.01 * total_tokens
