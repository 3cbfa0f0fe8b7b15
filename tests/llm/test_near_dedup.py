import random
from collections import Counter

import numpy as np
import pytest

from clickledger.llm import queries
from clickledger.llm.arrays import RaggedArray, mix64
from clickledger.llm.bands import min_band_count
from clickledger.llm.darts import dart_signatures
from clickledger.llm.near_dedup import (
    DartMinHash,
    drop_near_duplicates,
    near_duplicates,
)
from clickledger.llm.similarity import similarity_classes
from tests.llm.brute_force import cluster_by_brute_force, shingles
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    generate_text,
    load_shared_documents,
)
from tests.support import get_data_dir


def assert_clusters(rows, texts):
    expected = cluster_by_brute_force(
        {doc_id: shingles(text) for doc_id, text in texts.items()}, 0.8
    )
    cluster_sizes = Counter(expected.values())
    assert sorted(row[:4] for row in rows) == [
        (i, c, cluster_sizes[c], i == c) for i, c in sorted(expected.items())
    ]


@pytest.mark.parametrize(
    "size, scale", [(1, 1), (3, 0.05), (40, 1), (40, 300), (5000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    elements = RaggedArray(
        np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2),
        np.array([0, size, 2 * size, 2 * size]),
    )
    first, second, empty = dart_signatures(elements, weights.ravel(), 4000)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert first.all() and not empty.any()
    assert (dart_signatures(elements.between(0, 1), weights[0], 4000) == first).all()


def test_min_band_count_bounds_false_negative_rate():
    num_bands = min_band_count(0.8, 6, 1e-4)
    assert (1 - 0.8**6) ** num_bands <= 1e-4 < (1 - 0.8**6) ** (num_bands - 1)


@pytest.mark.parametrize("block_nodes", [100, 4])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_nodes):
    base = generate_text("family", 150)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1, step))
    variants = [apply_random_edits(base, n % 9, n) for n in range(90)]
    texts = [
        *variants,
        *(apply_random_edits(variant, 1, "again") for variant in variants[::4]),
        *chain,
        *(
            f"{generate_text('passage', 80)} {generate_text(n, 10 + n)}"
            for n in range(40)
        ),
        *(generate_text(n, 60) for n in range(100, 130)),
        *(
            base.upper(),
            "one two",
            "One  two",
            "two one",
            "a b c d e " * 10,
            "a b c d e " * 11,
            "a b c d e " * 30,
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = similarity_classes(
        corpus(spark, enumerate(texts)), DartMinHash(), block_nodes
    ).collect()
    assert_clusters(rows, dict(enumerate(texts)))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(length))
        for letter, length in zip("aabb", (44, 54, 44, 55))
    ]
    assert [
        row.class_id
        for row in sorted(near_duplicates(corpus(spark, enumerate(texts))).collect())
    ] == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (5, text + " more"),
        (5, text + " more"),
        (9, text),
        (5, "other"),
        (7, None),
        (8, " "),
    ]
    assert Counter(drop_near_duplicates(corpus(spark, rows)).collect()) == Counter(
        [rows[1], rows[4], rows[5]]
    )


def test_query_matches_brute_force_on_shared_documents(spark):
    texts = {
        document["doc_id"]: document["text"]
        for document in load_shared_documents("sf0.001")
    }
    assert_clusters(
        queries.near_duplicates(spark, get_data_dir("sf0.001")).collect(), texts
    )
