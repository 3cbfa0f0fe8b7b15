"""Tests for toxicity scoring. The insults are made-up words."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.toxicity import (
    drop_toxic,
    maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import corpus, apply_random_edits, generate_text
from tests.support import get_data_dir

INSULTS = ["grxxl", "fwchh", "yychjling", "yychjster", "yychjface"]


def generate_toxic_text(seed, length=150):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for _ in range(2 + length // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        apply_random_edits(generate_toxic_text(0) + " harmless", 2, n) + " end"
        for n in range(30)
    ]
    texts = [
        *(generate_toxic_text(n) for n in range(60)),
        *near_duplicates,
        *(generate_text(n, 150) for n in range(100, 700)),
    ]
    labels = [(n, int(n < 90)) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (100, None),
        (101, 7),
        (9999, 1),
    ]
    return train_toxicity_model(
        corpus(spark, enumerate(texts)), make_labels_df(spark, labels)
    )


def find_max_scoring_segments(scores, start, end):
    """Find the highest-scoring segment, breaking ties by shortest length, then recurse on both sides."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    neg_score, _, a, b = min(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(scores, start, a),
            (a, b - 1, -neg_score),
            *find_max_scoring_segments(scores, b, end),
        ]
        if neg_score < 0
        else []
    )


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b], score) for a, b, score in actual
    ] == find_max_scoring_segments(scores, 0, len(scores))


def test_classifies_unseen_texts_and_drops_only_toxic_rows(spark, model):
    texts = [
        *(generate_toxic_text(n) for n in range(1000, 1020)),
        *(generate_text(n, 300) for n in range(1020, 1100)),
        None,
        "",
    ]
    docs_df = corpus(spark, enumerate(texts))
    scores = [row.score for row in sorted(score_toxicity(docs_df, model).collect())]
    assert (
        0 < scores[-1] == min(scores)
        and max(scores[20:]) < 0.5 <= min(scores[:20])
        and max(scores) <= 1
    )
    assert sorted(drop_toxic(docs_df, model).collect()) == list(enumerate(texts))[20:]


def test_locates_all_toxic_passages_in_long_text(model):
    first = "Grxxl ba de fwchh, YYCHJLING"
    second = "fwchh ki yychjster lo grxxl"
    text = (
        f"é😀 {generate_text(1, 30_000)} {first} {generate_text(2, 30_000)} {second}."
    )
    result = model.predict(pa.array(["other", text]))
    assert [text[start:end] for start, end, _, _ in result["passages"][1]] == [
        first,
        second,
    ]
    assert result["score"][1] >= 0.5


def test_generalizes_from_stems_without_overfitting_to_near_duplicates(model):
    scores = model.predict(
        pa.array(
            ["ba yychjish de yychjoid ki yychjy", "harmless ba harmless de harmless"]
        )
    )["score"]
    assert scores[0] >= 0.5 > scores[1]


def test_segment_is_less_significant_in_longer_text(model):
    assert (
        0
        < model.law.p_value(8, 100)
        < model.law.p_value(8, 100_000)
        < model.law.p_value(4, 100_000)
        < 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = corpus(spark, enumerate([generate_toxic_text(1), None]))
    rows = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    ).collect()
    assert [0 <= row.score < 0.5 for row in rows] == [True, True]


def test_held_out_accuracy_on_shared_documents(spark):
    labels = pq.read_table(f"{get_data_dir('sf0.1')}/labels.parquet").to_pylist()
    ground_truth = {label["doc_id"]: label["toxic"] for label in labels}
    rows = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_pairs = [
        (ground_truth[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    # Label noise limits the achievable accuracy: about 1 in 150 labels contradicts its text.
    assert np.mean([predicted == toxic for toxic, predicted in held_out_pairs]) >= 0.99
    assert (
        np.mean([predicted for toxic, predicted in held_out_pairs if not toxic]) <= 0.01
    )
