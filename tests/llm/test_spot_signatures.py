import random
from collections import Counter

import pyarrow as pa
import pytest

from clickledger.llm.spot_signatures import (
    SpotSigs,
    fingerprint_similarity,
    similar_documents,
    with_fingerprints,
)
from tests.llm.brute_force import cluster_by_brute_force
from tests.llm.corpora import corpus, apply_random_edits, generate_text

ANCHORS = ("the", "a", "is")


def generate_sentences(seed, count):
    """Generate synthetic text with closely spaced anchor stopwords."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(ANCHORS)} {generate_text((seed, n), rng.randrange(4))}"
        for n in range(count)
    )


def spots(text, chain_length=3, distance=1):
    words = text.lower().split()

    def get_chain(pos):
        return [word for word in words[pos + 1 :] if word not in ANCHORS][
            distance - 1 :: distance
        ][:chain_length]

    return Counter(
        (word, *get_chain(pos))
        for pos, word in enumerate(words)
        if word in ANCHORS or pos == 0
    )


def generate_variants(count):
    bases = [
        generate_sentences(n % 6, 10 + n % 6 * 5 + n % 4 * 3) for n in range(count)
    ]
    return [apply_random_edits(base, n % 7, n) for n, base in enumerate(bases)] + [
        "the ba the ba " * 5,
        "the ba the ba " * 7,
    ]


@pytest.mark.parametrize(
    "threshold, chain_length, distance", [(0.01, 3, 1), (0.5, 2, 2), (0.8, 1, 1)]
)
def test_pruning_keeps_all_pairs_at_or_above_threshold(
    threshold, chain_length, distance
):
    spot_sigs = SpotSigs(ANCHORS, chain_length, distance, threshold)
    texts = generate_variants(60)
    fingerprints = spot_sigs.fingerprints(pa.array(texts))
    multisets = [spots(text, chain_length, distance) for text in texts]
    actual = spot_sigs.likenesses(
        pa.array([a for a in fingerprints for _ in fingerprints], "string"),
        pa.array(fingerprints * 62, "string"),
    )
    exact_jaccard = [
        (a & b).total() / (a | b).total() for a in multisets for b in multisets
    ]
    assert actual.tolist() == [
        value if value >= threshold else 0 for value in exact_jaccard
    ]


def test_similar_documents_matches_brute_force(spark):
    texts = generate_variants(150)
    rows = similar_documents(
        corpus(spark, enumerate(texts)), SpotSigs(ANCHORS, threshold=0.6)
    ).collect()
    expected = cluster_by_brute_force(dict(enumerate(map(spots, texts))), 0.6)
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert 10 < len(set(expected.values())) < 130


def test_fingerprints_distinguish_texts_without_stopwords():
    spot_sigs = SpotSigs(ANCHORS, threshold=0.05)
    text = generate_text(1, 400)
    fingerprints = pa.array(
        spot_sigs.fingerprints(
            pa.array([text, apply_random_edits(text, 5, 0), generate_text(2, 400)])
        ),
        "string",
    )
    identical_score, edited_score, unrelated_score = spot_sigs.likenesses(
        fingerprints.take([0, 0, 0]), fingerprints
    )
    assert identical_score == 1 > edited_score > 0.7 and unrelated_score == 0


def test_fingerprints_replace_text_columns_and_score_one_when_equal(spark):
    rows = [
        ("The cat is here.", "the CAT, is here"),
        (None, "..."),
        ("word", None),
        ("word", "other"),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "n INT, this STRING, that STRING"
    )
    fingerprints_df = with_fingerprints(pairs_df, {"this": "a", "that": "b"})
    assert fingerprints_df.columns == ["n", "a", "b"]
    assert [
        row[1]
        for row in sorted(
            fingerprints_df.select("n", fingerprint_similarity("a", "b")).collect()
        )
    ] == [1, 1, 0, 0]
