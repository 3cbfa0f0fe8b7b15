import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import queries
from clickledger.llm.byte_network import ByteNetwork
from clickledger.llm.documents import stratified_sample
from clickledger.llm.language import identify_languages, train_language_model
from tests.llm.corpora import corpus, generate_text, load_shared_documents
from tests.support import get_data_dir

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGE_SYLLABLES = {
    "ab": ["ka", "to", "mi", "su"],
    "ba": ["ak", "ot", "im", "us"],
    "cy": ["да", "не", "ко", "ли"],
}


def make_labelled_df(spark):
    rows = [
        (generate_text((lang, n), 40, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(20)
    ]
    return spark.createDataFrame(
        [*rows, ("unlabelled", None), (None, "zz"), ("123", "zz")],
        "text STRING, lang STRING",
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained((2, 3), 4, 3, rng)
    network = ByteNetwork(
        tuple(k.astype(float) for k in network.kernels),
        network.output.astype(float),
        np.zeros(3),
    )
    windows = rng.integers(6, size=(12, 8))
    labels = rng.integers(3, size=8)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(8), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, model):
    texts = [
        generate_text("new", 12, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    texts += [text.upper().replace(" ", "!! ") for text in texts]
    rows = sorted(identify_languages(corpus(spark, enumerate(texts)), model).collect())
    assert [row.lang_pred for row in rows] == [*LANGUAGE_SYLLABLES, *LANGUAGE_SYLLABLES]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_prediction_aggregates_over_entire_text(model):
    result = model.predict(
        pa.array(
            [
                generate_text(1, 20_000, LANGUAGE_SYLLABLES["ab"])
                + " "
                + generate_text(2, 60_000, LANGUAGE_SYLLABLES["ba"])
            ]
        )
    )
    assert result["lang_pred"][0] == "ba" and result["score"][0] == pytest.approx(
        0.75, abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        corpus(spark, enumerate([None, "", " 12 + 3 ", "😀 €"])), model
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}
    assert replace(model, languages=()).predict(pa.array(["kato"]))["lang_pred"] == [
        "und"
    ]


def test_training_ignores_partitioning_duplicates_and_invalid_rows(spark, model):
    retrained = train_language_model(
        make_labelled_df(spark).union(make_labelled_df(spark)).repartition(5), steps=150
    )
    assert retrained.languages == model.languages == tuple(LANGUAGE_SYLLABLES)
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_stratified_sample_is_bounded_and_keeps_rare_classes(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 7, 'rare', 'common') AS label")
    sample = stratified_sample(df, "label", "id", max_rows=200).collect()
    assert 70 < len(sample) <= 200
    assert [row.weight for row in sample if row.label == "rare"] == [1] * 7


def test_held_out_accuracy_on_shared_documents(spark):
    labels = {
        document["doc_id"]: document["lang"] for document in load_shared_documents()
    }
    rows = queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
