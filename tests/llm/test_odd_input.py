"""Test all operators against nulls, very large texts, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest

from clickledger.llm import bpe
from clickledger.llm.exact_dedup import exact_duplicates
from clickledger.llm.language import identify_languages, train_language_model
from clickledger.llm.licenses import find_licenses
from clickledger.llm.near_dedup import near_duplicates
from clickledger.llm.packing import pack_sequences
from clickledger.llm.passages import repeated_passages
from clickledger.llm.secret_scan import find_secrets
from clickledger.llm.spot_signatures import with_fingerprints
from clickledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.support import get_physical_plan


def toxicity(docs_df):
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic", "1 AS weight")
    return score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))


ROW_WISE_OPERATORS = {
    "secrets": find_secrets,
    "languages": lambda df: identify_languages(df, train_language_model(df, steps=5)),
    "tokens": lambda df: bpe.encode(df, bpe.Tokenizer.from_ranks()),
    "toxicity": toxicity,
    "licenses": find_licenses,
    "fingerprints": with_fingerprints,
}
OPERATORS = {
    **ROW_WISE_OPERATORS,
    "exact_duplicates": exact_duplicates,
    "near_duplicates": near_duplicates,
    "passages": repeated_passages,
    "packing": lambda df: pack_sequences(
        bpe.count_tokens(df, bpe.Tokenizer.from_ranks())
    ).filter("token_start = 0"),
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('odd')}/documents.parquet"
    make_edge_case_corpus(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row_and_handles_empty_input(odd, name):
    result_df = OPERATORS[name](odd)
    empty_df = OPERATORS[name](odd.limit(0))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    assert name not in ROW_WISE_OPERATORS or "Exchange" not in get_physical_plan(
        result_df
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The password is a dummy value.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(x'FF'), 'password=madeup1') AS text"
    )
    assert find_secrets(docs_df).first().secrets == [("assign", 10, 17, 1)]
