"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.sql import literal
from clickledger.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    near_dedup,
    packing,
    passages,
    secret_scan,
    toxicity,
)
from clickledger.llm.arrays import RaggedArray
from clickledger.llm.batches import Columns
from clickledger.sources.tables import read_table

# Predicates for the holdout sets, which are excluded from training so that model accuracy can be measured.
LANGUAGE_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
TOXICITY_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
    FROM documents
)
WINDOW copies AS (PARTITION BY normalised)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' matches.

    A span covers the full match, so an assignment's span starts at the key name. Spans are sorted by start, then rule.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rank_expr = f"array_position(array({', '.join(literal(rule.kind) for rule in secret_scan.RULES)}), s.kind)"

    def format_spans(secrets_expr: str) -> str:
        matches_expr = f"sort_array(transform({secrets_expr}, s -> struct(s.match_start, {rank_expr} AS rank, s.kind, s.end)))"
        return f"array_join(transform({matches_expr}, m -> concat_ws(':', m.kind, m.match_start, m.end)), ',')"

    base_secrets_expr = (
        f"filter(secrets, s -> s.kind IN ({', '.join(map(literal, base_kinds))}))"
    )
    return secret_scan.find_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = {literal(kind)}))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(base_secrets_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    predictions = language.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a minimum similarity of 0.8."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    tokenizer = bpe.Tokenizer.from_ranks()
    id_strings = RaggedArray.of_bytes(
        pa.array([f"{token} " for token in range(tokenizer.size)])
    )

    def compute_digests(ids: RaggedArray, decoded: pa.Array) -> Columns:
        return {
            "n_tokens": ids.sizes,
            "ids_sha256": [
                hashlib.sha256(joined_ids[:-1]).hexdigest()
                for joined_ids in ids.spelled_out(id_strings)
            ],
            "decoded_sha256": [
                hashlib.sha256(data).hexdigest()
                for data in RaggedArray.of_bytes(decoded)
            ],
        }

    summary = bpe.TokenSummary(
        compute_digests, "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    )
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer, packed=True),
        tokenizer,
        summary,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words shared across documents and remove them from all but the first document."""
    return passages.repeated_passages(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and find its toxic passages with a model trained without the 20% ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    )
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "passages",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to positions in training sequences of 512 to 8,192 tokens."""
    return packing.pack_sequences(
        bpe.count_tokens(read_documents(spark, data_dir), bpe.Tokenizer.from_ranks())
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document names or quotes, with their positions."""
    return licenses.find_licenses(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )
