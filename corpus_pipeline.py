"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All but the last return the retained documents with all input columns, regardless of their names. Every stage accepts
an empty table. Null and empty texts are non-toxic, count as duplicates of each other, and use no space in a sequence.
"""

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm import bpe, exact_dedup, near_dedup, packing, secret_scan, toxicity
from clickledger.plans.checkpoints import new_scratch_path
from clickledger.sources.tables import read_table
from clickledger.storage import publish_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic."""
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep a single row with the largest id per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts with a five-word shingle similarity of 0.8 or more and keep the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's BPE tokens into training sequences, returning one row per document segment."""
    return packing.pack_sequences(bpe.count_tokens(docs, bpe.Tokenizer.from_ranks()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to a new Parquet table, ``<output_dir>/<name>``, which the next stage reads.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
