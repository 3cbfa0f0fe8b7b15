"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "po", "ri", "su", "ta", "ve", "zo"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "document",
        "copy",
        "changed",
        "row",
        "kept",
        "score",
        "weight",
        "count",
        "toxic",
        "text_hash",
    ),
    *(
        "node",
        "digest",
        "size",
        "ids",
        "n_tokens",
        "secrets",
        "matches",
        "fingerprint",
        "odd name",
        "a.b",
    ),
)


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return the text with randomly chosen words replaced, deleted or duplicated."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(10**6)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def load_shared_documents(scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/documents.parquet").to_pylist()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "?! 123"),
    (5, "word"),
    (6, generate_text("twice", 80)),
    (6, generate_text("twice", 80)),
    (7, generate_text("one", 70)),
    (7, generate_text("other", 70)),
    (None, generate_text("unnamed", 60)),
    (None, None),
    (-(2**63), "Ünï\x00cödé 日本語 😀 İß"),
    (2**63 - 1, generate_text("long", 60_000)),
    (8, "x" * 20_000),
    (9, "la " * 5_000),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from ``EDGE_CASE_ROWS`` with nulls in every standard column, plus conflicting column names."""
    extra_columns = (
        f"{index} AS `{name}`" for index, name in enumerate(CONFLICTING_COLUMNS)
    )
    return corpus(spark, EDGE_CASE_ROWS).selectExpr(
        "*",
        "IF(doc_id > 5, 'xx', NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
        *extra_columns,
    )
