"""Helpers for selecting, keying, filtering, updating and sampling documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, when

from clickledger.functions.sql import exprs

# Composite key that identifies a row even if ids are null or duplicated. Rows with the same id and text share a key.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', text_hash)"


def to_valid_utf8(column: str) -> str:
    """Return a SQL expression that converts a column to valid UTF-8, replacing nulls with empty strings."""
    return f"make_valid_utf8(coalesce(CAST({column} AS STRING), ''))"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` as BIGINT, ``text`` as non-null valid UTF-8, and any extra SQL expressions."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{to_valid_utf8('text')} AS text",
        *extra_exprs,
    )


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``text_hash`` column required by ``ROW_KEY``."""
    return select_texts(docs, "xxhash64(text) AS text_hash")


def hint_large_side(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that scales with the corpus, so sample and full runs use the same plan."""
    return df.hint("merge")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return all columns of the documents marked as kept in ``decisions_df`` (``doc_id``, ``text_hash``, ``kept``).

    Rows with the same id and text are deduplicated, using a hash of the whole row as the tiebreaker. The documents
    are shuffled once, on a key that is not skewed by heavily duplicated texts.
    """
    join_keys = ["unnamed", "id", "text_hash"]
    id_exprs = [
        "doc_id IS NULL AS unnamed",
        "coalesce(CAST(doc_id AS BIGINT), 0) AS id",
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(join_keys)} ORDER BY xxhash64(string(document))) AS copy"
    return (
        docs.selectExpr(
            *id_exprs, "xxhash64(text) AS text_hash", "struct(*) AS document"
        )
        .join(
            decisions_df.filter("kept").selectExpr(*id_exprs, "text_hash"),
            join_keys,
            "left_semi",
        )
        .selectExpr("document", row_number_expr)
        .filter("copy = 1")
        .select("document.*")
    )


def update_texts(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` wherever ``new_text`` is not null, and update ``n_chars`` to match if that column exists."""
    staged_df = docs.select(*exprs("struct(*) AS document"), new_text.alias("changed"))
    updated_doc = col("document").withField("text", col("changed"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("changed").cast(docs.schema["n_chars"].dataType)
        )
    return staged_df.select(
        when(col("changed").isNull(), col("document"))
        .otherwise(updated_doc)
        .alias("row")
    ).select("row.*")


def stratified_sample(
    df: DataFrame, label_col: str, sampling_key: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct training rows, with an equal quota for each class in ``label_col``.

    Classes smaller than the quota are not downsampled. The ``weight`` column holds the inverse sampling probability.

    Args:
        sampling_key: A SQL expression that is hashed to select rows, making the sample deterministic across runs.
    """
    class_counts_df = df.groupBy(label_col).count().limit(max_rows + 1)
    class_counts = class_counts_df.toArrow()
    if len(class_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than the {max_rows} rows that training may use"
        )
    rows_per_class = max_rows // max(1, len(class_counts))
    weights_df = df.sparkSession.createDataFrame(
        class_counts, class_counts_df.schema
    ).selectExpr(label_col, f"greatest(1D, count / {rows_per_class}) AS weight")
    sampling_score = f"(xxhash64({sampling_key}) / pow(2, 64) + 0.5) * weight"
    return (
        df.join(broadcast(weights_df), label_col)
        .filter(f"{sampling_score} <= 1")
        .distinct()
        .orderBy(*exprs(sampling_score), label_col)
        .limit(max_rows)
    )
