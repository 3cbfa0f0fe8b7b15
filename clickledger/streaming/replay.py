"""Backfill an incremental or streaming job by replaying a stored table in ordered chunks."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs, literal
from clickledger.storage import escape_glob
from clickledger.streaming.job import StreamJob

_SAMPLE_SIZE = 1024


def split_into_ranges(
    df: DataFrame, *sort_cols: str, parts: int = 3
) -> Iterator[DataFrame]:
    """Split ``df`` into ascending ranges of the non-null ``sort_cols``, each with a similar number of distinct keys."""
    columns = ", ".join(sort_cols)
    types = dict(df.dtypes)
    string_fields = ", ".join(f"{name}: STRING" for name in sort_cols)
    [[sample]] = (
        df.groupBy(*exprs(f"pmod(hash({columns}), {_SAMPLE_SIZE})"))
        .agg(*exprs(f"min_by(struct({columns}), xxhash64({columns})) AS drawn"))
        .selectExpr(
            f"CAST(sort_array(collect_list(drawn)) AS ARRAY<STRUCT<{string_fields}>>)"
        )
        .collect()
    )
    lower_predicate = "true"
    for split_index in sorted({len(sample) * i // parts for i in range(parts)} - {0}):
        # Compare column by column so that the predicate is pushed down to the scan.
        upper_predicate = "false"
        for name in reversed(sort_cols):
            bound = f"CAST({literal(sample[split_index][name])} AS {types[name]})"
            upper_predicate = (
                f"({name} < {bound} OR {name} = {bound} AND {upper_predicate})"
            )
        yield df.filter(f"{lower_predicate} AND {upper_predicate}")
        lower_predicate = f"NOT {upper_predicate}"
    yield df.filter(lower_predicate)


def replay(job: StreamJob, df: DataFrame, *sort_cols: str, parts: int = 3) -> None:
    """Write each chunk to a new job's landing directory and process it, stopping and resuming the job between chunks.

    A stateful streaming job pins the session's ``spark.sql.shuffle.partitions`` in its checkpoint, so size that
    setting for future traffic, not for the backfill.
    """
    landing_dir = f"{job.folder}/landing"
    for i, chunk in enumerate(split_into_ranges(df, *sort_cols, parts=parts)):
        chunk.write.parquet(landing_dir, mode="append" if i else "errorifexists")
        job.start(
            df.sparkSession.readStream.schema(df.schema).parquet(
                escape_glob(landing_dir)
            )
        ).awaitTermination()
