"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from clickledger.storage import resolve_hadoop_path, publish_table

_CHECKPOINTED: WeakSet[DataFrame] = WeakSet()
# Directories created by ``settle_sized`` in this run, keyed by table. Only these are ever deleted.
_OWNED_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMP_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not shared_dir and not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="clickledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse across plan branches, unless it is already materialized."""
    get_checkpoint_dir(df.sparkSession)
    return df if df in _CHECKPOINTED else mark_materialized(df.checkpoint())


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as a cheap view of materialized data so that it is not checkpointed again."""
    _CHECKPOINTED.add(df)
    return df


def settle_sized(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so Spark knows its actual size. A checkpoint keeps the plan's estimate.

    Use this for a DataFrame that is joined to skewed data. Spark broadcasts it only if it is small, and otherwise plans
    two plain shuffles, the only join shape in which adaptive query execution (AQE) splits a hot key. Also use it for
    iterative self-joins, where size estimates are squared on each iteration until planning takes longer than the job.
    """
    path = new_scratch_path(df.sparkSession, "table")
    table = publish_table(df, path)
    _OWNED_CHECKPOINT_DIRS[table] = path
    _TEMP_TABLES.get([]).append(table)
    return table


def release_checkpoints(*tables: DataFrame | None) -> None:
    """Delete the files of ``settle_sized`` tables that will not be read again. Other arguments are ignored."""
    for table in tables:
        if table is not None and (path := _OWNED_CHECKPOINT_DIRS.pop(table, None)):
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables created by ``settle_sized`` within the block and delete them on exit."""
    token = _TEMP_TABLES.set(tables := [])
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)
        release_checkpoints(*tables)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics over it.

    ``DataFrame.observe`` would avoid the second read, but it waits for a listener event that a busy cluster may
    drop, and in Spark 4.1 it leaves the session unable to apply fitted ML models.
    """
    materialized = materialize(df)
    [metrics_row] = materialized.selectExpr(
        *(f"{expr} AS {name}" for name, expr in metrics.items())
    ).collect()
    return materialized, metrics_row.asDict()


def materialize_with_count(
    df: DataFrame, condition: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``condition`` if given."""
    materialized = materialize(df)
    return (
        materialized,
        (materialized.filter(condition) if condition else materialized).count(),
    )
