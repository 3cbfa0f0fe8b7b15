"""Apply NumPy and Arrow functions to a DataFrame in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from tempfile import SpooledTemporaryFile
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from clickledger.llm.arrays import sizes_to_bounds, run_bounds
from clickledger.llm.documents import to_valid_utf8

# Processing needs tens of bytes of memory per byte of text. At this size, the working set fits in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
_ROW_BYTES = 256
# Above this size, a task's buffered results spill from memory to its own temporary file.
_MAX_BUFFER_BYTES = 16 << 20

Columns = Mapping[str, Any]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    skip_repeats: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` of text each. Longer rows are not split.

    ``func`` returns a mapping of column names to values. Columns in ``schema`` that it omits are passed through
    from the input.

    Args:
        skip_repeats: Non-null integer key columns to deduplicate on. Only the first of consecutive rows with the same
            key is kept. After a merge join, this removes duplicates within each partition without a shuffle.
    """
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            _drop_consecutive_duplicates(batches, skip_repeats)
            if skip_repeats
            else batches
        ):
            for start, end in _slice_ranges(batch.columns, slice_bytes):
                batch_slice = batch[start:end]
                yield _to_record_batch(func(batch_slice), batch_slice, arrow_schema)

    return df.mapInArrow(
        lambda batches: _buffer_results(apply(batches), arrow_schema), schema
    )


def map_text_column(func: Callable[[pa.Array], Any], return_type: DataType) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF. Other columns stay in the JVM."""
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _slice_ranges([texts], SLICE_BYTES):
                yield _to_arrow_array(func(texts[start:end]), arrow_type)

    return arrow_udf(apply, return_type)(expr(to_valid_utf8("text")))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group boundary offsets.

    ``df`` must be partitioned and sorted by the non-null integer ``keys``, and the caller must limit the group
    size. Unlike ``applyInArrow``, this avoids a JVM round trip per group, which is costly for many small groups.
    """
    arrow_schema = _arrow_schema(schema)

    def get_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            bounds = get_group_bounds(batch)[:-1]
            complete_groups = batch[: bounds[-1]]
            pending = [batch[bounds[-1] :]]
            if len(complete_groups):
                yield _to_record_batch(
                    func(complete_groups, bounds), complete_groups, arrow_schema
                )
        for batch in pending:
            yield _to_record_batch(
                func(batch, get_group_bounds(batch)), batch, arrow_schema
            )

    return df.mapInArrow(
        lambda batches: _buffer_results(apply(batches), arrow_schema), schema
    )


def _buffer_results(
    results: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's results and yield them only after all of its input has been consumed.

    A Python worker does not read while it writes. Writing large results while the JVM is still sending input fills
    the socket buffers in both directions, and a dropped TCP packet in that state can hang the connection indefinitely.
    """
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        with pa.ipc.new_stream(buffer, schema) as writer:
            for batch in results:
                writer.write_batch(batch)
        buffer.seek(0)
        yield from pa.ipc.open_stream(buffer)


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        run_starts = run_bounds(*key_columns)[:-1]
        if [column[0] for column in key_columns] == previous_key:
            run_starts = run_starts[1:]
        previous_key = [column[-1] for column in key_columns]
        if len(run_starts):
            yield batch if len(run_starts) == len(batch) else batch.take(run_starts)


def _slice_ranges(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[tuple[int, int]]:
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += column.value_lengths().fill_null(0).to_numpy()
    return pairwise(run_bounds(sizes_to_bounds(row_sizes)[:-1] // slice_bytes).tolist())


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(
    columns: Columns, input_batch: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(
            (columns if field.name in columns else input_batch)[field.name], field.type
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
