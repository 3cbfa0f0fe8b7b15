"""Text file writer with exact control over file names and contents.

Spark's writers cannot set a file name or omit the trailing newline, so tasks stream the sorted text directly to
storage. Files are written in parallel and are never fully buffered in memory.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickledger.plans.checkpoints import materialize
from clickledger.storage import qualify_path, resolve_arrow_path


def write_named_files(
    fragments: DataFrame, root: str, strict: bool = True
) -> DataFrame:
    """Write or overwrite one UTF-8 file per ``path`` under ``root``, concatenating ``text`` in ``place`` order.

    Args:
        strict: Raise on a write error instead of continuing with the remaining files.

    Returns:
        The ``path`` and ``write_error`` of each file that could not be written.
    """
    root = qualify_path(fragments.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
            try:
                _write_file_atomically(f"{root}/{path}", map(itemgetter(1), chunks))
            except (OSError, pa.ArrowInvalid) as error:
                if strict:
                    raise
                yield pa.record_batch({"path": [path], "write_error": [str(error)]})

    sorted_df = (
        fragments.repartition("path")
        .sortWithinPartitions("path", "place")
        .select("path", "text")
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, "path STRING, write_error STRING")
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and concatenated text of each run of consecutive rows with the same path."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        texts = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"].cast(pa.binary())
        )
        yield from zip(
            runs.values.to_pylist(),
            (text.as_buffer() for text in pc.binary_join(texts, b"")),
        )


def _write_file_atomically(target: str, chunks: Iterable[pa.Buffer]) -> None:
    """Write to a hidden temporary file and rename it, so a failed or retried task never exposes a partial file."""
    file_system, path = resolve_arrow_path(target)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, path)
    except OSError:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
