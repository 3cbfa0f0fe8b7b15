"""List input files and read their headers on the executors.

Spark's scan skips names starting with ``.`` or ``_``, cannot open names with a colon, and infers compression from the
extension. Affected files are copied to a staging path with a safe name. All others are read in place.
"""

import io
import re
import shutil
import uuid
from collections.abc import Iterator
from datetime import UTC
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from clickledger.functions import tsv
from clickledger.plans.checkpoints import new_scratch_path
from clickledger.session import get_shuffle_partitions
from clickledger.storage import resolve_arrow_path

# Magic bytes of each compression codec, keyed by the extension Spark uses to select it.
_CODEC_SIGNATURES = {
    ".gz": rb"\x1f\x8b",
    ".bz2": rb"BZh[1-9]1AY&SY",
    ".zst": rb"\x28\xb5\x2f\xfd",
}
_CODEC_EXTENSION = re.compile(r"(?i)(\.(gz|gzip|bz2|zst|zstd|deflate|snappy|lz4))?\Z")
_UNSUPPORTED_PATH_PATTERN = re.compile(r":|/[._][^/]*\Z|\._COPYING_\Z")
# Non-data files left by Hadoop's writers: success markers, checksums and uncommitted output.
_METADATA_PATH_PATTERN = re.compile(r"(^|/)(_SUCCESS\Z|\.[^/]*\.crc\Z|_temporary/)")

_INSPECTION_SCHEMA = pa.schema(
    {
        "header_line": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "location": pa.string(),
    }
)


def list_files(entries: DataFrame, root: str) -> DataFrame:
    """Return the ``object_key`` of every file at or under each entry's ``object_key``, relative to ``root``.

    An entry's immediate subdirectories are listed in parallel.
    """
    children = entries.mapInArrow(
        partial(_list_file_batches, root=root, recursive=False), "object_key STRING"
    )
    repartitioned_df = children.repartition(get_shuffle_partitions(entries))
    return repartitioned_df.mapInArrow(
        partial(_list_file_batches, root=root, recursive=True), "object_key STRING"
    )


def inspect_files(files: DataFrame, root: str, isolate: bool = False) -> DataFrame:
    """Add ``header_line``, ``delivered_at`` and the ``location`` to scan to ``(object_key, multiline)`` rows.

    Only the first record of each file is read. Keys are treated literally, and those with no matching file under
    ``root`` are dropped. Unreadable files get a null header.

    Args:
        isolate: Isolate failures per file. Keys that cause a storage error are treated as missing, and compressed
            files are fully decompressed to detect corruption.
    """
    staging_dir = new_scratch_path(files.sparkSession, "copies")

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, flags = (
                batch["object_key"].to_pylist(),
                batch["multiline"].to_pylist(),
            )
            metadata = [
                _inspect_file(root, key, multiline, isolate, staging_dir)
                for key, multiline in zip(keys, flags)
            ]
            columns = (
                batch.columns
                + pa.RecordBatch.from_pylist(metadata, _INSPECTION_SCHEMA).columns
            )
            yield pa.record_batch(
                columns, names=batch.column_names + _INSPECTION_SCHEMA.names
            )

    schema = f"{files.schema.toDDL()}, header_line STRING, delivered_at TIMESTAMP_NTZ, location STRING"
    return (
        files.repartition(get_shuffle_partitions(files))
        .mapInArrow(inspect_partition, schema)
        .filter("delivered_at IS NOT NULL")
    )


def _list_file_batches(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(root.rstrip("/") + "/")
    for key in (key for batch in batches for key in batch["object_key"].to_pylist()):
        entries = [file_system.get_file_info(base_path + key)]
        if entries[0].type == fs.FileType.Directory:
            entries = file_system.get_file_info(
                fs.FileSelector(base_path + key, recursive=recursive)
            )
        keys = (
            entry.path.removeprefix(base_path)
            for entry in entries
            if entry.is_file or not recursive
        )
        for key_batch in batched(
            (key for key in keys if not _METADATA_PATH_PATTERN.search(key)), 10_000
        ):
            yield pa.record_batch({"object_key": pa.array(key_batch)})


def _inspect_file(
    root: str, key: str, multiline: bool, isolate: bool, staging_dir: str
) -> dict:
    metadata = {}
    if {"", ".", ".."} & set(key.split("/")):
        return metadata
    location = f"{root.rstrip('/')}/{key}"
    file_system, path = resolve_arrow_path(location)
    try:
        file_info = file_system.get_file_info(path)
        if not file_info.is_file:
            return metadata
        metadata["delivered_at"] = file_info.mtime.astimezone(UTC).replace(tzinfo=None)
        extension, header = _read_header(file_system, path, multiline, isolate)
    except (OSError, pa.ArrowInvalid):
        if metadata or isolate:
            return metadata
        raise
    if (
        _UNSUPPORTED_PATH_PATTERN.search(path)
        or _CODEC_EXTENSION.search(path)[0] != extension
    ):
        location = f"{staging_dir}/{uuid.uuid4().hex}{extension}"
        _copy_file(file_system, path, location)
    return {**metadata, "header_line": header, "location": location}


def _read_header(
    file_system: fs.FileSystem, path: str, multiline: bool, isolate: bool
) -> tuple[str, str | None]:
    """Return the compression extension detected from the file's magic bytes, and its header record."""
    with file_system.open_input_stream(path, compression=None) as stream:
        magic_bytes = stream.read(10)
    extension = next(
        (
            ext
            for ext, signature in _CODEC_SIGNATURES.items()
            if re.match(signature, magic_bytes)
        ),
        "",
    )
    codec = pa.Codec.detect(extension).name if extension else None
    with io.TextIOWrapper(
        file_system.open_input_stream(path, codec), "utf-8-sig", "replace", newline=""
    ) as reader:
        header = reader.readline()
        while (
            multiline
            and re.match(tsv.UNCLOSED_QUOTE_PATTERN, header)
            and (line := reader.readline())
        ):
            header += line
        while isolate and codec and reader.buffer.read(1 << 20):
            pass
    return extension, header.rstrip("\r\n") if header else None


def _copy_file(source_fs: fs.FileSystem, path: str, target: str) -> None:
    target_fs, target_path = resolve_arrow_path(target)
    target_fs.create_dir(target_path.rpartition("/")[0])
    with source_fs.open_input_stream(path, None) as src, target_fs.open_output_stream(
        target_path, None
    ) as dst:
        shutil.copyfileobj(src, dst, 1 << 20)
