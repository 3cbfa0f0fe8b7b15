"""Plain Parquet tables written incrementally by batch ID.

Each batch is written to its own directory and is committed once Spark's ``_SUCCESS`` marker exists. On replay, a
committed batch is skipped and a partial one is overwritten, which gives exactly-once semantics.
Reading with ``before`` returns the table state prior to that batch, so the batch can be reprocessed idempotently.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from clickledger.functions.sql import derive, exprs
from clickledger.storage import escape_glob, expand_glob

_CHANGES_PER_SNAPSHOT = 16
_BUCKETS = 4096
# Broadcast up to this many lookup keys, as 8-byte hashes, to filter the stored rows without shuffling them.
_MAX_BROADCAST_KEYS = 4_000_000


class AppendTable:
    """An append-only table that stores each batch under ``path/batch=<id>``.

    Without a ``schema``, the table uses the columns of the written data and has none before the first write.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        fields = StructType.fromDDL(schema) if schema else []
        self.types = {field.name: field.dataType.simpleString() for field in fields}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = expand_glob(self.spark, f"{escape_glob(self.path)}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, df: DataFrame, batch_id: int, replace: bool = False) -> None:
        """Write a batch, cast to the table schema if any. Skip it if already committed, unless ``replace`` is set."""
        batch_dir = f"{self.path}/batch={batch_id}"
        if replace or not expand_glob(self.spark, f"{escape_glob(batch_dir)}/_SUCCESS"):
            typed_df = df.selectExpr(
                [
                    f"CAST({name} AS {dtype}) AS {name}"
                    for name, dtype in self.types.items()
                ]
                or "*"
            )
            writer = typed_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(batch_dir, "overwrite", self.partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch, for state that each batch rewrites in full."""
        return self.read_batches(self.batches(before)[-1:]).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        if not batch_ids:
            null_columns = "".join(
                f"CAST(NULL AS {dtype}) AS {name}, "
                for name, dtype in self.types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} 0L AS batch LIMIT 0")
        batch_dirs = [
            f"{escape_glob(self.path)}/batch={batch_id}" for batch_id in batch_ids
        ]
        schema = self.schema and f"{self.schema}, batch BIGINT"
        return self.spark.read.load(batch_dirs, "parquet", schema, basePath=self.path)


class BucketedTable(AppendTable):
    """An ``AppendTable`` whose files are sorted by a hash ``bucket`` of the key columns to speed up lookups."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, bucket BIGINT")
        self.keys = list(keys)
        self._hash = f"xxhash64({', '.join(f'CAST({key} AS {self.types[key]})' for key in keys)})"

    def write(self, df: DataFrame, batch_id: int, replace: bool = False) -> None:
        bucketed_df = derive(df, bucket=f"pmod({self._hash}, {_BUCKETS})")
        super().write(bucketed_df.sortWithinPartitions("bucket"), batch_id, replace)

    def lookup(
        self, lookup_keys: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``, from ``among`` if given or else from the whole table.

        Parquet page indexes let the scan skip other buckets. Unless there are millions of lookup keys, the remaining
        rows are prefiltered with a broadcast semi join on the key hashes, so only matching rows are shuffled.
        """
        key_hashes = lookup_keys.selectExpr(f"{self._hash} AS _hash")
        bucket_counts = dict(
            key_hashes.groupBy(*exprs(f"pmod(_hash, {_BUCKETS})")).count().collect()
        )
        df = self.read() if among is None else among
        if len(bucket_counts) < _BUCKETS / 8:
            df = df.filter(
                f"bucket IN ({', '.join(map(str, bucket_counts)) or 'NULL'})"
            )
        if sum(bucket_counts.values()) <= _MAX_BROADCAST_KEYS:
            df = df.join(
                broadcast(key_hashes), exprs(f"{self._hash} = _hash"), "left_semi"
            )
        return df.join(lookup_keys, self.keys, "left_semi")


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows, and reads take the latest version of each key. Periodically a batch
    writes a full snapshot instead, which bounds the merge cost. Nothing is deleted: directories older than the
    second-latest snapshot are never read again and can be left to storage lifecycle rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        changes_per_snapshot: int = _CHANGES_PER_SNAPSHOT,
    ) -> None:
        self.keys = list(keys)
        self._changes = BucketedTable(spark, f"{path}/changes", schema, keys)
        self._snapshots = BucketedTable(spark, f"{path}/snapshots", schema, keys)
        self._changes_per_snapshot = changes_per_snapshot

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(before))

    def lookup(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``lookup_keys``, which should not contain duplicates."""
        return self._newest(
            self._changes.lookup(lookup_keys, among=self._versions(before))
        )

    def upsert(self, df: DataFrame, batch_id: int, replace: bool = False) -> None:
        """Upsert a batch, which must have one row per key. See ``AppendTable.write`` for ``replace``."""
        _, change_ids = self._live_batches(batch_id)
        if len(change_ids) < self._changes_per_snapshot:
            self._changes.write(df, batch_id, replace)
        else:
            updates = derive(df, bucket="NULL").selectExpr(
                *self._changes.types, f"{batch_id}L AS batch"
            )
            self._snapshots.write(
                self._newest(self._versions(batch_id).unionByName(updates)),
                batch_id,
                replace,
            )

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch."""
        snapshot_ids, change_ids = self._live_batches(None)
        return max(snapshot_ids + change_ids, default=-1) + 1

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            b
            for b in self._changes.batches(before)
            if not snapshot_ids or b > snapshot_ids[0]
        ]

    def _versions(self, before: int | None) -> DataFrame:
        snapshot_ids, change_ids = self._live_batches(before)
        versions = self._changes.read_batches(change_ids)
        return (
            versions.unionByName(self._snapshots.read_batches(snapshot_ids))
            if snapshot_ids
            else versions
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
        return (
            versions.selectExpr("*", f"{rank_expr} AS _age")
            .filter("_age = 1")
            .drop("_age", "batch", "bucket")
        )
