"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a prefix of its SHA-256 digest. A directory maps the leading bits of a key to a bucket; the directory
doubles and overfull buckets split until every bucket fits in a page. Entries are range-partitioned by key, and each
task resolves hash collisions by chaining, comparing texts byte for byte. The output of these tasks is the index.

Splitting a bucket cannot separate duplicates of one text. They are pre-aggregated before the shuffle, and a bucket that
is still overfull is salted across overflow pages, whose entries are matched on their text when the index is read.

A text with a unique key is never compared. Unless the index will be extended later, its entry therefore stores only
the digest, which avoids shuffling and rewriting most of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clickledger.functions.sql import exprs
from clickledger.llm.arrays import sizes_to_bounds
from clickledger.llm.batches import Columns, map_groups, map_slices
from clickledger.llm.documents import (
    ROW_KEY,
    filter_kept_documents,
    select_texts_with_hash,
)
from clickledger.plans.checkpoints import (
    release_checkpoints,
    new_scratch_path,
    settle_sized,
)
from clickledger.session import get_shuffle_partitions
from clickledger.storage import escape_glob, publish_table

KEY_BITS = 63
# Caps the directory, which is sent to every task, at 4 million slots. With full pages that is 280 TB of text.
MAX_DEPTH = 22
MAX_PAGE_BYTES = 64 << 20

_MIN_PAGE_BYTES = 16 << 10
# Per-document page overhead on top of the text size, so that duplicates of a tiny text also fill pages.
_MEMBER_BYTES = 64
# Maximum number of overflow pages across which one task spreads the duplicates of a text.
_PAGES_PER_TASK = 8
_SLICE_BYTES = 16 << 20
_DIGEST_SLICE_BYTES = 2 << 20
# Caps the broadcast Bloom filter of candidate duplicates at a million 64-bit words.
_FILTER_DEPTH = 20
_MEMBERS_FIELD = "members ARRAY<STRUCT<doc_id: BIGINT, text_hash: BIGINT>>"
_ENTRY_SCHEMA = f"page BIGINT, overflows BOOLEAN, key BIGINT, text STRING, sha256 BINARY, {_MEMBERS_FIELD}"


@dataclass(frozen=True)
class Directory:
    """Maps each of the ``2 ** depth`` key prefixes to its bucket's first page and page count."""

    first_pages: np.ndarray
    page_counts: np.ndarray

    @classmethod
    def grown(cls, prefix_bytes: np.ndarray, page_bytes: int) -> Directory:
        """Double a one-slot directory until no bucket is overfull or it has one slot per entry of ``prefix_bytes``.

        Args:
            prefix_bytes: Histogram of total bytes by fixed-length key prefix.
        """
        is_bucket_start = np.ones(1, bool)
        bucket_bytes = prefix_bytes.sum(keepdims=True)
        while (overfull := bucket_bytes > page_bytes).any() and len(overfull) < len(
            prefix_bytes
        ):
            split_bytes = prefix_bytes.reshape(2 * len(overfull), -1).sum(axis=1)
            is_bucket_start = np.column_stack([is_bucket_start, overfull]).ravel()
            bucket_bytes = np.where(
                overfull.repeat(2), split_bytes, bucket_bytes.repeat(2)
            )
        page_counts = np.maximum(1, -(-bucket_bytes // page_bytes))
        first_pages = np.cumsum(page_counts * is_bucket_start) - page_counts
        return cls(first_pages.astype(np.int32), page_counts.astype(np.int32))

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.first_pages).bit_length() - 1

    @property
    def pages(self) -> int:
        """The total page count. Pages are numbered in key order."""
        return int(self.first_pages[-1] + self.page_counts[-1])

    def locate(
        self, keys: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's page and whether its bucket overflows. The salt selects among a bucket's pages."""
        slots = keys >> (KEY_BITS - self.depth)
        return (
            self.first_pages[slots] + salts % self.page_counts[slots],
            self.page_counts[slots] > 1,
        )


def write_index(
    docs: DataFrame,
    folder: str,
    base: DataFrame | None = None,
    page_bytes: int | None = None,
    key_bits: int = KEY_BITS,
    all_texts: bool = True,
) -> DataFrame:
    """Build an index of the ASCII-lowercased texts, write it to a new folder and return it.

    The index has one entry per distinct text per page: ``page``, ``overflows``, ``key``, ``link`` (the position in the
    key's collision chain), ``text``, ``sha256`` and ``members`` (the rows with that text). Each file holds one sorted
    range of pages. The documents are read twice, first to size the directory, and the indexed texts are shuffled once.

    Args:
        base: An existing index to extend. It is not modified, and its source documents are not needed.
        page_bytes: The bucket capacity. Defaults to about four pages per shuffle partition, each of up to 64 MB.
        key_bits: The number of key bits to use. Fewer bits give longer collision chains but never change the result.
        all_texts: Store every text, as required of a later ``base``. Otherwise ``text`` may be null for unique keys.
    """
    return _index(
        docs,
        lambda entries: publish_table(entries, folder),
        base,
        page_bytes,
        key_bits,
        all_texts,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by ``write_index``."""
    return spark.read.parquet(escape_glob(folder))


def find_duplicates_in_index(index: DataFrame) -> DataFrame:
    """Compute the result of ``exact_duplicates`` from an index. Only entries on overflow pages are shuffled."""
    join_keys = ["page", "key", "link"]
    text_window = "OVER (PARTITION BY key, text)"
    # Spark may re-evaluate ``best`` for each exploded member, so sort up front to avoid scanning the array each time.
    index = index.selectExpr(
        "* EXCEPT (members)", "sort_array(members, false) AS members"
    )
    entries = index.selectExpr(
        "*", "members[0] AS best", "bigint(size(members)) AS copies"
    )
    single_page_df = entries.filter("NOT overflows").selectExpr(
        "sha256", "members", "best", "copies", "true AS holds_best"
    )
    stats_df = entries.filter("overflows").selectExpr(
        *join_keys,
        f"max(best) {text_window} AS best",
        f"sum(copies) {text_window} AS copies",
        f"page = max_by(page, struct(best, page)) {text_window} AS holds_best",
    )
    overflow_df = (
        index.filter("overflows")
        .select(*join_keys, "sha256", "members")
        .join(stats_df, join_keys)
        .drop(*join_keys)
    )
    return (
        single_page_df.unionByName(overflow_df)
        .selectExpr("* EXCEPT (members)", "posexplode_outer(members) AS (rank, member)")
        .selectExpr(
            "member.doc_id",
            "best.doc_id AS keep_id",
            "copies AS group_size",
            "holds_best AND rank = 0 AS kept",
            "lower(hex(sha256)) AS text_sha256",
            "member.text_hash",
        )
    )


def exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Group rows whose texts are identical after ASCII lowercasing, and mark the largest id in each group as kept.

    Null texts are treated as empty. A null id ranks below all others. Repeated rows count as duplicates, and exactly
    one row per group is ``kept``.

    Args:
        folder: Where to write the index with all texts, so that it can be extended. By default the index is written to
            the shared checkpoint folder and stores only the texts that had to be compared.

    Returns:
        One row per input row: ``doc_id``, ``keep_id`` (the id of the kept row), ``group_size``, ``kept``, the
        normalised text's ``text_sha256``, and ``text_hash``, which distinguishes rows with the same id.
    """
    index = write_index(
        docs,
        folder or new_scratch_path(docs.sparkSession, "text-index"),
        all_texts=bool(folder),
    )
    return find_duplicates_in_index(index)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, unchanged. The temporary index is deleted after use."""
    index = _index(docs, settle_sized)
    keep_flags = settle_sized(
        find_duplicates_in_index(index).select("doc_id", "text_hash", "kept")
    )
    release_checkpoints(index)
    return filter_kept_documents(docs, keep_flags)


def _index(
    docs: DataFrame,
    persist_fn: Callable[[DataFrame], DataFrame],
    base: DataFrame | None = None,
    page_bytes: int | None = None,
    key_bits: int = KEY_BITS,
    all_texts: bool = False,
) -> DataFrame:
    texts = select_texts_with_hash(docs).selectExpr(
        "text", f"array({ROW_KEY}) AS members"
    )
    if base is not None:
        required_text_expr = "coalesce(text, raise_error('only an index with all its texts can be extended'))"
        texts = texts.union(base.selectExpr(required_text_expr, "members"))
    digests_df = settle_sized(_compute_row_digests(texts, key_bits))
    try:
        directory = _build_directory(digests_df, page_bytes)
        num_partitions = get_shuffle_partitions(docs)
        if all_texts:
            entries = _build_text_entries(texts, directory, key_bits)
        else:
            candidates_df, unique_df = _split_by_shared_key(texts, digests_df)
            entries = _build_text_entries(candidates_df, directory, key_bits).union(
                _build_digest_entries(unique_df, directory)
            )
        partitioned = entries.repartitionById(
            num_partitions,
            *exprs(f"int(page * {num_partitions} DIV {directory.pages})"),
        )
        key_cols = ["page", "key"]
        return persist_fn(
            map_groups(
                partitioned.sortWithinPartitions(key_cols),
                key_cols,
                _merge_and_chain_entries,
                f"{_ENTRY_SCHEMA}, link INT",
            )
        )
    finally:
        release_checkpoints(digests_df)


def _compute_row_digests(texts: DataFrame, key_bits: int) -> DataFrame:
    """Return each row's ``key``, ``sha256``, ``members`` and ``load`` (the bytes it adds to its page)."""

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        digests, keys = _hash_texts(pc.ascii_lower(batch["text"]), key_bits)
        member_counts = batch["members"].value_lengths().to_numpy().astype(np.int64)
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy() + member_counts * _MEMBER_BYTES
        )
        return {"key": keys, "sha256": digests, "load": row_bytes}

    return map_slices(
        texts,
        digest_batch,
        f"key BIGINT, sha256 BINARY, {_MEMBERS_FIELD}, load BIGINT",
        _DIGEST_SLICE_BYTES,
    )


def _split_by_shared_key(
    texts: DataFrame, digests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the texts of rows that may share a key with another row, and the digests of the remaining rows.

    A Bloom filter selects the texts map-side. A false positive only causes an extra text to be stored.
    """
    text_hash = "members[0].text_hash"
    word_expr = f"shiftrightunsigned({text_hash}, {64 - _FILTER_DEPTH}) AS word"
    bits_expr = f"shiftleft(1L, int({text_hash} & 63)) | shiftleft(1L, int(shiftright({text_hash}, 6) & 63)) AS bits"
    digests_with_bits = digests_df.selectExpr("*", word_expr, bits_expr)
    bloom_filter = broadcast(
        digests_with_bits.groupBy("key", "word", "bits")
        .count()
        .selectExpr("word", "bits", "sum(count) OVER (PARTITION BY key) AS rows")
        .filter("rows > 1")
        .groupBy("word")
        .agg(*exprs("bit_or(bits) AS marks"))
    )
    is_candidate = "(marks & bits) <=> bits"
    return (
        texts.selectExpr("*", word_expr, bits_expr)
        .join(bloom_filter, "word")
        .filter(is_candidate)
        .select(texts.columns),
        digests_with_bits.join(bloom_filter, "word", "left")
        .filter(f"NOT ({is_candidate})")
        .select("key", "sha256", "members"),
    )


def _build_digest_entries(digests_df: DataFrame, directory: Directory) -> DataFrame:
    def build_entries(batch: pa.RecordBatch) -> Columns:
        keys = batch["key"].to_numpy()
        pages, overflows = directory.locate(keys, salts=keys)
        return {"page": pages, "overflows": overflows, "text": pa.nulls(len(batch))}

    return map_slices(digests_df, build_entries, _ENTRY_SCHEMA, _SLICE_BYTES)


def _build_text_entries(
    texts: DataFrame, directory: Directory, key_bits: int
) -> DataFrame:
    def build_entries(batch: pa.RecordBatch) -> Columns:
        encoded = pc.ascii_lower(batch["text"]).dictionary_encode()
        digests, keys = _hash_texts(encoded.dictionary, key_bits)
        row_to_text = encoded.indices.to_numpy().astype(np.int64)
        pages, overflows = directory.locate(keys[row_to_text], batch["salt"].to_numpy())
        _, first_rows, row_to_entry = np.unique(
            row_to_text << 32 | pages, return_index=True, return_inverse=True
        )
        entry_to_text = row_to_text[first_rows]
        return {
            "page": pages[first_rows],
            "overflows": overflows[first_rows],
            "key": keys[entry_to_text],
            "text": encoded.dictionary.take(entry_to_text),
            "sha256": pa.array(digests, pa.binary()).take(entry_to_text),
            "members": _concat_lists_by_target(batch["members"], row_to_entry),
        }

    # Salting with the partition id spreads duplicates that have no distinct ids. The salt is independent of row order,
    # so a retried task assigns every row to the same page as before.
    salt = f"xxhash64(spark_partition_id(), pmod(xxhash64(members[0]), {_PAGES_PER_TASK})) AS salt"
    return map_slices(
        texts.selectExpr("*", salt), build_entries, _ENTRY_SCHEMA, _SLICE_BYTES
    )


def _hash_texts(texts: pa.Array, key_bits: int) -> tuple[list[bytes], np.ndarray]:
    digests = [
        hashlib.sha256(text).digest()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    prefixes = np.frombuffer(b"".join(digests), ">u8")[::4]
    return digests, (prefixes >> (64 - key_bits) << (KEY_BITS - key_bits)).astype(
        np.int64
    )


def _build_directory(digests_df: DataFrame, page_bytes: int | None) -> Directory:
    """Build a directory from a histogram of bytes by key prefix, with 4 to 8 prefixes per full page."""
    load_agg = exprs("sum(load) AS load")
    total_bytes = digests_df.agg(*load_agg).first().load or 0
    page_bytes = page_bytes or min(
        MAX_PAGE_BYTES,
        max(_MIN_PAGE_BYTES, total_bytes // (4 * get_shuffle_partitions(digests_df))),
    )
    depth = min(MAX_DEPTH, (total_bytes // page_bytes).bit_length() + 2)
    histogram = (
        digests_df.groupBy(*exprs(f"shiftright(key, {KEY_BITS - depth}) AS slot"))
        .agg(*load_agg)
        .toArrow()
    )
    prefix_bytes = np.zeros(1 << depth, np.int64)
    prefix_bytes[histogram["slot"].to_numpy()] = histogram["load"].to_numpy()
    return Directory.grown(prefix_bytes, page_bytes)


def _merge_and_chain_entries(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
    """Merge entries with the same key and text, and assign each distinct text a position in its collision chain."""
    canonical_rows = np.arange(len(batch))
    chain_positions = np.zeros(len(batch), np.int32)
    texts = batch["text"].cast(pa.large_binary())
    multi_row_groups = np.flatnonzero(np.diff(bounds) > 1)
    for start, end in zip(
        bounds[multi_row_groups].tolist(), bounds[multi_row_groups + 1].tolist()
    ):
        chain = [start]
        for row in range(start + 1, end):
            canonical_rows[row] = next(
                (
                    candidate
                    for candidate in chain
                    if texts[candidate].equals(texts[row])
                ),
                row,
            )
            if canonical_rows[row] == row:
                chain_positions[row] = len(chain)
                chain.append(row)
    distinct_rows, row_to_entry = np.unique(canonical_rows, return_inverse=True)
    members = _concat_lists_by_target(batch["members"], row_to_entry)
    entries = batch.drop_columns("members").take(distinct_rows)
    return {
        **dict(zip(entries.column_names, entries.columns)),
        "members": members,
        "link": chain_positions[distinct_rows],
    }


def _concat_lists_by_target(lists: pa.Array, targets: np.ndarray) -> pa.Array:
    """Concatenate the lists that share a target index, returning one list per target in index order."""
    targets = targets.repeat(lists.value_lengths().to_numpy())
    offsets = pa.array(sizes_to_bounds(np.bincount(targets)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, lists.flatten().take(np.argsort(targets, kind="stable"))
    )
