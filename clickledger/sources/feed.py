"""Validate and parse feed files, each according to its own header."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clickledger.functions import tsv
from clickledger.functions.sql import derive
from clickledger.plans.checkpoints import materialize
from clickledger.schema import REQUIRED_COLUMNS, MissingColumnsError
from clickledger.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_BROADCAST_BYTES = 256 << 20
_BYTES_PER_FILE = 128
_MAX_LOGGED_REJECTIONS = 1000
_MAX_PUSHDOWN_FILE_IDS = 1000


@dataclass(frozen=True)
class Feed:
    """A set of delivered files, read from storage (``files.read_feed``) or from two archive tables.

    Attributes:
        files: ``file_id``, ``object_key`` (its unique path), ``header_line`` and ``delivered_at``.
        records: ``file_id``, ``record_seq`` (the order within the file) and ``record_text``.
    """

    files: DataFrame
    records: DataFrame

    def narrowed(self, files: DataFrame) -> Feed:
        """Restrict the feed to ``files``, pushing their IDs (or ID range, if many) down to the records scan."""
        files = materialize(files)
        file_ids = [
            row.file_id
            for row in files.select("file_id").take(_MAX_PUSHDOWN_FILE_IDS + 1)
        ]
        if len(file_ids) <= _MAX_PUSHDOWN_FILE_IDS:
            return Feed(
                files,
                self.records.filter(
                    f"file_id IN ({', '.join(map(str, file_ids)) or 'NULL'})"
                ),
            )
        min_id, max_id = files.selectExpr("min(file_id)", "max(file_id)").first()
        return Feed(
            files, self.records.filter(f"file_id BETWEEN {min_id} AND {max_id}")
        )


def read_archived_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read a feed from the ``feed_files`` and ``feed_records`` tables in ``data_dir``."""
    return Feed(
        read_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "feed_records"),
    )


def validate_columns(files: DataFrame) -> DataFrame:
    """Validate each header, adding ``column_names``, ``column_count``, ``missing_columns`` and ``accepted``.

    Names must match exactly. Columns may be in any order, and duplicate or extra columns are allowed.
    """
    required_sql = ", ".join(f"'{name}'" for name in sorted(REQUIRED_COLUMNS))
    return derive(
        files,
        column_names=f"IF(header_line != '', {tsv.split_fields('header_line')}, array())",
        column_count="size(column_names)",
        missing_columns=f"array_join(array_except(array({required_sql}), column_names), ',')",
        accepted="missing_columns = ''",
    )


def report_invalid_headers(files: DataFrame, strict: bool = False) -> None:
    """Log each rejected file with its missing columns. If ``strict``, raise on the first one instead.

    At most 1,000 files are logged; use ``validate_columns`` for the full list.
    """
    rejected_files = (
        validate_columns(files)
        .filter("NOT accepted")
        .select("object_key", "missing_columns")
    )
    for object_key, missing_columns in rejected_files.orderBy("object_key").take(
        _MAX_LOGGED_REJECTIONS
    ):
        error = MissingColumnsError(object_key, missing_columns.split(","))
        if strict:
            raise error
        log.warning("Refused: %s", error)


def broadcast_if_small(files: DataFrame, path_column: str = "object_key") -> DataFrame:
    """Broadcast file metadata if its estimated size is at most 256 MB, about a million files.

    This exceeds Spark's default threshold because the fallback, which is left to Spark, shuffles every record.
    """
    [[size_bytes]] = files.selectExpr(
        f"coalesce(sum(octet_length({path_column}) + {_BYTES_PER_FILE}), 0)"
    ).collect()
    return broadcast(files) if size_bytes <= _MAX_BROADCAST_BYTES else files


def feed_hits(feed: Feed, file_order: Sequence[str] = ("object_key",)) -> DataFrame:
    """Parse the non-empty records of the accepted files into a hit log.

    Missing or empty fields become null, extra fields are ignored, and duplicate column names use the last occurrence.
    ``hit_seq`` is a struct of the ``file_order`` columns and ``record_seq``. ``file_id`` identifies the source file,
    and ``surplus_fields`` is the record's field count minus the header's, negative for a short record.
    """
    index_exprs = {
        f"{name}_at": f"int(column_count - array_position(reverse(column_names), '{name}'))"
        for name in REQUIRED_COLUMNS
    }
    layouts = derive(
        validate_columns(broadcast_if_small(feed.files)).filter("accepted"),
        **index_exprs,
    )
    records = feed.records.filter("record_text != ''").join(layouts, "file_id")
    return derive(records, fields=tsv.split_fields("record_text")).selectExpr(
        f"struct({', '.join(file_order)}, record_seq) AS hit_seq",
        "file_id",
        "size(fields) - column_count AS surplus_fields",
        *(f"nullif(get(fields, {name}_at), '') AS {name}" for name in REQUIRED_COLUMNS),
    )
