"""Duplicate detection for re-sent hits and files, which have identical content but different delivery metadata."""

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import fingerprint
from clickledger.operators.attribution import IS_CREDITED, attribute_arrival
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import materialize, settle_sized
from clickledger.schema import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    TOUCH_KEYS,
    VISITOR_KEYS,
    require_columns,
)
from clickledger.settings import Settings
from clickledger.sources.feed import Feed


def with_fingerprint(hits: DataFrame) -> DataFrame:
    """Add a content ``fingerprint`` for deduplication. Fields are not trimmed, and null differs from the empty string."""
    columns = hits.columns
    require_columns(columns)
    content_columns = [
        name for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS) if name in columns
    ]
    return derive(hits, fingerprint=fingerprint(content_columns))


def revenue_without_resends(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compare arrival-attributed keyword revenue before and after deduplication, which keeps each hit's first copy."""
    events = materialize(
        searches_and_sales(with_fingerprint(hits), settings, "fingerprint")
    )
    event_columns = [*VISITOR_KEYS, *TOUCH_KEYS, "revenue"]
    deduplicated_events = events.groupBy("fingerprint", *event_columns).agg(
        *exprs("min(hit_seq) AS hit_seq")
    )
    combined_events = events.selectExpr(
        "false AS deduplicated", "hit_seq", *event_columns
    ).unionByName(
        deduplicated_events.selectExpr(
            "true AS deduplicated", "hit_seq", *event_columns
        )
    )
    return (
        attribute_arrival(combined_events, ["deduplicated", *VISITOR_KEYS])
        .filter(IS_CREDITED)
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count_if(NOT deduplicated) AS sales_all",
                "sum(IF(deduplicated, 0, revenue)) AS revenue_all",
                "count_if(deduplicated) AS sales_kept",
                "sum(IF(deduplicated, revenue, 0)) AS revenue_kept",
            )
        )
    )


def duplicate_feed_files(feed: Feed) -> DataFrame:
    """Find files with the same header and non-empty records as an earlier delivery, ignoring record order.

    The content checksum sums 120 bits of each record's hash, which allows partial aggregation before the shuffle.
    """
    hash_sums_sql = ", ".join(
        f"sum(CAST(conv(substring(digest, {start}, 15), 16, 10) AS DECIMAL(28)))"
        for start in (1, 16)
    )
    files = materialize(
        derive(
            feed.records.filter("record_text != ''"), digest="sha2(record_text, 256)"
        )
        .groupBy("file_id")
        .agg(*exprs("count(*) AS records", f"array({hash_sums_sql}) AS content"))
        .join(feed.files, "file_id")
        .selectExpr(
            "file_id",
            "object_key",
            "delivered_at",
            "records",
            "struct(header_line, content) AS identity",
        )
    )
    original_file_expr = (
        "min_by(file_id, struct(delivered_at, file_id)) AS original_file_id"
    )
    return (
        files.join(
            settle_sized(files.groupBy("identity").agg(*exprs(original_file_expr))),
            "identity",
        )
        .filter("file_id != original_file_id")
        .select("file_id", "object_key", "original_file_id", "records")
    )
