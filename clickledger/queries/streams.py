"""Streaming jobs, each run over a replay of the stored data with a stop and restart after every batch."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.queries.shop import (
    SHOP_SETTINGS,
    cast_money_to_double,
    resolve_output_dir,
    read_hits,
)
from clickledger.sources.feed import read_archived_feed
from clickledger.streaming import arrival, event_time
from clickledger.streaming.job import StreamJob
from clickledger.streaming.landing import FileAttributionJob
from clickledger.streaming.replay import replay


def attribute_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sale with the touch it was attributed to on arrival."""
    return _run_replay(spark, data_dir, output, arrival.SaleAttributionJob, "hit_seq")


def stream_keyword_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the running totals of searches and revenue per touch."""
    return _run_replay(spark, data_dir, output, arrival.KeywordRevenueJob, "hit_seq")


def stream_visitor_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each visitor's current touch and running totals."""
    return _run_replay(spark, data_dir, output, arrival.VisitorStateJob, "hit_seq")


def stream_event_time_credit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sale with its event-time attribution, corrected for late-arriving searches."""
    return _run_replay(
        spark, data_dir, output, arrival.EventTimeAttributionJob, "hit_seq"
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate re-sent hits."""
    deduplicated = _run_replay(
        spark, data_dir, output, arrival.HitDeduplicationJob, "hit_seq"
    )
    return deduplicated.select(
        "hit_seq", "hit_time_gmt", "ip", "event_list", "referrer"
    )


def stream_search_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each engine's searches in one-hour windows that slide every 15 minutes."""
    return _run_replay(
        spark, data_dir, output, event_time.SearchWindowJob, "received_at"
    )


def stream_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise hits into visits with their revenue, accepting hits up to one day late."""
    return _run_replay(
        spark, data_dir, output, event_time.SessionizationJob, "received_at"
    )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find add-to-cart events that were not followed by a purchase within an hour."""
    job = event_time.AbandonedCartJob(
        spark, resolve_output_dir(spark, output), SHOP_SETTINGS
    )
    replay(job, read_hits(spark, data_dir), "received_at")
    job.finish()
    return cast_money_to_double(job.result())


def stream_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each feed file's counters, with search state carried over from earlier files."""
    feed = read_archived_feed(spark, data_dir)
    job = FileAttributionJob(
        spark, resolve_output_dir(spark, output), SHOP_SETTINGS, feed.narrowed
    )
    replay(job, feed.files, "delivered_at", "file_id")
    return cast_money_to_double(job.result().drop("object_key", "missing_columns"))


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job_type: type[StreamJob],
    order_column: str,
) -> DataFrame:
    job = job_type(spark, resolve_output_dir(spark, output), SHOP_SETTINGS)
    replay(job, read_hits(spark, data_dir), order_column)
    return cast_money_to_double(job.result())
