"""Data quality checks for the feed files and the hits table."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs.reports import audit_feed
from clickledger.operators import profiling, quality, resends
from clickledger.queries.shop import (
    FALLBACK_DATE,
    SHOP_SETTINGS,
    resolve_output_dir,
    apply_to_hits,
    read_hits,
)
from clickledger.sources import feed
from clickledger.sources.tables import read_table
from clickledger.storage import publish_table


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed file's header for the required columns, and list any that are missing."""
    validated_files = feed.validate_columns(read_table(spark, data_dir, "feed_files"))
    return validated_files.select(
        "file_id", "accepted", "column_count", "missing_columns"
    )


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and attribution counts for each feed file."""
    return quality.feed_file_quality(
        feed.read_archived_feed(spark, data_dir), SHOP_SETTINGS
    )


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date used to name the report for the hits table."""
    return quality.report_date(read_hits(spark, data_dir), FALLBACK_DATE)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, skipped, purchase and attributed hits."""
    return quality.quality_summary(
        read_hits(spark, data_dir), SHOP_SETTINGS, FALLBACK_DATE
    )


def rejected_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the audit table of the hits that the report skips, and return it."""
    return publish_table(
        quality.rejected_hits(read_hits(spark, data_dir), SHOP_SETTINGS),
        resolve_output_dir(spark, output),
    )


def rejected_feed_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each rejected feed row with its file and row number, so that the sender can find it."""
    return audit_feed(
        feed.read_archived_feed(spark, data_dir),
        resolve_output_dir(spark, output),
        SHOP_SETTINGS,
    ).rows


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each required column per load date."""
    return profiling.field_profile(read_hits(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's purchases and revenue by outcome."""
    return apply_to_hits(spark, data_dir, quality.revenue_reconciliation)


def revenue_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword revenue before and after deduplicating re-sent hits."""
    return apply_to_hits(spark, data_dir, resends.revenue_without_resends)


def heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors whose hit volume or rate is too high for one person."""
    return apply_to_hits(spark, data_dir, profiling.heavy_visitors)


def missed_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query parameters of external referrers from which no keyword was extracted."""
    return apply_to_hits(spark, data_dir, profiling.missed_search_params)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and visitors per day and event code."""
    return profiling.daily_event_counts(
        read_hits(spark, data_dir), read_table(spark, data_dir, "event_codes")
    )


def hit_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delay per load date, to show how long a stream or a daily report must wait for late hits."""
    return apply_to_hits(spark, data_dir, profiling.hit_delay_profile)


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files that duplicate an earlier delivery under another name, and so double-count its revenue."""
    return resends.duplicate_feed_files(feed.read_archived_feed(spark, data_dir))
