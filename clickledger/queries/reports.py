"""Keyword revenue reports built from the hits table and from feed files."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs import reports, tables
from clickledger.jobs.ledgers import KeywordTotalsStore
from clickledger.jobs.quarantine import RobotQuarantine
from clickledger.jobs.requests import serve_requests
from clickledger.operators import orders, quality, report, suspects
from clickledger.operators.attribution import credited_by_arrival
from clickledger.queries.shop import (
    FALLBACK_DATE,
    ORDER_PARAM,
    SHOP_SETTINGS,
    SHOP_EVENT_TIME_SETTINGS,
    cast_money_to_double,
    resolve_output_dir,
    apply_to_hits,
    read_hits,
)
from clickledger.schema import TOUCH_KEYS
from clickledger.sinks import reports as report_sinks
from clickledger.sources.feed import read_archived_feed
from clickledger.sources.tables import read_table
from clickledger.storage import escape_glob
from clickledger.streaming.replay import split_into_ranges


def keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded revenue per engine and keyword, attributed in arrival order."""
    return cast_money_to_double(
        report.keyword_revenue(
            credited_by_arrival(read_hits(spark, data_dir), SHOP_SETTINGS)
        )
    )


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engines and keywords by last-touch revenue in arrival order."""
    return apply_to_hits(spark, data_dir, report.ranked_report)


def ranked_report_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engines and keywords by last-touch revenue in event time."""
    return cast_money_to_double(
        report.ranked_report(read_hits(spark, data_dir), SHOP_EVENT_TIME_SETTINGS)
    )


def report_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked report without sites misclassified as engines, reattributing their sales to the real search."""
    return apply_to_hits(spark, data_dir, suspects.report_without_suspects)


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword revenue for each stored settings profile."""
    profiles = read_table(spark, data_dir, "report_profiles")
    return cast_money_to_double(
        report.profile_reports(read_hits(spark, data_dir), profiles)
    )


def keyword_report_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's arrival-order report as one dated file, and return its rows."""
    return _format_report_rows(_run_feed_report(spark, data_dir, output))


def keyword_report_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's event-time report to a dated directory, and return its rows."""
    feed = read_archived_feed(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    writer = report_sinks.write_report_folder
    return _format_report_rows(
        reports.run_report(
            feed,
            output_dir,
            SHOP_EVENT_TIME_SETTINGS,
            write=writer,
            fallback=FALLBACK_DATE,
        )
    )


def write_report_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hits table's arrival-order report as one dated file, and read its lines back."""
    path = _write_report(spark, data_dir, output, report_sinks.write_report_file)
    return spark.read.text(escape_glob(path), lineSep="\n").toDF("line")


def write_report_dir(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hits table's arrival-order report to a dated directory, and read its rows back."""
    path = _write_report(spark, data_dir, output, report_sinks.write_report_folder)
    return report_sinks.read_report_folder(spark, path)


def run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's arrival-order report, and return its input, output file name and keyword count."""
    summary = _run_feed_report(spark, data_dir, output).summary("feed_files")
    return summary.selectExpr(
        "input_file",
        "substring_index(output_file, '/', -1) AS output_file",
        "keywords_found",
    )


def per_file_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a separate report for each feed file, and return all their rows."""
    feed = read_archived_feed(spark, data_dir)
    return cast_money_to_double(
        reports.run_per_file_reports(
            feed, resolve_output_dir(spark, output), SHOP_SETTINGS
        ).rows
    )


def report_run_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the stored report requests, and return the response to each."""
    requests = read_table(spark, data_dir, "run_requests")
    feed = read_archived_feed(spark, data_dir)
    return serve_requests(
        requests, feed, resolve_output_dir(spark, output), SHOP_SETTINGS
    ).selectExpr(
        *("request_id", "status", "nullif(outcome, 'done') AS error"),
        *("input_file", "output_file", "report_date", "keywords_found"),
    )


def load_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed files into one hits table with sequence numbers, and return it."""
    return tables.load_feed(
        read_archived_feed(spark, data_dir), resolve_output_dir(spark, output)
    )


def daily_keyword_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish keyword revenue as a table partitioned by day, and return it."""
    daily_revenue = tables.publish_daily_revenue(
        read_hits(spark, data_dir), SHOP_SETTINGS, resolve_output_dir(spark, output)
    )
    return cast_money_to_double(daily_revenue)


def incremental_keyword_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the hits in incremental batches, and return the stored totals of the touches with sales."""
    totals_store = KeywordTotalsStore(
        spark, resolve_output_dir(spark, output), SHOP_SETTINGS
    )
    for batch in split_into_ranges(read_hits(spark, data_dir), "hit_seq"):
        totals_store.add_load(batch)
    return cast_money_to_double(
        totals_store.totals.read().filter("sale_count > 0").drop("searches")
    )


def order_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the table of deduplicated orders, each with its attributed search, and return it."""
    orders_df = tables.publish_orders(
        read_hits(spark, data_dir),
        SHOP_SETTINGS,
        ORDER_PARAM,
        resolve_output_dir(spark, output),
    )
    return cast_money_to_double(orders_df)


def order_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engines and keywords by revenue from deduplicated orders, using last-touch attribution in arrival order."""
    orders_df = orders.order_ledger(
        read_hits(spark, data_dir), SHOP_SETTINGS, ORDER_PARAM
    )
    return cast_money_to_double(orders.order_revenue_report(orders_df))


def robot_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the hits, ingest the visitor labels in incremental batches, and return the human and bot totals."""
    quarantine = RobotQuarantine(
        spark, resolve_output_dir(spark, output), SHOP_SETTINGS
    )
    quarantine.store(read_hits(spark, data_dir))
    for batch in split_into_ranges(
        read_table(spark, data_dir, "visitor_labels"), "reviewed_at", "review_id"
    ):
        quarantine.add_reviews(batch)
    return cast_money_to_double(quarantine.totals.read())


def _write_report(
    spark: SparkSession, data_dir: str, output: str | None, writer: reports.ReportWriter
) -> str:
    hits = read_hits(spark, data_dir)
    report_date = quality.report_date(hits, FALLBACK_DATE).first().report_date
    return writer(
        report.ranked_report(hits, SHOP_SETTINGS),
        resolve_output_dir(spark, output),
        report_date,
    )


def _run_feed_report(
    spark: SparkSession, data_dir: str, output: str | None
) -> reports.ReportRun:
    feed = read_archived_feed(spark, data_dir)
    return reports.run_report(
        feed, resolve_output_dir(spark, output), SHOP_SETTINGS, fallback=FALLBACK_DATE
    )


def _format_report_rows(run: reports.ReportRun) -> DataFrame:
    return run.report.selectExpr(
        "report_rank",
        *TOUCH_KEYS,
        "string(revenue) AS revenue_text",
        f"DATE '{run.report_date}' AS report_date",
    )
