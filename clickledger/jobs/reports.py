"""Jobs that generate dated keyword revenue reports from delivered hit files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, literal
from clickledger.operators.attribution import attribute
from clickledger.operators.quality import (
    COUNTERS,
    digest_events,
    file_digest,
    rejected_rows,
    run_counters,
    with_counters,
)
from clickledger.operators.report import keyword_revenue, rank_keywords
from clickledger.plans.checkpoints import materialize
from clickledger.schema import TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings
from clickledger.sinks.reports import (
    report_name_expr,
    write_report_file,
    write_report_files,
)
from clickledger.sources.feed import Feed, report_invalid_headers
from clickledger.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

ReportWriter = Callable[[DataFrame, str, date], str]

_AUDIT_TABLE = "rejected_rows"
_COUNTER_TABLE = "file_counters"


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run, including the ranked ``report`` rows and the data quality ``counters``."""

    output_path: str
    report_date: date
    counters: dict[str, int]
    report: DataFrame

    def summary(self, input_path: str) -> DataFrame:
        """Return a single-row summary of the run. ``keywords_found`` counts (search engine, keyword) pairs."""
        return self.report.selectExpr(
            f"{literal(input_path)} AS input_file",
            f"{literal(self.output_path)} AS output_file",
            "count(*) AS keywords_found",
        )


class FileResults(NamedTuple):
    """Per-file result ``rows``, and the input ``files`` with their validation status and data quality counters."""

    rows: DataFrame
    files: DataFrame


def run_report(
    feed: Feed,
    output_dir: str,
    settings: Settings,
    *,
    write: ReportWriter = write_report_file,
    fallback: date | None = None,
    strict: bool = False,
    audit_path: str | None = None,
) -> ReportRun:
    """Process all accepted files as a single log and write one report, named after the latest hit date.

    Args:
        write: ``write_report_file`` or ``write_report_folder``.
        fallback: Report date to use if no hit has a valid date. Defaults to today.
        strict: Fail on a file that lacks required columns, instead of logging and skipping it.
        audit_path: Optional output directory for the rejected rows table. See ``audit_feed``.
    """
    report_invalid_headers(feed.files, strict)
    digest = _digest_and_audit(feed, settings, audit_path)
    totals = materialize(keyword_revenue(attribute(digest_events(digest), settings)))
    metrics = run_counters(digest, totals).first()
    report_date = metrics.last_day or fallback or date.today()
    report = rank_keywords(totals).select("report_rank", *TOUCH_KEYS, "revenue")
    counters = {name: metrics[name] for name in COUNTERS}
    output_path = write(report, output_dir, report_date)
    log.info("Wrote %s: %s", output_path, counters)
    return ReportRun(output_path, report_date, counters, report)


def run_per_file_reports(
    feed: Feed, output_dir: str, settings: Settings, audit_path: str | None = None
) -> FileResults:
    """Write a separate report for each accepted file to ``output_dir/<file_id>``.

    The report date falls back to the file's delivery date if no hit has a valid date.
    """
    reports, files = compute_per_file_reports(feed, settings, audit_path)
    files = materialize(
        derive(
            files,
            report_date="IF(accepted, coalesce(last_day, CAST(delivered_at AS DATE)), NULL)",
            path=f"concat(file_id, '/', {report_name_expr('report_date')})",
        )
    )
    outputs = files.filter("accepted").select("file_id", "report_date", "path")
    report_rows = reports.join(outputs, "file_id")
    write_report_files(report_rows, outputs, output_dir)
    return FileResults(
        report_rows.select(
            "file_id", "report_date", "report_rank", *TOUCH_KEYS, "revenue"
        ),
        files,
    )


def compute_per_file_reports(
    feed: Feed, settings: Settings, audit_path: str | None = None
) -> FileResults:
    """Compute a separate ranked report for each file in a single pass, without writing the reports."""
    report_invalid_headers(feed.files)
    totals, files = _attribute_per_file(
        feed, _digest_and_audit(feed, settings, audit_path), settings
    )
    return FileResults(rank_keywords(totals, by=["file_id"]), files)


def audit_feed(feed: Feed, audit_path: str, settings: Settings) -> FileResults:
    """Write the rows that per-file reports reject, identified by file and row number, and each file's counters.

    Output goes to the ``rejected_rows`` and ``file_counters`` tables under ``audit_path``. A rerun overwrites both.
    """
    report_invalid_headers(feed.files)
    _, files = _attribute_per_file(
        feed, _digest_and_audit(feed, settings, audit_path), settings
    )
    counters = files.select(
        "file_id", "object_key", "accepted", "missing_columns", *COUNTERS
    )
    counters.write.parquet(table_path(audit_path, _COUNTER_TABLE), mode="overwrite")
    return FileResults(
        *(
            read_table(files.sparkSession, audit_path, name)
            for name in (_AUDIT_TABLE, _COUNTER_TABLE)
        )
    )


def _digest_and_audit(
    feed: Feed, settings: Settings, audit_path: str | None
) -> DataFrame:
    digest = file_digest(feed, settings, for_audit=bool(audit_path))
    if audit_path:
        rejected_rows(feed.files, digest).write.parquet(
            table_path(audit_path, _AUDIT_TABLE), mode="overwrite"
        )
    return digest


def _attribute_per_file(
    feed: Feed, digest: DataFrame, settings: Settings
) -> FileResults:
    sales = attribute(
        digest_events(digest, "file_id"), settings, ["file_id", *VISITOR_KEYS]
    )
    totals = materialize(keyword_revenue(sales, by=["file_id"]))
    return FileResults(
        totals, with_counters(feed.files, run_counters(digest, totals, by=["file_id"]))
    )
