"""On-demand reports. Each request specifies one input file and an output location.

A request has ``request_id``, ``requested_at``, ``input_key``, ``default_key`` and ``output_prefix``. The input file
is ``input_key``, falling back to ``default_key``. Both are treated as literal keys.
"""

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.jobs.reports import compute_per_file_reports
from clickledger.operators.quality import COUNTERS
from clickledger.plans.checkpoints import materialize, materialize_with_count
from clickledger.settings import Settings
from clickledger.sinks.reports import report_name_expr, write_report_files
from clickledger.sinks.tables import AppendTable
from clickledger.sources.feed import Feed
from clickledger.sources.files import Multiline, open_feed

_INPUT_FILE = "coalesce(nullif(input_key, ''), nullif(default_key, ''))"

_RUN_LOG_SCHEMA = f"""request_id BIGINT, input_file STRING, outcome STRING, missing_columns STRING,
    {", ".join(f"{name} BIGINT" for name in COUNTERS)},
    status INT, output_file STRING, report_date DATE, keywords_found BIGINT"""


def serve_requests(
    requests: DataFrame,
    feed: Feed,
    output_root: str,
    settings: Settings,
    audit_path: str | None = None,
) -> DataFrame:
    """Generate each requested report, write it under ``output_root``, and return one response per request.

    Only the requested files are read, each once even if requested repeatedly. A failed request writes no report and
    does not block the others. If requests share an output path, the highest ``request_id`` takes precedence.

    Args:
        audit_path: Optional output directory for the rejected rows of the requested files.

    Returns:
        The ``outcome`` (done, no_input, not_found, missing_columns or write_failed) with an HTTP-like ``status``;
        the file's ``missing_columns`` or its quality counters; and, if done, ``output_file``, ``report_date`` and
        ``keywords_found``.
    """
    resolved_requests = derive(requests, input_file=_INPUT_FILE)
    requested_files = feed.files.join(
        resolved_requests.selectExpr("input_file AS object_key"),
        "object_key",
        "left_semi",
    )
    reports, files = compute_per_file_reports(
        feed.narrowed(requested_files), settings, audit_path
    )
    responses = materialize(
        derive(
            resolved_requests.distinct().join(
                files.withColumnRenamed("object_key", "input_file"),
                "input_file",
                "left",
            ),
            report_date="IF(accepted, coalesce(last_day, CAST(requested_at AS DATE)), NULL)",
            output_file=f"concat(output_prefix, '/', {report_name_expr('report_date')})",
            path=_sanitize_path("output_file"),
        )
    )
    outputs = (
        responses.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(*exprs("max_by(file_id, request_id) AS file_id"))
    )
    failures = write_report_files(
        reports.join(outputs, "file_id"), outputs, output_root, strict=False
    )
    outcome = """CASE
        WHEN input_file IS NULL THEN 'no_input'
        WHEN file_id IS NULL THEN 'not_found'
        WHEN NOT accepted THEN 'missing_columns'
        WHEN path IS NULL OR write_error IS NOT NULL THEN 'write_failed'
        ELSE 'done'
    END"""
    return derive(responses.join(failures, "path", "left"), outcome=outcome).selectExpr(
        *(
            "request_id",
            "input_file",
            "outcome",
            "nullif(missing_columns, '') AS missing_columns",
            *COUNTERS,
        ),
        "CASE outcome WHEN 'done' THEN 200 WHEN 'no_input' THEN 400 ELSE 500 END AS status",
        *(
            f"IF(outcome = 'done', {name}, NULL) AS {name}"
            for name in ("output_file", "report_date", "keywords_found")
        ),
    )


def serve_file_requests(
    requests: DataFrame,
    input_root: str,
    output_root: str,
    log_path: str,
    settings: Settings,
    *,
    multiline: Multiline = False,
    audit_path: str | None = None,
) -> DataFrame:
    """Serve requests for files under ``input_root``, append the responses to the run log, and return the full log.

    Requests already in the log are skipped, so reruns are idempotent.
    """
    run_log = AppendTable(requests.sparkSession, log_path, _RUN_LOG_SCHEMA)
    pending, pending_count = materialize_with_count(
        requests.join(run_log.read(), "request_id", "left_anti")
    )
    if pending_count:
        object_keys = (
            pending.selectExpr(f"{_INPUT_FILE} AS object_key").dropna().distinct()
        )
        feed = open_feed(object_keys, input_root, multiline=multiline, isolate=True)
        responses = serve_requests(pending, feed, output_root, settings, audit_path)
        run_log.write(responses, max(run_log.batches(), default=-1) + 1)
    return run_log.read()


def _sanitize_path(path: str) -> str:
    """Normalize a requested path and percent-encode ``..`` segments to prevent path traversal outside the root."""
    segments = f"filter(split({path}, '/'), segment -> segment NOT IN ('', '.'))"
    return f"array_join(transform({segments}, segment -> IF(segment = '..', '%2E%2E', segment)), '/')"
