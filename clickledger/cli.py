"""Command-line interface for running jobs on tab-separated hit files, locally or through ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs.reports import audit_feed, run_per_file_reports, run_report
from clickledger.jobs.requests import serve_file_requests
from clickledger.jobs.tables import load_feed
from clickledger.operators.quality import COUNTERS
from clickledger.schema import MissingColumnsError
from clickledger.session import build_session
from clickledger.settings import (
    ARRIVAL,
    EVENT_TIME,
    PURCHASE_EVENT,
    SEARCH_PARAMS,
    Settings,
)
from clickledger.sinks.reports import write_report_file, write_report_folder
from clickledger.sources.feed import Feed
from clickledger.sources.files import read_feed
from clickledger.storage import escape_glob
from clickledger.streaming.landing import watch_folder

_REPORT_WRITERS = {
    "file": write_report_file,
    "folder": write_report_folder,
    "parts": partial(write_report_folder, single_file=False),
}
_REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP_NTZ, input_key STRING, default_key STRING, output_prefix STRING"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if the input is missing or lacks required columns."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (MissingColumnsError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = _read_feed_from_args(spark, args)
    writer = _REPORT_WRITERS[args.layout]
    strict = not args.skip_refused
    run = run_report(
        feed,
        args.output,
        _settings(args),
        write=writer,
        strict=strict,
        audit_path=args.audit,
    )
    print(json.dumps({**run.summary(args.input).first().asDict(), **run.counters}))


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_counters(
        run_per_file_reports(
            _read_feed_from_args(spark, args), args.output, _settings(args), args.audit
        ).files
    )


def _cmd_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_counters(
        audit_feed(
            _read_feed_from_args(spark, args), args.output, _settings(args)
        ).files
    )


def _cmd_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = spark.read.schema(_REQUEST_SCHEMA).option("mode", "FAILFAST")
    requests = reader.load(
        escape_glob(args.requests),
        "json" if args.requests.endswith(".jsonl") else "parquet",
    )
    paths = (args.input, args.output, args.log or f"{args.output}/run_log")
    run_log = serve_file_requests(
        requests,
        *paths,
        _settings(args),
        multiline=args.multiline,
        audit_path=args.audit,
    )
    _print_rows(run_log.join(requests, "request_id", "left_semi").orderBy("request_id"))


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    load_feed(
        _read_feed_from_args(spark, args), args.output, strict=not args.skip_refused
    )


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    _, query = watch_folder(
        spark,
        args.input,
        args.output,
        _settings(args),
        multiline=args.multiline,
        **trigger,
    )
    query.awaitTermination()


def _print_counters(files: DataFrame) -> None:
    _print_rows(
        files.orderBy("file_id").select(
            "file_id", "object_key", "missing_columns", *COUNTERS
        )
    )


def _print_rows(df: DataFrame) -> None:
    for [line] in df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _read_feed_from_args(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return read_feed(spark, args.input, multiline=args.multiline, glob=args.glob)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.owned_domain,
        tuple(args.search_params),
        args.purchase_event,
        getattr(args, "mode", ARRIVAL),
    )


def _parser() -> argparse.ArgumentParser:
    options = {
        "input": {
            "help": "a hit file or a folder of them, on any file system that Spark can read"
        },
        "output": {"help": "the folder to write to"},
        "--multiline": {
            "nargs": "?",
            "const": True,
            "default": False,
            "metavar": "REGEX",
            "help": "let quoted fields hold line breaks, in all files or in those whose relative path matches",
        },
        "--audit": {
            "metavar": "FOLDER",
            "help": "also write the rejected rows there, by file and row number",
        },
        "--requests": {
            "required": True,
            "help": "the requests, as a Parquet table or a .jsonl file",
        },
        "--log": {
            "help": "the table of all runs; run_log in the output folder by default"
        },
        "--glob": {
            "action": "store_true",
            "help": "expand * ? [] {} in the input path",
        },
        "--skip-refused": {
            "action": "store_true",
            "help": "log and skip files that lack columns instead of failing",
        },
        "--owned-domain": {
            "required": True,
            "help": "referrers from this domain are internal",
        },
        "--search-params": {
            "nargs": "*",
            "default": SEARCH_PARAMS,
            "help": "keyword parameters, best first",
        },
        "--purchase-event": {
            "default": PURCHASE_EVENT,
            "help": "the event code of a purchase",
        },
        "--mode": {
            "choices": [ARRIVAL, EVENT_TIME],
            "default": ARRIVAL,
            "help": "what makes a search the latest",
        },
        "--layout": {
            "choices": list(_REPORT_WRITERS),
            "default": "file",
            "help": "how the report is stored",
        },
        "--every": {
            "help": "keep running and look for files this often, such as '5 minutes'"
        },
    }
    site_opts = ["--owned-domain", "--search-params", "--purchase-event"]
    run_opts = [*site_opts, "--mode", "--audit"]
    commands = {
        "report": (
            _cmd_report,
            "report on all files as one",
            [*run_opts, "--glob", "--skip-refused", "--layout"],
        ),
        "backfill": (
            _cmd_backfill,
            "write each file's own report",
            [*run_opts, "--glob"],
        ),
        "requests": (
            _cmd_requests,
            "serve requests for files below the input folder",
            [*run_opts, "--requests", "--log"],
        ),
        "audit": (
            _cmd_audit,
            "list each file's rejected rows and print its counters",
            [*site_opts, "--glob"],
        ),
        "load": (
            _cmd_load,
            "load the files into the table hits.parquet",
            ["--glob", "--skip-refused"],
        ),
        "watch": (
            _cmd_watch,
            "credit each new file in a landing folder",
            [*site_opts, "--every"],
        ),
    }
    parser = argparse.ArgumentParser(
        "clickledger", description="Search keyword revenue from hit-level web logs."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, summary, extra_opts) in commands.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in ["input", "output", "--multiline", *extra_opts]:
            subparser.add_argument(option, **options[option])
    return parser
