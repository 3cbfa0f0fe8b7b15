"""Read and write the ranked report as a date-stamped TSV file or directory."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.sql import literal
from clickledger.functions.tsv import quote_if_needed
from clickledger.schema import TOUCH_KEYS
from clickledger.sinks.files import write_named_files
from clickledger.storage import escape_glob

# The report's column headers, and the file name suffix that follows the date.
REPORT_HEADER = ("Search Engine Domain", "Search Keyword", "Revenue")
REPORT_SUFFIX = "_SearchKeywordPerformance.tab"


def report_name_expr(report_date: str) -> str:
    """Return a SQL expression that builds the report file name from a date expression."""
    return f"concat(CAST({report_date} AS STRING), '{REPORT_SUFFIX}')"


def write_report_file(report: DataFrame, folder: str, report_date: date) -> str:
    """Write a ranked report as one file in ``folder`` and return its path. See ``write_report_files``."""
    file_name = f"{report_date.isoformat()}{REPORT_SUFFIX}"
    path_expr = f"{literal(file_name)} AS path"
    write_report_files(
        report.selectExpr("*", path_expr),
        report.sparkSession.sql(f"SELECT {path_expr}"),
        folder,
    )
    return posixpath.join(folder, file_name)


def write_report_files(
    reports: DataFrame, paths: DataFrame, root: str, strict: bool = True
) -> DataFrame:
    """Write ranked reports in parallel, each overwriting the file at its ``path`` under ``root``.

    Every row of ``paths`` produces a file, header-only if ``reports`` has no rows for it. Files have no trailing
    newline, and only fields containing a tab or line break are quoted. See ``write_named_files`` for error handling.
    """
    header = literal("\t".join(REPORT_HEADER))
    fields = ", ".join([*map(quote_if_needed, TOUCH_KEYS), "CAST(revenue AS STRING)"])
    header_rows = paths.selectExpr("path", "0L AS place", f"{header} AS text")
    data_rows = reports.selectExpr(
        "path",
        "report_rank AS place",
        rf"concat('\n', concat_ws('\t', {fields})) AS text",
    )
    return write_named_files(header_rows.unionByName(data_rows), root, strict)


def write_report_folder(
    report: DataFrame, folder: str, report_date: date, single_file: bool = True
) -> str:
    """Write a ranked report as a directory of TSV files that round-trips losslessly, and return its path.

    Existing output for the same date is overwritten. If ``single_file`` is false, part files are written in
    parallel, each with a header, and their names sort in rank order.
    """
    path = posixpath.join(folder, f"{report_date.isoformat()}{REPORT_SUFFIX}")
    df = (
        report.repartition(1).sortWithinPartitions("report_rank")
        if single_file
        else report.orderBy("report_rank")
    )
    df.select(*TOUCH_KEYS, "revenue").toDF(*REPORT_HEADER).write.csv(
        path,
        mode="overwrite",
        sep="\t",
        escape='"',
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a report directory into string columns named after the report headers."""
    schema = ", ".join(f"`{name}` STRING" for name in REPORT_HEADER)
    return spark.read.csv(
        escape_glob(path),
        schema,
        sep="\t",
        escape='"',
        header=True,
        multiLine=True,
        lineSep="\n",
    )
