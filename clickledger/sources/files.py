"""Read UTF-8 TSV hit files from storage.

Spark's CSV reader applies one header to all files, does not preserve line order and cannot split files in
multiline mode. Files are therefore read as text, in splits, and parsed by ``feed``.
"""

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickledger.functions import tsv
from clickledger.functions.sql import derive, exprs, literal
from clickledger.plans.checkpoints import materialize
from clickledger.plans.numbering import ROW_INDEX_IN_PARTITION, with_row_number
from clickledger.plans.sequences import Sequences, latest, previous, total
from clickledger.sources.feed import (
    Feed,
    broadcast_if_small,
    feed_hits,
    report_invalid_headers,
    validate_columns,
)
from clickledger.sources.listing import inspect_files, list_files
from clickledger.storage import (
    GLOB_CHARACTER,
    resolve_hadoop_path,
    expand_glob,
    qualify_path,
)

# Selects the files whose quoted fields may contain line breaks: a bool for all or none, a regex on the object key, or
# a DataFrame of ``object_key`` values. These files are still splittable, but unlike the others they need a shuffle.
Multiline = bool | str | DataFrame

# Line numbers start at the split's byte offset times this factor, leaving room for the lines of a compressed split.
_LINES_PER_BYTE = 2**16


def read_feed(
    spark: SparkSession, path: str, *, multiline: Multiline = False, glob: bool = False
) -> Feed:
    """Read one file, or all files under a directory regardless of name. Object keys are relative to that directory.

    Compression (gzip, bzip2 or zstd) is detected from file content. Only Hadoop's markers, checksums and
    ``_temporary`` directories are skipped.

    Args:
        glob: Expand ``*``, ``?``, ``[]`` and ``{}`` in the path instead of treating it literally.
    """
    path = qualify_path(spark, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    matches = (
        expand_glob(spark, path) if glob else [path] * file_system.exists(hadoop_path)
    )
    if not matches:
        raise FileNotFoundError(f"{path} does not exist")
    prefix = re.split(GLOB_CHARACTER, path)[0] if glob else path
    root = (
        path
        if matches == [path] and file_system.isDirectory(hadoop_path)
        else prefix.rpartition("/")[0] + "/"
    )
    entries = spark.createDataFrame(
        pa.table({"object_key": [match.removeprefix(root) for match in matches]})
    )
    feed = open_feed(list_files(entries, root), root, multiline=multiline)
    if feed.files.isEmpty():
        raise FileNotFoundError(f"{path} holds no files")
    return feed


def open_feed(
    keys: DataFrame, root: str, *, multiline: Multiline = False, isolate: bool = False
) -> Feed:
    """Build a feed from distinct ``object_key`` values under ``root``. Existing files get IDs from 1 in key order.

    No other files are accessed, and only the header of a rejected file is read. See ``inspect_files`` for ``isolate``.
    """
    spark = keys.sparkSession
    if isinstance(multiline, DataFrame):
        multiline_keys = multiline.selectExpr(
            "object_key", "true AS multiline"
        ).distinct()
        keys = keys.join(multiline_keys, "object_key", "left").fillna(
            {"multiline": False}
        )
    else:
        multiline_expr = (
            f"object_key RLIKE {literal(multiline)}"
            if isinstance(multiline, str)
            else str(multiline)
        )
        keys = derive(keys, multiline=multiline_expr)
    files = with_row_number(
        materialize(inspect_files(keys, qualify_path(spark, root), isolate)),
        "file_id",
        ["object_key"],
    )
    accepted_files = validate_columns(files).filter("accepted")
    multiline_flags = sorted(
        row.multiline for row in accepted_files.select("multiline").distinct().collect()
    )
    record_dfs = (
        _read_records(accepted_files.filter(f"multiline = {flag}"), flag)
        for flag in multiline_flags
    )
    empty_df = spark.sql(
        "SELECT 0L AS file_id, 0L AS record_seq, '' AS record_text LIMIT 0"
    )
    return Feed(
        files.drop("location"),
        reduce(lambda acc, df: acc.unionByName(df), record_dfs, empty_df),
    )


def scan_hits(
    spark: SparkSession, path: str, *, multiline: Multiline = False, glob: bool = False
) -> DataFrame:
    """Read hit files as one log sequenced by path and line. Missing columns raise before any data row is read."""
    feed = read_feed(spark, path, multiline=multiline, glob=glob)
    report_invalid_headers(feed.files, strict=True)
    return feed_hits(feed)


def _read_records(files: DataFrame, multiline: bool) -> DataFrame:
    """Read records, skipping headers. ``record_seq`` increases within a file and is 0 only for its first line."""
    uri = "_metadata.file_path"
    decoded_uri = (
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    lines = (
        _scan_lines_by_split(files, "\n" if multiline else None)
        .selectExpr(
            f"replace({decoded_uri}, ':///', ':/') AS location",
            f"_metadata.file_block_start * {_LINES_PER_BYTE} + {ROW_INDEX_IN_PARTITION} AS record_seq",
            "value AS record_text",
        )
        .join(broadcast_if_small(files, "location"), "location")
        .select("file_id", "record_seq", "record_text")
    )
    return (_join_quoted_lines(lines) if multiline else lines).filter("record_seq > 0")


def _scan_lines_by_split(files: DataFrame, line_sep: str | None) -> DataFrame:
    """Read each ``location`` as text with one partition per split, so the row index is the line number in the split.

    A scan bin-packs splits using the config of the session that created it, so it is created in a cloned session.
    The paths, which Spark's planner needs, are collected in the JVM without passing through Python.
    """
    spark = files.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    cloned_session.conf().unset("spark.sql.files.maxPartitionNum")
    paths = files.selectExpr(
        rf"regexp_replace(location, {literal(GLOB_CHARACTER)}, r'\\$0')"
    )
    paths = getattr(paths._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    reader = (
        cloned_session.read().option("lineSep", line_sep)
        if line_sep
        else cloned_session.read()
    )
    plan = reader.text(paths).logicalPlan()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines.

    Each line either sets the in-quotes state regardless of its starting state, preserves it, or toggles it. The
    current state is therefore the last one set, toggled once for each toggling line since.
    """
    classified_lines = derive(
        lines,
        opens=tsv.ends_in_quotes("record_text", starts_in_quotes=False),
        stays_open=tsv.ends_in_quotes("record_text", starts_in_quotes=True),
        flip="int(opens AND NOT stays_open)",
    )
    line_sequences = (
        Sequences.of(classified_lines, ["file_id"], ["record_seq"])
        .scan(flips=total("flip"))
        .scan(fixed_state=previous("IF(opens = stays_open, int(opens) + flips, NULL)"))
        .scan(
            first_line=latest(
                "IF((coalesce(fixed_state, 0) + flips - flip) % 2 = 0, record_seq, NULL)"
            )
        )
    )
    return (
        line_sequences.rows.groupBy("file_id", "first_line")
        .agg(
            *exprs(
                r"listagg(record_text, '\n') WITHIN GROUP (ORDER BY record_seq) AS text"
            )
        )
        .selectExpr(
            "file_id",
            "first_line AS record_seq",
            r"regexp_replace(text, r'\r\z', '') AS record_text",
        )
    )
