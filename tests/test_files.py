"""End-to-end tests from hit files on disk to byte-exact reports. The file contents are synthetic."""

import csv
import gzip
import json
import random
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from clickledger import MissingColumnsError, cli
from clickledger.jobs.reports import run_per_file_reports, run_report
from clickledger.jobs.requests import serve_requests
from clickledger.jobs.tables import load_feed
from clickledger.operators.quality import COUNTERS
from clickledger.queries import reports
from clickledger.queries.shop import SHOP_SETTINGS, SHOP_EVENT_TIME_SETTINGS
from clickledger.schema import REQUIRED_COLUMNS
from clickledger.sinks.reports import read_report_folder, write_report_folder
from clickledger.sources.feed import read_archived_feed
from clickledger.sources.files import open_feed, read_feed, scan_hits
from tests.support import (
    assert_same_rows,
    configured,
    get_data_dir,
    hit,
    get_physical_plan,
    write_hit_file,
)

EXPECTED_HEADER = "Search Engine Domain\tSearch Keyword\tRevenue"
REPORT_FILENAME = "1970-01-01_SearchKeywordPerformance.tab"
REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP_NTZ, input_key STRING, default_key STRING, output_prefix STRING"
SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
}


def read_visible_files(directory: Path) -> dict[str, str]:
    """Return the text of every non-hidden file under a directory, keyed by relative path."""
    visible_paths = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {
        str(path.relative_to(directory)): path.read_bytes().decode()
        for path in visible_paths
    }


def test_report_command_overwrites_existing_report_with_exact_bytes(
    spark, tmp_path, capsys
):
    purchases = [
        ("www.google.com", "ipod", 190),
        ("www.bing.com", "zune", 250),
        ("www.google.com", "Ipod", 290),
    ]
    rows = [
        hit(1254033280, who=keyword, engine=engine, search=keyword)
        for engine, keyword, _ in purchases
    ]
    rows += [
        hit(who=keyword, buy=amount, date_time="junk")
        for _, keyword, amount in purchases
    ]
    source = write_hit_file(
        tmp_path / "in" / "log[3][5] {ä}*%20.sql",
        [*rows, hit(who=" ", buy=1), hit(buy=0)],
    )
    write_hit_file(
        tmp_path / "in" / "log35 ä%20.sql", [hit(search="matched by a glob", buy=1)]
    )
    filename = "2009-09-27_SearchKeywordPerformance.tab"
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / filename).write_text(
        "an earlier report that was much longer" * 9
    )

    assert (
        cli.main(
            ["report", source, str(tmp_path / "out"), "--owned-domain", "shop.example"]
        )
        == 0
    )
    assert read_visible_files(tmp_path / "out") == {
        filename: f"{EXPECTED_HEADER}\ngoogle.com\tipod\t480.00\nbing.com\tzune\t250.00"
    }
    assert json.loads(capsys.readouterr().out) == {
        "input_file": source,
        "output_file": str(tmp_path / "out" / filename),
        "keywords_found": 2,
        "total_rows": 8,
        "skipped_rows": 1,
        "purchase_rows": 4,
        "attributed_rows": 3,
    }


def test_commands_fail_with_a_message_and_write_nothing(spark, tmp_path, capsys):
    invalid_file = write_hit_file(
        tmp_path / "in.tsv", [hit()], columns=REQUIRED_COLUMNS[1:-1]
    )
    empty_dir = str(Path(write_hit_file(tmp_path / "empty" / "_SUCCESS", [])).parent)
    missing_file = str(tmp_path / "gone.tsv")
    for source, message in [
        (invalid_file, "hit_time_gmt, referrer"),
        (missing_file, "does not exist"),
        (empty_dir, "no files"),
    ]:
        assert cli.main(["load", source, str(tmp_path / "out")]) == 1
        assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_zero_byte_file_reports_all_required_columns_missing(spark, tmp_path):
    (tmp_path / "empty.tsv").touch()
    with pytest.raises(MissingColumnsError) as exc_info:
        scan_hits(spark, str(tmp_path))
    assert exc_info.value.missing == sorted(REQUIRED_COLUMNS)


def test_no_attributed_sales_writes_header_only_report_with_fallback_date(
    spark, tmp_path, caplog
):
    write_hit_file(tmp_path / "in" / "header-only.tsv", [])
    write_hit_file(
        tmp_path / "in" / "refused.tsv",
        [hit(search="a", buy=1)],
        columns=REQUIRED_COLUMNS[1:],
    )
    run_report(
        read_feed(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        SHOP_SETTINGS,
        fallback=date(2030, 1, 2),
    )
    assert read_visible_files(tmp_path / "out") == {
        "2030-01-02_SearchKeywordPerformance.tab": EXPECTED_HEADER
    }
    assert "refused.tsv lacks required columns: hit_time_gmt" in caplog.text


def test_report_file_quotes_only_fields_with_tabs_or_line_breaks(spark, tmp_path):
    source = write_hit_file(
        tmp_path / "in.tsv",
        [hit(search='12" a\\b', buy=2), hit(search='a\t"b"\nc', buy=1)],
    )
    run_report(read_feed(spark, source), str(tmp_path / "out"), SHOP_SETTINGS)
    assert read_visible_files(tmp_path / "out") == {
        REPORT_FILENAME: f'{EXPECTED_HEADER}\ne.test\t12" a\\b\t2.00\ne.test\t"a\t""b""\nc"\t1.00'
    }


def test_report_folder_has_single_part_file_that_round_trips(spark, tmp_path):
    keywords = ['"a"', '12" a\\', "a\tb", "a\nb", "a\rb", "a\r\nb", "#🎁"]
    rows = [
        row
        for n, keyword in enumerate(keywords)
        for row in (hit(2 * n, search=keyword), hit(2 * n + 1, buy=9 - n))
    ]
    (tmp_path / "out" / REPORT_FILENAME).mkdir(parents=True)
    (tmp_path / "out" / REPORT_FILENAME / "part-of-an-earlier-run.csv").write_text(
        EXPECTED_HEADER
    )
    feed = read_feed(spark, write_hit_file(tmp_path / "in.tsv", rows))
    run = run_report(
        feed, str(tmp_path / "out"), SHOP_EVENT_TIME_SETTINGS, write=write_report_folder
    )

    expected = [
        ["e.test", keyword, f"{9 - n}.00"] for n, keyword in enumerate(keywords)
    ]
    [part_file] = read_visible_files(tmp_path / "out")
    with open(tmp_path / "out" / part_file, encoding="utf-8", newline="") as lines:
        assert list(csv.reader(lines, delimiter="\t")) == [
            EXPECTED_HEADER.split("\t"),
            *expected,
        ]
    assert_same_rows(read_report_folder(spark, run.output_path).collect(), expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_multi_split_files_load_in_order_with_per_file_headers(
    slicing_spark, tmp_path, multiline
):
    rng = random.Random(0)
    alphabet = [
        "a",
        "é",
        '"',
        '"',
        "\t",
        "\\",
        " ",
        *(["\n", "\n", "\r\n"] if multiline else []),
    ]
    layouts = {
        "a/1.tsv": (REQUIRED_COLUMNS, "\n"),
        "a/2 ü.txt": (
            ("extra\nname" if multiline else "extra", *reversed(REQUIRED_COLUMNS)),
            "\r\n",
        ),
        "b": (REQUIRED_COLUMNS, "\n"),
    }
    expected = []
    for file_id, (name, (columns, line_end)) in enumerate(layouts.items(), 1):
        rows = [
            {
                column: "".join(rng.choices(alphabet, k=rng.randrange(4)))
                for column in columns
            }
            for _ in range(90)
        ]
        rows[3] = {column: column for column in columns}
        write_hit_file(tmp_path / "in" / name, rows, columns, line_end)
        expected += [
            (file_id, row_number, *(row[c] or None for c in REQUIRED_COLUMNS))
            for row_number, row in enumerate(rows, 1)
        ]

    with configured(slicing_spark, SMALL_SPLIT_CONFIG):
        feed = read_feed(slicing_spark, str(tmp_path / "in"), multiline=multiline)
        load_feed(feed, str(tmp_path))
        loaded = load_feed(feed, str(tmp_path))
    assert read_visible_files(tmp_path / "in").keys() == layouts.keys()
    assert_same_rows(
        loaded.collect(), [(seq, *row) for seq, row in enumerate(expected, 1)]
    )


def test_scan_handles_gzip_bom_blank_lines_and_short_rows(spark, tmp_path):
    text = "\ufeff" + "\t".join(REQUIRED_COLUMNS) + '\n\n1\t12" wide\n\t\n'
    (tmp_path / "hits.tsv.gz").write_bytes(gzip.compress(text.encode()))
    hits = scan_hits(spark, str(tmp_path / "*.gz"), glob=True).select(
        "hit_time_gmt", "date_time", "referrer"
    )
    assert_same_rows(hits.collect(), [("1", '12" wide', None), (None, None, None)])


def test_scan_reads_unusual_filenames_and_detects_compression_from_content(
    spark, tmp_path
):
    uncompressed = [
        "a.tsv",
        "_b.tsv",
        ".c",
        "_d/e.tsv",
        "a.gz",
        "a.GZ",
        "b.snappy",
        "hits T10:00.tsv",
        "x=1/5% +é#?",
    ]
    codec_by_file = {
        "packed.tsv": "gzip",
        "packed.gz": "gzip",
        "packed.bz2": "bz2",
        "packed.zst": "zstd",
        "_packed.gz": "bz2",
    }
    for name in [
        *uncompressed,
        *codec_by_file,
        "_SUCCESS",
        "_temporary/0/unfinished.tsv",
    ]:
        path = Path(write_hit_file(tmp_path / name, [hit(who=name)]))
        if name in codec_by_file:
            content = path.read_bytes()
            with pa.output_stream(path, codec_by_file[name]) as stream:
                stream.write(content)
    hits = scan_hits(spark, str(tmp_path)).select("hit_seq.object_key", "ip")
    assert_same_rows(
        hits.collect(), [(name, name) for name in [*uncompressed, *codec_by_file]]
    )


def test_scan_runs_in_jvm_and_multiline_applies_only_to_matching_files(spark, tmp_path):
    write_hit_file(tmp_path / "marked.tsv", [hit(who="two\nlines")])
    (tmp_path / "plain.tsv").write_text(
        "\t".join(REQUIRED_COLUMNS) + '\n\t\t\t"open\n\t\t\tnext\n'
    )
    hits = scan_hits(spark, str(tmp_path), multiline="^marked")
    assert_same_rows(hits.select("ip").collect(), [["two\nlines"], ['"open'], ["next"]])
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash",
        get_physical_plan(scan_hits(spark, str(tmp_path))),
    )


def test_each_file_gets_its_own_report_and_counters(spark, tmp_path):
    write_hit_file(tmp_path / "in" / "1.tsv", [hit(search="a"), hit(buy=1)])
    write_hit_file(tmp_path / "in" / "2.tsv", [hit(buy=2)])
    write_hit_file(
        tmp_path / "in" / "3.tsv",
        [hit(search="a", buy=4)],
        columns=REQUIRED_COLUMNS[1:],
    )
    run = run_per_file_reports(
        read_feed(spark, str(tmp_path / "in")), str(tmp_path / "out"), SHOP_SETTINGS
    )
    assert read_visible_files(tmp_path / "out") == {
        f"1/{REPORT_FILENAME}": f"{EXPECTED_HEADER}\ne.test\ta\t1.00",
        f"2/{REPORT_FILENAME}": EXPECTED_HEADER,
    }
    assert_same_rows(
        run.files.select(*COUNTERS).collect(), [(2, 0, 1, 1), (1, 0, 1, 0), [None] * 4]
    )


@pytest.mark.parametrize("command", ["audit", "report", "backfill"])
def test_rejected_rows_are_identified_by_file_and_row_number(
    spark, tmp_path, capsys, command
):
    write_hit_file(
        tmp_path / "in" / "a.tsv",
        [hit(buy=1), hit(search="a", user_agent="agent\n"), hit(who=" ")],
    )
    write_hit_file(
        tmp_path / "in" / "b.tsv",
        [hit(buy=0), *[hit()] * 70, hit(buy=2), hit(who="new", buy=3)],
    )
    audit_dir = str(tmp_path / "audit")
    output_args = (
        [audit_dir]
        if command == "audit"
        else [str(tmp_path / "out"), "--audit", audit_dir]
    )
    with configured(spark, SMALL_SPLIT_CONFIG):
        assert (
            cli.main(
                [
                    command,
                    str(tmp_path / "in"),
                    *output_args,
                    "--owned-domain",
                    "shop.example",
                    "--multiline",
                ]
            )
            == 0
        )
    assert_same_rows(
        spark.read.parquet(f"{audit_dir}/rejected_rows.parquet").collect(),
        [
            *(
                (1, "a.tsv", 1, "no_search", False),
                (1, "a.tsv", 3, "missing_identity", False),
            ),
            *(
                (2, "b.tsv", 72, "no_search", True),
                (2, "b.tsv", 73, "no_search", False),
            ),
        ],
    )
    assert (
        sum(
            json.loads(line)["total_rows"]
            for line in capsys.readouterr().out.splitlines()
        )
        == 76
    )


def test_requests_write_under_output_root_and_last_write_wins(spark, tmp_path):
    key_a, key_b = "a.tsv", "sub/b.tsv"
    write_hit_file(tmp_path / "in" / key_a, [hit(search="a", buy=1)])
    write_hit_file(tmp_path / "in" / key_b, [hit(search="b", buy=2)])
    rows = [
        (2, "", key_b, "same"),
        (1, key_a, key_b, "same/"),
        (3, "gone", key_a, "same"),
        (4, None, None, "x"),
        (5, key_a, key_a, "/../up"),
    ]
    requests = spark.createDataFrame(
        [(request_id, datetime(2030, 1, 1), *rest) for request_id, *rest in rows],
        REQUEST_SCHEMA,
    )
    responses = serve_requests(
        requests,
        read_feed(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        SHOP_SETTINGS,
    )
    assert dict(responses.select("request_id", "status").collect()) == {
        1: 200,
        2: 200,
        3: 500,
        4: 400,
        5: 200,
    }
    assert read_visible_files(tmp_path / "out") == {
        f"same/{REPORT_FILENAME}": f"{EXPECTED_HEADER}\ne.test\tb\t2.00",
        f"%2E%2E/up/{REPORT_FILENAME}": f"{EXPECTED_HEADER}\ne.test\ta\t1.00",
    }


def test_requests_command_logs_each_outcome_once_and_isolates_failures(
    spark, tmp_path, capsys
):
    valid_file = write_hit_file(
        tmp_path / "in" / "_[a].gz", [hit(who=""), hit(buy=1), hit(search="a", buy=2)]
    )
    write_hit_file(tmp_path / "in" / "short.tsv", [hit()], columns=REQUIRED_COLUMNS[2:])
    write_hit_file(tmp_path / "outside.tsv", [hit()])
    (tmp_path / "in" / "cut off.gz").write_bytes(
        gzip.compress(Path(valid_file).read_bytes() * 50_000)[:-999]
    )
    cases = [
        ("_[a].gz", "ok", "done"),
        ("_[a].gz", "x" * 300, "write_failed"),
        ("", "a", "no_input"),
        *(
            (key, "b", "not_found")
            for key in ("*", "../outside.tsv", "./short.tsv", "x" * 300, "\0")
        ),
        *((key, "c", "missing_columns") for key in ("cut off.gz", "short.tsv")),
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": "2030-01-01T00:00:00",
            "input_key": key,
            "output_prefix": prefix,
        }
        for request_id, (key, prefix, _) in enumerate(cases)
    ]
    (tmp_path / "requests.jsonl").write_text(
        "\n".join(map(json.dumps, rows + rows[:1]))
    )
    arguments = [
        "requests",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--owned-domain",
        "shop.example",
    ]
    for _ in range(2):
        assert (
            cli.main(
                [
                    *arguments,
                    "--requests",
                    f"{tmp_path}/requests.jsonl",
                    "--log",
                    f"{tmp_path}/log",
                ]
            )
            == 0
        )
        responses = list(map(json.loads, capsys.readouterr().out.splitlines()))
        assert [response["outcome"] for response in responses] == [
            outcome for _, _, outcome in cases
        ]
    assert [[response[name] for name in COUNTERS] for response in responses[:2]] == [
        [3, 1, 2, 1]
    ] * 2
    assert (
        responses[-1]["missing_columns"] == "date_time,hit_time_gmt"
        and "total_rows" not in responses[-1]
    )
    assert read_visible_files(tmp_path / "out") == {
        f"ok/{REPORT_FILENAME}": f"{EXPECTED_HEADER}\ne.test\ta\t2.00"
    }
    assert spark.read.parquet(f"{tmp_path}/log").count() == len(cases)


def test_only_requested_files_are_scanned(spark, tmp_path):
    requested_file, _ = (
        write_hit_file(tmp_path / name, [hit()]) for name in ("asked.tsv", "other.tsv")
    )
    feed = open_feed(spark.sql("SELECT 'asked.tsv' AS object_key"), str(tmp_path))
    assert feed.records.inputFiles() == [Path(requested_file).as_uri()]
    archive = read_archived_feed(spark, get_data_dir("sf0.001"))
    assert re.search(
        r"In\(file_id, \[\d+,\d+]",
        get_physical_plan(archive.narrowed(archive.files.limit(2)).records),
    )


def test_shared_dataset_report_round_trips_as_directory_and_single_file(spark):
    tables = get_data_dir("sf0.01")
    ranked = reports.ranked_report(spark, tables).collect()
    rows = [
        (domain, keyword, f"{revenue:.2f}") for _, domain, keyword, revenue in ranked
    ]
    assert_same_rows(reports.write_report_dir(spark, tables).collect(), rows)

    def quote_field(value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set("\t\r\n")
            else value
        )

    expected_text = "\n".join(
        [EXPECTED_HEADER, *("\t".join(map(quote_field, row)) for row in rows)]
    )
    assert [
        row.line for row in reports.write_report_file(spark, tables).collect()
    ] == expected_text.split("\n")
