"""Test streaming job output between micro-batches and after Spark retries a batch."""

import os
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from clickledger import MissingColumnsError
from clickledger.functions.times import DAY, HOUR
from clickledger.queries import streams
from clickledger.queries.shop import SHOP_SETTINGS
from clickledger.schema import REQUIRED_COLUMNS
from clickledger.streaming import arrival, event_time
from clickledger.streaming.job import StreamJob
from clickledger.streaming.landing import watch_folder
from clickledger.streaming.replay import split_into_ranges
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    EPOCH,
    assert_same_rows,
    configured,
    hit,
    make_hits_df,
    write_hit_file,
)


class StreamJobHarness:
    """Run a job one micro-batch at a time, with a new job instance and streaming query for each batch."""

    def __init__(self, spark, folder: Path, job_type: type[StreamJob]) -> None:
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.sent = 0

    def send(self, *hits: dict, received: int = 0, crash: bool = False) -> StreamJob:
        """Process ``hits`` as one batch. With ``crash``, fail after the writes so that Spark retries the batch."""
        received_at = EPOCH + timedelta(seconds=received)
        numbered_hits = [
            {**row, "hit_seq": seq, "received_at": received_at}
            for seq, row in enumerate(hits, self.sent + 1)
        ]
        self.sent += len(hits)
        batch_df = make_hits_df(self.spark, reversed(numbered_hits))
        batch_df.write.parquet(str(self.folder / "in"), mode="append")
        stream_df = self.spark.readStream.schema(batch_df.schema).parquet(
            str(self.folder / "in")
        )

        class FailingJob(self.job_type):
            def process(self, df, batch_id):
                super().process(df, batch_id)
                raise InterruptedError

        if crash:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                FailingJob(self.spark, str(self.folder), SHOP_SETTINGS).start(
                    stream_df
                ).awaitTermination()
        job = self.job_type(self.spark, str(self.folder), SHOP_SETTINGS)
        job.start(stream_df).awaitTermination()
        return job


@pytest.fixture
def deliveries(spark, tmp_path):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield lambda job_type: StreamJobHarness(spark, tmp_path, job_type)


def test_rejects_stream_with_missing_required_columns(spark, tmp_path):
    stream_df = spark.readStream.schema(
        make_hits_df(spark, []).drop("referrer", "hit_seq").schema
    ).parquet(str(tmp_path))
    with pytest.raises(MissingColumnsError, match="hit_seq, referrer"):
        arrival.SaleAttributionJob(spark, str(tmp_path), SHOP_SETTINGS).start(stream_df)


def test_split_into_ranges_covers_all_rows_in_ascending_order(spark):
    df = spark.range(2**62, 2**62 + 9)
    assert [
        [row.id - 2**62 for row in range_df.collect()]
        for range_df in split_into_ranges(df, "id")
    ] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
    ]


def test_files_with_same_timestamp_are_split_into_three_batches(spark, tmp_path):
    tables = generate_edge_case_tables()
    files = [
        {**file, "delivered_at": EPOCH} for file in tables["feed_files"].to_pylist()
    ]
    write_tables({**tables, "feed_files": pa.Table.from_pylist(files)}, tmp_path)
    streams.stream_feed_files(spark, str(tmp_path), output=str(tmp_path / "job"))
    batches_df = spark.read.parquet(str(tmp_path / "job" / "files")).select(
        "file_id", "batch"
    )
    assert sorted(batches_df.collect()) == list(enumerate([0, 0, 1, 1, 2, 2, 2]))


@pytest.mark.parametrize(
    ("job_type", "columns", "expected"),
    [
        (
            arrival.SaleAttributionJob,
            "hit_seq search_keyword",
            [(1, None), (3, "a"), (4, "b")],
        ),
        (
            arrival.KeywordRevenueJob,
            "search_keyword searches sale_count",
            [("a", 1, 1), ("b", 1, 1)],
        ),
        (
            arrival.VisitorStateJob,
            "last_hit_seq search_keyword hit_count revenue",
            [(4, "b", 4, Decimal(6))],
        ),
        (
            arrival.HitDeduplicationJob,
            "hit_seq date_time",
            [(seq, "1970-01-01 00:00:01") for seq in (1, 2, 4)],
        ),
    ],
)
def test_batch_retry_is_idempotent(deliveries, job_type, columns, expected):
    harness = deliveries(job_type)
    harness.send(hit(buy=1), hit(search="a"))
    job = harness.send(hit(buy=1), hit(search="b", buy=4), crash=True)
    assert_same_rows(job.result().select(columns.split()).collect(), expected)


def test_sale_is_published_immediately_and_reattributed_to_late_search(deliveries):
    def get_attributions(job: StreamJob) -> dict:
        return dict(job.result().select("hit_seq", "search_keyword").collect())

    harness = deliveries(arrival.EventTimeAttributionJob)
    assert get_attributions(
        harness.send(hit(10, buy=1), hit(30, buy=2), hit(20, search="a"))
    ) == {1: None, 2: "a"}
    assert get_attributions(
        harness.send(hit(5, search="b"), hit(30, search="c"), crash=True)
    ) == {1: "b", 2: "a"}
    assert get_attributions(harness.send(hit(25, buy=3))) == {1: "b", 2: "a", 6: "a"}


def test_batch_prunes_history_partitions_before_earliest_late_hit(deliveries, tmp_path):
    harness = deliveries(arrival.EventTimeAttributionJob)
    harness.send(hit(5, search="old"), hit(5, who="idle", search="idle"))
    for day in range(1, 5):
        harness.send(
            hit(day * DAY, buy=day), hit(day * DAY, who=f"new {day}", search="other")
        )
    harness.send(hit(5 * DAY, search="new"))
    for file in (tmp_path / "history").glob("batch=*/day=[0-3]/*.parquet"):
        file.write_text("made up: this would fail any job that opened it")

    job = harness.send(
        hit(4 * DAY + 9, buy=10), hit(6 * DAY, buy=20), hit(9, who="idle", buy=30)
    )
    attributions = dict(job.result().select("revenue", "search_keyword").collect())
    assert attributions == {
        **dict.fromkeys([1, 2, 3, 4, 10], "old"),
        20: "new",
        30: "idle",
    }


def test_late_hit_merges_two_open_sessions(deliveries):
    def collect_sessions(df) -> list:
        return sorted(
            map(tuple, df.select("start_time", "end_time", "hit_count").collect())
        )

    harness = deliveries(event_time.SessionizationJob)
    assert collect_sessions(harness.send(hit(0), hit(3600), received=DAY).result()) == [
        (0, 0, 1),
        (3600, 3600, 1),
    ]
    job = harness.send(
        hit(1800), hit(1799), hit("untimed"), received=DAY + 1800, crash=True
    )
    assert (collect_sessions(job.result()), collect_sessions(job.closed.read())) == (
        [(0, 3600, 3)],
        [],
    )
    assert {row.hit_time_gmt for row in job.unusable.read().collect()} == {
        "1799",
        "untimed",
    }
    job = harness.send(hit(2 * DAY), received=2 * DAY)
    assert (
        collect_sessions(job.closed.read()),
        collect_sessions(job.still_open.read_last()),
    ) == ([(0, 3600, 3)], [(2 * DAY, 2 * DAY, 1)])


def test_abandoned_cart_is_reported_only_when_no_purchase_can_still_arrive(deliveries):
    def get_reported_ips(job: StreamJob) -> list[str]:
        return sorted(row.ip for row in job.result().collect())

    harness = deliveries(event_time.AbandonedCartJob)
    assert (
        get_reported_ips(
            harness.send(
                *(hit(0, who=ip, event_list="12") for ip in "ab"), received=DAY
            )
        )
        == []
    )
    assert (
        get_reported_ips(harness.send(hit(HOUR, who="a", buy=0), received=DAY + HOUR))
        == []
    )
    job = harness.send(
        hit(DAY, who="c", event_list="12"), received=DAY + HOUR + 1, crash=True
    )
    assert get_reported_ips(job) == ["b"]
    job.finish()
    assert get_reported_ips(job) == ["b", "c"]
    with pytest.raises(RuntimeError, match="finished"):
        harness.send(hit())


def test_watermark_does_not_drop_valid_searches(deliveries):
    harness = deliveries(event_time.SearchWindowJob)
    harness.send(
        hit(9 * DAY + HOUR, search="early clock"),
        hit(8 * DAY, search="a"),
        received=9 * DAY,
    )
    job = harness.send(
        hit(8 * DAY, search="a"),
        hit(8 * DAY - 1, search="too late"),
        received=9 * DAY,
        crash=True,
    )
    oldest_windows_df = (
        job.result()
        .filter(f"window_start <= {8 * DAY}")
        .select("window_start", "searches", "keywords")
    )
    assert_same_rows(
        oldest_windows_df.collect(),
        [(8 * DAY - 900 * offset, 2, 1) for offset in range(4)],
    )
    assert [row.hit_seq for row in job.unusable.read().collect()] == [4]


def test_watch_folder_processes_each_file_exactly_once(spark, tmp_path):
    def write_input_file(
        name: str, mtime: int, hits: list[dict], columns=REQUIRED_COLUMNS
    ) -> None:
        os.utime(write_hit_file(tmp_path / "in" / name, hits, columns), (mtime, mtime))

    def process_available_files():
        job, query = watch_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "job"), SHOP_SETTINGS
        )
        query.awaitTermination()
        return job

    write_input_file("z/first [1] ä.tsv", 100 * DAY, [hit(buy=1), hit(search="a")])
    write_input_file("a/second.tsv", 101 * DAY, [hit(buy=2)], REQUIRED_COLUMNS[::-1])
    process_available_files()
    write_input_file("refused.tsv", 102 * DAY, [hit(search="b")], REQUIRED_COLUMNS[1:])
    write_input_file("copied with its old date.tsv", DAY, [hit(buy=4)])
    job = process_available_files()

    assert_same_rows(
        job.sales.read().select("search_keyword", "revenue").collect(),
        [("a", 2.0), ("a", 4.0)],
    )
    file_log_df = job.files.read().select("accepted", "missing_columns", "total_rows")
    assert_same_rows(
        file_log_df.collect(),
        [(True, "", 2), (True, "", 1), (False, "hit_time_gmt", None), (True, "", 1)],
    )
