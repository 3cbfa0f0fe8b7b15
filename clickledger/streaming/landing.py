"""Run attribution on hit files as they arrive, carrying last-touch search state across files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.jobs.ledgers import LastTouchStore
from clickledger.operators.attribution import IS_CREDITED
from clickledger.operators.quality import (
    COUNTERS,
    digest,
    digest_events,
    run_counters,
    with_counters,
)
from clickledger.plans.checkpoints import materialize
from clickledger.schema import MONEY_TYPE, TOUCH_KEYS_DDL, VISITOR_KEYS_DDL
from clickledger.settings import Settings
from clickledger.sinks.tables import AppendTable
from clickledger.sources.feed import Feed, feed_hits
from clickledger.sources.files import open_feed
from clickledger.storage import escape_glob, qualify_path
from clickledger.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class FileAttributionJob(StreamJob):
    """Process a stream of file notifications, using ``open_files`` to turn each micro-batch into a feed.

    Attributed sales are appended to ``sales``. Every file gets a row in ``files``: with its counters if it is
    accepted, or with its missing columns if it is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        open_files: Callable[[DataFrame], Feed],
    ) -> None:
        super().__init__(spark, folder, settings)
        self._open_files = open_files
        self._touches = LastTouchStore(spark, folder)
        sales_schema = f"object_key STRING, record_seq BIGINT, {VISITOR_KEYS_DDL}, revenue {MONEY_TYPE}, {TOUCH_KEYS_DDL}"
        self.sales = AppendTable(spark, f"{folder}/sales", sales_schema)
        status_ddl = "file_id BIGINT, object_key STRING, accepted BOOLEAN, missing_columns STRING"
        counters_ddl = ", ".join(f"{name} BIGINT" for name in COUNTERS)
        self.files = AppendTable(
            spark,
            f"{folder}/files",
            f"{status_ddl}, {counters_ddl}, attributed_revenue {MONEY_TYPE}",
        )

    def check(self, stream: DataFrame) -> None:
        """Skip schema validation: notifications have no hit columns, and each file's header is checked on arrival."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        feed = self._open_files(batch_df)
        hits = feed_hits(feed, file_order=["delivered_at", "file_id", "object_key"])
        hit_summary = digest(hits, self.settings, "file_id")
        attributed = self._touches.credit(digest_events(hit_summary), batch_id).filter(
            IS_CREDITED
        )
        sales = materialize(attributed.selectExpr("*", "hit_seq.*", "1L AS sale_count"))
        self.sales.write(sales, batch_id)
        self.files.write(
            with_counters(feed.files, run_counters(hit_summary, sales, by=["file_id"])),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.files.read()


def watch_folder(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    settings: Settings,
    *,
    multiline: bool = False,
    files_per_batch: int = 1000,
    **trigger: str | bool,
) -> tuple[FileAttributionJob, StreamingQuery]:
    """Start a ``FileAttributionJob`` on the files that arrive under ``landing_dir``, in order of modification time.

    Files must appear atomically, as they do when uploaded or renamed into place. Spark's file source treats names
    that start with ``.`` or ``_`` as in-progress uploads and skips zero-byte files, so neither gets a row.
    """
    root = qualify_path(spark, landing_dir)

    def open_files(notifications: DataFrame) -> Feed:
        keys = notifications.selectExpr(
            f"substring(replace(path, ':///', ':/'), {len(root) + 2}) AS object_key"
        )
        return open_feed(keys, root, multiline=multiline)

    # By default, Spark silently skips a file copied in with a modification time a week older than the newest file's.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    notifications = spark.readStream.load(
        escape_glob(landing_dir), "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    job = FileAttributionJob(spark, folder, settings, open_files)
    return job, job.start(notifications.select("path"), **trigger)
