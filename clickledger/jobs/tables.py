"""Jobs that publish Parquet tables: the hit log, the order ledger and daily keyword revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.sql import exprs
from clickledger.operators.orders import order_ledger
from clickledger.operators.trends import daily_keyword_revenue
from clickledger.plans.checkpoints import materialize, settle_sized
from clickledger.plans.numbering import (
    bitmap_bit_expr,
    bitmap_block_expr,
    row_number,
    with_block_offsets,
)
from clickledger.plans.totals import with_group_aggregates
from clickledger.schema import MONEY_TYPE, REQUIRED_COLUMNS
from clickledger.settings import Settings
from clickledger.sources.feed import (
    Feed,
    feed_hits,
    report_invalid_headers,
    validate_columns,
)
from clickledger.sources.tables import read_table, table_path
from clickledger.storage import escape_glob

_DAILY_SCHEMA = f"search_domain STRING, search_keyword STRING, sale_count BIGINT, buyers BIGINT, revenue {MONEY_TYPE}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def assign_hit_seq(feed: Feed) -> DataFrame:
    """Assign each hit a global ``hit_seq`` and a per-file ``row_no``, both starting at 1.

    A first pass builds bitmaps with one bit per record, without parsing. The hits are then joined to their bitmap
    block, so they never need to be materialized or sorted.
    """
    accepted_files = (
        validate_columns(feed.files).filter("accepted").select("file_id", "object_key")
    )
    blocks = (
        feed.records.filter("record_text != ''")
        .groupBy("file_id", *exprs(f"{bitmap_block_expr('record_seq')} AS block"))
        .agg(*exprs(f"bit_or({bitmap_bit_expr('record_seq')}) AS present"))
        .join(accepted_files, "file_id")
    )
    blocks = materialize(
        with_block_offsets(blocks, ["object_key", "block"]).drop("object_key")
    )
    blocks = settle_sized(
        with_group_aggregates(blocks, ["file_id"], file_start="min(rows_before)")
    )
    hits = feed_hits(feed).selectExpr(
        "* EXCEPT (hit_seq)",
        "hit_seq.record_seq",
        f"{bitmap_block_expr('record_seq')} AS block",
    )
    return hits.join(blocks, ["file_id", "block"]).selectExpr(
        f"{row_number('record_seq')} AS hit_seq",
        "file_id",
        "hit_seq - file_start AS row_no",
        *REQUIRED_COLUMNS,
    )


def load_feed(feed: Feed, data_dir: str, strict: bool = False) -> DataFrame:
    """Load accepted files into the ``hits`` table under ``data_dir``, with a fixed schema and explicit arrival order.

    A rerun overwrites that table and leaves the rest of the directory unchanged.
    """
    report_invalid_headers(feed.files, strict)
    assign_hit_seq(feed).write.parquet(table_path(data_dir, "hits"), mode="overwrite")
    return read_table(feed.files.sparkSession, data_dir, "hits")


def publish_orders(
    hits: DataFrame, settings: Settings, order_param: str, data_dir: str
) -> DataFrame:
    """Write the ``order_ledger`` table under ``data_dir``. A rerun overwrites that table."""
    order_ledger(hits, settings, order_param).write.parquet(
        table_path(data_dir, "order_ledger"), mode="overwrite"
    )
    return read_table(hits.sparkSession, data_dir, "order_ledger")


def publish_daily_revenue(hits: DataFrame, settings: Settings, path: str) -> DataFrame:
    """Publish keyword revenue partitioned by day. Partitions with no attributed revenue in the input are preserved."""
    daily_revenue = daily_keyword_revenue(hits, settings).hint("rebalance", "day")
    daily_revenue.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="day"
    )
    return read_daily_revenue(hits.sparkSession, path)


def rebuild_day(
    hits: DataFrame, settings: Settings, path: str, day: date | None
) -> None:
    """Overwrite one day's partition, even if the result is empty. Attribution still uses searches from any day."""
    day_filter = f"day = DATE '{day.isoformat()}'" if day else "day IS NULL"
    daily_revenue = daily_keyword_revenue(hits, settings).filter(day_filter).drop("day")
    daily_revenue.write.parquet(
        f"{path}/day={day or _NULL_PARTITION}", mode="overwrite"
    )


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily revenue table. Filters on ``day`` use partition pruning."""
    df = spark.read.schema(f"{_DAILY_SCHEMA}, day DATE").parquet(escape_glob(path))
    return df.selectExpr("day", "* EXCEPT (day)")
