"""Streaming jobs whose micro-batches are ascending ranges of ``hit_seq``. Rows within a batch may be unordered."""

from functools import cached_property

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.functions.times import DAY
from clickledger.jobs.ledgers import KeywordTotalsStore, LastTouchStore
from clickledger.operators.attribution import split_searches_and_sales
from clickledger.operators.hits import searches_and_sales, visitor_hits
from clickledger.operators.resends import with_fingerprint
from clickledger.operators.visitors import ACTIVITY_TOTALS
from clickledger.plans.checkpoints import materialize
from clickledger.plans.sequences import Sequences, previous
from clickledger.schema import (
    IS_SEARCH,
    MONEY_TYPE,
    TOUCH_KEYS,
    TOUCH_KEYS_DDL,
    VISITOR_KEYS,
    VISITOR_KEYS_DDL,
)
from clickledger.sinks.tables import AppendTable, UpsertTable
from clickledger.streaming.job import StreamJob

_EVENT_STRUCT = "struct(hit_time, hit_seq, search_domain, search_keyword, revenue)"
_EVENT_TYPE = (
    f"STRUCT<hit_time BIGINT, hit_seq BIGINT, {TOUCH_KEYS_DDL}, revenue {MONEY_TYPE}>"
)
_SEARCH_STRUCT = f"IF(is_search, {_EVENT_STRUCT}, NULL)"


class SaleAttributionJob(StreamJob):
    """Attribute each sale to its last touch in arrival order and append it to ``sales``."""

    @cached_property
    def sales(self) -> AppendTable:
        schema = f"hit_seq BIGINT, {VISITOR_KEYS_DDL}, revenue {MONEY_TYPE}, {TOUCH_KEYS_DDL}"
        return AppendTable(self.spark, f"{self.folder}/sales", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return searches_and_sales(stream, self.settings)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.write(
            LastTouchStore(self.spark, self.folder).credit(
                materialize(batch_df), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sales.read()


class KeywordRevenueJob(StreamJob):
    """Maintain running totals of searches and revenue per touch, attributed in arrival order."""

    @cached_property
    def ledger(self) -> KeywordTotalsStore:
        return KeywordTotalsStore(self.spark, self.folder, self.settings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return searches_and_sales(stream, self.settings)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.add_events(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.totals.read().drop("last_sale_seq")


class VisitorStateJob(StreamJob):
    """Maintain each visitor's last touch and totals in a streaming aggregation with map-side combine."""

    output_mode = "update"

    @cached_property
    def visitors(self) -> UpsertTable:
        totals_ddl = f"hit_count BIGINT, searches BIGINT, sale_count BIGINT, revenue {MONEY_TYPE}"
        schema = (
            f"{VISITOR_KEYS_DDL}, last_hit_seq BIGINT, {TOUCH_KEYS_DDL}, {totals_ddl}"
        )
        return UpsertTable(self.spark, f"{self.folder}/visitors", schema, VISITOR_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        last_touch_exprs = (
            f"max_by({name}, IF({IS_SEARCH}, hit_seq, NULL)) AS {name}"
            for name in TOUCH_KEYS
        )
        by_visitor = visitor_hits(stream, self.settings).groupBy(*VISITOR_KEYS)
        return by_visitor.agg(
            *exprs("max(hit_seq) AS last_hit_seq", *last_touch_exprs, *ACTIVITY_TOTALS)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so the aggregation runs and commits its state even if the table already has this batch.
        self.visitors.upsert(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.visitors.read()


class EventTimeAttributionJob(StreamJob):
    """Emit each sale immediately with event-time attribution, and update it when a late search supersedes its touch.

    There is no watermark, so all timestamped searches and sales are kept in ``history``, partitioned by day. Each
    search is stored again at the time of the visitor's next search, and the latest is in ``visitors``. Finding the last
    search before a given time thus needs no lookback, and a batch reads history only from its earliest late hit onward.
    """

    @cached_property
    def sales(self) -> UpsertTable:
        schema = (
            f"hit_seq BIGINT, revenue {MONEY_TYPE}, search_seq BIGINT, {TOUCH_KEYS_DDL}"
        )
        return UpsertTable(self.spark, f"{self.folder}/sales", schema, ["hit_seq"])

    @cached_property
    def history(self) -> AppendTable:
        schema = f"{VISITOR_KEYS_DDL}, filed_at BIGINT, event {_EVENT_TYPE}, day BIGINT"
        return AppendTable(
            self.spark, f"{self.folder}/history", schema, partition_by=["day"]
        )

    @cached_property
    def visitors(self) -> UpsertTable:
        schema = f"{VISITOR_KEYS_DDL}, last_time BIGINT, last_search {_EVENT_TYPE}"
        return UpsertTable(self.spark, f"{self.folder}/visitors", schema, VISITOR_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return split_searches_and_sales(
            searches_and_sales(stream, self.settings, "hit_time", "true AS is_new")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        time_ranges = materialize(
            events.filter("hit_time IS NOT NULL")
            .groupBy(*VISITOR_KEYS)
            .agg(
                *exprs(
                    "min(hit_time) AS since",
                    "max(hit_time) AS until",
                    f"max({_SEARCH_STRUCT}) AS newest_search",
                )
            )
        )
        time_ranges = materialize(
            time_ranges.join(
                self.visitors.lookup(time_ranges, before=batch_id),
                list(VISITOR_KEYS),
                "left",
            )
        )
        all_events = events.unionByName(
            self.context(time_ranges, batch_id), allowMissingColumns=True
        )
        timeline = Sequences.of(
            all_events, VISITOR_KEYS, ["hit_time", "is_search", "hit_seq"]
        ).scan(
            search=previous(_SEARCH_STRUCT),
            search_is_new=previous("IF(is_search, is_new IS TRUE, NULL)"),
        )
        updates = materialize(timeline.rows.filter("is_new OR search_is_new"))

        attribution_exprs = (
            "search.hit_seq AS search_seq",
            *(f"search.{name}" for name in TOUCH_KEYS),
        )
        self.sales.upsert(
            updates.filter("NOT is_search").selectExpr(
                "hit_seq", "revenue", *attribution_exprs
            ),
            batch_id,
        )
        event_expr = f"explode(array_compact(array(IF(is_new, {_EVENT_STRUCT}, NULL), IF(is_search, search, NULL)))) AS event"
        history_df = updates.selectExpr(
            *VISITOR_KEYS,
            "hit_time AS filed_at",
            event_expr,
            f"{_partition_day_expr('hit_time')} AS day",
        )
        self.history.write(
            history_df.filter("filed_at IS NOT NULL").hint("rebalance", "day"), batch_id
        )
        state_exprs = {
            "last_time": "greatest(last_time, until)",
            "last_search": "greatest(last_search, newest_search)",
        }
        self.visitors.upsert(derive(time_ranges, **state_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.sales.read()

    def context(self, time_ranges: DataFrame, batch_id: int) -> DataFrame:
        """Return each visitor's stored events at or after ``since``, plus the last search before it.

        The aggregation deduplicates the later events and keeps only the latest of the earlier searches. Grouping by a
        struct stops it from reusing the join's partitioning, so Spark can split skewed join partitions.
        """
        events = time_ranges.filter("last_search IS NOT NULL").selectExpr(
            *VISITOR_KEYS, "since", "last_search AS event"
        )
        late_ranges = time_ranges.filter("since <= last_time").select(
            *VISITOR_KEYS, "since"
        )
        [min_late_time] = late_ranges.selectExpr("min(since)").first()
        if min_late_time is not None:
            history_df = self.history.read(before=batch_id).filter(
                f"day >= {_partition_day_expr(f'{min_late_time}L')}"
            )
            events = events.union(
                history_df.join(late_ranges, list(VISITOR_KEYS))
                .filter("filed_at >= since")
                .select(events.columns)
            )
        return (
            events.groupBy(
                *exprs(
                    "struct(ip, user_agent) AS visitor",
                    "IF(event.hit_time >= since, event, NULL)",
                )
            )
            .agg(*exprs("max(event) AS event"))
            .selectExpr("visitor.*", "event.*", "event.revenue IS NULL AS is_search")
        )


class HitDeduplicationJob(StreamJob):
    """Deduplicate hits without a watermark, appending each first occurrence with all its columns to ``kept``.

    The state holds the minimum ``hit_seq`` per fingerprint. Unlike ``dropDuplicates``, an aggregation reliably picks
    the first occurrence within a batch, and combines large numbers of duplicates before the shuffle.
    """

    output_mode = "update"

    @cached_property
    def kept(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/kept")

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_occurrences = (
            with_fingerprint(stream)
            .groupBy("fingerprint")
            .agg(*exprs("min(hit_seq) AS hit_seq"))
        )
        incoming_hits = stream.selectExpr("hit_seq", "struct(*) AS hit")
        return incoming_hits.unionByName(
            first_occurrences.select("hit_seq"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        deduplicated_df = batch_df.filter("hit IS NOT NULL").join(
            batch_df.filter("hit IS NULL"), "hit_seq", "left_semi"
        )
        self.kept.write(deduplicated_df.select("hit.*"), batch_id)

    def result(self) -> DataFrame:
        return self.kept.read()


def _partition_day_expr(time_expr: str) -> str:
    """Return a SQL expression for the day partition, clamped so outlier timestamps do not create many partitions."""
    return f"least(greatest({time_expr} DIV {DAY}, 0), {2**15})"
