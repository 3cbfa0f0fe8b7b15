"""Event-time jobs for a stream that arrives in ``received_at`` order, with hits up to a day late.

A hit is valid if its event time is at most ``MAX_LATENESS`` before its arrival and at most ``MAX_CLOCK_SKEW`` after it.
This is checked per hit, so results do not depend on batch boundaries. It also bounds the state: no valid hit can
arrive with an event time before the watermark, which is the latest arrival time minus ``MAX_LATENESS``.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from clickledger.functions import events, products, times
from clickledger.functions.sql import derive, exprs
from clickledger.operators.hits import filter_without_pushdown, with_activity
from clickledger.operators.visits import (
    VISIT_TIMEOUT_SECONDS,
    hits_to_spans,
    merge_spans,
)
from clickledger.plans.checkpoints import materialize, materialize_with_metrics
from clickledger.plans.sequences import Sequences, following
from clickledger.schema import (
    IS_IDENTIFIED,
    IS_SEARCH,
    MONEY_TYPE,
    TOUCH_KEYS,
    TOUCH_KEYS_DDL,
    VISITOR_KEYS,
    VISITOR_KEYS_DDL,
)
from clickledger.sinks.tables import AppendTable, UpsertTable
from clickledger.streaming.job import StreamJob

MAX_LATENESS = times.DAY
MAX_CLOCK_SKEW = times.HOUR

WINDOW_LENGTH = times.HOUR
WINDOW_SLIDE = 900
CART_TIMEOUT = times.HOUR

_IS_WITHIN_TIME_BOUNDS = f"coalesce(hit_time BETWEEN received - {MAX_LATENESS} AND received + {MAX_CLOCK_SKEW}, false)"
_WATERMARK_EXPR = f"max(received) - {MAX_LATENESS}"
_END_OF_STREAM = 2**62


class EventTimeJob(StreamJob):
    """Base class for jobs that quarantine, unmodified, hits with a missing or out-of-bounds event time."""

    needs = ("hit_seq", "received_at")

    @cached_property
    def unusable(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/unusable")

    def _classified(self, stream: DataFrame) -> DataFrame:
        """Add the activity columns, ``received``, ``usable`` and, for invalid hits, the raw row as ``unusable_hit``."""
        return derive(
            with_activity(derive(stream, unchanged="struct(*)"), self.settings),
            received=times.epoch_seconds("received_at"),
            usable=_IS_WITHIN_TIME_BOUNDS,
            unusable_hit="IF(usable, NULL, unchanged)",
        )

    def _set_aside(
        self, batch_df: DataFrame, batch_id: int, metric_expr: str
    ) -> tuple[DataFrame, int | None]:
        """Quarantine a batch's invalid hits. Return the materialized valid rows and ``metric_expr`` over all rows."""
        batch_df, metrics = materialize_with_metrics(
            batch_df, unusable_hits="count(unusable_hit)", measure=metric_expr
        )
        if metrics["unusable_hits"]:
            self.unusable.write(
                batch_df.filter("unusable_hit IS NOT NULL").select("unusable_hit.*"),
                batch_id,
            )
        return batch_df.filter("unusable_hit IS NULL"), metrics["measure"]


class SearchWindowJob(EventTimeJob):
    """Maintain search and distinct keyword counts per search engine over a one-hour sliding window.

    The streaming aggregation counts each keyword per 15-minute bucket, and the watermark evicts the state of
    expired buckets. Windows that a batch may have changed are then recomputed from the stored buckets.
    """

    output_mode = "update"

    @cached_property
    def quarters(self) -> UpsertTable:
        schema = f"quarter BIGINT, {TOUCH_KEYS_DDL}, searches BIGINT"
        return UpsertTable(
            self.spark, f"{self.folder}/quarters", schema, ["quarter", *TOUCH_KEYS]
        )

    @cached_property
    def windows(self) -> UpsertTable:
        schema = "window_start BIGINT, search_domain STRING, searches BIGINT, keywords BIGINT"
        return UpsertTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            ["window_start", "search_domain"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hits = self._classified(stream)
        counts = (
            filter_without_pushdown(
                hits.filter("contains(referrer, '?')"),
                f"usable AND {IS_SEARCH} AND {IS_IDENTIFIED}",
            )
            .selectExpr(*TOUCH_KEYS, "timestamp_seconds(hit_time) AS searched_at")
            .withWatermark(
                "searched_at", f"{MAX_LATENESS + MAX_CLOCK_SKEW + 1} seconds"
            )
            .groupBy(
                *exprs(f"window(searched_at, '{WINDOW_SLIDE} seconds')"), *TOUCH_KEYS
            )
            .agg(*exprs("count(*) AS searches"))
            .selectExpr(
                "unix_seconds(window.start) AS quarter", *TOUCH_KEYS, "searches"
            )
        )
        invalid_hits = filter_without_pushdown(hits, "NOT usable").select(
            "unusable_hit"
        )
        return counts.unionByName(invalid_hits, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts, min_bucket_start = self._set_aside(batch_df, batch_id, "min(quarter)")
        if min_bucket_start is None:
            return
        self.quarters.upsert(counts, batch_id)
        lookback = WINDOW_LENGTH - WINDOW_SLIDE
        min_window_start = min_bucket_start - lookback
        windows = (
            self.quarters.read(before=batch_id + 1)
            .filter(f"quarter >= {min_window_start}")
            .selectExpr(
                "*",
                f"explode(sequence(quarter - {lookback}, quarter, {WINDOW_SLIDE})) AS window_start",
            )
            .filter(f"window_start >= {min_window_start}")
            .groupBy("window_start", "search_domain")
            .agg(
                *exprs(
                    "sum(searches) AS searches",
                    "count(DISTINCT search_keyword) AS keywords",
                )
            )
        )
        self.windows.upsert(windows, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class SessionizationJob(EventTimeJob):
    """Sessionize hits into visits. A visit moves to ``closed`` once no late hit can extend or merge it."""

    _SCHEMA = f"""{VISITOR_KEYS_DDL}, start_time BIGINT, end_time BIGINT,
        hit_count BIGINT, searches BIGINT, sale_count BIGINT, revenue {MONEY_TYPE}"""

    @cached_property
    def closed(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/closed", self._SCHEMA)

    @cached_property
    def still_open(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/open", self._SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        hits = self._classified(stream)
        return hits.select(
            *VISITOR_KEYS,
            "hit_time",
            "search_keyword",
            "revenue",
            "received",
            "unusable_hit",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_hits, watermark = self._set_aside(batch_df, batch_id, _WATERMARK_EXPR)
        if watermark is None:
            return
        spans = hits_to_spans(valid_hits.filter(IS_IDENTIFIED))
        visits = materialize(
            merge_spans(spans.unionByName(self.still_open.read_last(before=batch_id)))
        )
        is_closed = f"end_time + {VISIT_TIMEOUT_SECONDS} < {watermark}"
        self.closed.write(visits.filter(is_closed), batch_id)
        self.still_open.write(visits.filter(f"NOT {is_closed}"), batch_id)

    def result(self) -> DataFrame:
        """Return closed and open visits as of the last batch written to both tables."""
        next_batch_id = max(self.still_open.batches(), default=-1) + 1
        return self.closed.read(before=next_batch_id).unionByName(
            self.still_open.read_last(before=next_batch_id)
        )


class AbandonedCartJob(EventTimeJob):
    """Emit, exactly once, each cart addition that the same visitor does not follow with a purchase within an hour.

    Carts stay in state until the watermark passes their timeout, and purchases until no earlier cart can arrive.
    """

    _CART = (
        f"hit_seq BIGINT, {VISITOR_KEYS_DDL}, hit_time BIGINT, cart_value {MONEY_TYPE}"
    )

    @cached_property
    def abandoned(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/abandoned", self._CART)

    @cached_property
    def waiting(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/waiting", f"{self._CART}, is_purchase BOOLEAN"
        )

    def check(self, stream: DataFrame) -> None:
        super().check(stream)
        if _END_OF_STREAM in self.abandoned.batches():
            raise RuntimeError(
                f"the stream in {self.folder} was finished and cannot be resumed"
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_funnel_event = f"{IS_IDENTIFIED} AND (is_purchase OR {events.has_event_code('event_list', events.CART_EVENT)})"
        cart_value = products.revenue("product_list")
        step = f"struct(hit_seq, ip, user_agent, hit_time, {cart_value} AS cart_value, is_purchase)"
        return self._classified(stream).selectExpr(
            f"IF({is_funnel_event}, {step}, NULL) AS step", "received", "unusable_hit"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_hits, watermark = self._set_aside(batch_df, batch_id, _WATERMARK_EXPR)
        if watermark is None:
            return
        new_events = valid_hits.filter("step IS NOT NULL").select("step.*")
        all_events = new_events.unionByName(self.waiting.read_last(before=batch_id))
        is_unconverted = f"coalesce(next_purchase > hit_time + {CART_TIMEOUT}, true)"
        remaining = materialize(
            Sequences.of(
                all_events, VISITOR_KEYS, ["hit_time", "is_purchase", "hit_seq"]
            )
            .scan(next_purchase=following("IF(is_purchase, hit_time, NULL)"))
            .rows.filter(f"IF(is_purchase, hit_time >= {watermark}, {is_unconverted})")
        )
        is_expired = f"hit_time + {CART_TIMEOUT} < {watermark}"
        self.abandoned.write(remaining.filter(is_expired), batch_id)
        self.waiting.write(remaining.filter(f"NOT {is_expired}"), batch_id)

    def finish(self) -> None:
        """Finalize a permanently stopped stream by marking all pending carts as abandoned."""
        self.abandoned.write(
            self.waiting.read_last().filter("NOT is_purchase"), _END_OF_STREAM
        )

    def result(self) -> DataFrame:
        return self.abandoned.read()
