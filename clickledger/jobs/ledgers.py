"""Incremental arrival-order attribution over ordered batches of hits, without rereading earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.sql import exprs
from clickledger.operators.attribution import IS_CREDITED, attribute_arrival
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import materialize, materialize_with_count
from clickledger.schema import (
    IS_SALE,
    IS_SEARCH,
    MONEY_TYPE,
    TOUCH_KEYS,
    TOUCH_KEYS_DDL,
    VISITOR_KEYS,
    VISITOR_KEYS_DDL,
)
from clickledger.settings import Settings
from clickledger.sinks.tables import AppendTable, UpsertTable


class LastTouchStore:
    """State table holding each visitor's latest search.

    Used instead of per-key streaming state, which would send all of a batch's rows for a hot key, such as a gateway,
    to one task. The stored touch is unioned with the batch as an extra search, and regular batch attribution applies.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.touches = UpsertTable(
            spark,
            f"{folder}/touches",
            f"{VISITOR_KEYS_DDL}, {TOUCH_KEYS_DDL}",
            VISITOR_KEYS,
        )

    def credit(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Attribute the sales in a batch of materialized events and upsert each visitor's latest search."""
        buyers = events.filter(IS_SALE).select(*VISITOR_KEYS).distinct()
        # Searches from earlier batches have a null hit_seq, so they sort before all events in this batch.
        prior_touches = self.touches.lookup(buyers, before=batch_id)
        sales = attribute_arrival(
            events.unionByName(prior_touches, allowMissingColumns=True)
        )
        latest_touches = (
            events.filter(IS_SEARCH)
            .groupBy(*VISITOR_KEYS)
            .agg(*exprs(*(f"max_by({c}, hit_seq) AS {c}" for c in TOUCH_KEYS)))
        )
        self.touches.upsert(latest_touches, batch_id, replace=True)
        return sales


class KeywordTotalsStore:
    """Persisted running ``totals`` per touch: ``searches``, ``sale_count``, ``revenue`` and ``last_sale_seq``.

    Writing the totals is the final step of a batch and commits it.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        metrics_ddl = f"searches BIGINT, sale_count BIGINT, revenue {MONEY_TYPE}, last_sale_seq BIGINT"
        self.totals = UpsertTable(
            spark, f"{folder}/totals", f"{TOUCH_KEYS_DDL}, {metrics_ddl}", TOUCH_KEYS
        )
        self._touches = LastTouchStore(spark, folder)
        self._load_ends = AppendTable(spark, f"{folder}/loads", "last_seq BIGINT")
        self._settings = settings

    def add_load(self, hits: DataFrame) -> None:
        """Ingest the next ``hit_seq`` range, skipping hits at or below the last committed load's high-water mark."""
        batch_id = self.totals.next_batch()
        if batch_id:
            hits = hits.filter(
                f"hit_seq > {self._load_ends.read_last(before=batch_id).first().last_seq}L"
            )
        high_water_mark, has_new_hits = materialize_with_count(
            hits.selectExpr("max(hit_seq) AS last_seq"), "last_seq IS NOT NULL"
        )
        if has_new_hits:
            self._load_ends.write(high_water_mark, batch_id, replace=True)
            self.add_events(searches_and_sales(hits, self._settings), batch_id)

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        """Merge searches and sales into the totals under a caller-managed batch ID, such as a micro-batch ID."""
        events = materialize(events)
        sales = self._touches.credit(events, batch_id).filter(IS_CREDITED)
        deltas = materialize(
            _merge_totals(
                events.filter(IS_SEARCH).selectExpr(*TOUCH_KEYS, "1L AS searches"),
                sales.selectExpr(
                    *TOUCH_KEYS,
                    "1L AS sale_count",
                    "revenue",
                    "hit_seq AS last_sale_seq",
                ),
            )
        )
        self.totals.upsert(
            _merge_totals(deltas, self.totals.lookup(deltas, before=batch_id)), batch_id
        )


def _merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("searches", "sale_count", "revenue")
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*TOUCH_KEYS).agg(
        *exprs(*sum_exprs, "max(last_sale_seq) AS last_sale_seq")
    )
