"""Incrementally exclude robot traffic from stored hits and keyword totals as review verdicts arrive."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.sql import exprs
from clickledger.operators.attribution import events_with_last_touch
from clickledger.operators.hits import searches_and_sales, with_visitor
from clickledger.plans.checkpoints import (
    materialize,
    materialize_with_count,
    settle_sized,
)
from clickledger.schema import (
    IS_IDENTIFIED,
    MONEY_TYPE,
    TOUCH_KEYS,
    TOUCH_KEYS_DDL,
    VISITOR_KEYS,
    VISITOR_KEYS_DDL,
)
from clickledger.settings import Settings
from clickledger.sinks.tables import AppendTable, BucketedTable, UpsertTable

# Maps each metric for retained hits to the corresponding metric for quarantined hits.
_ROBOT_METRIC_NAMES = {
    "searches": "robot_searches",
    "sale_count": "robot_sales",
    "revenue": "robot_revenue",
}
_METRIC_TYPES = f"searches BIGINT, sale_count BIGINT, revenue {MONEY_TYPE}"
_ROBOT_TYPES = f"robot_searches BIGINT, robot_sales BIGINT, robot_revenue {MONEY_TYPE}"
_VISITOR_TOTALS_TYPES = f"{VISITOR_KEYS_DDL}, {TOUCH_KEYS_DDL}, {_METRIC_TYPES}"
_VERDICT_TYPE = (
    "verdict STRUCT<reviewed_at: TIMESTAMP_NTZ, review_id: BIGINT, is_bot: BOOLEAN>"
)


class RobotQuarantine:
    """A persisted hit log whose ``totals`` per touch are split into human and robot traffic.

    Arrival-order attribution is independent per visitor, so visitor totals are computed once. A batch of reviews
    reassigns only the totals of visitors whose status changes, and commits when ``totals`` is written. The hits are
    never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.totals = UpsertTable(
            spark,
            f"{folder}/totals",
            f"{TOUCH_KEYS_DDL}, {_METRIC_TYPES}, {_ROBOT_TYPES}",
            TOUCH_KEYS,
        )
        self._hits = AppendTable(spark, f"{folder}/hits")
        self._shares = BucketedTable(
            spark, f"{folder}/shares", _VISITOR_TOTALS_TYPES, VISITOR_KEYS
        )
        self._verdicts = UpsertTable(
            spark,
            f"{folder}/verdicts",
            f"{VISITOR_KEYS_DDL}, {_VERDICT_TYPE}",
            VISITOR_KEYS,
        )
        self._settings = settings

    def store(self, hits: DataFrame) -> None:
        """Write the hits and initial totals, with no visitors flagged as robots. A no-op once it has succeeded."""
        self._hits.write(hits, 0)
        events = events_with_last_touch(
            searches_and_sales(self._hits.read(), self._settings), *VISITOR_KEYS
        )
        agg_exprs = (
            "count_if(is_search) AS searches",
            "count(revenue) AS sale_count",
            "sum(revenue) AS revenue",
        )
        self._shares.write(
            events.groupBy(*VISITOR_KEYS, *TOUCH_KEYS).agg(*exprs(*agg_exprs)), 0
        )
        zero_robot_metrics = (f"0 AS {name}" for name in _ROBOT_METRIC_NAMES.values())
        self.totals.upsert(
            _sum_by_touch(self._shares.read().selectExpr("*", *zero_robot_metrics)), 0
        )

    def add_reviews(self, reviews: DataFrame) -> None:
        """Apply a batch of reviews. A visitor's latest review with a non-null ``is_bot`` determines its status.

        Batches may overlap, be replayed or arrive out of order, since a review only replaces an older one.
        """
        batch_id = self.totals.next_batch()
        if not batch_id:
            raise RuntimeError("store the hits before adding reviews")
        valid_reviews = with_visitor(reviews).filter(
            f"is_bot IS NOT NULL AND {IS_IDENTIFIED}"
        )
        latest_verdict = "max(struct(CAST(reviewed_at AS TIMESTAMP_NTZ) AS reviewed_at, review_id, is_bot)) AS verdict"
        incoming = materialize(
            valid_reviews.groupBy(*VISITOR_KEYS).agg(*exprs(latest_verdict))
        )
        stored = self._verdicts.lookup(incoming, before=batch_id).withColumnRenamed(
            "verdict", "stored"
        )
        joined = incoming.join(stored, list(VISITOR_KEYS), "left")
        updates, update_count = materialize_with_count(
            joined.filter("stored IS NULL OR stored < verdict")
        )
        if not update_count:
            return
        self._verdicts.upsert(updates, batch_id, replace=True)

        status_changes = updates.filter(
            "verdict.is_bot != coalesce(stored.is_bot, false)"
        )
        deltas = materialize(
            _sum_by_touch(
                self._shares.lookup(status_changes)
                .join(status_changes, list(VISITOR_KEYS))
                .selectExpr(
                    *TOUCH_KEYS,
                    *(
                        f"IF(verdict.is_bot, -{metric}, {metric}) AS {metric}"
                        for metric in _ROBOT_METRIC_NAMES
                    ),
                    *(
                        f"IF(verdict.is_bot, {metric}, -{metric}) AS {robot_metric}"
                        for metric, robot_metric in _ROBOT_METRIC_NAMES.items()
                    ),
                )
            )
        )
        self.totals.upsert(
            _sum_by_touch(
                deltas.unionByName(self.totals.lookup(deltas, before=batch_id))
            ),
            batch_id,
        )

    def kept_hits(self) -> DataFrame:
        """Return all non-robot hits unmodified, including those from unidentified visitors."""
        return self._hits_by_status("left_anti")

    def quarantined_hits(self) -> DataFrame:
        """Return all robot hits unmodified."""
        return self._hits_by_status("left_semi")

    def _hits_by_status(self, join_type: str) -> DataFrame:
        robots = (
            self._verdicts.read(before=self.totals.next_batch())
            .filter("verdict.is_bot")
            .select(*VISITOR_KEYS)
        )
        hits = with_visitor(
            self._hits.read().selectExpr("struct(*) AS hit", *VISITOR_KEYS)
        )
        return hits.join(settle_sized(robots), list(VISITOR_KEYS), join_type).select(
            "hit.*"
        )


def _sum_by_touch(df: DataFrame) -> DataFrame:
    metrics = [*_ROBOT_METRIC_NAMES, *_ROBOT_METRIC_NAMES.values()]
    return df.groupBy(*TOUCH_KEYS).agg(
        *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in metrics))
    )
