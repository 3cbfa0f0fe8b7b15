"""Approximate metrics from bounded-size sketches, which are partially aggregated before the shuffle.

Distinct visitors are counted with theta sketches. These are exact up to their nominal size, support intersection,
and depend only on the set of visitors, not on hit order or duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickledger.functions import times
from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import credited_by_arrival
from clickledger.operators.hits import search_hits, filter_without_pushdown
from clickledger.plans.checkpoints import materialize_with_metrics
from clickledger.settings import Settings

# Base-2 logarithms of the sketch sizes, giving standard errors of 0.8% and 0.4% respectively.
_REACH_LG_K = 14
_OVERLAP_LG_K = 16

_QUANTILE_ACCURACY = 2000
_MERGE_SALT_BUCKETS = 256


def approx_keyword_reach(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return the exact search count and estimated distinct visitors per keyword."""
    sketches = _build_visitor_sketches(
        search_hits(hits, settings), ["search_keyword"], _REACH_LG_K
    )
    return sketches.selectExpr(
        "search_keyword", "searches", "theta_sketch_estimate(sketch) AS visitors"
    )


def daily_reach_summaries(hits: DataFrame, settings: Settings) -> DataFrame:
    """Count ``searches`` and build a visitor ``sketch`` of at most 128 KB per engine and day."""
    dated_searches = filter_without_pushdown(
        search_hits(hits, settings, "day"), "day IS NOT NULL"
    )
    return _build_visitor_sketches(
        dated_searches, ["search_domain", "day"], _REACH_LG_K
    )


def reach_between(summaries: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Merge daily summaries into search counts and estimated visitors per engine over an inclusive date range."""
    visitors_expr = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {_REACH_LG_K})) AS visitors"
    )
    return (
        summaries.filter(
            f"day BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
        )
        .groupBy("search_domain")
        .agg(*exprs("sum(searches) AS searches", visitors_expr))
    )


def rolling_reach(
    summaries: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing calendar-day windows ending on each daily summary's date."""

    def build_reach_expr(days: int) -> str:
        window = f"PARTITION BY search_domain ORDER BY unix_date(day) RANGE {days - 1} PRECEDING"
        return f"theta_sketch_estimate(theta_union_agg(sketch, {_REACH_LG_K}) OVER ({window})) AS visitors_{days}d"

    return summaries.selectExpr(
        "search_domain", "day", "searches", *map(build_reach_expr, window_days)
    )


def approx_engine_overlap(hits: DataFrame, settings: Settings) -> DataFrame:
    """Estimate visitor union and intersection sizes for pairs of engines that each have at least 1% of searches.

    At most 100 engines can qualify, so their sketches are collected into a single row for pairing.
    """
    engine_sketches, metrics = materialize_with_metrics(
        _build_visitor_sketches(
            search_hits(hits, settings), ["search_domain"], _OVERLAP_LG_K
        ),
        searches="coalesce(sum(searches), 0)",
    )
    return (
        engine_sketches.filter(f"searches * 100 >= {metrics['searches']}")
        .selectExpr("sort_array(collect_list(struct(search_domain, sketch))) AS majors")
        .selectExpr("majors", "posexplode(majors) AS (place, a)")
        .selectExpr("a", "explode(slice(majors, place + 2, size(majors))) AS b")
        .selectExpr(
            "a.search_domain AS engine_a",
            "b.search_domain AS engine_b",
            f"theta_sketch_estimate(theta_union(a.sketch, b.sketch, {_OVERLAP_LG_K})) AS either_visitors",
            "least(theta_sketch_estimate(theta_intersection(a.sketch, b.sketch)), either_visitors) AS shared_visitors",
        )
    )


def approx_sale_quantiles(hits: DataFrame, settings: Settings) -> DataFrame:
    """Estimate p50, p90 and p99 of arrival-attributed sale revenue per engine, with at most 0.05% rank error."""
    quantiles_expr = f"percentile_approx(double(revenue), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        credited_by_arrival(hits, settings)
        .groupBy("search_domain")
        .agg(*exprs("count(*) AS sale_count", f"{quantiles_expr} AS quantiles"))
        .selectExpr(
            "search_domain",
            "sale_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_frequent_keywords(
    hits: DataFrame, settings: Settings, share: float = 0.002
) -> DataFrame:
    """Find weekly heavy hitters: all keywords with at least ``share`` of the week's searches, and none below half that.

    The frequent-items sketch has a maximum error of 3.5 / ``max_items_tracked`` of all searches, which here is under
    a fifth of ``share``, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    max_items_tracked = round(20 / share)
    searches = filter_without_pushdown(
        search_hits(hits, settings, f"{times.week('day')} AS week"), "week IS NOT NULL"
    )
    build_expr = f"approx_top_k_accumulate(search_keyword, {max_items_tracked})"
    merge_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        _aggregate_sketches(searches, ["week"], build_expr, merge_expr)
        .selectExpr(
            "week",
            "searches AS week_searches",
            f"inline(approx_top_k_estimate(sketch, {round(2 / share)}))",
        )
        .filter(f"count >= week_searches * {0.75 * share}")
        .selectExpr(
            "week", "item AS search_keyword", "week_searches", "count AS searches"
        )
    )


def _build_visitor_sketches(
    searches: DataFrame, keys: Sequence[str], lg_k: int
) -> DataFrame:
    build_expr = f"theta_sketch_agg(xxhash64(ip, user_agent), {lg_k})"
    merge_expr = f"theta_union_agg(sketch, {lg_k})"
    return _aggregate_sketches(searches, keys, build_expr, merge_expr)


def _aggregate_sketches(
    searches: DataFrame, keys: Sequence[str], build_expr: str, merge_expr: str
) -> DataFrame:
    """Count ``searches`` and build a ``sketch`` per key using a salted two-stage aggregation.

    Every scan task emits a full sketch for a hot key. Merging per salt bucket first avoids overloading a single task.
    """
    return (
        derive(searches, lane=f"spark_partition_id() % {_MERGE_SALT_BUCKETS}")
        .groupBy(*keys, "lane")
        .agg(*exprs("count(*) AS searches", f"{build_expr} AS sketch"))
        .groupBy(*keys)
        .agg(*exprs("sum(searches) AS searches", f"{merge_expr} AS sketch"))
    )
