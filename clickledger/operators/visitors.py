"""Visitor-level analysis: attribution history, acquisition cohorts and sampling."""

from pyspark.sql import DataFrame

from clickledger.functions import times
from clickledger.functions.sql import exprs
from clickledger.functions.text import strip_column
from clickledger.operators.attribution import arrival_timeline, credited_by_arrival
from clickledger.operators.hits import (
    searches_and_sales,
    visitor_hits,
    filter_without_pushdown,
)
from clickledger.plans.sequences import Sequences, earliest, following, latest, previous
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings

# Aggregate expressions over the parsed hits of identified visitors.
ACTIVITY_TOTALS = (
    "count(*) AS hit_count",
    "count(search_keyword) AS searches",
    "count(revenue) AS sale_count",
    "coalesce(sum(revenue), 0) AS revenue",
)


def aggregate_visitor_totals(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate hits, searches, sales and revenue per visitor, including unattributed sales."""
    return (
        visitor_hits(hits, settings)
        .groupBy(*VISITOR_KEYS)
        .agg(*exprs(*ACTIVITY_TOTALS))
    )


def visitor_touch_history(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``hit_seq`` ranges in which each touch was a visitor's last touch, with attributed revenue."""
    touch = "struct(search_domain, search_keyword)"
    return (
        arrival_timeline(searches_and_sales(hits, settings))
        .scan(touch_before=previous(f"IF({IS_SEARCH}, {touch}, NULL)"))
        .derive(opens=f"{IS_SEARCH} AND touch_before IS DISTINCT FROM {touch}")
        .scan(
            period=latest(
                "IF(opens, struct(hit_seq AS from_seq, search_domain, search_keyword), NULL)"
            ),
            to_seq=following("IF(opens, hit_seq, NULL)"),
        )
        .rows.filter("period IS NOT NULL")
        .selectExpr(
            "period.*", "to_seq", *VISITOR_KEYS, f"{IS_SEARCH} AS is_search", "revenue"
        )
        .groupBy("from_seq", "to_seq", *VISITOR_KEYS, *TOUCH_KEYS)
        .agg(
            *exprs(
                "count_if(is_search) AS searches",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )


def acquisition_cohorts(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the engine and week of a visitor's first search.

    Hits that are neither a search nor a sale only mark a week as active, so they are first deduplicated to one
    row per visitor and week.
    """
    is_search_or_sale = f"{IS_SEARCH} OR {IS_SALE}"
    activity = (
        filter_without_pushdown(visitor_hits(hits, settings), "day IS NOT NULL")
        .selectExpr(
            *VISITOR_KEYS,
            f"{times.week('day')} AS week",
            f"IF({is_search_or_sale}, day, NULL) AS day",
            f"IF({is_search_or_sale}, hit_seq, NULL) AS hit_seq",
            "search_domain",
            "revenue",
        )
        .distinct()
    )
    cohort_window = "OVER (PARTITION BY search_domain, cohort_week ORDER BY week_no)"
    return (
        Sequences.of(activity, VISITOR_KEYS, ["week", "day", "hit_seq"])
        .scan(
            cohort=earliest(
                "IF(search_domain IS NULL, NULL, struct(search_domain, week AS cohort_week))"
            )
        )
        .rows.filter("cohort IS NOT NULL")
        .selectExpr(
            "cohort.*",
            "int(datediff(week, cohort.cohort_week) DIV 7) AS week_no",
            *VISITOR_KEYS,
            "revenue",
        )
        .groupBy("search_domain", "cohort_week", "week_no")
        .agg(
            *exprs(
                "count(DISTINCT ip, user_agent) AS active_visitors",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
        .selectExpr(
            "search_domain",
            "cohort_week",
            "week_no",
            f"first(active_visitors) {cohort_window} AS cohort_size",
            "active_visitors",
            "revenue",
            f"double(sum(revenue) {cohort_window}) / first(active_visitors) {cohort_window} AS revenue_per_visitor",
        )
    )


def sample_visitors(hits: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of visitors and return all of their hits unchanged.

    Sampling depends only on a hash of the visitor key and seed, so it is deterministic and a higher rate yields a
    superset.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be from 0 to 1, not {rate}")
    ip, user_agent = map(strip_column, VISITOR_KEYS)
    visitor_hash = f"shiftrightunsigned(xxhash64({seed}L, {ip}, {user_agent}), 2)"
    return hits.filter(
        f"{visitor_hash} < {int(rate * 2**62)}L AND {ip} != '' AND {user_agent} != ''"
    )


def aggregate_visitor_attribution(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return each visitor's hit count, sale count and revenue attributed by arrival order."""
    attributed = (
        credited_by_arrival(hits, settings)
        .groupBy(*VISITOR_KEYS)
        .agg(*exprs("sum(revenue) AS credited"))
    )
    return (
        aggregate_visitor_totals(hits, settings)
        .join(attributed, list(VISITOR_KEYS), "left")
        .selectExpr(
            *VISITOR_KEYS,
            "hit_count",
            "sale_count",
            "coalesce(credited, 0) AS credited_revenue",
        )
    )
