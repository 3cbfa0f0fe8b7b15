"""Detect referrers misclassified as search engines, such as a payment page that redirects buyers with ``?p=ok``.

Real searches rarely land on a purchase hit, so an engine is flagged as suspect if most of its searches do.
"""

from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.operators.attribution import arrival_timeline
from clickledger.operators.hits import searches_and_sales
from clickledger.operators.report import rank_keywords
from clickledger.plans.checkpoints import settle_sized
from clickledger.plans.sequences import latest
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS
from clickledger.settings import Settings


def suspect_engines(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return each engine's search count, searches on purchase hits, same-hit revenue and ``suspect`` flag.

    ``displaced_revenue`` is the revenue attributed to a suspect engine by arrival order that would otherwise have
    gone to an earlier search on a non-suspect engine.
    """
    events = settle_sized(searches_and_sales(hits, settings, "is_purchase"))
    engine_stats = _compute_engine_stats(events)
    displaced_revenue = (
        _attribute_excluding_suspects(events, engine_stats.filter("suspect"))
        .filter("holder.is_suspect")
        .groupBy("holder.search_domain")
        .agg(*exprs("sum(revenue) AS displaced"))
    )
    return engine_stats.join(displaced_revenue, "search_domain", "left").selectExpr(
        *("search_domain", "searches", "searches_on_purchases", "same_hit_revenue"),
        "coalesce(displaced, 0) AS displaced_revenue",
        "suspect",
    )


def report_without_suspects(hits: DataFrame, settings: Settings) -> DataFrame:
    """Build the ranked arrival-order attribution report, ignoring searches on suspect engines.

    An engine is excluded only if its purchases come from at least two visitors, so one visitor cannot disqualify it.
    ``restored_revenue`` is the part of a touch's revenue that the standard report attributes to suspect engines.
    """
    events = settle_sized(searches_and_sales(hits, settings, "is_purchase"))
    aggs = (
        "count(*) AS sale_count",
        "sum(revenue) AS revenue",
        "sum(IF(holder.is_suspect, revenue, 0)) AS restored",
    )
    sales = _attribute_excluding_suspects(
        events, _compute_engine_stats(events).filter("suspect AND several_buyers")
    )
    return rank_keywords(sales.groupBy(*TOUCH_KEYS).agg(*exprs(*aggs))).selectExpr(
        "report_rank",
        *TOUCH_KEYS,
        "sale_count",
        "revenue",
        "round(restored, 2) AS restored_revenue",
    )


def _compute_engine_stats(events: DataFrame) -> DataFrame:
    buyer_key = "IF(is_purchase, struct(ip, user_agent), NULL)"
    aggs = exprs(
        "count(*) AS searches",
        "count_if(is_purchase) AS searches_on_purchases",
        "coalesce(sum(revenue), 0) AS same_hit_revenue",
        "2 * count_if(is_purchase) > count(*) AS suspect",
        f"min({buyer_key}) != max({buyer_key}) AS several_buyers",
    )
    return settle_sized(events.filter(IS_SEARCH).groupBy("search_domain").agg(*aggs))


def _attribute_excluding_suspects(events: DataFrame, suspects: DataFrame) -> DataFrame:
    """Attribute sales to the last non-suspect search, dropping those without one. ``holder`` is the original engine."""
    flags = suspects.selectExpr("search_domain", "true AS is_suspect")
    searches = events.filter(IS_SEARCH).join(flags, "search_domain", "left")
    timeline = arrival_timeline(
        searches.unionByName(
            events.filter(f"NOT {IS_SEARCH}"), allowMissingColumns=True
        )
    ).scan(
        holder=latest(f"IF({IS_SEARCH}, struct(search_domain, is_suspect), NULL)"),
        earner=latest(
            f"IF({IS_SEARCH} AND is_suspect IS NULL, struct({', '.join(TOUCH_KEYS)}), NULL)"
        ),
    )
    return timeline.rows.filter(f"{IS_SALE} AND earner IS NOT NULL").select(
        "revenue", "holder", "earner.*"
    )
