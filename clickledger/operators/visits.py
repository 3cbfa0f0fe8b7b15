"""Sessionization of timestamped hits into visits, which end after more than ``VISIT_TIMEOUT_SECONDS`` of inactivity."""

from pyspark.sql import DataFrame

from clickledger.functions import events, times, urls
from clickledger.functions.sql import derive, exprs
from clickledger.operators.hits import visitor_hits, filter_without_pushdown
from clickledger.plans.sequences import (
    Sequences,
    following,
    highest_before,
    latest,
    previous,
    total,
)
from clickledger.plans.walks import goal_chance
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings

VISIT_TIMEOUT_SECONDS = 1800

# The aggregate function applied to each column when merging a visitor's activity spans.
_SPAN_AGGREGATIONS = {
    "start_time": "min",
    "end_time": "max",
    "hit_count": "sum",
    "searches": "sum",
    "sale_count": "sum",
    "revenue": "sum",
    "entry": "min",
}


def get_timestamped_hits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return the parsed hits that have an identified visitor and a non-null ``hit_time``."""
    return filter_without_pushdown(visitor_hits(hits, settings), "hit_time IS NOT NULL")


def hits_to_spans(timestamped_hits: DataFrame, *entry_exprs: str) -> DataFrame:
    """Convert each hit to a zero-length span. The ``entry_exprs`` values are kept for the first hit of each visit."""
    return timestamped_hits.selectExpr(
        *VISITOR_KEYS,
        "hit_time AS start_time",
        "hit_time AS end_time",
        "1L AS hit_count",
        f"bigint({IS_SEARCH}) AS searches",
        f"bigint({IS_SALE}) AS sale_count",
        "coalesce(revenue, 0) AS revenue",
        *(
            [f"struct(hit_time, hit_seq, {', '.join(entry_exprs)}) AS entry"]
            if entry_exprs
            else []
        ),
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans (single hits or open visits) into visits, numbered per visitor by ``visit_no``.

    Spans that start in the same half-hour bucket always share a visit, so they are pre-aggregated before the shuffle.
    This leaves at most 48 rows per day even for a hot key such as a shared gateway.
    """
    columns = spans.columns
    aggs = [
        f"{function}({name}) AS {name}"
        for name, function in _SPAN_AGGREGATIONS.items()
        if name in columns
    ]
    buckets = (
        derive(spans, cell=times.period("start_time", VISIT_TIMEOUT_SECONDS))
        .groupBy(*VISITOR_KEYS, "cell")
        .agg(*exprs(*aggs))
    )
    return (
        Sequences.of(buckets, VISITOR_KEYS, ["cell"])
        .scan(active_until=highest_before("end_time"))
        .scan(visit_no=total(f"int({_is_visit_start('active_until', 'start_time')})"))
        .rows.groupBy(*VISITOR_KEYS, "visit_no")
        .agg(*exprs(*aggs))
    )


def visitor_visits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per visit, with the touch of its first hit and its sales totals."""
    return merge_spans(
        hits_to_spans(get_timestamped_hits(hits, settings), *TOUCH_KEYS)
    ).selectExpr(
        "entry.hit_seq AS first_hit_seq",
        *VISITOR_KEYS,
        "visit_no",
        "start_time",
        "end_time",
        "entry.search_domain",
        "entry.search_keyword",
        "hit_count",
        "sale_count",
        "revenue",
    )


def landing_page_performance(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate bounces and revenue by engine and landing page for visits that begin with a search."""
    landing_page = f"IF({IS_SEARCH}, {urls.page('page_url')}, NULL) AS landing_page"
    return (
        merge_spans(
            hits_to_spans(
                get_timestamped_hits(hits, settings), "search_domain", landing_page
            )
        )
        .filter("entry.search_domain IS NOT NULL")
        .groupBy("entry.search_domain", "entry.landing_page")
        .agg(
            *exprs(
                "count(*) AS visit_count",
                "count_if(hit_count = 1) AS bounces",
                "count_if(sale_count > 0) AS buying_visits",
                "count_if(hit_count = 1) / count(*) AS bounce_rate",
                "sum(revenue) AS revenue",
            )
        )
    )


def engine_funnel(hits: DataFrame, settings: Settings) -> DataFrame:
    """Count each engine's visits that reach product view, cart, checkout and purchase, in that order.

    Each funnel step propagates the timestamp of the latest product view that leads to it. The step counts only if
    that view falls within the current visit.
    """
    funnel_events = get_timestamped_hits(hits, settings).selectExpr(
        *VISITOR_KEYS,
        "hit_time",
        "hit_seq",
        "search_domain",
        f"{events.has_event_code('event_list', events.PRODUCT_VIEW_EVENT)} AS is_view",
        f"{events.has_event_code('event_list', events.CART_EVENT)} AS is_cart",
        f"{events.has_event_code('event_list', events.CHECKOUT_EVENT)} AS is_checkout",
        "is_purchase",
    )
    entry_expr = f"IF({_is_visit_start('time_before', 'hit_time')}, struct(hit_time, hit_seq, search_domain), NULL)"
    depth_expr = """CASE
        WHEN is_purchase AND checkout_since >= entry.hit_time THEN 4
        WHEN is_checkout AND cart_since >= entry.hit_time THEN 3
        WHEN is_cart AND view_since >= entry.hit_time THEN 2
        ELSE int(is_view)
    END"""
    stages = enumerate(["visit_count", "viewed", "carted", "checked_out", "purchased"])
    return (
        _order_by_event_time(funnel_events)
        .scan(
            time_before=previous("hit_time"),
            view_since=previous("IF(is_view, hit_time, NULL)"),
        )
        .scan(
            entry=latest(entry_expr),
            cart_since=previous("IF(is_cart, view_since, NULL)"),
        )
        .scan(checkout_since=previous("IF(is_checkout, cart_since, NULL)"))
        .rows.filter("entry.search_domain IS NOT NULL")
        .groupBy("entry.search_domain", "entry.hit_seq")
        .agg(*exprs(f"max({depth_expr}) AS depth"))
        .groupBy("search_domain")
        .agg(
            *exprs(
                *(
                    f"count_if(depth >= {min_depth}) AS {name}"
                    for min_depth, name in stages
                )
            )
        )
    )


def page_sale_chance(hits: DataFrame, settings: Settings) -> DataFrame:
    """Estimate each page's conversion probability from a Markov chain of observed page transitions."""
    page_views = get_timestamped_hits(hits, settings).selectExpr(
        *VISITOR_KEYS,
        "hit_time",
        "hit_seq",
        f"{urls.page('page_url')} AS page",
        f"{IS_SALE} AS is_sale",
    )
    transitions = (
        _order_by_event_time(page_views)
        .scan(time_before=previous("hit_time"))
        .scan(
            next_page=following(
                f"IF({_is_visit_start('time_before', 'hit_time')}, '', page)"
            )
        )
        .rows.filter("page IS NOT NULL")
        .selectExpr(
            "page AS source",
            "IF(is_sale, NULL, nullif(next_page, '')) AS target",
            "is_sale AS to_goal",
        )
        .groupBy("source", "target", "to_goal")
        .agg(*exprs("count(*) AS moves"))
    )
    return goal_chance(transitions).selectExpr(
        "state AS page", "moves AS hit_count", "goal_chance AS sale_chance"
    )


def _order_by_event_time(timestamped_hits: DataFrame) -> Sequences:
    return Sequences.of(timestamped_hits, VISITOR_KEYS, ["hit_time", "hit_seq"])


def _is_visit_start(previous_time: str, current_time: str) -> str:
    return f"coalesce({times.elapsed_seconds(previous_time, current_time)} > {VISIT_TIMEOUT_SECONDS}, true)"
