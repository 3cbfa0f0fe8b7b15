"""Attribution models other than crediting the whole sale to the last external search.

The multi-touch models avoid joining sales to searches. A forward pass computes each sale's revenue per unit of
weight, and a backward pass sums these rates over the sales that each search contributes to.
"""

from pyspark.sql import DataFrame

from clickledger.functions import times, urls
from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import (
    arrival_timeline,
    credited_by_event_time,
    event_timeline,
    split_searches_and_sales,
    events_with_last_touch,
)
from clickledger.operators.hits import (
    searches_and_sales,
    visitor_hits,
    filter_without_pushdown,
    with_authority,
)
from clickledger.plans.sequences import (
    Sequences,
    earliest,
    highest,
    latest,
    total,
    total_after,
)
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings

LOOKBACKS = {"30m": 1800, "1d": times.DAY, "7d": 7 * times.DAY, "30d": 30 * times.DAY}

_SEARCH_TOUCH = "IF(is_search, struct(search_domain, search_keyword), NULL)"


def first_touch_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Attribute each sale to the visitor's first search, provided it is strictly earlier than the sale."""
    timeline = event_timeline(searches_and_sales(hits, settings, "hit_time"))
    return (
        timeline.scan(touch=earliest(_SEARCH_TOUCH))
        .rows.filter(f"{IS_SALE} AND touch IS NOT NULL")
        .select("touch.*", *VISITOR_KEYS, "revenue")
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count(*) AS sale_count",
                "count(DISTINCT ip, user_agent) AS buyers",
                "sum(revenue) AS revenue",
            )
        )
    )


def multi_touch_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Split each sale across all earlier searches, both linearly and by position (40% first, 40% last, 20% middle)."""
    timeline = event_timeline(searches_and_sales(hits, settings, "hit_time"))
    with_rates = timeline.scan(
        n=total("int(is_search)"), touch=latest(_SEARCH_TOUCH)
    ).derive(
        equal_rate="try_divide(double(revenue), n)",
        end_rate="double(revenue) * IF(n > 2, 0.4D, 0.5D)",
        middle_rate="double(revenue) * IF(n > 2, 0.2D / (n - 2), 0)",
    )
    # A search receives the middle rate of every later sale, even when it is that sale's last search. The sale row,
    # which carries the last search's touch, adds the difference between the end rate and the middle rate.
    position_share = "CASE WHEN NOT is_search THEN end_rate - middle_rate WHEN n = 1 THEN as_first ELSE as_middle END"
    return (
        with_rates.scan(
            as_equal=total_after("equal_rate"),
            as_first=total_after("end_rate"),
            as_middle=total_after("middle_rate"),
        )
        .rows.filter("IF(is_search, as_equal IS NOT NULL, n > 0)")
        .selectExpr(
            "touch.*",
            "IF(is_search, as_equal, 0) AS equal_share",
            f"{position_share} AS position_share",
        )
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "sum(equal_share) AS linear_revenue",
                "sum(position_share) AS position_revenue",
            )
        )
    )


def time_decay_revenue(
    hits: DataFrame,
    settings: Settings,
    lookback: int = 30 * times.DAY,
    half_life: int = 7 * times.DAY,
) -> DataFrame:
    """Split each sale across the searches in the preceding ``lookback`` seconds, with exponentially decaying weights.

    Time is bucketed into periods of length ``lookback``. A sale's window covers the start of its own period and the
    end of the previous one, so each search is replicated into the next period, flagged as ``leftover``. Weights are
    relative to the period start and sums are never subtracted, avoiding overflow and cancellation at any log length.
    """
    if lookback > 500 * half_life:
        raise ValueError(
            "lookback must be at most 500 half-lives, or weights leave the range of a double"
        )
    events = split_searches_and_sales(
        searches_and_sales(hits, settings, "hit_time")
    ).filter("hit_time IS NOT NULL")
    bucketed = derive(
        events.selectExpr(
            "*", "explode(IF(is_search, array(0, 1), array(0))) AS leftover"
        ),
        period=f"{times.period('hit_time', lookback)} + leftover",
        second=f"pmod(hit_time, {lookback})",
        weight=f"IF(is_search, pow(2, (second - leftover * {lookback}) / {half_life}), NULL)",
    )
    return (
        Sequences.of(
            bucketed, [*VISITOR_KEYS, "period"], ["second", "is_search", "hit_seq"]
        )
        .scan(
            recent=total("IF(leftover = 0, weight, NULL)"),
            older=total_after("IF(leftover = 1, weight, NULL)"),
        )
        .derive(
            rate="try_divide(double(revenue), coalesce(recent, 0) + coalesce(older, 0))"
        )
        .scan(later_rates=total_after("rate"), earlier_rates=total("rate"))
        .derive(share="weight * IF(leftover = 0, later_rates, earlier_rates)")
        .rows.filter("share IS NOT NULL")
        .groupBy(*TOUCH_KEYS)
        .agg(*exprs("sum(share) AS revenue"))
    )


def lookback_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compute event-time revenue per touch for each attribution window in ``LOOKBACKS``."""
    sales = derive(
        credited_by_event_time(hits, settings),
        lag=times.elapsed_seconds("search_time", "hit_time"),
    )
    agg_exprs = (
        f"sum(IF(lag <= {seconds}, revenue, 0)) AS revenue_{name}"
        for name, seconds in LOOKBACKS.items()
    )
    return sales.groupBy(*TOUCH_KEYS).agg(
        *exprs(*agg_exprs, "sum(revenue) AS revenue_all")
    )


def channel_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate daily sales by the visitor's highest-priority channel so far: search, then referral, then direct."""
    is_internal = urls.is_internal("authority", settings.owned_domain)
    with_source = derive(
        with_authority(visitor_hits(hits, settings)),
        source=f"CASE WHEN {IS_SEARCH} THEN 2 WHEN NOT {is_internal} THEN 1 ELSE 0 END",
    )
    events = filter_without_pushdown(with_source, f"source > 0 OR {IS_SALE}").select(
        "hit_seq", *VISITOR_KEYS, "source", "revenue", "day"
    )
    return (
        arrival_timeline(events)
        .scan(best_source=highest("source"))
        .derive(channel="array('direct', 'referral', 'search')[best_source]")
        .rows.filter(IS_SALE)
        .groupBy("day", "channel")
        .agg(*exprs("count(*) AS sale_count", "sum(revenue) AS revenue"))
        .selectExpr(
            "*",
            "double(revenue) / double(sum(revenue) OVER (PARTITION BY day)) AS revenue_share",
        )
    )


def site_search_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Attribute sales to internal site search keywords by arrival order, ignoring external searches."""
    is_internal = urls.is_internal(urls.authority("_url"), settings.owned_domain)
    parsed = derive(
        visitor_hits(hits, settings),
        _url=f"IF(contains(referrer, '?'), {urls.clean_url('referrer')}, NULL)",
        typed=f"IF({is_internal}, {urls.encoded_keyword('_url', settings.search_params)}, NULL)",
    )
    events = filter_without_pushdown(parsed, f"typed != '' OR {IS_SALE}").selectExpr(
        "hit_seq",
        *VISITOR_KEYS,
        "revenue",
        "'' AS search_domain",
        f"{urls.keyword('typed')} AS search_keyword",
    )
    return (
        events_with_last_touch(events, *VISITOR_KEYS)
        .groupBy("search_keyword")
        .agg(
            *exprs(
                "count_if(is_search) AS searches",
                "count(DISTINCT ip, user_agent) AS visitors",
                "count(revenue) AS sale_count",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )
