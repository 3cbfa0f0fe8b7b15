"""Keyword revenue report: attributed sales aggregated per engine and keyword, ranked by revenue."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row

from clickledger.functions import products, times, urls
from clickledger.functions.events import has_event_code
from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import (
    IS_CREDITED,
    attribute,
    attribute_arrival,
    attribute_event_time,
)
from clickledger.operators.hits import searches_and_sales, with_visitor
from clickledger.plans.checkpoints import materialize
from clickledger.plans.numbering import with_row_number
from clickledger.schema import (
    IS_IDENTIFIED,
    MONEY_TYPE,
    TOUCH_KEYS,
    VISITOR_KEYS,
    require_columns,
)
from clickledger.settings import (
    ARRIVAL,
    EVENT_TIME,
    PURCHASE_EVENT,
    SEARCH_PARAMS,
    Settings,
)

_PROFILES_PER_SCAN = 16
_PROFILE_REPORT_SCHEMA = f"profile_id BIGINT, search_domain STRING, search_keyword STRING, sale_count BIGINT, revenue {MONEY_TYPE}"


def keyword_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``sale_count`` and unrounded ``revenue`` per engine and keyword, excluding unattributed sales."""
    attributed_sales = sales.filter(IS_CREDITED)
    return attributed_sales.groupBy(*by, *TOUCH_KEYS).agg(
        *exprs("count(*) AS sale_count", "sum(revenue) AS revenue")
    )


def rank_keywords(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank keyword totals by unrounded revenue, breaking ties by engine and keyword, then round half-up to cents."""
    ranked = with_row_number(
        totals, "report_rank", ["-revenue", *TOUCH_KEYS], within=by
    )
    return derive(ranked, revenue="round(revenue, 2)")


def ranked_report(hits: DataFrame, settings: Settings) -> DataFrame:
    """Rank engine and keyword pairs by descending revenue, attributed according to ``settings.mode``."""
    events = searches_and_sales(
        hits, settings, *(["hit_time"] if settings.mode == EVENT_TIME else [])
    )
    ranked = rank_keywords(keyword_revenue(attribute(events, settings)))
    return ranked.selectExpr("report_rank", *TOUCH_KEYS, "revenue")


def profile_reports(hits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute keyword revenue independently for each settings profile in ``profiles``.

    Profiles are configuration rows compiled into SQL expressions. Each batch of up to 16 shares one scan of the log,
    including visitor and URL normalization and the revenue calculation.
    """
    require_columns(hits.columns, "hit_seq")
    profile_rows = profiles.toLocalIterator()
    reports = []
    while batch := {
        row.profile_id: _profile_settings(row)
        for row in islice(profile_rows, _PROFILES_PER_SCAN)
    }:
        events = materialize(_profile_events(hits, batch))
        partition_keys = ["profile_id", *VISITOR_KEYS]
        arrival_sales = attribute_arrival(events.filter("NOT by_time"), partition_keys)
        event_time_sales = attribute_event_time(
            events.filter("by_time"), partition_keys
        )
        reports.append(
            keyword_revenue(
                arrival_sales.unionByName(event_time_sales), by=["profile_id"]
            )
        )
    if not reports:
        return hits.sparkSession.createDataFrame([], _PROFILE_REPORT_SCHEMA)
    return reduce(lambda left, right: left.unionByName(right), reports)


def _profile_settings(profile: Row) -> Settings:
    """Convert a profile row to ``Settings``. Nulls use the defaults, and any mode but event time maps to arrival."""
    search_params = (
        SEARCH_PARAMS if profile.search_params is None else profile.search_params
    )
    return Settings(
        owned_domain=profile.owned_domain,
        search_params=tuple(name for name in search_params if name is not None),
        purchase_event=(
            PURCHASE_EVENT if profile.purchase_event is None else profile.purchase_event
        ),
        mode=EVENT_TIME if profile.credit_mode == EVENT_TIME else ARRIVAL,
    )


def _profile_events(hits: DataFrame, profiles: dict[int, Settings]) -> DataFrame:
    """Extract search and sale events using each profile's settings."""
    purchase_conditions = {
        profile_id: has_event_code("event_list", settings.purchase_event)
        for profile_id, settings in profiles.items()
    }
    any_purchase = " OR ".join(sorted(set(purchase_conditions.values())))
    profile_structs = ", ".join(f"""named_struct(
            'profile_id', {profile_id}L,
            'by_time', {settings.mode == EVENT_TIME},
            '_encoded', IF(
                search_domain != '' AND NOT {urls.is_internal("_authority", settings.owned_domain)},
                {urls.encoded_keyword("_url", settings.search_params)},
                NULL
            ),
            'revenue', IF(_total > 0 AND {purchase_conditions[profile_id]}, _total, NULL)
        )""" for profile_id, settings in profiles.items())
    parsed_hits = derive(
        with_visitor(hits.filter(f"contains(referrer, '?') OR {any_purchase}")).filter(
            IS_IDENTIFIED
        ),
        hit_time=times.hit_time("hit_time_gmt"),
        _url=urls.clean_url("referrer"),
        _authority=urls.authority("_url"),
        search_domain=urls.engine("_authority"),
        _total=f"IF({any_purchase}, {products.revenue('product_list')}, NULL)",
    )
    candidate_events = parsed_hits.selectExpr(
        "hit_seq",
        *VISITOR_KEYS,
        "hit_time",
        "search_domain",
        f"inline(array({profile_structs}))",
    )
    events = candidate_events.filter("_encoded != '' OR revenue > 0")
    return derive(events, search_keyword=urls.keyword("_encoded")).drop("_encoded")
