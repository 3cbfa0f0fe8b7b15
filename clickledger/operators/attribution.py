"""Last-touch attribution of sales to searches.

``events`` is the output of ``hits.searches_and_sales``. A search never expires and can be credited with multiple
sales. To avoid joining sales to searches, each visitor's events are sorted and the last search is forward-filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import materialize
from clickledger.plans.sequences import Sequences, earliest, latest, total, total_after
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import EVENT_TIME, Settings

# True for output rows of the ``attribute_`` functions that are attributed to a search.
IS_CREDITED = "(search_keyword IS NOT NULL)"

_PAIR_TILE_SIZE = 1024


def arrival_timeline(
    events: DataFrame, keys: Sequence[str] = VISITOR_KEYS
) -> Sequences:
    """Order each visitor's events by arrival."""
    return Sequences.of(events, keys, ["hit_seq"])


def event_timeline(events: DataFrame, keys: Sequence[str] = VISITOR_KEYS) -> Sequences:
    """Order each visitor's events by ``hit_time`` so that only strictly earlier searches precede a sale."""
    return _order_by_event_time(split_searches_and_sales(events), keys)


def split_searches_and_sales(events: DataFrame) -> DataFrame:
    """Return one row per sale and one per timestamped search, distinguished by ``is_search``."""
    is_timestamped_search = f"{IS_SEARCH} AND hit_time IS NOT NULL"
    search_flags = f"""CASE
        WHEN {IS_SALE} AND {is_timestamped_search} THEN array(false, true)
        WHEN {IS_SALE} THEN array(false)
        WHEN {is_timestamped_search} THEN array(true)
    END"""
    return derive(
        events.selectExpr("*", f"explode({search_flags}) AS is_search"),
        revenue="IF(is_search, NULL, revenue)",
        **{name: f"IF(is_search, {name}, NULL)" for name in TOUCH_KEYS},
    )


def with_last_search(timeline: Sequences, **search_exprs: str) -> Sequences:
    """Add ``credit``, a struct of the last search's ``search_seq``, touch keys and ``search_exprs``."""
    fields = [
        "hit_seq AS search_seq",
        *TOUCH_KEYS,
        *(f"{sql} AS {name}" for name, sql in search_exprs.items()),
    ]
    return timeline.scan(
        credit=latest(f"IF({IS_SEARCH}, struct({', '.join(fields)}), NULL)")
    )


def attribute_arrival(
    events: DataFrame, keys: Sequence[str] = VISITOR_KEYS, **search_exprs: str
) -> DataFrame:
    """Attribute each sale to the visitor's last search at or before it in ``hit_seq`` order.

    A search on the same hit as the sale takes precedence. ``search_seq``, the touch keys and ``search_exprs``
    come from the matched search and are null if there is none; all other columns come from the sale.
    """
    return _select_sales(
        with_last_search(arrival_timeline(events, keys), **search_exprs)
    )


def attribute_event_time(
    events: DataFrame, keys: Sequence[str] = VISITOR_KEYS, **search_exprs: str
) -> DataFrame:
    """Attribute each sale to the visitor's last search with a strictly earlier ``hit_time``, even if it arrived later.

    Ties between searches in the same second go to the latest arrival. Hits without a timestamp neither give nor
    receive credit. The output schema matches ``attribute_arrival``.
    """
    return _select_sales(
        with_last_search(event_timeline(events, keys), **search_exprs)
    ).drop("is_search")


def attribute(
    events: DataFrame, settings: Settings, keys: Sequence[str] = VISITOR_KEYS
) -> DataFrame:
    """Attribute each sale to a search according to ``settings.mode``."""
    return (attribute_event_time if settings.mode == EVENT_TIME else attribute_arrival)(
        events, keys
    )


def events_with_last_touch(
    events: DataFrame, *passthrough_cols: str, **search_exprs: str
) -> DataFrame:
    """Label searches and attributed sales with their last touch in arrival order, so both can be counted per touch.

    Columns: the ``credit`` fields of ``with_last_search``, ``is_search``, ``revenue`` and the event's own
    ``passthrough_cols``.
    """
    attributed = with_last_search(arrival_timeline(events), **search_exprs).rows.filter(
        "credit IS NOT NULL"
    )
    return attributed.selectExpr(
        "credit.*", f"{IS_SEARCH} AS is_search", "revenue", *passthrough_cols
    )


def credited_by_arrival(hits: DataFrame, settings: Settings, *extra: str) -> DataFrame:
    """Return the sales attributed by arrival order, with the ``extra`` expressions evaluated on each sale."""
    return attribute_arrival(searches_and_sales(hits, settings, *extra)).filter(
        IS_CREDITED
    )


def credited_by_event_time(
    hits: DataFrame, settings: Settings, *extra: str
) -> DataFrame:
    """Return the sales attributed by event time, with ``hit_time``, ``search_time`` and ``extra``."""
    events = searches_and_sales(hits, settings, "hit_time", *extra)
    return attribute_event_time(events, search_time="hit_time").filter(IS_CREDITED)


def prior_searches(hits: DataFrame, settings: Settings) -> DataFrame:
    """Summarise the visitor's strictly earlier searches for each sale that has any.

    Sale-search pairs are never materialized: the pair count is a running count of searches, and the distinct
    touch count is a running count of each touch's first occurrence for the visitor.
    """
    events = materialize(
        split_searches_and_sales(searches_and_sales(hits, settings, "hit_time"))
    )
    first_occurrences = (
        events.filter("is_search")
        .groupBy(*VISITOR_KEYS, *TOUCH_KEYS)
        .agg(*exprs("min(hit_time) AS hit_time", "min(hit_seq) AS hit_seq"))
        .selectExpr(
            *VISITOR_KEYS,
            "hit_time",
            "hit_seq",
            "true AS is_search",
            "1 AS new_touches",
        )
    )
    search_seq = f"IF({IS_SEARCH}, hit_seq, NULL)"
    counted = _order_by_event_time(
        events.unionByName(first_occurrences, allowMissingColumns=True), VISITOR_KEYS
    ).scan(
        pair_count=total(f"IF({IS_SEARCH}, 1, 0)"),
        touch_count=total("new_touches"),
        first_search_seq=earliest(search_seq),
        last_search_seq=latest(search_seq),
    )
    return counted.rows.filter(f"{IS_SALE} AND pair_count > 0").selectExpr(
        "hit_seq",
        "revenue",
        "pair_count",
        "touch_count",
        "first_search_seq",
        "last_search_seq",
    )


def prior_search_pairs(
    hits: DataFrame, settings: Settings, tile: int = _PAIR_TILE_SIZE
) -> DataFrame:
    """Return one row per pair of a sale and a strictly earlier search by the same visitor.

    The output is quadratic in a visitor's traffic, so prefer ``prior_searches`` unless the pairs are needed. The join
    runs on tiles of at most ``tile`` sales by ``tile`` searches to spread skewed visitors across many tasks.
    """
    timeline = event_timeline(searches_and_sales(hits, settings, "hit_time"))
    counted = timeline.scan(
        search_no=total("IF(is_search, 1, 0)"),
        sale_no=total("IF(is_search, 0, 1)"),
        later_sales=total_after("IF(is_search, NULL, 1)"),
    )
    events = materialize(counted.rows.filter("search_no > 0"))
    sales = events.filter("NOT is_search").selectExpr(
        "hit_seq",
        *VISITOR_KEYS,
        "hit_time AS purchase_time",
        "revenue",
        f"sale_no DIV {tile} AS sale_tile",
        f"explode(sequence(0, search_no DIV {tile})) AS search_tile",
    )
    searches = events.filter("is_search AND later_sales > 0").selectExpr(
        *VISITOR_KEYS,
        "hit_seq AS search_seq",
        "hit_time AS search_time",
        *TOUCH_KEYS,
        f"search_no DIV {tile} AS search_tile",
        f"explode(sequence((sale_no + 1) DIV {tile}, (sale_no + later_sales) DIV {tile})) AS sale_tile",
    )
    return (
        sales.join(searches, [*VISITOR_KEYS, "sale_tile", "search_tile"])
        .filter("search_time < purchase_time")
        .selectExpr(
            "hit_seq",
            *VISITOR_KEYS,
            "purchase_time",
            "revenue",
            "search_seq",
            "search_time",
            *TOUCH_KEYS,
        )
    )


def _order_by_event_time(events: DataFrame, keys: Sequence[str]) -> Sequences:
    """Order events by time, nulls first, with sales before searches within the same second."""
    return Sequences.of(events, keys, ["hit_time", "is_search", "hit_seq"])


def _select_sales(timeline: Sequences) -> DataFrame:
    return timeline.rows.filter(IS_SALE).selectExpr(
        f"* EXCEPT (credit, {', '.join(TOUCH_KEYS)})", "credit.*"
    )
