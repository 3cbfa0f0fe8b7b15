"""Narrow (shuffle-free) transformations that clean the hit log and extract searches, purchases and revenue."""

from pyspark.sql import DataFrame

from clickledger.functions import products, times, urls
from clickledger.functions.events import has_event_code
from clickledger.functions.sql import derive, literal
from clickledger.functions.text import strip_column
from clickledger.schema import (
    IS_IDENTIFIED,
    IS_SALE,
    IS_SEARCH,
    TOUCH_KEYS,
    VISITOR_KEYS,
    require_columns,
)
from clickledger.settings import Settings

_WORKING_FIELDS = (*VISITOR_KEYS, "referrer", "event_list", "product_list")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Catalyst pushes a plain filter below the projection by inlining the column expressions, so matching rows
    would be parsed at least twice. A generator that emits zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def clean_hits(hits: DataFrame) -> DataFrame:
    """Trim the visitor, referrer, event and product columns, replacing nulls with empty strings."""
    require_columns(hits.columns)
    return derive(hits, **{name: strip_column(name) for name in _WORKING_FIELDS})


def identified_hits(hits: DataFrame) -> DataFrame:
    """Return the cleaned hits that have both an IP address and a user agent."""
    return clean_hits(hits).filter(IS_IDENTIFIED)


def with_visitor(df: DataFrame) -> DataFrame:
    """Trim ``ip`` and ``user_agent``, which together identify the visitor."""
    return derive(df, **{name: strip_column(name) for name in VISITOR_KEYS})


def with_authority(hits: DataFrame) -> DataFrame:
    """Add the referrer's lower-cased ``authority``, null if it has none."""
    return derive(hits, authority=urls.authority(urls.clean_url("referrer")))


def external_hits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return hits whose referrer is neither blank nor internal, with ``referrer`` trimmed and ``authority`` added."""
    parsed = derive(with_authority(hits), referrer=strip_column("referrer"))
    is_internal = urls.is_internal("authority", settings.owned_domain)
    return filter_without_pushdown(
        parsed, f"referrer != '' AND {is_internal} IS NOT TRUE"
    )


def with_touch(hits: DataFrame, settings: Settings) -> DataFrame:
    """Add ``search_domain`` and ``search_keyword``, both null unless the referrer is an external search.

    There is no allowlist: any external site whose URL contains a keyword counts as a search engine.
    """
    is_internal = urls.is_internal("_authority", settings.owned_domain)
    temp_cols = {
        "_url": f"IF(contains(referrer, '?'), {urls.clean_url('referrer')}, NULL)",
        "_authority": urls.authority("_url"),
        "_engine": f"IF({is_internal}, NULL, {urls.engine('_authority')})",
        "_encoded": f"IF(_engine != '', {urls.encoded_keyword('_url', settings.search_params)}, NULL)",
    }
    touch_cols = {
        "search_domain": "IF(_encoded != '', _engine, NULL)",
        "search_keyword": urls.keyword("_encoded"),
    }
    return derive(hits, **temp_cols, **touch_cols).drop(*temp_cols)


def with_purchase_flag(hits: DataFrame, settings: Settings) -> DataFrame:
    """Add a non-null ``is_purchase`` flag."""
    return derive(
        hits, is_purchase=has_event_code("event_list", settings.purchase_event)
    )


def with_revenue(hits: DataFrame) -> DataFrame:
    """Add ``revenue``, the non-null sum of the product amounts, to all hits, including non-purchases."""
    return derive(hits, revenue=products.revenue("product_list"))


def enrich_hits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Add the touch keys, purchase flag and revenue to all hits, including unidentified ones."""
    require_columns(hits.columns)
    return with_revenue(with_purchase_flag(with_touch(hits, settings), settings))


def with_activity(hits: DataFrame, settings: Settings) -> DataFrame:
    """Add the derived columns used by downstream operators. Catalyst prunes any the caller does not select.

    Trims the visitor keys and adds the touch keys, ``is_purchase``, ``hit_time`` and ``day``. ``revenue`` is
    null except on purchases with a positive total, so ``count(revenue)`` counts sales.
    """
    require_columns(hits.columns, "hit_seq")
    return derive(
        with_purchase_flag(with_touch(with_visitor(hits), settings), settings),
        hit_time=times.hit_time("hit_time_gmt"),
        day=times.day("date_time"),
        _total=f"IF(is_purchase, {products.revenue('product_list')}, NULL)",
        revenue="IF(_total > 0, _total, NULL)",
    ).drop("_total")


def visitor_hits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return the identified hits with the derived columns from ``with_activity``."""
    return filter_without_pushdown(with_activity(hits, settings), IS_IDENTIFIED)


def searches_and_sales(hits: DataFrame, settings: Settings, *extra: str) -> DataFrame:
    """Return the input events for attribution: identified hits that are a search, a sale or both.

    Columns: ``hit_seq``, the visitor keys, the touch keys, ``revenue`` and the ``extra`` expressions.
    """
    prefilter = f"contains(referrer, '?') OR contains(event_list, {literal(settings.purchase_event)})"
    candidates = with_activity(hits, settings).filter(prefilter)
    events = filter_without_pushdown(
        candidates, f"({IS_SEARCH} OR {IS_SALE}) AND {IS_IDENTIFIED}"
    )
    return events.selectExpr("hit_seq", *VISITOR_KEYS, *TOUCH_KEYS, "revenue", *extra)


def search_hits(hits: DataFrame, settings: Settings, *extra: str) -> DataFrame:
    """Return identified external search hits with their visitor keys, time, touch keys and ``extra`` expressions."""
    candidates = with_activity(hits, settings).filter("contains(referrer, '?')")
    searches = filter_without_pushdown(candidates, f"{IS_SEARCH} AND {IS_IDENTIFIED}")
    return searches.selectExpr(
        "hit_seq", *VISITOR_KEYS, "hit_time", *TOUCH_KEYS, *extra
    )


def purchase_hits(hits: DataFrame, settings: Settings, *extra: str) -> DataFrame:
    """Return all sales: identified purchases with a positive total, net of refunds in the same hit."""
    sales = filter_without_pushdown(
        with_activity(hits, settings).filter("is_purchase"),
        f"{IS_SALE} AND {IS_IDENTIFIED}",
    )
    return sales.selectExpr(
        "hit_seq", *VISITOR_KEYS, "hit_time AS purchase_time", "revenue", *extra
    )


def referrer_params(hits: DataFrame) -> DataFrame:
    """Explode each referrer into one row per decoded query parameter, numbered from 1 in URL order."""
    parsed = hits.filter("contains(referrer, '?')").selectExpr(
        "hit_seq",
        f"{urls.clean_url('referrer')} AS _url",
        f"{urls.authority('_url')} AS authority",
    )
    parameters = f"IF({urls.is_malformed('_url')}, NULL, {urls.parameters('_url')})"
    exploded = parsed.selectExpr(
        "hit_seq", "authority", f"posexplode({parameters}) AS (place, parameter)"
    )
    return exploded.selectExpr(
        "hit_seq", "place + 1 AS pos", "authority", "parameter.name", "parameter.value"
    )


def product_items(hits: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each product list into one row per item, retaining ``passthrough_cols``.

    Blank items are dropped but still count towards ``pos``.
    """
    product_hits = hits.filter("product_list != ''")
    items = product_hits.selectExpr(
        "hit_seq",
        *passthrough_cols,
        f"posexplode({products.pieces('product_list')}) AS (place, item)",
    )
    return items.filter(f"{strip_column('item')} != ''").selectExpr(
        "hit_seq",
        *passthrough_cols,
        "place + 1 AS pos",
        f"nullif({products.field('item', products.CATEGORY)}, '') AS category",
        f"nullif({products.field('item', products.PRODUCT)}, '') AS product",
        f"{products.parse_quantity('item')} AS quantity",
        f"{products.amount('item')} AS revenue",
    )
