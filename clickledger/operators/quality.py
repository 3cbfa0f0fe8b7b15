"""Data quality: run counters, rejected rows and revenue reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickledger.functions import events, products, times
from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import IS_CREDITED, attribute_arrival
from clickledger.operators.hits import filter_without_pushdown, with_activity
from clickledger.operators.report import keyword_revenue
from clickledger.plans.checkpoints import mark_materialized, materialize, settle_sized
from clickledger.plans.numbering import (
    bitmap_bit_expr,
    bitmap_block_expr,
    row_number,
    with_block_offsets,
)
from clickledger.plans.totals import with_group_aggregates
from clickledger.schema import (
    IS_IDENTIFIED,
    IS_SALE,
    IS_SEARCH,
    TOUCH_KEYS,
    VISITOR_KEYS,
)
from clickledger.settings import Settings
from clickledger.sources.feed import Feed, feed_hits, validate_columns

COUNTERS = ("total_rows", "skipped_rows", "purchase_rows", "attributed_rows")


def digest(
    hits: DataFrame, settings: Settings, *by: str, position: str | None = None
) -> DataFrame:
    """Parse and pre-aggregate the log in one pass for jobs that need both hit counts and attribution.

    The materialized result has one row per search or sale, which ``digest_events`` extracts. All other hits are
    reduced to counts per ``by`` group before anything is shuffled or stored.

    Args:
        position: Integer expression that orders hits within a group. If given, counts are also grouped by position
            ``block`` and include the ``present`` and ``anonymous`` bitmaps required by ``rejected_rows``.
    """
    event_columns = ["hit_seq", "hit_time", *VISITOR_KEYS, *TOUCH_KEYS, "revenue"]
    group_exprs = [
        f"IF({IS_IDENTIFIED} AND ({IS_SEARCH} OR {IS_SALE}), struct({', '.join(event_columns)}), NULL) AS event"
    ]
    agg_exprs = [
        "count(*) AS total_rows",
        f"count_if(NOT {IS_IDENTIFIED}) AS skipped_rows",
        f"count_if({IS_IDENTIFIED} AND is_purchase) AS purchase_rows",
        "max(day) AS last_day",
    ]
    if position:
        group_exprs.append(f"{bitmap_block_expr(position)} AS block")
        agg_exprs.append(f"bit_or({bitmap_bit_expr(position)}) AS present")
        agg_exprs.append(
            f"bit_or(IF({IS_IDENTIFIED}, 0, {bitmap_bit_expr(position)})) AS anonymous"
        )
    return materialize(
        with_activity(hits, settings)
        .groupBy(*exprs(*by, *group_exprs))
        .agg(*exprs(*agg_exprs))
    )


def digest_events(digest_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the search and sale events from a digest, including ``hit_time``."""
    return mark_materialized(
        digest_df.filter("event IS NOT NULL").selectExpr("event.*", *extra_columns)
    )


def run_counters(
    digest_df: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``COUNTERS`` and other run metrics from a digest and its ``keyword_revenue`` totals."""
    return (
        digest_df.unionByName(
            totals.select(*by, "sale_count", "revenue"), allowMissingColumns=True
        )
        .groupBy(*by)
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({name}), 0) AS {name}"
                    for name in ("total_rows", "skipped_rows", "purchase_rows")
                ),
                "coalesce(sum(sale_count), 0) AS attributed_rows",
                "coalesce(sum(revenue), 0) AS attributed_revenue",
                "count(sale_count) AS keywords_found",
                "max(last_day) AS last_day",
            )
        )
    )


def with_counters(files: DataFrame, counters: DataFrame) -> DataFrame:
    """Validate files and join their ``run_counters``: 0 for accepted files with no hits, null for rejected files."""
    counter_columns = (
        name for name in counters.columns if name not in ("file_id", "last_day")
    )
    file_counters = validate_columns(files).join(counters, "file_id", "left")
    return derive(
        file_counters,
        **{
            name: f"IF(accepted, coalesce({name}, 0), NULL)" for name in counter_columns
        },
    )


def report_date(hits: DataFrame, fallback: date | None = None) -> DataFrame:
    """Return one row with the latest parseable hit date, or ``fallback`` (today by default) if there is none."""
    last_day_expr = f"max({times.day('date_time')})"
    return hits.selectExpr(
        f"{_day_or_fallback(last_day_expr, fallback)} AS report_date"
    )


def quality_summary(
    hits: DataFrame, settings: Settings, fallback: date | None = None
) -> DataFrame:
    """Return one row with the report date and the ``COUNTERS`` under arrival-order attribution."""
    digest_df = digest(hits, settings)
    counters = run_counters(
        digest_df, keyword_revenue(attribute_arrival(digest_events(digest_df)))
    )
    return counters.selectExpr(
        *COUNTERS, f"{_day_or_fallback('last_day', fallback)} AS report_date"
    )


def feed_file_quality(feed: Feed, settings: Settings) -> DataFrame:
    """Compute quality counters for each delivered file independently. Rejected files get record counts only."""
    digest_df = digest(
        feed_hits(feed), settings, "file_id", "sign(surplus_fields) AS shape"
    )
    sales = attribute_arrival(
        digest_events(digest_df, "file_id"), ["file_id", *VISITOR_KEYS]
    )
    counters = run_counters(
        digest_df, keyword_revenue(sales, by=["file_id"]), by=["file_id"]
    )
    malformed_counts = digest_df.groupBy("file_id").agg(
        *exprs(
            "sum(IF(shape < 0, total_rows, 0)) AS short_rows",
            "sum(IF(shape > 0, total_rows, 0)) AS long_rows",
        )
    )
    record_counts = feed.records.groupBy("file_id").agg(
        *exprs("count(*) AS records", "count_if(record_text != '') AS filled")
    )
    return (
        with_counters(feed.files, counters.join(malformed_counts, "file_id"))
        .join(record_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "accepted",
            "coalesce(records - filled, 0) AS empty_records",
            "coalesce(filled, 0) AS total_rows",
            *(
                "short_rows",
                "long_rows",
                "skipped_rows",
                "purchase_rows",
                "attributed_rows",
            ),
        )
    )


def rejected_hits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return hits with no visitor identity and sales with no prior search, with their row numbers among all hits."""
    rejected = _find_rejected_rows(
        digest(hits, settings, position="hit_seq"), "hit_seq"
    )
    return rejected.selectExpr("position AS hit_seq", "row_no", "reason")


def file_digest(feed: Feed, settings: Settings, for_audit: bool = False) -> DataFrame:
    """Build a feed's digest by ``file_id``. ``for_audit`` adds the position bitmaps required by ``rejected_rows``."""
    return digest(
        feed_hits(feed),
        settings,
        "file_id",
        position="hit_seq.record_seq" if for_audit else None,
    )


def rejected_rows(files: DataFrame, digest_df: DataFrame) -> DataFrame:
    """List the rejected rows of a ``file_digest`` with file, row number and reason, evaluating each file independently.

    ``credited_across_files`` flags sales attributed to a search in an earlier file when all files are read as one log.
    """
    rejected = _find_rejected_rows(digest_df, "hit_seq.record_seq", "file_id").join(
        files, "file_id"
    )
    return rejected.select(
        "file_id", "object_key", "row_no", "reason", "credited_across_files"
    )


def _find_rejected_rows(digest_df: DataFrame, position: str, *by: str) -> DataFrame:
    """Flag unattributed sales in the block bitmaps, compute block offsets and emit one row per rejected position.

    A sale is unattributed if and only if it precedes its visitor's first search, so events do not need to be sorted.
    """
    first_search_expr = f"min(IF({IS_SEARCH}, hit_seq, NULL))"
    events = digest_events(digest_df, *by, "block")
    first_searches = settle_sized(
        events.groupBy(*by, *VISITOR_KEYS).agg(*exprs(f"{first_search_expr} AS first"))
    )
    first_searches = (
        with_group_aggregates(first_searches, VISITOR_KEYS, first_ever="min(first)")
        if by
        else derive(first_searches, first_ever="first")
    )
    unattributed_sales = (
        events.filter(IS_SALE)
        .join(first_searches, [*by, *VISITOR_KEYS])
        .filter("(first <= hit_seq) IS NOT TRUE")
    )
    bit_expr = bitmap_bit_expr(position)
    flagged_sales = derive(
        unattributed_sales,
        unsearched=bit_expr,
        across=f"IF(first_ever <= hit_seq, {bit_expr}, 0)",
    )
    bitmap_exprs = (
        f"coalesce(bit_or({name}), 0) AS {name}"
        for name in ("present", "anonymous", "unsearched", "across")
    )
    blocks = (
        digest_df.unionByName(flagged_sales, allowMissingColumns=True)
        .groupBy(*by, "block")
        .agg(*exprs(*bitmap_exprs))
    )
    return (
        with_block_offsets(blocks, ["block"], within=by)
        .filter("anonymous | unsearched != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(anonymous | unsearched, place) = 1")
        .selectExpr(
            *by,
            "block * 64 + place AS position",
            f"{row_number('place')} AS row_no",
            "IF(bit_get(anonymous, place) = 1, 'missing_identity', 'no_search') AS reason",
            "bit_get(across, place) = 1 AS credited_across_files",
        )
    )


def revenue_reconciliation(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate all purchases and their revenue by day and outcome: credited, or the first matching exclusion reason."""
    is_candidate_event = f"contains(referrer, '?') OR {events.has_event_code('event_list', settings.purchase_event)}"
    activity = derive(
        with_activity(hits.filter(is_candidate_event), settings),
        amounts=f"IF(is_purchase, {products.amounts('product_list')}, NULL)",
    )
    parsed_events = materialize(
        filter_without_pushdown(activity, f"is_purchase OR {IS_SEARCH}").selectExpr(
            "hit_seq",
            *VISITOR_KEYS,
            *TOUCH_KEYS,
            "day",
            f"{products.total('amounts')} AS revenue",
            "array_size(amounts) AS good_items",
            f"IF(is_purchase, {products.item_count('product_list')}, NULL) AS item_count",
        )
    )
    anonymous_purchases = parsed_events.filter(
        f"NOT {IS_IDENTIFIED} AND revenue IS NOT NULL"
    )
    purchases = attribute_arrival(parsed_events.filter(IS_IDENTIFIED)).unionByName(
        anonymous_purchases, allowMissingColumns=True
    )
    outcome_expr = f"""CASE
        WHEN NOT {IS_IDENTIFIED} THEN 'missing_identity'
        WHEN good_items = 0 THEN 'no_amount'
        WHEN revenue <= 0 THEN 'not_positive'
        WHEN NOT {IS_CREDITED} THEN 'no_search'
        ELSE 'credited'
    END"""
    return (
        derive(purchases, outcome=outcome_expr)
        .groupBy("day", "outcome")
        .agg(
            *exprs(
                "count(*) AS purchases",
                "sum(revenue) AS revenue",
                "sum(item_count) AS item_count",
                "sum(item_count - good_items) AS bad_items",
            )
        )
    )


def _day_or_fallback(day_expr: str, fallback: date | None) -> str:
    return f"coalesce({day_expr}, DATE '{(fallback or date.today()).isoformat()}')"
