"""Last-touch attribution discrepancies caused by late or out-of-order hits."""

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import (
    arrival_timeline,
    attribute_event_time,
    with_last_search,
)
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import (
    materialize,
    materialize_with_metrics,
    settle_sized,
)
from clickledger.schema import IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings


def attribution_mode_gap(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compare each touch's revenue in both attribution modes and count the sales gained and lost under event time."""
    events = searches_and_sales(hits, settings, "hit_time")
    by_arrival = with_last_search(arrival_timeline(events)).rows.selectExpr(
        "* EXCEPT (credit)", "IF(revenue IS NULL, NULL, credit) AS arrival"
    )
    sales = derive(
        attribute_event_time(by_arrival),
        moved="NOT (arrival.search_domain <=> search_domain AND arrival.search_keyword <=> search_keyword)",
    )
    sales_by_mode = sales.selectExpr(
        "revenue",
        "moved",
        """stack(2, false, arrival.search_domain, arrival.search_keyword, true, search_domain, search_keyword)
           AS (by_time, search_domain, search_keyword)""",
    )
    return (
        sales_by_mode.filter("search_keyword IS NOT NULL")
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "sum(IF(by_time, 0, revenue)) AS arrival_revenue",
                "sum(IF(by_time, revenue, 0)) AS event_time_revenue",
                "sum(IF(by_time, revenue, -revenue)) AS difference",
                "count_if(moved AND by_time) AS sales_gained",
                "count_if(moved AND NOT by_time) AS sales_lost",
            )
        )
    )


def late_hit_restatements(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return sales whose event-time attribution, as of their own daily load, is changed by a later load."""
    events = materialize(
        searches_and_sales(
            hits,
            settings,
            "hit_time",
            "unix_date(CAST(received_at AS DATE)) AS load_day",
        )
    )
    late_attributed_sales, load_day_range = materialize_with_metrics(
        attribute_event_time(events, corrected_day="load_day").filter(
            "corrected_day > load_day"
        ),
        first_day="coalesce(min(load_day), 0)",
        last_day="coalesce(max(load_day), 0)",
    )
    buyers = settle_sized(late_attributed_sales.select(*VISITOR_KEYS).distinct())
    searches = (
        events.filter(IS_SEARCH)
        .drop("revenue")
        .join(buyers, list(VISITOR_KEYS), "left_semi")
    )
    return (
        late_attributed_sales.join(
            _credit_as_of_load_day(late_attributed_sales, searches, **load_day_range),
            "hit_seq",
        )
        .filter("NOT (old_domain <=> search_domain AND old_keyword <=> search_keyword)")
        .selectExpr(
            "hit_seq",
            "date_from_unix_date(load_day) AS load_date",
            "revenue",
            "old_domain",
            "old_keyword",
            "search_domain AS new_domain",
            "search_keyword AS new_keyword",
            "date_from_unix_date(corrected_day) AS corrected_on",
        )
    )


def _credit_as_of_load_day(
    sales: DataFrame, searches: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Attribute each sale by event time, using only searches loaded on or before the sale's load day.

    As in a Fenwick tree, the days up to a sale's load day are split into aligned blocks of 1, 2, 4, ... days, one
    per set bit of the day count. Attribution runs within each block and the latest candidate is selected.
    Each search is therefore replicated at most once per bit rather than once per load day.
    """
    levels = (
        f"explode(sequence(0, {(last_day - first_day + 1).bit_length() - 1})) AS level"
    )
    sale_blocks = derive(
        sales.selectExpr(
            "hit_seq", *VISITOR_KEYS, "hit_time", "revenue", "load_day", levels
        ),
        block=f"shiftright(load_day - ({first_day}) + 1, level) - 1",
    )
    search_blocks = derive(
        searches.filter(f"load_day <= {last_day}").selectExpr("*", levels),
        block=f"shiftright(greatest(load_day - ({first_day}), 0), level)",
    )
    blocks = sale_blocks.unionByName(search_blocks, allowMissingColumns=True).filter(
        "block % 2 = 0"
    )
    return (
        attribute_event_time(
            blocks, [*VISITOR_KEYS, "level", "block"], search_time="hit_time"
        )
        .groupBy("hit_seq")
        .agg(
            *exprs(
                "max(struct(search_time, search_seq, search_domain, search_keyword)) AS best"
            )
        )
        .selectExpr(
            "hit_seq",
            "best.search_domain AS old_domain",
            "best.search_keyword AS old_keyword",
        )
    )
