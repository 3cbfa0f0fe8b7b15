"""Keyword performance metrics: traffic, conversion, product revenue, query terms and ad spend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.functions import times, urls
from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import strip_column, words
from clickledger.operators.attribution import (
    arrival_timeline,
    credited_by_arrival,
    event_timeline,
    events_with_last_touch,
)
from clickledger.operators.hits import product_items, searches_and_sales
from clickledger.operators.report import keyword_revenue
from clickledger.plans.checkpoints import materialize
from clickledger.plans.sequences import Sequences, latest, previous, total, total_after
from clickledger.schema import IS_SALE, IS_SEARCH, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings


def keyword_totals(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``searches``, ``sale_count`` and arrival-attributed ``revenue`` per keyword across all engines."""
    return (
        events_with_last_touch(searches_and_sales(hits, settings))
        .groupBy("search_keyword")
        .agg(
            *exprs(
                "count_if(is_search) AS searches",
                "count(revenue) AS sale_count",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )


def keyword_conversion(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compute arrival-attributed conversion metrics per engine and keyword, including those with no sales."""
    timeline = arrival_timeline(searches_and_sales(hits, settings)).scan(
        search=latest(
            f"IF({IS_SEARCH}, struct(hit_seq, search_domain, search_keyword), NULL)"
        ),
        sale_before=previous(f"IF({IS_SALE}, hit_seq, NULL)"),
    )
    return (
        timeline.rows.filter("search IS NOT NULL")
        .selectExpr(
            "search.search_domain",
            "search.search_keyword",
            *VISITOR_KEYS,
            "revenue",
            "hit_seq = search.hit_seq AS is_search",
            f"{IS_SALE} AND coalesce(sale_before < search.hit_seq, true) AS is_first_sale",
        )
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count_if(is_search) AS searches",
                "count(DISTINCT ip, user_agent) AS visitors",
                "count_if(is_first_sale) AS converting_searches",
                "count(revenue) AS sale_count",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
        .selectExpr(
            "*",
            "converting_searches / searches AS conversion_rate",
            "double(revenue) / searches AS revenue_per_search",
        )
    )


def top_keywords_per_engine(
    hits: DataFrame, settings: Settings, top: int = 10
) -> DataFrame:
    """Return each engine's top keywords and their revenue share. Spark applies the ``top`` limit before the shuffle."""
    totals = materialize(keyword_revenue(credited_by_arrival(hits, settings)))
    engine_totals = totals.groupBy("search_domain").agg(
        *exprs("sum(revenue) AS engine_revenue")
    )
    rank_expr = "row_number() OVER (PARTITION BY search_domain ORDER BY revenue DESC, search_keyword)"
    return (
        derive(totals, keyword_rank=rank_expr)
        .filter(f"keyword_rank <= {top}")
        .join(engine_totals, "search_domain")
        .selectExpr(
            "search_domain",
            "keyword_rank",
            "search_keyword",
            "revenue",
            "double(revenue) / double(engine_revenue) AS engine_share",
        )
    )


def keyword_revenue_share(
    hits: DataFrame, settings: Settings, head_percent: int = 80
) -> DataFrame:
    """Rank keywords by revenue across engines and compute their cumulative share.

    ``in_head`` flags the top keywords needed to reach ``head_percent`` of total revenue.
    """
    totals = (
        credited_by_arrival(hits, settings)
        .groupBy("search_keyword")
        .agg(
            *exprs(
                "count(DISTINCT search_domain) AS engines", "sum(revenue) AS revenue"
            )
        )
    )
    return (
        Sequences.of(totals, [], ["-revenue", "search_keyword"])
        .scan(
            keyword_rank=total("1"),
            so_far=total("revenue"),
            rest=total_after("revenue"),
        )
        .derive(overall="so_far + coalesce(rest, 0)")
        .rows.selectExpr(
            "search_keyword",
            "keyword_rank",
            "engines",
            "revenue",
            "double(so_far) / double(overall) AS cumulative_share",
            f"(so_far - revenue) * 100 < overall * {head_percent} AS in_head",
        )
    )


def keyword_product_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate arrival-attributed revenue per engine, keyword, category and product, including refunds."""
    sales = credited_by_arrival(
        hits, settings, f"IF({IS_SALE}, product_list, NULL) AS product_list"
    )
    return (
        product_items(sales, *TOUCH_KEYS)
        .filter("revenue IS NOT NULL")
        .groupBy(*TOUCH_KEYS, "category", "product")
        .agg(
            *exprs(
                "count(*) AS item_count",
                "count(DISTINCT hit_seq) AS sale_count",
                "sum(revenue) AS revenue",
            )
        )
    )


def keyword_word_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate keyword totals by unigram and bigram. Each distinct keyword is tokenized only once."""
    bigrams_expr = "transform(slice(words, 2, size(words) - 1), (word, place) -> concat(words[place], ' ', word))"
    return (
        derive(keyword_totals(hits, settings), words=words("search_keyword"))
        .selectExpr(
            "searches",
            "sale_count",
            "revenue",
            f"explode(array_union(words, {bigrams_expr})) AS phrase",
        )
        .groupBy("phrase")
        .agg(
            *exprs(
                "IF(contains(phrase, ' '), 2, 1) AS word_count",
                "count(*) AS keywords",
                "sum(searches) AS searches",
                "sum(sale_count) AS sale_count",
                "sum(revenue) AS revenue",
            )
        )
    )


def keyword_refinements(
    hits: DataFrame, settings: Settings, max_gap_seconds: int = 1800
) -> DataFrame:
    """Count keyword changes between a visitor's consecutive searches, with the later search's event-time revenue."""
    is_refinement = f"""before.search_keyword != search_keyword
        AND {times.elapsed_seconds("before.hit_time", "hit_time")} <= {max_gap_seconds}"""
    transition_expr = f"struct(IF({is_refinement}, before.search_keyword, NULL) AS from_keyword, search_keyword AS to_keyword)"
    return (
        event_timeline(searches_and_sales(hits, settings, "hit_time"))
        .scan(before=previous("IF(is_search, struct(hit_time, search_keyword), NULL)"))
        .scan(wording=latest(f"IF(is_search, {transition_expr}, NULL)"))
        .rows.filter("wording.from_keyword IS NOT NULL")
        .select("wording.*", "is_search", *VISITOR_KEYS, "revenue")
        .groupBy("from_keyword", "to_keyword")
        .agg(
            *exprs(
                "count_if(is_search) AS refinements",
                "count(DISTINCT ip, user_agent) AS visitors",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )


def keyword_return_on_spend(
    hits: DataFrame, spend: DataFrame, settings: Settings
) -> DataFrame:
    """Compute arrival-attributed return on ad spend per engine and keyword, using the latest report per ad and day."""
    return _compute_return_on_spend(
        spend, credited_by_arrival(hits, settings), "revenue"
    )


def paid_return_on_spend(
    hits: DataFrame,
    spend: DataFrame,
    settings: Settings,
    click_id_params: Sequence[str],
) -> DataFrame:
    """Compute return on ad spend per engine and keyword, counting only sales attributed to paid searches.

    A sale is excluded if its last touch is an organic search, even after an earlier ad click.
    """
    paid_events = _classify_paid_events(hits, settings, click_id_params).filter(
        "is_paid"
    )
    paid_metrics = derive(
        paid_events,
        paid_searches="int(is_search)",
        paid_sales=f"int({IS_SALE})",
        paid_revenue="revenue",
    )
    return _compute_return_on_spend(
        spend, paid_metrics, "paid_revenue", counts=["paid_searches", "paid_sales"]
    )


def paid_search_revenue(
    hits: DataFrame, settings: Settings, click_id_params: Sequence[str]
) -> DataFrame:
    """Split searches and arrival-attributed revenue into paid and organic per engine and keyword."""
    return (
        _classify_paid_events(hits, settings, click_id_params)
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count_if(is_search AND is_paid) AS paid_searches",
                "coalesce(sum(revenue) FILTER (WHERE is_paid), 0) AS paid_revenue",
                "count_if(is_search AND NOT is_paid) AS organic_searches",
                "coalesce(sum(revenue) FILTER (WHERE NOT is_paid), 0) AS organic_revenue",
            )
        )
    )


def _classify_paid_events(
    hits: DataFrame, settings: Settings, click_id_params: Sequence[str]
) -> DataFrame:
    """Return searches and attributed sales, flagged ``is_paid`` if the search's landing URL has an ad click ID."""
    has_click_id = f"exists({urls.query_param_values('page_url', click_id_params)}, value -> value != '')"
    events = searches_and_sales(
        hits, settings, f"{IS_SEARCH} AND coalesce({has_click_id}, false) AS is_paid"
    )
    return events_with_last_touch(events, is_paid="is_paid")


def _compute_return_on_spend(
    spend: DataFrame, events: DataFrame, revenue_col: str, counts: Sequence[str] = ()
) -> DataFrame:
    """Compute cost, revenue and their ratio per engine and keyword, using the latest spend report per ad and day."""
    costs = (
        spend.groupBy("ad_id", "spend_date")
        .agg(
            *exprs(
                "max(struct(reported_at, cost_cents, ad_clicks, engine, keyword)) AS latest"
            )
        )
        .selectExpr(
            f"lower({strip_column('latest.engine')}) AS search_domain",
            f"lower({strip_column('latest.keyword')}) AS search_keyword",
            "latest.ad_clicks",
            "latest.cost_cents * 0.01 AS cost",
        )
        .filter("search_domain != '' AND search_keyword != ''")
    )
    return (
        costs.unionByName(
            events.select(*TOUCH_KEYS, *counts, revenue_col), allowMissingColumns=True
        )
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({name}), 0) AS {name}"
                    for name in ("ad_clicks", "cost", *counts, revenue_col)
                )
            )
        )
        .selectExpr(
            "*",
            f"IF(cost > 0, double({revenue_col}) / double(cost), NULL) AS return_on_spend",
        )
    )
