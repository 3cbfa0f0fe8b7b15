"""Conversion journey analysis. A sale's journey is the visitor's searches since the previous sale, in time order."""

from pyspark.sql import DataFrame

from clickledger.functions import times
from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import credited_by_event_time, event_timeline
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import materialize_with_metrics
from clickledger.plans.sequences import Sequences, following, total, total_after
from clickledger.plans.walks import goal_chance_and_revisits
from clickledger.schema import TOUCH_KEYS
from clickledger.settings import Settings

# A search engine domain is never empty, so the empty string is a safe sentinel for a sale.
_JOURNEY_STEP = "IF(is_search, search_domain, '')"
_PIECE_LENGTH = 4096


def assisted_keywords(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate, per touch, the sales it closed as the journey's last search and the sales it only assisted."""
    steps = _build_timeline(hits, settings).scan(
        sale=following("IF(is_search, NULL, struct(hit_seq, revenue))"),
        closes=following("NOT is_search"),
    )
    return (
        steps.rows.filter("is_search AND sale IS NOT NULL")
        .select("sale.*", *TOUCH_KEYS, "closes")
        .groupBy("hit_seq", "revenue", *TOUCH_KEYS)
        .agg(*exprs("max(closes) AS closes"))
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count_if(closes) AS closed_sales",
                "sum(IF(closes, revenue, 0)) AS closed_revenue",
                "count_if(NOT closes) AS assisted_sales",
                "sum(IF(closes, 0, revenue)) AS assisted_revenue",
            )
        )
    )


def conversion_paths(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate timestamped sales by their journey's sequence of search engines, collapsing consecutive duplicates.

    Long journeys are concatenated in fixed-size chunks, so a task holds only the resulting path, not every search.
    """

    def build_path_expr(step_expr: str, order_by: str) -> str:
        return f"listagg({step_expr}, ' > ') WITHIN GROUP (ORDER BY {order_by})"

    steps = _build_timeline(hits, settings).scan(
        next_sale=following("IF(is_search, NULL, hit_seq)"),
        next_step=following(_JOURNEY_STEP),
        steps_left=total_after("1"),
    )
    agg_exprs = ("sum(searches) AS searches", "sum(revenue) AS revenue")
    return (
        steps.derive(
            sale="IF(is_search, next_sale, hit_seq)",
            piece=f"steps_left DIV {_PIECE_LENGTH}",
            searches="int(is_search)",
        )
        .rows.filter("sale IS NOT NULL")
        .groupBy("sale", "piece")
        .agg(
            *exprs(
                f"{build_path_expr('nullif(search_domain, next_step)', 'steps_left DESC')} AS engines",
                *agg_exprs,
            )
        )
        .groupBy("sale")
        .agg(
            *exprs(
                f"coalesce({build_path_expr('engines', 'piece DESC')}, '') AS path",
                *agg_exprs,
            )
        )
        .groupBy("path")
        .agg(*exprs("count(*) AS sale_count", *agg_exprs))
    )


def search_to_sale_lag(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compute exact quantiles, per search engine, of the lag in seconds from the attributed search to the sale.

    Quantiles come from a cumulative histogram of the distinct lags, so an engine's lags are never held in memory.
    """
    sales = derive(
        credited_by_event_time(hits, settings),
        lag=times.elapsed_seconds("search_time", "hit_time"),
    )
    histogram = sales.groupBy("search_domain", "lag").agg(*exprs("count(*) AS sales"))
    return (
        Sequences.of(histogram, ["search_domain"], ["lag"])
        .scan(reached=total("sales"), beyond=total_after("sales"))
        .derive(n="reached + coalesce(beyond, 0)")
        .rows.groupBy("search_domain")
        .agg(
            *exprs(
                "sum(sales) AS sale_count",
                "min(lag) AS min_lag",
                "min(lag) FILTER (WHERE 2 * reached >= n) AS median_lag",
                "min(lag) FILTER (WHERE 10 * reached >= 9 * n) AS p90_lag",
                "max(lag) AS max_lag",
            )
        )
    )


def markov_engine_credit(hits: DataFrame, settings: Settings) -> DataFrame:
    """Attribute total journey revenue to search engines by their removal effect in a first-order Markov chain.

    Removing an engine loses the paths that reach it and then convert. In a chain estimated from complete paths,
    an engine's expected visit count equals its searches per path. Dividing by the expected visits once it is
    reached gives its hitting probability, so the chain only needs to be solved once for all engines.
    """
    steps = _build_timeline(hits, settings).scan(
        after=following(f"struct({_JOURNEY_STEP} AS step, revenue)")
    )
    transitions, journey_metrics = materialize_with_metrics(
        steps.rows.filter("is_search")
        .selectExpr(
            "search_domain AS source",
            "nullif(after.step, '') AS target",
            "after.step <=> '' AS to_goal",
            "after.revenue",
        )
        .groupBy("source", "target", "to_goal")
        .agg(*exprs("count(*) AS moves", "sum(revenue) AS revenue")),
        count="coalesce(sum(IF(to_goal, moves, NULL)), 1)",
        revenue="coalesce(double(sum(revenue)), 0)",
    )
    effects, effect_metrics = materialize_with_metrics(
        goal_chance_and_revisits(transitions).selectExpr(
            "state AS search_domain",
            f"moves / revisits * goal_chance / {journey_metrics['count']} AS removal_effect",
        ),
        effect="sum(removal_effect)",
    )
    revenue_per_effect = (
        journey_metrics["revenue"] / effect_metrics["effect"]
        if effect_metrics["effect"]
        else 0.0
    )
    return derive(effects, revenue=f"removal_effect * {revenue_per_effect!r}D")


def _build_timeline(hits: DataFrame, settings: Settings) -> Sequences:
    return event_timeline(
        searches_and_sales(hits, settings, "hit_time").filter("hit_time IS NOT NULL")
    )
