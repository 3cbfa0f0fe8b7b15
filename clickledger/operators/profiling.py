"""Data profiling of the raw log, used to detect source drift before it affects the report."""

from pyspark.sql import DataFrame

from clickledger.functions import events, times, urls
from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import strip
from clickledger.operators.hits import (
    visitor_hits,
    with_activity,
    with_authority,
    with_visitor,
)
from clickledger.plans.checkpoints import materialize_with_metrics
from clickledger.schema import IS_IDENTIFIED, REQUIRED_COLUMNS, VISITOR_KEYS
from clickledger.settings import Settings

_BURST_SECONDS = 60


def field_profile(hits: DataFrame) -> DataFrame:
    """Count the null, blank, padded and unparseable values of each required column per load date."""
    parse_exprs = {
        "hit_time_gmt": times.hit_time("hit_time_gmt"),
        "date_time": times.day("date_time"),
        "referrer": "authority",
    }

    def build_value_stats_expr(name: str) -> str:
        return f"""named_struct(
            'length', length({name}),
            'stripped_length', length({strip(name)}),
            'gives_nothing', {parse_exprs.get(name, name)} IS NULL
        ) AS {name}"""

    def build_profile_expr(name: str) -> str:
        return f"""named_struct(
            'column_name', '{name}',
            'total_rows', count(*),
            'null_rows', count_if({name}.length IS NULL),
            'blank_rows', count_if({name}.stripped_length = 0),
            'padded_rows', count_if({name}.stripped_length NOT IN (0, {name}.length)),
            'unreadable_rows', count_if({name}.stripped_length > 0 AND {name}.gives_nothing),
            'max_length', max({name}.length)
        )"""

    return (
        with_authority(hits)
        .selectExpr(
            "CAST(received_at AS DATE) AS load_date",
            *map(build_value_stats_expr, REQUIRED_COLUMNS),
        )
        .groupBy("load_date")
        .agg(
            *exprs(
                f"array({', '.join(map(build_profile_expr, REQUIRED_COLUMNS))}) AS profiles"
            )
        )
        .selectExpr("load_date", "inline(profiles)")
    )


def heavy_visitors(
    hits: DataFrame, settings: Settings, min_hits: int = 100, min_peak_hits: int = 20
) -> DataFrame:
    """Return visitors with at least ``min_hits`` hits in total or ``min_peak_hits`` in any 60-second window.

    Hits are pre-aggregated per second. The sliding sum is partitioned by visitor and hour, with each hour's last
    minute replicated into the next, so no window partition exceeds 3,660 rows.
    """
    per_second_totals = (
        visitor_hits(hits, settings)
        .groupBy(*VISITOR_KEYS, "hit_time")
        .agg(
            *exprs(
                "count(*) AS hit_count",
                "count(search_keyword) AS searches",
                "count(revenue) AS sale_count",
                "sum(revenue) AS revenue",
            )
        )
    )
    second_of_hour = f"pmod(hit_time, {times.HOUR})"
    replicated_totals = per_second_totals.selectExpr(
        "*",
        f"explode(IF({second_of_hour} > {times.HOUR - _BURST_SECONDS}, array(0, 1), array(0))) AS echo",
    )
    sliding_sum_expr = f"""sum(hit_count) OVER (
        PARTITION BY ip, user_agent, {times.period("hit_time", times.HOUR)} + echo
        ORDER BY {second_of_hour} - echo * {times.HOUR}
        RANGE BETWEEN {_BURST_SECONDS - 1} PRECEDING AND CURRENT ROW
    )"""
    sum_columns = ["hit_count", "searches", "sale_count", "revenue"]
    visitors, metrics = materialize_with_metrics(
        derive(replicated_totals, burst=sliding_sum_expr)
        .groupBy(*VISITOR_KEYS)
        .agg(
            *exprs(
                "max(IF(hit_time IS NULL, 0, burst)) AS peak_hits",
                *(
                    f"coalesce(sum({name}) FILTER (WHERE echo = 0), 0) AS {name}"
                    for name in sum_columns
                ),
            )
        ),
        all_hits="coalesce(sum(hit_count), 1)",
    )
    return visitors.filter(
        f"hit_count >= {min_hits} OR peak_hits >= {min_peak_hits}"
    ).selectExpr(
        *VISITOR_KEYS,
        "hit_count",
        "peak_hits",
        "searches",
        "sale_count",
        "revenue",
        f"hit_count / {metrics['all_hits']} AS hit_share",
    )


def missed_search_params(hits: DataFrame, settings: Settings) -> DataFrame:
    """Find candidate ``search_params`` in the query strings of external referrers not recognized as searches."""
    referrers = derive(
        hits.filter("contains(referrer, '?')").select("referrer"),
        url=urls.clean_url("referrer"),
        authority=urls.authority("url"),
    )
    is_unrecognized = f"""authority IS NOT NULL
        AND NOT {urls.is_internal("authority", settings.owned_domain)}
        AND ({urls.engine("authority")} = '' OR {urls.encoded_keyword("url", settings.search_params)} = '')"""
    normalized_params_expr = f"transform({urls.parameters('url')}, p -> struct(p.name AS name, lower({strip('p.value')}) AS value))"
    referrer_params = derive(
        referrers,
        pairs=f"IF({is_unrecognized}, array_distinct(filter({normalized_params_expr}, p -> p.value != '')), NULL)",
    )
    flagged_params_expr = "transform(pairs, (p, place) -> struct(p.name, p.value, array_position(pairs.name, p.name) = place + 1))"
    return (
        referrer_params.selectExpr(
            "authority",
            f"inline({flagged_params_expr}) AS (name, value, first_of_name)",
        )
        .groupBy("authority", "name", "value")
        .agg(*exprs("count(*) AS value_hits", "count_if(first_of_name) AS name_hits"))
        .groupBy("authority", "name")
        .agg(
            *exprs(
                "sum(name_hits) AS hit_count",
                "count(*) AS distinct_values",
                "min_by(value, struct(-value_hits, value)) AS top_value",
            )
        )
    )


def daily_event_counts(hits: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Count hits and visitors per day and event code, adding the event name for known codes."""
    event_hits = with_visitor(hits.filter("event_list != ''")).selectExpr(
        f"{times.day('date_time')} AS day", *VISITOR_KEYS, "event_list"
    )
    return (
        event_hits.selectExpr(
            "*", f"explode({events.parse_event_codes('event_list')}) AS event_code"
        )
        .groupBy("day", "event_code")
        .agg(
            *exprs(
                "count(*) AS hit_count",
                "count(DISTINCT nullif(ip, ''), nullif(user_agent, '')) AS visitors",
            )
        )
        .join(event_codes, "event_code", "left")
        .select("day", "event_code", "event_name", "hit_count", "visitors")
    )


def hit_delay_profile(hits: DataFrame, settings: Settings) -> DataFrame:
    """Bucket hits by ingestion delay per load date, and sum the revenue of sales that arrived over a day late."""
    delay_expr = times.elapsed_seconds("hit_time", times.epoch_seconds("received_at"))
    return (
        derive(
            with_activity(hits, settings),
            load_date="CAST(received_at AS DATE)",
            delay=delay_expr,
        )
        .groupBy("load_date")
        .agg(
            *exprs(
                "count_if(delay IS NULL) AS untimed",
                "count_if(delay < 0) AS early",
                "count_if(delay BETWEEN 0 AND 60) AS within_minute",
                f"count_if(delay > 60 AND delay <= {times.HOUR}) AS within_hour",
                f"count_if(delay > {times.HOUR} AND delay <= {times.DAY}) AS within_day",
                f"count_if(delay > {times.DAY}) AS later",
                f"coalesce(sum(revenue) FILTER (WHERE delay > {times.DAY} AND {IS_IDENTIFIED}), 0) AS later_revenue",
            )
        )
    )
