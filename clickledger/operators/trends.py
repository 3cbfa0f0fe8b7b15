"""Time series of revenue attributed by arrival order. Revenue is reported on the sale date, not the search date."""

from pyspark.sql import DataFrame

from clickledger.functions import products, times
from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import strip_column
from clickledger.operators.attribution import credited_by_arrival
from clickledger.plans.checkpoints import materialize
from clickledger.plans.sequences import Sequences, latest, previous, total
from clickledger.schema import TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings


def daily_keyword_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate sales, buyers and revenue by day and touch. Sales without a valid date are kept with a null ``day``."""
    return (
        credited_by_arrival(hits, settings, "day")
        .groupBy("day", *TOUCH_KEYS)
        .agg(
            *exprs(
                "count(*) AS sale_count",
                "count(DISTINCT ip, user_agent) AS buyers",
                "sum(revenue) AS revenue",
            )
        )
    )


def daily_engine_revenue(hits: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``sale_count`` and ``revenue`` by engine and day, omitting invalid dates and days without sales."""
    sales = credited_by_arrival(hits, settings, "day").filter("day IS NOT NULL")
    return sales.groupBy("search_domain", "day").agg(
        *exprs("count(*) AS sale_count", "sum(revenue) AS revenue")
    )


def revenue_cube(hits: DataFrame, settings: Settings) -> DataFrame:
    """Build a revenue cube by engine, week and region; ``summed_over`` is a bitmask of the rolled-up dimensions."""
    dimensions = ["search_domain", "week", "geo_region"]
    sales = credited_by_arrival(
        hits,
        settings,
        f"{times.week('day')} AS week",
        f"nullif({strip_column('geo_region')}, '') AS geo_region",
    )
    return (
        sales.cube(*dimensions)
        .agg(
            *exprs(
                "CAST(grouping_id() AS INT) AS summed_over",
                "count(*) AS sale_count",
                f"count(DISTINCT {', '.join(VISITOR_KEYS)}) AS buyers",
                "sum(revenue) AS revenue",
            )
        )
        .select("summed_over", *dimensions, "sale_count", "buyers", "revenue")
    )


def keyword_weekly_change(hits: DataFrame, settings: Settings) -> DataFrame:
    """Compare each keyword's revenue and rank week over week, including keywords present in only one of the two."""
    sales = credited_by_arrival(hits, settings, f"{times.week('day')} AS week").filter(
        "week IS NOT NULL"
    )
    weekly = sales.groupBy("week", "search_keyword").agg(
        *exprs("sum(revenue) AS revenue")
    )
    by_revenue = Sequences.of(weekly, ["week"], ["-revenue", "search_keyword"])
    ranked = (
        by_revenue.scan(place=total("1"), revenue_above=previous("revenue"))
        .scan(week_rank=latest("IF(revenue = revenue_above, NULL, place)"))
        .rows.withColumn("last_week", by_revenue.rows.selectExpr("max(week)").scalar())
    )
    return (
        derive(
            ranked.selectExpr("*", "explode(array(0, 7)) AS shift"),
            week="date_add(week, shift)",
        )
        .filter("week <= last_week")
        .groupBy("week", "search_keyword")
        .agg(
            *exprs(
                "sum(IF(shift = 0, revenue, 0)) AS revenue",
                "sum(IF(shift = 0, 0, revenue)) AS previous_revenue",
                "sum(IF(shift = 0, revenue, -revenue)) AS revenue_change",
                "max(IF(shift = 0, week_rank, NULL)) AS week_rank",
                "max(IF(shift = 0, NULL, week_rank)) AS previous_rank",
            )
        )
    )


def engine_revenue_alerts(
    hits: DataFrame, settings: Settings, baseline_days: int = 14
) -> DataFrame:
    """Flag anomalies in each engine's daily revenue against the previous ``baseline_days`` days, including zeros.

    A day is ``high`` if it is more than three standard deviations above the mean, and ``low`` if it is below a quarter
    of the mean and the engine had sales on every baseline day. Deviations use exact arithmetic, so a constant baseline
    has a standard deviation of exactly 0. Each engine's window has one row per day, regardless of traffic volume.
    """
    n = baseline_days
    daily = materialize(daily_engine_revenue(hits, settings))
    distinct_days = daily.selectExpr("collect_set(day)").scalar()
    engine_days = (
        daily.select("search_domain")
        .distinct()
        .withColumn("days", distinct_days)
        .selectExpr("search_domain", "explode(days) AS day")
        .join(daily, ["search_domain", "day"], "left")
    )
    history_expr = f"""collect_list(revenue) OVER (
        PARTITION BY search_domain ORDER BY unix_date(day) RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING
    )"""
    with_history = engine_days.selectExpr(
        "search_domain",
        "day",
        "coalesce(revenue, 0) AS revenue",
        f"{history_expr} AS history",
        "min(day) OVER (PARTITION BY search_domain) AS first_day",
    )
    # Deviations are scaled by n, which keeps them exact until they are squared.
    with_deviations = derive(
        with_history.filter(f"datediff(day, first_day) >= {n}"),
        earned=products.total("history"),
        squares=f"""aggregate(
            history, ({n} - size(history)) * pow(earned, 2), (so_far, x) -> so_far + pow({n} * x - earned, 2)
        )""",
        excess=f"{n} * revenue - earned",
    )
    alert_expr = f"""CASE
        WHEN excess > 0 AND pow(excess, 2) * {n - 1} > 9 * squares THEN 'high'
        WHEN size(history) = {n} AND revenue * {4 * n} < earned THEN 'low'
    END"""
    return with_deviations.selectExpr(
        "search_domain",
        "day",
        "revenue",
        f"double(earned) / {n} AS baseline_mean",
        f"sqrt(squares / {n - 1}) / {n} AS baseline_sd",
        f"{alert_expr} AS alert",
    )
