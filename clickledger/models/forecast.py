"""Daily revenue forecasts per search engine, using arrival-order attribution."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.operators.attribution import credited_by_arrival
from clickledger.plans.checkpoints import materialize
from clickledger.settings import Settings

# Half-life of the observation weights, in days.
_HALF_LIFE = 180
# Knots of the piecewise linear trend, as ages in days. They double until they cover every possible date.
_TREND_KNOTS = 56 * 2 ** np.arange(17)
# Huber threshold: days with a larger relative residual are downweighted.
_TYPICAL_ERROR = 0.05


def engine_revenue_forecast(
    hits: DataFrame, settings: Settings, start_date: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual revenue for ``days`` days from ``start_date``, training on earlier sales.

    Weekly seasonality and trend are fitted to the overall sales count, which is far less noisy than any one engine's
    revenue, and each engine is allocated its historical share. The forecast is the median daily revenue, which is
    well below the mean for an engine with few sales.
    """
    sales = credited_by_arrival(hits, settings, "day").filter("day IS NOT NULL")
    daily = materialize(
        sales.groupBy("search_domain", "day").agg(
            *exprs(
                "count(*) AS sales",
                "sum(revenue) AS revenue",
                "sum(pow(revenue, 2)) AS squares",
            )
        )
    )
    start = f"DATE '{start_date.isoformat()}'"
    training = daily.filter(f"day < {start}")
    # Safe to collect: at most one row per calendar day, regardless of the log size.
    history = (
        derive(training, age=f"datediff({start}, day)")
        .groupBy("age")
        .agg(
            *exprs(
                "sum(sales) AS sales",
                "double(sum(revenue)) AS revenue",
                "sum(squares) AS squares",
            )
        )
        .collect()
    )
    total_sales, total_revenue, sum_of_squares = (
        sum(row[name] for row in history) or 1
        for name in ("sales", "revenue", "squares")
    )
    sales_ratios = (
        _forecast_sales({row.age: row.sales for row in history}, days) / total_sales
    )

    # Model daily revenue as gamma distributed and estimate its median with the Wilson-Hilferty approximation.
    shape_per_sale = total_revenue**2 / (total_sales * sum_of_squares)
    median_to_mean = f"pow(greatest(0, 1 - try_divide(1, 9 * part * past_sales * {shape_per_sale!r}D)), 3)"
    return (
        training.groupBy("search_domain")
        .agg(*exprs("sum(sales) AS past_sales", "double(sum(revenue)) AS past_revenue"))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(f'{ratio}D' for ratio in sales_ratios)})) AS (ahead, part)",
        )
        .selectExpr(
            "search_domain",
            f"{start} + ahead AS day",
            f"part * past_revenue * {median_to_mean} AS forecast",
        )
        .join(daily, ["search_domain", "day"], "left")
        .selectExpr(
            "search_domain", "day", "coalesce(revenue, 0) AS revenue", "forecast"
        )
    )


def _forecast_sales(sales_by_age: dict[int, int], days: int) -> np.ndarray:
    """Forecast total daily sales from weekday effects and a trend, fitted to the full history on a log scale.

    Older days are downweighted. So are low-volume weeks; otherwise one outlier early date would make the period before
    the log began count as days with zero sales. Huber loss makes the fit robust to promotions and outages, and a ridge
    penalty keeps it flat when there is too little history.
    """
    weeks = np.unique([(age - 1) // 7 for age in [1, *sales_by_age]])
    ages = 7 * weeks[:, None] + np.arange(1, 8)
    counts = np.array(
        [[sales_by_age.get(age, 0) for age in week] for week in ages.tolist()], float
    )
    weekly = counts.sum(axis=1, keepdims=True)
    typical_weekly = max(1, (weekly**2).sum() / max(1, weekly.sum()))
    base_weights = (
        np.minimum(1, weekly / typical_weekly)
        * 0.5 ** (ages / _HALF_LIFE)
        * (ages <= max(sales_by_age, default=0))
    )
    ages, log_sales, base_weights = (
        ages.ravel(),
        np.log1p(counts.ravel()),
        base_weights.ravel(),
    )

    def build_design_matrix(ages: np.ndarray) -> np.ndarray:
        hinge_terms = np.maximum(ages[:, None] - _TREND_KNOTS, 0) / _TREND_KNOTS
        return np.column_stack(
            [
                np.ones(len(ages)),
                np.eye(7)[ages % 7],
                ages / _TREND_KNOTS[0],
                hinge_terms,
            ]
        )

    design = build_design_matrix(ages)
    penalty = np.diag([1e-9, *[0.02] * 7, *[0.1] * (1 + len(_TREND_KNOTS))])
    weights = base_weights
    coefs = np.zeros(len(penalty))
    max_change = np.inf
    while max_change > 1e-7:
        new_coefs = np.linalg.solve(
            design.T * weights @ design + penalty, design.T * weights @ log_sales
        )
        coefs, max_change = new_coefs, np.abs(new_coefs - coefs).max()
        weights = base_weights / np.maximum(
            1, np.abs(log_sales - design @ coefs) / _TYPICAL_ERROR
        )
    return np.expm1(build_design_matrix(-np.arange(days)) @ coefs).clip(
        0, 2 * counts.max()
    )
