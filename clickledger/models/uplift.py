"""Uplift modelling: each keyword's incremental revenue over its visitors' baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import words
from clickledger.models.linear import predict_value
from clickledger.operators.visits import visitor_visits
from clickledger.plans.checkpoints import materialize, materialize_with_metrics
from clickledger.plans.sequences import Sequences, total
from clickledger.schema import VISITOR_KEYS
from clickledger.settings import Settings

# Prior strength, in visits, used to shrink stratum, word and keyword estimates towards the mean.
_PRIOR_VISITS = 30


def incremental_search_credit(hits: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the incremental revenue of the visits that start from each search keyword.

    Visits are stratified by the visitor's prior history. Non-search visits are the control group in each stratum,
    and their conversion rates give every keyword a ``baseline_rate``. Its ``lift`` is its conversion rate minus that
    baseline. Rates are compared instead of revenue so that keywords for cheap products are not penalised. The
    estimate is observational: purchase intent not captured by the history is counted as lift.

    To reduce noise, each keyword's observed lift is shrunk, according to its variance, towards a prediction from its
    words (Fay and Herriot, 1979). That prediction is cross-fitted over two folds of visitors.

    Returns:
        One row per keyword that also includes: ``lift_error``, the standard error of the lift;
        ``incremental_revenue``, which may be negative; ``total_error``, the standard error of that column's sum; and
        ``credited_revenue``, which allocates the revenue of all search visits to the keywords whose lift is at least
        three standard errors, in proportion to their incremental revenue.
    """
    keyword_folds, baseline_variance = _with_baselines(
        _stratified_visits(hits, settings)
    )
    keyword_folds, stats = materialize_with_metrics(
        _with_cross_fit_predictions(keyword_folds),
        visits="coalesce(sum(visits), 1)",
        rate="(coalesce(sum(buying), 0) + 1) / (coalesce(sum(visits), 0) + 2)",
        value="coalesce(try_divide(double(sum(revenue)), sum(buying)), 0)",
        **{f"mean_{name}": _visit_weighted_mean(name) for name in ("label", "guess")},
        product=_visit_weighted_mean("label * guess"),
        square=_visit_weighted_mean("guess * guess"),
    )
    # Scale the word model's predictions by how well they generalise to held-out visitors.
    covariance = stats["product"] - stats["mean_label"] * stats["mean_guess"]
    slope = min(
        1.0,
        max(0.0, covariance / max(1e-12, stats["square"] - stats["mean_guess"] ** 2)),
    )
    keyword_folds = derive(
        keyword_folds,
        expected=f"{stats['mean_label']}D + {slope}D * (guess - {stats['mean_guess']}D)",
    )
    smoothed_rate = (
        f"((buying + {_PRIOR_VISITS * stats['rate']}D) / (visits + {_PRIOR_VISITS}))"
    )
    sampling_variance = f"({smoothed_rate} * (1 - {smoothed_rate}) / visits)"
    [prior_variance] = keyword_folds.selectExpr(
        f"greatest(0, {_visit_weighted_mean(f'pow(label - expected, 2) - {sampling_variance}')})"
    ).first()
    common_variance = (
        baseline_variance + stats["rate"] * (1 - stats["rate"]) / stats["visits"]
    )

    sums = (f"sum({name}) AS {name}" for name in ("visits", "buying", "revenue"))
    means = (
        f"{_visit_weighted_mean(name)} AS {name}"
        for name in ("baseline_rate", "label", "expected")
    )
    keywords = derive(
        keyword_folds.groupBy("search_keyword").agg(*exprs(*sums, *means)),
        own_share=f"{prior_variance}D / ({prior_variance}D + {sampling_variance})",
        lift="expected + own_share * (label - expected)",
        lift_error=f"sqrt(own_share * {sampling_variance} + {common_variance}D)",
        stake=f"visits * coalesce(try_divide(double(revenue), buying), {stats['value']}D)",
        incremental_revenue="lift * stake",
        claim="IF(lift >= 3 * lift_error, incremental_revenue, 0)",
    )
    keywords, totals = materialize_with_metrics(
        keywords,
        scale="coalesce(try_divide(sum(revenue), sum(claim)), 0)",
        error=f"coalesce(sqrt(sum(stake * stake * {sampling_variance}) + pow(sum(stake), 2) * {baseline_variance}D), 0)",
    )
    return keywords.selectExpr(
        *(
            "search_keyword",
            "visits",
            "revenue",
            "baseline_rate",
            "lift",
            "lift_error",
            "incremental_revenue",
        ),
        f"{totals['error']}D AS total_error",
        f"claim * {totals['scale']}D AS credited_revenue",
    )


def _visit_weighted_mean(value: str) -> str:
    return f"coalesce(sum(visits * ({value})) / sum(visits), 0)"


def _with_cross_fit_predictions(keyword_folds: DataFrame) -> DataFrame:
    """Add the observed lift as ``label`` and its out-of-fold ridge prediction from keyword tokens as ``guess``."""
    df = derive(
        keyword_folds,
        tokens=words("search_keyword"),
        label="buying / visits - baseline_rate",
        weight="visits",
    )
    first_fold, second_fold = (
        predict_value(
            df.filter(f"half != {fold}"), df.filter(f"half = {fold}"), _PRIOR_VISITS
        )
        for fold in (0, 1)
    )
    return (
        first_fold.unionByName(second_fold)
        .withColumnRenamed("prediction", "guess")
        .drop("tokens", "weight")
    )


def _with_baselines(visits: DataFrame) -> tuple[DataFrame, float]:
    """Aggregate visits, conversions, revenue and baseline conversion rate by keyword and visitor fold (``half``).

    Also returns the variance of that baseline over all search visits.
    """
    visits_with_fold = derive(
        visits, half="IF(search_keyword IS NULL, 0, xxhash64(ip, user_agent) & 1)"
    )
    visit_stats, control = materialize_with_metrics(
        visits_with_fold.groupBy("stratum", "search_keyword", "half").agg(
            *exprs(
                "count(*) AS visits",
                "count_if(revenue > 0) AS buying",
                "sum(revenue) AS revenue",
            )
        ),
        visits="coalesce(sum(visits) FILTER (WHERE search_keyword IS NULL), 1)",
        buying="coalesce(sum(buying) FILTER (WHERE search_keyword IS NULL), 0)",
    )
    prior_conversions = _PRIOR_VISITS * control["buying"] / control["visits"]
    strata, baseline = materialize_with_metrics(
        visit_stats.groupBy("stratum").agg(
            *exprs(
                "sum(IF(search_keyword IS NULL, 0, visits)) AS searched",
                f"sum(IF(search_keyword IS NULL, visits, 0)) + {_PRIOR_VISITS} AS evidence",
                f"(sum(IF(search_keyword IS NULL, buying, 0)) + {prior_conversions}D) / evidence AS rate",
            )
        ),
        variance="coalesce(try_divide(sum(pow(searched, 2) * rate * (1 - rate) / evidence), pow(sum(searched), 2)), 0)",
    )
    sums = (f"sum({name}) AS {name}" for name in ("visits", "buying", "revenue"))
    # Safe to broadcast: there are at most 5 * 33 strata, since monetary values have at most 32 digits.
    keyword_folds = (
        visit_stats.filter("search_keyword IS NOT NULL")
        .join(broadcast(strata), "stratum")
        .groupBy("search_keyword", "half")
        .agg(*exprs(*sums, f"{_visit_weighted_mean('rate')} AS baseline_rate"))
    )
    return materialize(keyword_folds), baseline["variance"]


def _stratified_visits(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return visits with a ``stratum``: log-scale buckets of the visitor's prior visit count and spend per visit."""
    visits = visitor_visits(hits, settings).select(
        *VISITOR_KEYS, "visit_no", "search_keyword", "revenue"
    )
    spend_per_visit = "double(spent - revenue) / greatest(visit_no - 1, 1)"
    return (
        Sequences.of(visits, VISITOR_KEYS, ["visit_no"])
        .scan(spent=total("revenue"))
        .derive(
            stratum=f"array(least(floor(log2(visit_no)), 4), floor(log10(1 + {spend_per_visit})))"
        )
        .rows
    )
