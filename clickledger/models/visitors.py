"""Visitor models: bot classification and buyer segmentation."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickledger.functions import events, times
from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import strip_column
from clickledger.operators.hits import visitor_hits, with_visitor
from clickledger.operators.visitors import aggregate_visitor_totals
from clickledger.operators.visits import VISIT_TIMEOUT_SECONDS
from clickledger.plans.checkpoints import materialize_with_metrics
from clickledger.plans.sequences import Sequences, previous
from clickledger.schema import IS_SEARCH, VISITOR_KEYS
from clickledger.settings import Settings

# Substrings commonly found in the user agents of automated clients.
_BOT_USER_AGENT_PATTERN = "(?i)bot|crawl|spider|fetch|http"

_SEGMENT_METRICS = ("hit_count", "searches", "sale_count", "revenue")


def bot_visitor_model(
    hits: DataFrame, reviews: DataFrame, settings: Settings, holdout_start: datetime
) -> DataFrame:
    """Predict each visitor's bot probability from its behaviour, using a model trained on manual reviews.

    A visitor's ``label`` comes from its latest review. If that review is at or after ``holdout_start``, the visitor
    is marked ``held_out``: all of its reviews are excluded from training, so its score can be used for evaluation.
    """
    labels = (
        with_visitor(reviews.filter("is_bot IS NOT NULL"))
        .groupBy(*VISITOR_KEYS)
        .agg(
            *exprs(
                "max_by(is_bot, struct(reviewed_at, review_id)) AS label",
                f"max(reviewed_at) >= '{holdout_start}' AS held_out",
            )
        )
    )
    visitors, train_counts = materialize_with_metrics(
        _extract_behaviour_features(hits, settings).join(
            labels, list(VISITOR_KEYS), "left"
        ),
        robots="count_if(label AND NOT held_out)",
        total="count_if(NOT held_out)",
    )
    if 0 < train_counts["robots"] < train_counts["total"]:
        features_df = visitors.withColumn("features", array_to_vector("traits"))
        train_df = features_df.filter("NOT held_out").selectExpr(
            "features", "double(label) AS target"
        )
        model = LogisticRegression(
            labelCol="target", regParam=10 / train_counts["total"]
        ).fit(train_df)
        scored = model.transform(features_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = derive(
            visitors,
            score=f"{(train_counts['robots'] + 1) / (train_counts['total'] + 2)!r}D",
        )
    return scored.selectExpr(
        *VISITOR_KEYS, "label", "coalesce(held_out, false) AS held_out", "score"
    )


def _extract_behaviour_features(hits: DataFrame, settings: Settings) -> DataFrame:
    """Build each visitor's ``traits`` feature array: hit volume, hit type rates, user agent match and hit timing."""
    flags = {
        "is_search": IS_SEARCH,
        "is_unreferred": f"{strip_column('referrer')} = ''",
        "is_signed_in": f"{strip_column('login_id')} != ''",
        "is_view": events.has_event_code("event_list", events.PRODUCT_VIEW_EVENT),
        "is_cart": events.has_event_code("event_list", events.CART_EVENT),
        "is_purchase": "is_purchase",
    }
    flagged = derive(visitor_hits(hits, settings), **flags).select(
        *VISITOR_KEYS, "hit_time", "hit_seq", *flags
    )
    feature_exprs = [
        "ln(count(*))",
        *(f"avg(int({name}))" for name in flags),
        f"double(user_agent RLIKE '{_BOT_USER_AGENT_PATTERN}')",
        f"ln(1 + count_if(gap > {VISIT_TIMEOUT_SECONDS}))",
        "double(count(pause) > 0)",
        "coalesce(avg(pause), 0)",
        "double(count(pause) > 1)",
        "coalesce(ln(0.1 + stddev(pause)), 0)",
    ]
    return (
        Sequences.of(flagged, VISITOR_KEYS, ["hit_time", "hit_seq"])
        .scan(time_before=previous("hit_time"))
        .derive(
            gap=times.elapsed_seconds("time_before", "hit_time"),
            pause=f"IF(gap <= {VISIT_TIMEOUT_SECONDS}, ln(1 + gap), NULL)",
        )
        .rows.groupBy(*VISITOR_KEYS)
        .agg(*exprs(f"array({', '.join(feature_exprs)}) AS traits"))
    )


def buyer_segments(
    hits: DataFrame, settings: Settings, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster visitors with at least one sale using k-means on their log-transformed, standardised totals."""
    log_exprs = {name: f"ln(1 + {name})" for name in _SEGMENT_METRICS}
    buyers, stats = materialize_with_metrics(
        aggregate_visitor_totals(hits, settings).filter("sale_count > 0"),
        varied=" OR ".join(f"min({log}) < max({log})" for log in log_exprs.values()),
        **{f"mean_{name}": f"avg({log})" for name, log in log_exprs.items()},
        **{
            f"sd_{name}": f"IF(min({log}) < max({log}), stddev_pop({log}), 1)"
            for name, log in log_exprs.items()
        },
    )
    if not stats["varied"]:
        return derive(buyers, segment="0")
    scaled = (
        f"({log} - {stats[f'mean_{name}']!r}D) / {stats[f'sd_{name}']!r}D"
        for name, log in log_exprs.items()
    )
    features_df = buyers.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
