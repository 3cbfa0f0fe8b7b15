"""Search models for conversion probability, sale value and product recommendations.

Each model trains on the hits before ``cutoff``, a hit timestamp, using event-time attribution.
"""

from pyspark.sql import DataFrame

from clickledger.functions import products, times
from clickledger.functions.sql import derive, exprs, literal
from clickledger.functions.text import words
from clickledger.models.linear import predict_probability, predict_value
from clickledger.operators.attribution import credited_by_event_time, event_timeline
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import materialize, settle_sized
from clickledger.plans.sequences import following
from clickledger.schema import IS_SALE, TOUCH_KEYS
from clickledger.settings import Settings

_KEYWORD_TERMS = (
    f"regexp_extract_all(search_keyword, {literal(r'[\p{L}\p{M}\p{N}]+')}, 0)"
)
_TOUCH_TOKENS = f"array_append({_KEYWORD_TERMS}, concat('engine:', search_domain))"
_AGENT_TOKENS = "transform(regexp_extract_all(user_agent, '[A-Za-z]+', 0), word -> concat('agent:', word))"


def search_conversion_model(
    hits: DataFrame, settings: Settings, cutoff: int, window: int = times.DAY
) -> DataFrame:
    """Predict the probability that each search at or after the cutoff converts within ``window`` seconds.

    The result includes the actual outcome. Features are the keyword tokens, search engine and user agent. Searches
    just before the cutoff are excluded from training, since their conversion window is still open.
    """
    converted = f"NOT after.is_search AND {times.elapsed_seconds('hit_time', 'after.hit_time')} <= {window}"
    searches = materialize(
        event_timeline(searches_and_sales(hits, settings, "hit_time"))
        .scan(after=following("struct(is_search, hit_time)"))
        .rows.filter("is_search")
        .selectExpr(
            "hit_seq",
            "hit_time",
            "user_agent",
            *TOUCH_KEYS,
            f"coalesce({converted}, false) AS label",
        )
    )
    features = derive(searches, tokens=f"concat({_TOUCH_TOKENS}, {_AGENT_TOKENS})")
    training = features.filter(f"hit_time < {cutoff - window}")
    holdout = features.filter(f"hit_time >= {cutoff}")
    return predict_probability(training, holdout, penalty=20).selectExpr(
        "hit_seq", "label AS converted", "prediction AS score"
    )


def sale_value_model(hits: DataFrame, settings: Settings, cutoff: int) -> DataFrame:
    """Return predicted and actual revenue per attributed sale at or after the cutoff, using only touch features."""
    sales = materialize(
        credited_by_event_time(hits, settings).select(
            "hit_seq", "hit_time", *TOUCH_KEYS, "revenue"
        )
    )
    features = derive(sales, tokens=_TOUCH_TOKENS, label="ln(revenue)", weight="1D")
    training = features.filter(f"hit_time < {cutoff}")
    holdout = features.filter(f"hit_time >= {cutoff}")
    return predict_value(training, holdout, prior_examples=3).selectExpr(
        "hit_seq", *TOUCH_KEYS, "revenue", "exp(prediction) AS predicted_revenue"
    )


def keyword_product_suggestions(
    hits: DataFrame, settings: Settings, cutoff: int, top_k: int = 5
) -> DataFrame:
    """Recommend the ``top_k`` products for each keyword with an attributed sale before the cutoff.

    A keyword's features (``cue``) are its words, the full keyword and an empty string shared by all sales. A product's
    score for a feature is a conservative estimate of the share of that feature's sales that contain it. Its score for
    a keyword is the maximum over the keyword's features, so only each feature's top products need to be joined.
    """
    basket_expr = f"IF({IS_SALE}, {products.basket('product_list')}, NULL) AS basket"
    training = credited_by_event_time(hits, settings, basket_expr).filter(
        f"hit_time < {cutoff}"
    )
    sales = materialize(training.select("search_keyword", "basket"))
    feature_expr = f"explode(array_union({words('search_keyword')}, array(search_keyword, ''))) AS cue"
    feature_baskets = sales.selectExpr("basket", feature_expr)
    feature_sales = feature_baskets.groupBy("cue").agg(*exprs("count(*) AS sales"))
    feature_products = feature_baskets.selectExpr("cue", "explode(basket) AS product")
    cooccurrences = feature_products.groupBy("cue", "product").agg(
        *exprs("count(*) AS held")
    )
    top_products = settle_sized(
        derive(
            cooccurrences,
            place="row_number() OVER (PARTITION BY cue ORDER BY held DESC, product)",
        )
        .filter(f"place <= {top_k}")
        .join(feature_sales, "cue")
        .selectExpr("cue", "product", "(held - 0.75D) / (sales + 5) AS score")
    )
    scored = (
        sales.select("search_keyword")
        .distinct()
        .selectExpr("search_keyword", feature_expr)
        .join(top_products, "cue")
        .groupBy("search_keyword", "product")
        .agg(*exprs("max(score) AS score"))
    )
    ranked = derive(
        scored,
        place="row_number() OVER (PARTITION BY search_keyword ORDER BY score DESC, product)",
    )
    return ranked.filter(f"place <= {top_k}").select(
        "search_keyword", "place", "product"
    )
