"""Cluster keywords into themes by the products they lead to, regardless of language or spelling."""

from pyspark.sql import DataFrame

from clickledger.functions import products
from clickledger.functions.sql import exprs
from clickledger.functions.text import words
from clickledger.operators.attribution import events_with_last_touch
from clickledger.operators.hits import searches_and_sales
from clickledger.plans.checkpoints import (
    materialize,
    materialize_with_metrics,
    settle_sized,
)
from clickledger.plans.totals import with_group_aggregates
from clickledger.settings import Settings

# Pseudo-count, in leads, used to smooth the score of a word or feature.
_PRIOR_LEADS = 3
_NGRAM_LENGTH = 4
# Minimum smoothed precision for a feature, rescaled so that 0 is its theme's base rate and 1 is perfect precision.
_MIN_RELIABILITY = 0.2


def keyword_themes(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return every searched keyword with its theme and the theme's revenue under arrival-order attribution.

    A lead links a keyword to a product in one of its landing hits or attributed sales. Each product is labelled with
    its most representative search word, and products with the same label form a theme. Keywords are then classified
    by their full text, words and character n-grams, so a translation or typo gets the theme of its products even if
    it shares no words with the other keywords. The theme is null if the keyword has no reliable feature.
    """
    events = searches_and_sales(
        hits, settings, f"{products.names('product_list')} AS products"
    )
    attributed = materialize(events_with_last_touch(events, "products"))
    leads = materialize(
        attributed.selectExpr(
            "search_keyword",
            "size(products) AS sharing",
            "explode(products) AS product",
        )
        .groupBy("search_keyword", "product")
        .agg(*exprs("sum(CAST(1 / sharing AS DECIMAL(8, 7))) AS leads"))
    )
    keywords = materialize(
        attributed.groupBy("search_keyword").agg(
            *exprs(
                "count_if(is_search) AS searches",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )
    assignments = _assign_themes(
        keywords, leads.join(_product_themes(leads), "product")
    )
    themed_keywords = materialize(
        keywords.join(assignments, "search_keyword", "left").fillna({"theme": ""})
    )
    theme_totals = themed_keywords.groupBy("theme").agg(
        *exprs(
            "count(*) AS theme_keywords",
            "sum(searches) AS theme_searches",
            "sum(revenue) AS theme_revenue",
        )
    )
    return themed_keywords.join(settle_sized(theme_totals), "theme").selectExpr(
        "search_keyword",
        "searches",
        "revenue",
        "nullif(theme, '') AS theme",
        "theme_keywords",
        "theme_searches",
        "theme_revenue",
    )


def _product_themes(leads: DataFrame) -> DataFrame:
    """Label each product with a frequent search word, favouring words with high coverage across their products."""
    product_leads = settle_sized(
        leads.groupBy("product").agg(*exprs("sum(leads) AS product_leads"))
    )
    product_words = materialize(
        leads.selectExpr(
            "product",
            "leads",
            f"explode(array_distinct({words('search_keyword')})) AS word",
        )
        .groupBy("product", "word")
        .agg(*exprs("sum(leads) AS leads"))
        .join(product_leads, "product")
    )
    coverage = product_words.groupBy("word").agg(
        *exprs(
            f"round(sum(pow(leads, 2) / product_leads) / (sum(leads) + {_PRIOR_LEADS}), 6) AS coverage"
        )
    )
    return settle_sized(
        product_words.join(settle_sized(coverage), "word")
        .groupBy("product")
        .agg(*exprs("max_by(word, struct(leads * coverage, word)) AS theme"))
    )


def _assign_themes(keywords: DataFrame, themed_leads: DataFrame) -> DataFrame:
    """Assign each keyword the theme of its most reliable feature, as in a decision list.

    Features whose theme distribution is close to the base rates, such as "buy" or a payment page's "ok", are
    ignored. A keyword with only such features gets no theme.
    """
    keyword_leads, totals = materialize_with_metrics(
        themed_leads.groupBy("search_keyword", "theme").agg(
            *exprs("sum(leads) AS leads")
        ),
        leads="coalesce(sum(leads), 0)",
    )
    base_rate = f"double(sum(leads)) / {float(totals['leads']) + _PRIOR_LEADS}D"
    reliability = f"(best.leads - best.base_rate * leads) / ((leads + {_PRIOR_LEADS}) * (1 - best.base_rate))"
    rules = (
        _explode_keyword_features(
            with_group_aggregates(keyword_leads, ["theme"], base_rate=base_rate)
        )
        .groupBy("cue", "theme", "base_rate")
        .agg(*exprs("sum(leads) AS leads"))
        .groupBy("cue")
        .agg(
            *exprs(
                "max(struct(leads, theme, base_rate)) AS best", "sum(leads) AS leads"
            )
        )
        .selectExpr("cue", "best.theme", f"{reliability} AS reliability")
        .filter(f"reliability >= {_MIN_RELIABILITY}")
    )
    return (
        _explode_keyword_features(keywords.select("search_keyword"))
        .join(settle_sized(rules), "cue")
        .groupBy("search_keyword")
        .agg(*exprs("max_by(theme, struct(reliability, theme)) AS theme"))
    )


def _explode_keyword_features(df: DataFrame) -> DataFrame:
    """Explode to one row per feature (``cue``): the full keyword, its words and their character n-grams."""
    padded = "concat(' ', search_keyword, ' ')"
    ngrams = rf"regexp_extract_all({padded}, r'(?=(.\S{{{_NGRAM_LENGTH - 2}}}.))')"
    features = f"array_union(array_append({words('search_keyword')}, search_keyword), {ngrams})"
    return df.selectExpr("*", f"explode({features}) AS cue")
