"""Queries that clean hits and extract their fields."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import hits
from clickledger.queries.shop import cast_money_to_double, apply_to_hits, read_hits
from clickledger.schema import TOUCH_KEYS, VISITOR_KEYS

_CLEANED_COLUMNS = (
    "hit_seq",
    "hit_time_gmt",
    "date_time",
    *VISITOR_KEYS,
    "referrer",
    "event_list",
    "product_list",
)


def clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with its visitor, referrer, event and product fields trimmed."""
    return hits.clean_hits(read_hits(spark, data_dir)).select(*_CLEANED_COLUMNS)


def identified_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned hits that have a visitor key."""
    return hits.identified_hits(read_hits(spark, data_dir)).select(*_CLEANED_COLUMNS)


def external_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits with an external referrer, whether or not it is a search."""
    return apply_to_hits(spark, data_dir, hits.external_hits).select(
        "hit_seq", "referrer", "authority"
    )


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's engine, keyword, purchase flag and revenue."""
    return apply_to_hits(spark, data_dir, hits.enrich_hits).select(
        "hit_seq", *TOUCH_KEYS, "is_purchase", "revenue"
    )


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each hit's search keyword, or null if the hit is not an external search."""
    return apply_to_hits(spark, data_dir, hits.with_touch).select(
        "hit_seq", "search_keyword"
    )


def search_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each hit's search engine, or null if the hit is not an external search."""
    return apply_to_hits(spark, data_dir, hits.with_touch).select(
        "hit_seq", "search_domain"
    )


def purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each hit contains the purchase event code."""
    return apply_to_hits(spark, data_dir, hits.with_purchase_flag).select(
        "hit_seq", "is_purchase"
    )


def hit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the product amounts of each hit."""
    return cast_money_to_double(
        hits.with_revenue(read_hits(spark, data_dir)).select("hit_seq", "revenue")
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits referred by an external search."""
    return apply_to_hits(spark, data_dir, hits.search_hits)


def purchase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases with positive revenue."""
    return apply_to_hits(spark, data_dir, hits.purchase_hits)


def referrer_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decoded query parameters of all referrers."""
    return hits.referrer_params(read_hits(spark, data_dir))


def product_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all product lists into line items."""
    return cast_money_to_double(hits.product_items(read_hits(spark, data_dir)))
