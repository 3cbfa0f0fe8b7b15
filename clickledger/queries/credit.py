"""Queries that attribute sales to searches, using the two last-touch models and alternative models."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import (
    attribution,
    click_chains,
    credit_gaps,
    credit_rules,
    journeys,
    people,
    suspects,
)
from clickledger.operators.hits import searches_and_sales
from clickledger.queries.shop import (
    SHOP_SETTINGS,
    cast_money_to_double,
    apply_to_hits,
    read_hits,
)
from clickledger.schema import TOUCH_KEYS, VISITOR_KEYS


def attribute_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the last search in arrival order, if any."""
    sales = attribution.attribute_arrival(
        searches_and_sales(read_hits(spark, data_dir), SHOP_SETTINGS)
    )
    return cast_money_to_double(
        sales.select("hit_seq", *VISITOR_KEYS, "revenue", "search_seq", *TOUCH_KEYS)
    )


def attribute_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the last search in event time, if any."""
    sales = attribution.attribute_event_time(
        searches_and_sales(read_hits(spark, data_dir), SHOP_SETTINGS, "hit_time")
    )
    return cast_money_to_double(
        sales.selectExpr(
            "hit_seq",
            *VISITOR_KEYS,
            "hit_time AS purchase_time",
            "revenue",
            "search_seq",
            *TOUCH_KEYS
        )
    )


def prior_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and identify the searches that preceded each sale."""
    return apply_to_hits(spark, data_dir, attribution.prior_searches)


def attribution_mode_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find touches whose revenue differs between arrival-order and event-time attribution."""
    return apply_to_hits(spark, data_dir, credit_gaps.attribution_mode_gap)


def late_hit_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose published attribution is restated by a search that arrived in a later load."""
    return apply_to_hits(spark, data_dir, credit_gaps.late_hit_restatements)


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each buyer's first search."""
    return apply_to_hits(spark, data_dir, credit_rules.first_touch_revenue)


def multi_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue across all prior searches, using linear and position-based attribution."""
    return apply_to_hits(spark, data_dir, credit_rules.multi_touch_revenue)


def time_decay_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue across the searches in a 30-day lookback window, with a one-week half-life."""
    return apply_to_hits(spark, data_dir, credit_rules.time_decay_revenue)


def lookback_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue with lookback windows of 30 minutes, one day, one week and 30 days."""
    return apply_to_hits(spark, data_dir, credit_rules.lookback_revenue)


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by channel: search, referral and direct."""
    return apply_to_hits(spark, data_dir, credit_rules.channel_revenue)


def site_search_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by internal site search keyword."""
    return apply_to_hits(spark, data_dir, credit_rules.site_search_revenue)


def assisted_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-touch and assisted conversions of each touch."""
    return apply_to_hits(spark, data_dir, journeys.assisted_keywords)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the sequence of engines that led to them."""
    return apply_to_hits(spark, data_dir, journeys.conversion_paths)


def search_to_sale_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from search to sale for each engine."""
    return apply_to_hits(spark, data_dir, journeys.search_to_sale_lag)


def markov_engine_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue across engines by removal effect: the sales that would be lost without each."""
    return apply_to_hits(spark, data_dir, journeys.markov_engine_credit)


def cross_device_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to a person's last search on any of their devices."""
    return apply_to_hits(spark, data_dir, people.cross_device_revenue)


def click_chain_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped sale with the first hit of its click chain."""
    return apply_to_hits(spark, data_dir, click_chains.click_chain_credit)


def suspect_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites classified as engines that mostly refer purchase hits, and the attribution they displace."""
    return apply_to_hits(spark, data_dir, suspects.suspect_engines)
