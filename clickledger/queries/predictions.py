"""Machine learning queries. Models that can be backtested train up to a cutoff and are compared with holdout data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import forecast, searches, themes, uplift, visitors
from clickledger.queries.shop import (
    SHOP_SETTINGS,
    cast_money_to_double,
    apply_to_hits,
    read_hits,
)
from clickledger.sources.tables import read_table

# The first holdout day, its midnight in the shop's time zone as epoch seconds, and the start of the label holdout.
CUTOFF_DAY = date(2025, 3, 17)
CUTOFF_TIME = 1742187600
VERDICT_CUTOFF = datetime(2025, 4, 8)


def search_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout search converts within a day."""
    return searches.search_conversion_model(
        read_hits(spark, data_dir), SHOP_SETTINGS, CUTOFF_TIME
    )


def sale_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sale's revenue from its engine and search terms."""
    return cast_money_to_double(
        searches.sale_value_model(
            read_hits(spark, data_dir), SHOP_SETTINGS, CUTOFF_TIME
        )
    )


def keyword_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products for each keyword."""
    return searches.keyword_product_suggestions(
        read_hits(spark, data_dir), SHOP_SETTINGS, CUTOFF_TIME
    )


def bot_visitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each visitor is a bot."""
    labels = read_table(spark, data_dir, "visitor_labels")
    return visitors.bot_visitor_model(
        read_hits(spark, data_dir), labels, SHOP_SETTINGS, VERDICT_CUTOFF
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by how much they browse, search and spend."""
    return apply_to_hits(spark, data_dir, visitors.buyer_segments)


def engine_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's forecast and actual daily revenue for the two weeks from the cutoff."""
    return cast_money_to_double(
        forecast.engine_revenue_forecast(
            read_hits(spark, data_dir), SHOP_SETTINGS, CUTOFF_DAY
        )
    )


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords into themes by the type of product they lead to, with each theme's revenue."""
    return apply_to_hits(spark, data_dir, themes.keyword_themes)


def incremental_search_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each keyword's uplift over what its visitors would have bought anyway."""
    return apply_to_hits(spark, data_dir, uplift.incremental_search_credit)
