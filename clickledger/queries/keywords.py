"""Performance and trend queries for keywords, engines and products."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import baskets, keywords, spelling, trends
from clickledger.queries.shop import (
    CLICK_ID_PARAMS,
    SHOP_SETTINGS,
    cast_money_to_double,
    apply_to_hits,
    read_hits,
)
from clickledger.sources.tables import read_table


def keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each touch's traffic with its sales."""
    return apply_to_hits(spark, data_dir, keywords.keyword_conversion)


def top_keywords_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each engine."""
    return apply_to_hits(spark, data_dir, keywords.top_keywords_per_engine)


def keyword_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords across engines and flag those that make up 80% of revenue."""
    return apply_to_hits(spark, data_dir, keywords.keyword_revenue_share)


def keyword_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each touch's revenue by product."""
    return apply_to_hits(spark, data_dir, keywords.keyword_product_revenue)


def keyword_word_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue by the words and word pairs in keywords."""
    return apply_to_hits(spark, data_dir, keywords.keyword_word_revenue)


def keyword_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors' search refinements and the revenue attributed to them."""
    return apply_to_hits(spark, data_dir, keywords.keyword_refinements)


def keyword_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each touch's revenue with its ad spend."""
    spend = read_table(spark, data_dir, "keyword_spend")
    return cast_money_to_double(
        keywords.keyword_return_on_spend(
            read_hits(spark, data_dir), spend, SHOP_SETTINGS
        )
    )


def keyword_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords under their canonical spelling."""
    return apply_to_hits(spark, data_dir, spelling.keyword_spelling_groups)


def nearest_earning_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each keyword without revenue to the most similar keyword with revenue."""
    return apply_to_hits(spark, data_dir, spelling.nearest_earning_keyword)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search revenue by engine, week and region, with all subtotals."""
    return apply_to_hits(spark, data_dir, trends.revenue_cube)


def keyword_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword's revenue and rank week over week."""
    return apply_to_hits(spark, data_dir, trends.keyword_weekly_change)


def engine_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's daily revenue with its trailing two-week baseline."""
    return apply_to_hits(spark, data_dir, trends.engine_revenue_alerts)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same sale, with their lift."""
    return apply_to_hits(spark, data_dir, baskets.products_bought_together)


def paid_search_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each touch's searches and revenue into paid (the landing page has a click ID) and organic."""
    return cast_money_to_double(
        keywords.paid_search_revenue(
            read_hits(spark, data_dir), SHOP_SETTINGS, CLICK_ID_PARAMS
        )
    )


def paid_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each touch's ad spend with the revenue from its paid clicks only."""
    spend = read_table(spark, data_dir, "keyword_spend")
    return cast_money_to_double(
        keywords.paid_return_on_spend(
            read_hits(spark, data_dir), spend, SHOP_SETTINGS, CLICK_ID_PARAMS
        )
    )
