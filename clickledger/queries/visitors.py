"""Visitor-level and visit-level queries."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import people, visitors, visits
from clickledger.queries.shop import (
    SHOP_SETTINGS,
    cast_money_to_double,
    resolve_output_dir,
    apply_to_hits,
    read_hits,
)
from clickledger.storage import publish_table


def visitor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its entry search and revenue."""
    return apply_to_hits(spark, data_dir, visits.visitor_visits)


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bounces and revenue by engine and landing page."""
    return apply_to_hits(spark, data_dir, visits.landing_page_performance)


def engine_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel of each engine's visits, from product view to purchase."""
    return apply_to_hits(spark, data_dir, visits.engine_funnel)


def page_sale_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit continuing from each page ends in a sale."""
    return apply_to_hits(spark, data_dir, visits.page_sale_chance)


def visitor_touch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval during which each search was its visitor's last touch."""
    return apply_to_hits(spark, data_dir, visitors.visitor_touch_history)


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeat visits and spend by acquisition engine and week."""
    return apply_to_hits(spark, data_dir, visitors.acquisition_cohorts)


def stitch_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor to a person by stitching identities on shared logins."""
    return people.stitch_visitors(read_hits(spark, data_dir))


def visitor_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all hits for a 10% sample of visitors, and return those visitors' totals."""
    sample = publish_table(
        visitors.sample_visitors(read_hits(spark, data_dir), rate=0.1),
        resolve_output_dir(spark, output),
    )
    return cast_money_to_double(
        visitors.aggregate_visitor_attribution(sample, SHOP_SETTINGS)
    )
