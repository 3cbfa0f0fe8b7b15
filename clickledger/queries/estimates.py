"""Sketch-based estimates of reach, quantiles and frequent keywords."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import sketches
from clickledger.plans.checkpoints import new_scratch_path
from clickledger.queries.shop import apply_to_hits
from clickledger.storage import publish_table


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per keyword."""
    return apply_to_hits(spark, data_dir, sketches.approx_keyword_reach)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a visitor sketch per engine and day, and estimate 7- and 28-day reach from that table."""
    daily_sketches = apply_to_hits(spark, data_dir, sketches.daily_reach_summaries)
    return sketches.rolling_reach(
        publish_table(daily_sketches, new_scratch_path(spark, "reach"))
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale value quantiles per engine."""
    return apply_to_hits(spark, data_dir, sketches.approx_sale_quantiles)


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's most searched keywords."""
    return apply_to_hits(spark, data_dir, sketches.approx_frequent_keywords)


def approx_engine_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of major engines."""
    return apply_to_hits(spark, data_dir, sketches.approx_engine_overlap)
