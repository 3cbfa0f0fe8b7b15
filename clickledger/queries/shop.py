"""The shop's settings, and helpers for running operators on its data directory."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans.checkpoints import new_scratch_path
from clickledger.settings import EVENT_TIME, Settings
from clickledger.sources.tables import read_table

SHOP_SETTINGS = Settings(owned_domain="shop.example")
SHOP_EVENT_TIME_SETTINGS = replace(SHOP_SETTINGS, mode=EVENT_TIME)

# Report date to use when no hit has a parseable date.
FALLBACK_DATE = date(2025, 4, 1)

# URL query parameters: the click IDs that ads append to landing pages, and the order ID on the confirmation page.
CLICK_ID_PARAMS = ("clid",)
ORDER_PARAM = "order"


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hits table."""
    return read_table(spark, data_dir, "hits")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new temporary path that is cleaned up with the scratch directory."""
    return output or new_scratch_path(spark, "output")


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for display. Apply only after all arithmetic is done."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def apply_to_hits(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[[DataFrame, Settings], DataFrame],
) -> DataFrame:
    """Apply an operator to the hits table with the shop's settings."""
    return cast_money_to_double(operator(read_hits(spark, data_dir), SHOP_SETTINGS))
