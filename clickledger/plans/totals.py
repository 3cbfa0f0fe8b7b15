"""Join group-level aggregates onto each row, avoiding a window that would send an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.plans.checkpoints import settle_sized


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggs: str
) -> DataFrame:
    """Add named aggregates, grouped by the non-null ``keys``, to each row. The input is read twice.

    The aggregates are combined map-side and materialized, so adaptive query execution can split a skewed join key.
    """
    aggregated = df.groupBy(*keys).agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in aggs.items()))
    )
    return df.join(settle_sized(aggregated), list(keys))
