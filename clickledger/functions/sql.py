"""Helpers for building Spark SQL expression strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote text as a SQL string literal. ``$`` is escaped too, since Spark substitutes ``${name}`` in SQL."""
    escaped = "".join(
        c if " " <= c <= "~" and c not in "'\\$" else f"\\U{ord(c):08X}" for c in text
    )
    return f"'{escaped}'"


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expression strings to Columns, for ``agg`` and other methods that do not accept SQL strings."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def derive(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns from SQL expressions. Each expression may reference new columns defined before it."""
    return df.withColumns({name: expr(sql_expr) for name, sql_expr in columns.items()})
