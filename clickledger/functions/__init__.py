"""Scalar expressions over the fields of a hit.

Every function takes and returns Spark SQL expression strings, so they can be composed and passed directly to
``selectExpr`` or ``where``. Use ``pyspark.sql.functions.expr`` to convert one to a ``Column``. The expressions use
only built-in functions and never raise on any input value, with or without ANSI mode.
"""
