"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by visitor sends all traffic from a shared gateway to one task, and adaptive query execution does
not split windows. This module samples the data to find keys that exceed one task's share and pick slice boundaries:

1. Hot-key rows are separated once and assigned a slice index. All other keys use a regular window.
2. For hot keys, the window is partitioned by key and slice.
3. Each slice is also aggregated to one row. A window over these summaries computes the carry-in from preceding slices,
   which is broadcast and merged in. Hot-key rows are materialized between scans, so each scan costs the same.

Slice boundaries affect only how work is distributed: the result always matches a regular window. The sizes of the
sample, the boundary list and the broadcast are bounded by ``spark.sql.shuffle.partitions``, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickledger.functions.sql import derive, exprs, literal
from clickledger.plans.checkpoints import materialize, materialize_with_count
from clickledger.session import get_shuffle_partitions

# Session config: keys with fewer rows than this are not worth splitting, regardless of their share of the data.
MIN_SLICE_ROWS_SETTING = "spark.clickledger.minSliceRows"
MIN_SLICE_ROWS = 5000

_SAMPLES_PER_SHARE = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over the non-null values up to a row; null if there are none.

    Attributes:
        function: ``first``, ``last``, ``sum`` or ``max``.
        value: The SQL expression to aggregate.
        backward: Whether to scan the sequence in reverse order.
        exclusive: Whether to exclude the current row from the window frame.
    """

    function: str
    value: str
    backward: bool = False
    exclusive: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Build the SQL window expression."""
        nulls = "IGNORE NULLS" if self.function in ("first", "last") else ""
        order_by = ", ".join(
            f"{term} {'DESC' if self.backward else 'ASC'}" for term in order
        )
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if self.exclusive else 'CURRENT ROW'}"
        return f"{self.function}({self.value}) {nulls} OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"

    def of_slice(self, order: Sequence[str]) -> str:
        """Build an expression that aggregates an entire slice and supports map-side combine."""
        if self.function in ("sum", "max"):
            return f"{self.function}({self.value})"
        agg_function = (
            "max_by" if (self.function == "last") != self.backward else "min_by"
        )
        return f"{agg_function}({self.value}, IF(({self.value}) IS NULL, NULL, {_struct_expr(order)}))"

    def merge(self, carry_in: str, slice_value: str) -> str:
        """Build an expression that combines the carry-in from preceding slices with the current slice's value."""
        return {
            "first": f"coalesce({carry_in}, {slice_value})",
            "last": f"coalesce({slice_value}, {carry_in})",
            "sum": f"coalesce({carry_in} + {slice_value}, {carry_in}, {slice_value})",
            "max": f"greatest({carry_in}, {slice_value})",
        }[self.function]


def earliest(value: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value at or before the current row."""
    return RunningAggregate("first", value)


def latest(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value at or before the current row."""
    return RunningAggregate("last", value)


def previous(value: str) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value before the current row."""
    return RunningAggregate("last", value, exclusive=True)


def following(value: str) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value after the current row."""
    return RunningAggregate("last", value, backward=True, exclusive=True)


def highest(value: str) -> RunningAggregate:
    """Return a running maximum that includes the current row."""
    return RunningAggregate("max", value)


def highest_before(value: str) -> RunningAggregate:
    """Return a running maximum that excludes the current row."""
    return RunningAggregate("max", value, exclusive=True)


def total(value: str) -> RunningAggregate:
    """Return a running sum that includes the current row."""
    return RunningAggregate("sum", value)


def total_after(value: str) -> RunningAggregate:
    """Return a running sum over the rows after the current row."""
    return RunningAggregate("sum", value, backward=True, exclusive=True)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Create with ``of``, add columns with ``scan``, and read the result from ``rows``.

    Attributes:
        whole: Rows of the keys that are not split. Consecutive scans over them share one shuffle.
        sliced: Hot-key rows with their ``_slice`` index, or ``None`` if there are no hot keys.
        is_settled: Whether ``sliced`` is cheap to read twice without another checkpoint.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    is_settled: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Materialize a DataFrame and split its hot keys into slices.

        Args:
            df: Input rows. Select only the required columns, since all of them are checkpointed.
            keys: Non-null partition key columns. If empty, all rows form one sequence.
            order: SQL sort expressions (ascending, nulls first) that uniquely order the rows within a key.
        """
        is_global = not keys
        if is_global:
            df = df.selectExpr("*", "0 AS _whole")
            keys = ["_whole"]
        df, count = materialize_with_count(df)
        key_hash = f"xxhash64({', '.join(keys)})"
        position = _struct_expr([key_hash, *order])
        bounds = _find_slice_boundaries(df, count, position)
        if not bounds:
            return cls(tuple(keys), tuple(order), df)
        is_hot_key = (
            "true"
            if is_global
            else f"{key_hash} IN ({', '.join(f'{key}L' for key in bounds)})"
        )
        slice_index = _slice_index_expr(
            df,
            position,
            [bound for key_bounds in bounds.values() for bound in key_bounds],
        )
        sliced = df.filter(is_hot_key).selectExpr("*", f"{slice_index} AS _slice")
        return cls(
            tuple(keys),
            tuple(order),
            df.filter(f"NOT {is_hot_key}"),
            sliced,
            is_settled=is_global,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )
        return df.drop("_whole")

    def derive(self, **columns: str) -> Sequences:
        """Add columns computed from row-level SQL expressions."""
        sliced = None if self.sliced is None else derive(self.sliced, **columns)
        return replace(self, whole=derive(self.whole, **columns), sliced=sliced)

    def scan(self, **columns: RunningAggregate) -> Sequences:
        """Add running aggregates as new columns."""

        def apply_windows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return df.selectExpr(
                "*",
                *(
                    f"{agg.over(keys, self.order)} AS {name}"
                    for name, agg in columns.items()
                ),
            )

        unsliced = apply_windows(self.whole, self.keys)
        if self.sliced is None:
            return replace(self, whole=unsliced)
        sliced = self.sliced if self.is_settled else materialize(self.sliced)
        slice_keys = [*self.keys, "_slice"]
        joined = apply_windows(sliced, slice_keys).join(
            broadcast(self._inherited(sliced, columns)), slice_keys, "left"
        )
        merged = {
            name: agg.merge(f"_inherited.{name}", name) for name, agg in columns.items()
        }
        return replace(
            self,
            whole=unsliced,
            sliced=derive(joined, **merged).drop("_inherited"),
            is_settled=False,
        )

    def _inherited(
        self, sliced: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row of carry-in values per hot-key slice: at most about three rows per shuffle partition."""
        slice_aggs = (
            f"{agg.of_slice(self.order)} AS {name}" for name, agg in columns.items()
        )
        carry_in_fields = ", ".join(
            f"{replace(agg, value=name, exclusive=True).over(self.keys, ['_slice'])} AS {name}"
            for name, agg in columns.items()
        )
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*exprs(*slice_aggs))
            .selectExpr(
                *self.keys, "_slice", f"struct({carry_in_fields}) AS _inherited"
            )
        )


def _struct_expr(terms: Sequence[str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'_{index}', {term}" for index, term in enumerate(terms))
        + ")"
    )


def _find_slice_boundaries(
    df: DataFrame, count: int, position: str
) -> dict[int, list[str]]:
    """Map each hot key's hash to its slice start positions, as JSON. Hashes and positions are in ascending order."""
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    rows_per_task = max(1, min_slice_rows, count // get_shuffle_partitions(df))
    if count <= rows_per_task:
        return {}
    samples_per_task = min(_SAMPLES_PER_SHARE, rows_per_task)
    # Slices of half a task's share balance better under hash partitioning than full-size ones.
    stride = max(1, samples_per_task // 2)
    sample = (
        df.sample(samples_per_task / rows_per_task, seed=0)
        .selectExpr(position, f"to_json({position})")
        .collect()
    )
    sample.sort(key=lambda row: [(term is not None, term) for term in row[0]])
    by_key = (
        (key, [json_str for _, json_str in group])
        for key, group in groupby(sample, key=lambda row: row[0][0])
    )
    return {
        key: positions[stride::stride]
        for key, positions in by_key
        if len(positions) > samples_per_task
    }


def _slice_index_expr(df: DataFrame, position: str, bounds: list[str]) -> str:
    """Build a binary search expression that counts the slice boundaries at or before a row's position."""
    position_type = (
        df.selectExpr(f"{position} AS position").schema[0].dataType.simpleString()
    )
    bounds_array = (
        f"from_json({literal('[' + ','.join(bounds) + ']')}, 'array<{position_type}>')"
    )
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    step_expr = f"IF(get({bounds_array}, passed + step - 1) <= {position}, passed + step, passed)"
    return f"aggregate(array({steps}), 0, (passed, step) -> {step_expr})"
