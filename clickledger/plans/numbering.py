"""Consecutive row numbering without a window over an entire table or group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.plans.checkpoints import materialize
from clickledger.plans.sequences import Sequences, total

# Zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based BIGINT row number sorted by ``order``, either globally or ``within`` each group.

    Global numbering sorts the table once into range partitions and offsets each by the row count of the preceding
    partitions. The result keeps that sort order.
    """
    if within:
        return Sequences.of(df, within, order).scan(**{name: total("1")}).rows
    sorted_df = df.orderBy(*exprs(*order))
    indexed = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _range", f"{ROW_INDEX_IN_PARTITION} AS _row"
        )
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
            initial=1,
        )
    )
    row_number_expr = (
        f"from_json('{offsets}', 'array<bigint>')[_range] + _row AS {name}"
    )
    return indexed.selectExpr("* EXCEPT (_range, _row)", row_number_expr)


def bitmap_block_expr(position: str) -> str:
    """Build an expression for the index of the 64-bit bitmap block that contains a unique position.

    Rows with unique positions can be numbered without sorting them: each is reduced to one bit before the shuffle,
    ``with_block_offsets`` computes the block offsets, and ``row_number`` derives each row's number from its block.
    """
    return f"shiftright({position}, 6)"


def bitmap_bit_expr(position: str) -> str:
    """Build an expression for a position's bitmask within its block."""
    return f"shiftleft(1L, int({position} & 63))"


def with_block_offsets(
    blocks: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_before``, the count of ``present`` bits set in preceding blocks, globally or ``within`` each group."""
    cumulative = Sequences.of(blocks, within, order).scan(
        rows_before=total("bit_count(present)")
    )
    return cumulative.derive(rows_before="rows_before - bit_count(present)").rows


def row_number(position: str) -> str:
    """Build an expression for a position's 1-based row number from its block's ``present`` and ``rows_before``."""
    return f"rows_before + bit_count(shiftleft(present, 63 - int({position} & 63)))"
