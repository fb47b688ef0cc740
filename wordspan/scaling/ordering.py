"""Ranks and running totals that never move a whole table or group into a single partition.

Rows are range-partitioned into roughly equal parts. Each partition is aggregated independently, and only the
per-partition totals are collected to the driver to compute the starting offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wordspan.scaling.joins import Lookup, join_skewed
from wordspan.scaling.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit within each task before the shuffle, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Sort the DataFrame and add consecutive row numbers starting at 0."""
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), output_col: local_index}
        )
    )
    (offset,) = _compute_range_offsets(partitioned, [lit(1)])
    return partitioned.withColumn(output_col, offset + col(output_col)).drop("range")


def rank_in_group(
    df: DataFrame, group_col: str, order_by: SortOrder, rank: str, size: str
) -> DataFrame:
    """Add each row's 0-based position within its group as ``rank``, and the group's row count as ``size``."""
    numbered = add_row_numbers(df, [group_col, *order_by], rank)
    group_stats = numbered.groupBy(group_col).agg(
        F.min(rank).alias("group_start"), count("*").alias(size)
    )
    joined = join_skewed(
        numbered, Lookup.of(group_stats), group_col, weight=size, spread_by=rank
    )
    return joined.withColumn(rank, col(rank) - col("group_start")).drop("group_start")


def compute_running_totals(
    df: DataFrame, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace each of the integer ``columns`` with its cumulative sum, including the current row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_range_offsets(partitioned, columns)
    totals = {
        name: offset + F.sum(name).over(running_window)
        for name, offset in zip(columns, offsets)
    }
    return partitioned.withColumns(totals).drop("range")


def _compute_range_offsets(
    partitioned: DataFrame, value_cols: SortOrder
) -> list[Column]:
    """Return one expression per value column giving its sum over all preceding range partitions."""
    sums_by_range = {
        row[0]: row[1:]
        for row in partitioned.groupBy("range").agg(*map(F.sum, value_cols)).collect()
    }
    ordered_sums = [
        sums_by_range.get(i, [0] * len(value_cols))
        for i in range(max(sums_by_range, default=0) + 1)
    ]
    offset_lists = (
        ", ".join(f"{total}L" for total in accumulate(sums, initial=0))
        for sums in zip(*ordered_sums)
    )
    return [expr(f"array({offsets})[range]") for offsets in offset_lists]
