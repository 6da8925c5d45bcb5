"""Row numbers, running totals and exact quantiles that never sort a whole group in one task.

Rows are range-partitioned and sorted. Each partition is processed independently, then offset
by the subtotals of the preceding partitions. Range boundaries come from a sample, so the data
is checkpointed to ensure that both steps see the same partitioning.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName
from rxveil.operators.relational import collection_literal
from rxveil.sources.scratch import checkpoint


class NumberedTable(NamedTuple):
    """A DataFrame with row numbers from 1 to ``size``."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> NumberedTable:
    """Prepend a column of consecutive, 1-based row numbers in the given order.

    Rows that tie on ``order`` stay in one partition, so end it with a unique tiebreaker
    that is deterministic across task retries.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order).withColumns(id_cols))
    # Collects only one small row per partition.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=1))
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_id
    offset = collection_literal(offsets, "array<bigint>")[F.col("_slice")]
    numbered = partitioned.select(
        (F.col("_serial") + offset).alias(output_col), *df.columns
    )
    return NumberedTable(numbered, starts[-1] - 1)


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order: str, amount_col: str
) -> DataFrame:
    """Add an amount's ``running_total`` and ``group_total``. ``order`` must be unique per group."""
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(amount_col).alias("_subtotal"))
        .select(
            *partition_keys,
            (
                F.sum("_subtotal").over(group_window.orderBy("_slice"))
                - F.col("_subtotal")
            ).alias("_carry"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    local_running_total = F.sum(amount_col).over(
        Window.partitionBy(*partition_keys).orderBy(order)
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns,
        (local_running_total + F.col("_carry")).alias("running_total"),
        "group_total",
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at rank ceil(q * n) for each named quantile q, per group of n rows.

    Group keys and values must not be null. Spark's ``percentile`` would hold all values
    of a group in the memory of one task.
    """
    frequencies = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))

    def get_quantile(q: Fraction) -> Column:
        reaches_rank = (
            F.col("running_total") * q.denominator >= F.col("group_total") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        with_running_total(frequencies, group_cols, value_col, "_rows")
        .groupBy(*group_cols)
        .agg(*[get_quantile(q).alias(name) for name, q in quantiles.items()])
    )
