"""Running totals and ranks over groups that are too large for one window partition.

Each group is split into chunks that are contiguous in its sort order. The group-level window sees
only one total per chunk; the rows themselves are sorted within each chunk, in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.numbers import floor_div
from hoopcast.session import get_max_rows_per_window


def _sum_before(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def chunk_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per chunk with `<value_col>_offset`, the sum of the group's earlier chunks."""
    totals = df.groupBy(*group_cols, *chunk_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = (
        _sum_before(name, group_cols, chunk_cols).alias(f"{name}_offset")
        for name in value_cols
    )
    return totals.select(*group_cols, *chunk_cols, *offsets)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<value_col>_before`, the group's running total excluding the current row.

    Rows are ordered by `chunk_cols`, then `order_cols`. The caller must choose `chunk_cols` that
    bound the chunk size. `df` is scanned twice.
    """
    keys = [*chunk_cols, *group_cols]
    totals = (
        (F.col(f"{name}_offset") + _sum_before(name, keys, order_cols)).alias(
            f"{name}_before"
        )
        for name in value_cols
    )
    offsets = chunk_offsets(df, group_cols, chunk_cols, value_cols)
    return df.join(offsets, keys).select(*df.columns, *totals)


def cumulative_counts_by_value(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **counts: Column
) -> DataFrame:
    """Compute the aggregates `counts` per group and distinct value of the integer `value_col`.

    `<count>_before` sums each aggregate over the group's lower values. Ties are aggregated before
    the shuffle, and each chunk covers a fixed integer range, so skew cannot make a chunk too large.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn(
            "chunk",
            floor_div(F.col(value_col), get_max_rows_per_window(df.sparkSession)),
        )
    )
    return with_running_totals(
        value_counts, group_cols, ["chunk"], [value_col], list(counts)
    ).drop("chunk")


def with_count_below(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of rows in the group with a lower integer `value`."""
    keyed_df = df.withColumn("rung", value)
    cumulative_counts = cumulative_counts_by_value(
        keyed_df, group_cols, "rung", rows_at=F.count("*")
    )
    counts_below = cumulative_counts.select(
        *group_cols, "rung", F.col("rows_at_before").alias(output_col)
    )
    return keyed_df.join(counts_below, ["rung", *group_cols]).drop("rung")
