"""Exact medians of many columns, without collecting a large column into a single task.

Spark's `median` holds every distinct value of a column in one task. This module instead tracks a
band (a value range) known to contain each column's median. While the band is large, each pass
builds an equal-width histogram and narrows the band to the bucket containing the median. A band's
values are collected only once it is small enough.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.cells import (
    to_double_array,
    column_name_at,
    unpivot_by_position,
)
from hoopcast.functions.numbers import snap_to_zero, floor_div
from hoopcast.session import get_max_rows_per_window, create_small_df

BUCKETS = 256

# (group id, column position)
GroupColumnKey = tuple[int, int]


class Band(NamedTuple):
    """A range [`low`, `high`] of at most `size` values, with `below` values less than `low`.

    A size of 0 means that `low` and `high` are the two middle values themselves.
    """

    size: int
    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    known: int | None = None

    def pick(self, values: np.ndarray) -> np.ndarray:
        return values[(values >= self.low) & (values <= self.high) & (self.size > 0)]

    def narrowed(self, buckets: pd.DataFrame) -> "Band":
        """Narrow to the median's bucket, given sorted non-empty buckets (`size`, `low`, `high`)."""
        cumulative_counts = self.below + buckets["size"].cumsum().to_numpy()
        non_null_count = self.known or int(cumulative_counts[-1])
        lower_idx, upper_idx = np.searchsorted(
            cumulative_counts, [(non_null_count + 1) // 2, non_null_count // 2 + 1]
        )
        size, low, high = (
            buckets[name].iloc[lower_idx].item() for name in ("size", "low", "high")
        )
        if lower_idx != upper_idx or low == high:
            return Band(0, high, buckets["low"].iloc[upper_idx].item())
        return Band(
            size, low, high, int(cumulative_counts[lower_idx]) - size, non_null_count
        )


def column_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `median` and the `known` and `missing` counts per group and column (`feature`).

    An even count averages the two middle values, and a column without values has a null median.
    `df` is scanned once per pass, so it should be materialized. A fixed-size histogram per group
    and column is collected to the driver between passes, so `by` should have low cardinality, such
    as leagues or model fits.
    """
    spark = df.sparkSession
    groups = [group for group in df.groupBy(*by).count().collect() if group["count"]]
    key_fields = [f"`{name}` {dtype}" for name, dtype in df.select(*by).dtypes]
    groups_df = create_small_df(
        spark,
        ((*group[:-1], group_id, group[-1]) for group_id, group in enumerate(groups)),
        ", ".join([*key_fields, "group int", "rows bigint"]),
    )
    indexed_df = (
        df.join(F.broadcast(groups_df), list(by))
        if by
        else df.withColumn("group", F.lit(0))
    )
    values_df = indexed_df.select("group", to_double_array(columns).alias("values"))

    bands = {
        (group_id, position): Band(group["count"])
        for group_id, group in enumerate(groups)
        for position in range(len(columns))
    }
    max_rows = get_max_rows_per_window(spark)
    while large_bands := {
        key: band for key, band in bands.items() if band.size > max_rows
    }:
        bands |= dict.fromkeys(large_bands, Band(0)) | _narrow_bands(
            values_df, large_bands
        )
    return (
        _select_medians(values_df, bands)
        .join(F.broadcast(groups_df), "group")
        .withColumns(
            {
                "feature": column_name_at(columns),
                "missing": F.col("rows") - F.col("known"),
            }
        )
        .select(*by, "feature", "known", "missing", "median")
    )


def _iter_non_null_values(
    batches: Iterator[pa.RecordBatch], bands: dict[GroupColumnKey, Band]
) -> Iterator[tuple[GroupColumnKey, Band, np.ndarray]]:
    """Yield each batch's non-null values for every group and column in `bands`."""
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        matrix = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(group_ids), -1)
        )
        for group_id in np.unique(group_ids).tolist():
            for position, values in enumerate(matrix[group_ids == group_id].T):
                if band := bands.get((group_id, position)):
                    yield (group_id, position), band, values[~np.isnan(values)]


def _narrow_bands(
    values_df: DataFrame, bands: dict[GroupColumnKey, Band]
) -> dict[GroupColumnKey, Band]:
    """Run one histogram pass. An unbounded band uses a single bucket to find the column's range."""
    keys = np.array(list(bands), dtype=np.int32)
    key_to_index = {key: index for index, key in enumerate(bands)}

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, low, high = (
            np.full((len(keys), BUCKETS + 1), x) for x in (0, np.inf, -np.inf)
        )
        for key, band, values in _iter_non_null_values(batches, bands):
            index = key_to_index[key]
            in_band = band.pick(values)
            width = band.high - band.low
            scaled = (
                (in_band - band.low) / width
                if width < math.inf
                else np.zeros(len(in_band))
            )
            buckets = (scaled * BUCKETS).astype(np.int64)
            np.add.at(size[index], buckets, 1)
            np.minimum.at(low[index], buckets, in_band)
            np.maximum.at(high[index], buckets, in_band)
        non_empty = np.nonzero(size)
        columns = (
            *keys[non_empty[0]].T,
            non_empty[1],
            size[non_empty],
            low[non_empty],
            high[non_empty],
        )
        yield pa.record_batch(
            list(columns), ["group", "position", "bucket", "size", "low", "high"]
        )

    schema = (
        "group int, position int, bucket bigint, size bigint, low double, high double"
    )
    histograms = (
        values_df.mapInArrow(build_histograms, schema)
        .groupBy("group", "position", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .toArrow()
        .to_pandas()
    )
    if not np.isfinite(histograms[["low", "high"]].to_numpy()).all():
        raise ValueError("Medians need finite values")
    buckets_by_key = histograms.sort_values("bucket").groupby(["group", "position"])
    return {key: bands[key].narrowed(buckets) for key, buckets in buckets_by_key}


def _select_medians(
    values_df: DataFrame, bands: dict[GroupColumnKey, Band]
) -> DataFrame:
    """Sort the remaining values in each band and select the median."""

    def filter_to_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, chunks = zip(
                *(
                    (key, len(x), band.pick(x))
                    for key, band, x in _iter_non_null_values([batch], bands)
                )
            )
            in_band = pa.array(chunks, pa.list_(pa.float64()))
            columns = [*np.array(keys, np.int32).T, counts, in_band]
            yield pa.record_batch(columns, ["group", "position", "known", "inside"])

    bounds_df = create_small_df(
        values_df.sparkSession,
        ((*key, band.below, band.low, band.high) for key, band in bands.items()),
        "group int, position int, below bigint, low double, high double",
    )
    chunks = F.collect_list(F.when(F.size("inside") > 0, F.col("inside")))
    non_null_count = F.col("known")
    lower, upper = (
        F.coalesce(
            F.get("inside", (floor_div(n, 2) - F.col("below")).try_cast("int")), bound
        )
        for n, bound in ((non_null_count - 1, "low"), (non_null_count, "high"))
    )
    return (
        values_df.mapInArrow(
            filter_to_bands,
            "group int, position int, known bigint, inside array<double>",
        )
        .groupBy("group", "position")
        .agg(
            F.sum("known").alias("known"),
            F.sort_array(F.flatten(chunks)).alias("inside"),
        )
        .join(F.broadcast(bounds_df), ["group", "position"])
        .withColumn(
            "median", F.when(non_null_count > 0, snap_to_zero((lower + upper) / 2))
        )
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 1000
) -> DataFrame:
    """Compute `known` and `approx_median` per group and column in a single pass.

    The relative rank error is at most 1/`accuracy`.
    """
    estimates = (
        unpivot_by_position(df, columns, keep=by)
        .groupBy(*by, "position")
        .agg(
            F.count("value").alias("known"),
            F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        )
    )
    return estimates.select(
        *by, column_name_at(columns).alias("feature"), "known", "approx_median"
    )
