"""Exact nearest neighbours without comparing every query with every candidate.

Candidates are partitioned at quantiles, one dimension at a time, into cells of about equal size.
Each query first searches its own cell. The distance to its k-th neighbour there bounds the search
radius, so the query then probes only the cells that intersect that radius. The number of probed
cells depends on the dimensions and the cell size, not on the amount of data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.scratch import materialize, spool
from hoopcast.session import get_shuffle_partitions

CELL_SIZE = 16_384
QUERY_BATCH_SIZE = 256

# Floating-point tolerance, applied where squared distances are only used to prune candidates.
DISTANCE_TOLERANCE = 1e-9

CELL_KEYS = ["space", "cell"]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    dimensions: int,
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each query's `k` nearest candidates within the same `space`.

    Both inputs have the columns `space`, `id` and `point`. The result has `space`, `query`,
    `candidate`, the Euclidean `distance` and the rank (`place`). The lower candidate id wins ties.
    """
    # Among candidates at the same point, only the k with the lowest ids can ever be selected.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("space", "point").orderBy("id")
    )
    candidates = materialize(
        candidates.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k)
    )
    max_space_size = (
        candidates.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    root = F.lit(0).cast("bigint")
    queries, candidates = queries.withColumn("cell", root), candidates.withColumn(
        "cell", root
    )

    levels, initial_probes = [], queries
    for dimension, fan_out in enumerate(
        _splits_per_dimension(max_space_size / cell_size, dimensions)
    ):
        probabilities = [step / fan_out for step in range(1, fan_out)]
        quantiles = F.percentile_approx(F.col("point")[dimension], probabilities, 1000)
        splits = spool(
            candidates.groupBy(*CELL_KEYS).agg(quantiles.alias("cuts")), "cuts"
        )
        levels.append(splits)
        candidates, initial_probes = (
            _descend(df, splits, dimension) for df in (candidates, initial_probes)
        )

    tiles = materialize(_build_tiles(candidates, "candidates"))
    initial_top_k = _search_cells(initial_probes, tiles, k)
    if not levels:
        return initial_top_k
    radii = initial_top_k.filter(F.col("place") == k).select(
        "space", F.col("query").alias("id"), "distance"
    )
    squared_radius = F.coalesce(
        F.col("distance") ** 2 + DISTANCE_TOLERANCE, F.lit(math.inf)
    )
    probes = queries.join(radii, ["space", "id"], "left").withColumn(
        "budget", squared_radius
    )
    for dimension, splits in enumerate(levels):
        probes = _expand_to_child_cells(probes, splits, dimension)
    return _search_cells(materialize(probes), tiles, k)


def _splits_per_dimension(num_cells: float, dimensions: int) -> list[int]:
    """Return the fan-out per dimension needed to produce at least `num_cells` cells."""
    fan_outs = []
    while num_cells > 1 and len(fan_outs) < dimensions:
        fan_outs.append(
            max(2, math.ceil(num_cells ** (1 / (dimensions - len(fan_outs)))))
        )
        num_cells /= fan_outs[-1]
    return fan_outs


def _assign_child_cell(df: DataFrame) -> DataFrame:
    child = F.col("cell") * (F.size("cuts") + 1) + F.col("slot")
    return df.withColumn("cell", child).drop("cuts", "slot")


def _descend(df: DataFrame, splits: DataFrame, dimension: int) -> DataFrame:
    """Assign each row to the child cell that contains its point."""
    slot = F.size(F.filter("cuts", lambda split: split < F.col("point")[dimension]))
    return _assign_child_cell(df.join(splits, CELL_KEYS).withColumn("slot", slot))


def _expand_to_child_cells(
    probes: DataFrame, splits: DataFrame, dimension: int
) -> DataFrame:
    """Explode each row into every child cell within its remaining squared distance (`budget`)."""
    x, slot = F.col("point")[dimension], F.col("slot")
    axis_distance = F.greatest(
        F.get("cuts", slot - 1) - x, x - F.get("cuts", slot), F.lit(0.0)
    )
    return _assign_child_cell(
        probes.join(splits, CELL_KEYS)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("cuts"))))
        .withColumn("budget", F.col("budget") - axis_distance * axis_distance)
        .filter(F.col("budget") >= 0)
    )


def _build_tiles(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each cell's rows into arrays (tiles), sharding oversized cells by a hash of `id`."""
    shard_counts = df.groupBy(*CELL_KEYS).agg(
        F.ceil(F.count("*") / CELL_SIZE).alias("shards")
    )
    return (
        df.join(materialize(shard_counts), CELL_KEYS)
        .groupBy(
            *CELL_KEYS, F.pmod(F.xxhash64("id"), "shards").alias(f"{output_col}_shard")
        )
        .agg(F.collect_list(F.struct("id", "point")).alias(output_col))
    )


def _search_cells(probes: DataFrame, tiles: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest candidates across all the cells it probes."""
    tile_pairs = _build_tiles(probes, "queries").join(tiles, CELL_KEYS)
    id_exprs = ("queries[0].id as query", "candidates[0].id as candidate")
    schema = tile_pairs.selectExpr(
        "space", *id_exprs, "double(null) as distance"
    ).schema
    num_partitions = get_shuffle_partitions(probes.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, queries, candidates in zip(*batch.columns):
                yield from _top_k_in_tile(space, queries.values, candidates.values, k)

    tile_top_k = (
        tile_pairs.repartition(
            num_partitions, *CELL_KEYS, "queries_shard", "candidates_shard"
        )
        .select("space", "queries", "candidates")
        .mapInArrow(search_partition, schema)
    )
    rank_window = Window.partitionBy("space", "query").orderBy("distance", "candidate")
    ranked_df = tile_top_k.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= k)


def _top_k_in_tile(
    space: pa.Scalar, queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates within one tile, including ties."""

    def to_matrix(tile: pa.StructArray) -> np.ndarray:
        return tile.field("point").flatten().to_numpy().reshape(len(tile), -1)

    candidate_points = to_matrix(candidates)
    squared_norms = (candidate_points * candidate_points).sum(axis=1)
    kth = min(k, len(candidate_points)) - 1
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_points = to_matrix(query_batch)
        # Squared distances minus the query's squared norm, which does not affect the ranking.
        scores = squared_norms - 2 * query_points @ candidate_points.T
        threshold = np.partition(scores, kth, axis=1)[:, [kth]]
        query_idx, candidate_idx = np.nonzero(
            scores <= threshold + DISTANCE_TOLERANCE * (1 + np.abs(threshold))
        )
        yield pa.record_batch(
            {
                "space": pa.repeat(space, len(query_idx)),
                "query": query_batch.field("id").take(query_idx),
                "candidate": candidates.field("id").take(candidate_idx),
                "distance": np.linalg.norm(
                    query_points[query_idx] - candidate_points[candidate_idx], axis=1
                ),
            }
        )
