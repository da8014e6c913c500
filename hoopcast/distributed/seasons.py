"""Helpers for filtering, sizing and partitioning by season.

Data volume scales with circuits and teams, not with leagues or years. Tables with one row per
league and season are therefore the only ones this library collects or broadcasts without a size
check.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hoopcast.functions.teams import MEN
from hoopcast.schemas import SEASON_KEY
from hoopcast.session import games_per_task, get_shuffle_partitions

Season = tuple[str, int]


def distinct_seasons(df: DataFrame) -> list[Season]:
    """Return the distinct (league, season) pairs in `df`, sorted."""
    return sorted(tuple(row) for row in df.select(*SEASON_KEY).distinct().collect())


def in_seasons(seasons: Iterable[Season]) -> Column:
    """Build a filter on `seasons` from literals, so pushdown prunes partitions and row groups."""
    predicates = (
        (F.col("league") == league) & (F.col("season") == year)
        for league, year in seasons
    )
    return reduce(or_, predicates, F.lit(False))


def latest_seasons(df: DataFrame) -> list[Season]:
    """Return each league's most recent season in `df`."""
    return sorted(
        tuple(row) for row in df.groupBy("league").agg(F.max("season")).collect()
    )


def oversized_seasons(games: DataFrame) -> list[Season]:
    """Return the seasons whose game count exceeds the per-task limit."""
    game_counts = games.groupBy(*SEASON_KEY).count()
    return distinct_seasons(
        game_counts.filter(F.col("count") > games_per_task(games.sparkSession))
    )


def repartition_by_season(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition `df` by season and `extra_keys`, adding the partition id as column `task`.

    Seasons are assigned round-robin, because hashing so few keys would put several in the same
    partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    season_idx = 2 * F.col("season").cast("bigint") + (F.col("league") == MEN).cast(
        "int"
    )
    partition_id = F.pmod(
        season_idx + (F.hash(*extra_keys) if extra_keys else 0), F.lit(num_partitions)
    ).cast("int")
    return df.withColumn("task", partition_id).repartitionById(num_partitions, "task")


def group_by_season(df: DataFrame) -> GroupedData:
    """Apply `repartition_by_season` and group the result by season."""
    return repartition_by_season(df).groupBy("season", "league", "task")


def route_by_size(
    df: DataFrame,
    oversized: list[Season],
    local_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `distributed_fn` to the rows of the oversized seasons and `local_fn` to the rest."""
    if not oversized:
        return local_fn(df)
    is_oversized = in_seasons(oversized)
    return local_fn(df.filter(~is_oversized)).unionByName(
        distributed_fn(df.filter(is_oversized))
    )
