"""Iterative ratings over the schedule graph, with interchangeable local and distributed backends.

A rating algorithm alternates between sums over a team's opponents, sums over its season and
arithmetic on its own values. For a season that fits in one task, these are NumPy operations
inside that task. For a larger one they are joins and aggregations: the edges keep their
partitioning, only team values are shuffled, and the team table is checkpointed to shared storage
after every iteration. Formulas use only arithmetic, so they work on both arrays and Spark columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_team
from hoopcast.distributed.seasons import Season, group_by_season, route_by_size
from hoopcast.schemas import TEAM_SHUFFLE_KEY, SEASON_KEY, TEAM_SEASON_KEY, to_ddl
from hoopcast.scratch import IterationCheckpoint, spool
from hoopcast.session import get_max_rows_per_window, get_shuffle_partitions

# Takes a team's or an edge's values, indexed by name, and returns a dict of new values.
Formulas = Callable[[Any], dict[str, Any]]

# Partition and sort keys for the edges. A team with many opponents has several salts.
LINK_JOIN_KEYS = ["opp_team_id", *SEASON_KEY, "salt"]
LINK_ID_COLUMNS = ("team_id", "opp_team_id")

# Number of edge batches whose team ids are deduplicated at a time within a task.
BATCHES_PER_MERGE = 16


class DistributedGraph:
    """Schedule graph for any number of seasons of any size, backed by edge and team DataFrames."""

    abs, exp, log1p = map(staticmethod, (F.abs, F.exp, F.log1p))

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        edges = spool(edges, "links")
        self._link_state = IterationCheckpoint(spark, "links")
        self._team_state = IterationCheckpoint(spark, "teams")
        num_salts = F.ceil(F.count("*") / get_max_rows_per_window(spark)).alias("salts")
        self.teams = self._team_state.keep(
            edges.groupBy(*TEAM_SHUFFLE_KEY).agg(num_salts)
        )
        salted = join_team(edges, self.teams, "opp_team_id", "team_id")
        salted = salted.withColumn("salt", F.pmod(F.xxhash64("team_id"), "salts")).drop(
            "salts"
        )
        self._lay_out(salted)

    def close(self) -> None:
        self._links.unpersist()

    @staticmethod
    def at_least(value, lower_bound: float):
        return F.greatest(value, F.lit(lower_bound))

    def update_teams(self, formulas: Formulas) -> None:
        """Update all team values simultaneously from their current values."""
        self.teams = self.teams.withColumns(self._columns(formulas))

    def update_links(self, formulas: Formulas, using: str) -> None:
        """Update edge values. Formulas can read the team values `own_<using>` and `opp_<using>`."""
        own_values = self.teams.select(
            *TEAM_SEASON_KEY, F.col(using).alias(f"own_{using}")
        )
        stale_edges = self._links
        edges = self._with_opponents([using]).join(own_values, TEAM_SHUFFLE_KEY)
        updated_edges = edges.withColumns(self._columns(formulas))
        self._lay_out(updated_edges.drop(f"own_{using}", f"opp_{using}"))
        stale_edges.unpersist()

    def sum_links(self, formulas: Formulas, using: Sequence[str] = ()) -> None:
        """Set team values to sums over their edges. Formulas read `using` values as `opp_<name>`."""
        edges = self._with_opponents(using) if using else self._links
        exprs = self._columns(formulas)
        sums = edges.groupBy(*TEAM_SHUFFLE_KEY).agg(
            *(F.sum(x).alias(n) for n, x in exprs.items())
        )
        self.teams = self._team_state.keep(
            self.teams.drop(*exprs).join(sums, TEAM_SHUFFLE_KEY)
        )

    def over_seasons(self, name: str, agg_func: str, formula: Callable) -> np.ndarray:
        """Return each season's "sum" or "max" of `formula`, and store it on its teams as `name`."""
        agg_expr = getattr(F, agg_func)(F.lit(formula(_ColumnAccessor()))).alias(
            "total"
        )
        totals = self.teams.groupBy(*SEASON_KEY).agg(agg_expr).toArrow()
        totals_df = F.broadcast(self.teams.sparkSession.createDataFrame(totals))
        self.teams = self.teams.drop(name).join(
            totals_df.toDF(*SEASON_KEY, name), list(SEASON_KEY)
        )
        return totals.sort_by([(key, "ascending") for key in SEASON_KEY])[
            "total"
        ].to_numpy()

    def _lay_out(self, edges: DataFrame) -> None:
        """Checkpoint the edges, then cache them partitioned and sorted by the join keys."""
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        partitioned = self._link_state.keep(edges).repartition(
            num_partitions, *LINK_JOIN_KEYS
        )
        self._links = partitioned.sortWithinPartitions(*LINK_JOIN_KEYS).persist()
        # The planner uses a cache's partitioning and ordering only once it is materialized.
        self._links.count()

    def _with_opponents(self, columns: Sequence[str]) -> DataFrame:
        opp_values = self.teams.select(
            F.col("team_id").alias("opp_team_id"),
            *SEASON_KEY,
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
            *(F.col(name).alias(f"opp_{name}") for name in columns),
        )
        return self._links.join(opp_values, LINK_JOIN_KEYS)

    @staticmethod
    def _columns(formulas: Formulas) -> dict:
        return {
            name: F.lit(value) for name, value in formulas(_ColumnAccessor()).items()
        }


class _ColumnAccessor:
    __getitem__ = staticmethod(F.col)


class LocalGraph:
    """In-memory graph for one season in one task, with the interface of `DistributedGraph`.

    Edges stay in their input batches, downcast to int32 where that is lossless. Formulas run on
    one batch at a time, so no temporary array spans all of the season's edges.
    """

    abs, exp, log1p, at_least = np.abs, np.exp, np.log1p, np.maximum

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self._links = [
            {x: _downcast_to_int32(batch[x]) for x in batch.column_names}
            for batch in batches
        ]
        team_ids = np.empty(0, dtype=np.int64)
        for start in range(0, len(self._links), BATCHES_PER_MERGE):
            id_arrays = (
                edges["team_id"]
                for edges in self._links[start : start + BATCHES_PER_MERGE]
            )
            team_ids = np.unique(np.concatenate([team_ids, *id_arrays]))
        self._ends = [
            [
                team_ids.searchsorted(edges.pop(id_col)).astype(np.int32)
                for id_col in LINK_ID_COLUMNS
            ]
            for edges in self._links
        ]
        self.teams = {"team_id": team_ids}

    def update_teams(self, formulas: Formulas) -> None:
        self.teams |= {
            name: self._per_team(x) for name, x in formulas(self.teams).items()
        }

    def update_links(self, formulas: Formulas, using: str) -> None:
        values = np.ascontiguousarray(self.teams[using])
        for edges, (own_idx, opp_idx) in zip(self._links, self._ends):
            endpoint_values = {
                f"own_{using}": values.take(own_idx),
                f"opp_{using}": values.take(opp_idx),
            }
            edges.update(formulas(_upcast_to_float(edges) | endpoint_values))

    def sum_links(self, formulas: Formulas, using: Sequence[str] = ()) -> None:
        values = {
            f"opp_{name}": np.ascontiguousarray(self.teams[name]) for name in using
        }
        sums = defaultdict(lambda: np.zeros(len(self.teams["team_id"])))
        for edges, (own_idx, opp_idx) in zip(self._links, self._ends):
            opp_values = {name: x.take(opp_idx) for name, x in values.items()}
            for name, edge_values in formulas(
                _upcast_to_float(edges) | opp_values
            ).items():
                np.add.at(sums[name], own_idx, edge_values)
        self.teams |= sums

    def over_seasons(self, name: str, agg_func: str, formula: Callable) -> np.ndarray:
        total = getattr(np, agg_func)(self._per_team(formula(self.teams)))
        self.teams[name] = self._per_team(total)
        return np.array([total])

    def _per_team(self, value) -> np.ndarray:
        return np.broadcast_to(value, self.teams["team_id"].shape)


def _downcast_to_int32(column: pa.Array) -> np.ndarray:
    """Copy `column` to a NumPy array, downcasting to int32 if that is lossless."""
    values = column.to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore"):
        int_values = values.astype(np.int32)
    return int_values if np.array_equal(int_values, values) else values.copy()


def _upcast_to_float(edges: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: np.asarray(values, dtype=float) for name, values in edges.items()}


SeasonGraph = DistributedGraph | LocalGraph


def rate_seasons(
    edges: DataFrame,
    oversized: list[Season],
    algorithm: Callable[[SeasonGraph], None],
    output_types: dict[str, str],
) -> DataFrame:
    """Run `algorithm` on each season and return the team columns listed in `output_types`.

    `edges` is the output of `build_schedule_edges`.
    """
    key_types = {"league": "string", "season": "int", "team_id": "bigint"}
    schema = to_ddl(key_types | dict.fromkeys(output_types, "double"))
    edge_cols = [name for name in edges.columns if name not in SEASON_KEY]

    def rate_local(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        graph = LocalGraph(batch.select(edge_cols) for batch in batches)
        algorithm(graph)
        season, league = (
            pa.repeat(value, len(graph.teams["team_id"])) for value in key[:2]
        )
        ratings = {name: graph.teams[name] for name in ("team_id", *output_types)}
        yield pa.record_batch({"league": league, "season": season, **ratings})

    def rate_distributed(df: DataFrame) -> DataFrame:
        with closing(DistributedGraph(df)) as graph:
            algorithm(graph)
            return graph.teams.select(*key_types, *output_types)

    ratings = route_by_size(
        edges,
        oversized,
        lambda df: group_by_season(df).applyInArrow(rate_local, schema),
        rate_distributed,
    )
    return ratings.select(
        *key_types, *(F.col(name).cast(dtype) for name, dtype in output_types.items())
    )
