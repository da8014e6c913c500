"""Elo for seasons that are too large for one task.

Teams are partitioned into lanes (ranges of adjacent circuits), with a separate lane for each
catch-all id. A lane with too many games is split chronologically. Each part is a block that one
task can rate, given two kinds of ratings from other blocks:

* the pre-game rating of a guest (the opponent in a cross-lane game, which both lanes rate), and
* the rating that one of its own teams carries over from the lane's previous block.

These ratings start as estimates. Each iteration rates blocks in parallel and exchanges the results
as messages until they converge. A game depends only on earlier games, so the fixed point matches a
single sequential run. Convergence is fast because only a few percent of the error in an opponent's
rating propagates to a team's own.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.convergence import ConvergenceMonitor
from hoopcast.distributed.running import chunk_offsets
from hoopcast.functions.numbers import floor_div
from hoopcast.functions.teams import IDS_PER_CIRCUIT, is_catch_all
from hoopcast.operators.elo.fold import GroupRatingResult, rate_group
from hoopcast.scratch import IterationCheckpoint, cached, materialize, spool
from hoopcast.session import games_per_task, get_shuffle_partitions

# Iteration stops once no exchanged rating changes by more than this many Elo points.
TOLERANCE = 1e-10

# A lane spans one circuit per this many games of task capacity, so few lanes need splitting.
TASK_GAMES_PER_CIRCUIT = 50_000

# A block and its messages must fit in memory, unlike a season that is streamed through a task.
MOST_GAMES_PER_BLOCK = 500_000

BLOCK_KEYS = ("lane", "part")

ReportFn = Callable[[GroupRatingResult], pa.Table]


def rate_games_in_blocks(
    games: DataFrame,
    keys: list[str],
    start: float,
    initial_ratings: DataFrame | None,
    schema: str,
) -> DataFrame:
    """Return `GroupRatingResult.rated_games` for all games.

    Cross-lane games are emitted only by the winner's lane to avoid duplicates.
    """

    def build_output(played: GroupRatingResult) -> pa.Table:
        return played.rated_games(keys).filter(
            pc.not_equal(played.games["guest_side"], 1)
        )

    return GameBlocks(games, keys, start, initial_ratings).settled(build_output, schema)


def final_ratings_in_blocks(
    games: DataFrame, keys: list[str], start: float, initial_ratings: DataFrame | None
) -> DataFrame:
    """Return each team's `elo` at the end of the last block in which it plays."""

    def build_output(played: GroupRatingResult) -> pa.Table:
        return played.labelled(
            [*keys, "part"], team_id=played.team_ids, elo=played.ratings
        )

    schema = (
        f"{games.select(*keys).schema.toDDL()}, part bigint, team_id bigint, elo double"
    )
    block_ratings = GameBlocks(games, keys, start, initial_ratings).settled(
        build_output, schema
    )
    return block_ratings.groupBy(*keys, "team_id").agg(
        F.max_by("elo", "part").alias("elo")
    )


class GameBlocks:
    """Games partitioned into blocks. `keys` identify independently rated groups, such as seasons.

    Blocks exchange ratings as messages. Each message holds the source block, the destination
    block, the game or team it refers to (`is_guest`, `ref`) and the `rating`.
    """

    def __init__(
        self,
        games: DataFrame,
        keys: list[str],
        start: float,
        initial_ratings: DataFrame | None = None,
    ):
        self._spark = games.sparkSession
        self._start = start
        self._keys = keys
        self._block = [*keys, *BLOCK_KEYS]
        assigned_games = spool(_assign_games_to_blocks(games, keys), "elo-blocks")
        memberships = _team_block_memberships(assigned_games, keys)
        self._routes = spool(_routes(assigned_games, memberships, keys), "elo-routes")
        self._openings = (
            []
            if initial_ratings is None
            else [materialize(_initial_messages(memberships, initial_ratings, keys))]
        )
        block_games = assigned_games.drop("to_lane", "to_part")
        block_games = block_games.repartition(
            get_shuffle_partitions(self._spark), *self._block
        )
        self._games = block_games.sortWithinPartitions(*self._block)

    def settled(self, output_fn: ReportFn, schema: str) -> DataFrame:
        """Iterate until the messages converge, then apply `output_fn` to each block's result.

        Nearly all messages pass between circuits and catch-all ids. The two run in alternating
        phases so that each uses the other's latest ratings, which halves the work.
        """
        phase_filters = [~is_catch_all(F.col("lane")), is_catch_all(F.col("lane"))]
        checkpoints = [
            IterationCheckpoint(self._spark, "elo-mail") for _ in phase_filters
        ]
        messages = [
            self._routes.filter(phase_filter).withColumn("rating", F.lit(self._start))
            for phase_filter in phase_filters
        ]
        max_deltas = [math.inf for _ in phase_filters]
        monitor = ConvergenceMonitor("Elo in blocks", patience=200)
        # Cache the games partitioned for the cogroup so that each iteration shuffles only messages.
        with cached(self._games):
            for phase, phase_filter in cycle(enumerate(phase_filters)):
                messages[phase] = checkpoints[phase].keep(
                    self._resend(messages[phase], phase_filter, messages)
                )
                max_deltas[phase] = (
                    messages[phase].agg(F.max("moved")).first()[0] or 0.0
                )
                if all(delta <= TOLERANCE for delta in max_deltas):
                    return spool(
                        self._play(F.lit(True), messages, output_fn, schema),
                        "elo-results",
                    )
                if phase:
                    monitor.record(sum(max_deltas))

    def _resend(
        self, previous: DataFrame, phase_filter: Column, messages: list[DataFrame]
    ) -> DataFrame:
        """Recompute messages from blocks matching `phase_filter`; `moved` is the absolute delta."""
        join_keys = ["ref", "is_guest", *self._block]
        schema = previous.select(
            *join_keys, F.col("rating").alias("update")
        ).schema.toDDL()
        outgoing = self._play(
            phase_filter,
            messages,
            partial(_outgoing_messages, block=self._block),
            schema,
        )
        updates = {
            "moved": F.abs(F.col("update") - F.col("rating")),
            "rating": F.col("update"),
        }
        return previous.join(outgoing, join_keys).withColumns(updates).drop("update")

    def _play(
        self,
        phase_filter: Column,
        messages: list[DataFrame],
        output_fn: ReportFn,
        schema: str,
    ) -> DataFrame:
        """Rate each block matching `phase_filter` using its incoming messages."""
        start = self._start

        def rate_block(games: pa.Table, incoming: pa.Table) -> pa.Table:
            is_guest = incoming["is_guest"]
            is_member = pc.invert(is_guest)
            return output_fn(
                rate_group(
                    games, start, incoming.filter(is_member), incoming.filter(is_guest)
                )
            )

        fields = (
            *self._keys,
            "to_lane as lane",
            "to_part as part",
            "is_guest",
            "ref",
            "rating",
        )
        incoming = reduce(
            DataFrame.union,
            (df.selectExpr(*fields) for df in messages + self._openings),
        )
        games, incoming = (
            df.filter(phase_filter).groupBy(*self._block)
            for df in (self._games, incoming)
        )
        return games.cogroup(incoming).applyInArrow(rate_block, schema)


def _outgoing_messages(played: GroupRatingResult, block: list[str]) -> pa.Table:
    """Build a block's messages: its teams' ratings before cross-lane games and at block end."""
    guest_side = played.games["guest_side"].to_numpy()
    is_cross_lane = guest_side > 0
    member_ratings = np.where(
        guest_side == 1, played.outcomes[:, 1], played.outcomes[:, 0]
    )[is_cross_lane]
    return played.labelled(
        block,
        is_guest=np.repeat([True, False], [len(member_ratings), len(played.team_ids)]),
        ref=np.concatenate(
            [played.games["game_seq"].to_numpy()[is_cross_lane], played.team_ids]
        ),
        update=np.concatenate([member_ratings, played.ratings]),
    )


def _lane(team_id: Column, max_games: int) -> Column:
    """Return the lowest id in the team's lane. A catch-all id is never a circuit's lowest id."""
    width = IDS_PER_CIRCUIT * max(1, max_games // TASK_GAMES_PER_CIRCUIT)
    return F.when(is_catch_all(team_id), team_id).otherwise(
        floor_div(team_id, width) * width
    )


def _assign_games_to_blocks(games: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per game for each block that rates it.

    `guest_side` is 1 if the winner belongs to another block, 2 if the loser does and otherwise 0.
    `to_lane` and `to_part` identify that other block.
    """
    max_games = games_per_task(games.sparkSession)
    chunk_size = max(1, min(max_games, MOST_GAMES_PER_BLOCK) // 2)
    order_cols = ["day_num", "chunk"]
    lane_games = games.withColumns(
        {
            "w_lane": _lane(F.col("w_team_id"), max_games),
            "l_lane": _lane(F.col("l_team_id"), max_games),
            "chunk": floor_div(F.col("game_seq"), chunk_size),
        }
    )
    lanes = F.explode(F.array_distinct(F.array("w_lane", "l_lane")))
    exploded = lane_games.select(
        *keys, lanes.alias("lane"), *order_cols, F.lit(1).alias("games")
    )
    parts = chunk_offsets(exploded, [*keys, "lane"], order_cols, ["games"]).select(
        *keys, *order_cols, "lane", floor_div(F.col("games_offset"), chunk_size)
    )
    for side in "wl":
        side_parts = parts.toDF(*keys, *order_cols, f"{side}_lane", f"{side}_part")
        lane_games = lane_games.join(side_parts, [*keys, *order_cols, f"{side}_lane"])

    def build_assignment(member: str, guest: str, guest_side: int) -> Column:
        return F.struct(
            *(F.col(f"{member}_{name}").alias(name) for name in BLOCK_KEYS),
            F.lit(guest_side).alias("guest_side"),
            *(F.col(f"{guest}_{name}").alias(f"to_{name}") for name in BLOCK_KEYS),
        )

    is_same_lane = F.col("w_lane") == F.col("l_lane")
    cross_lane_assignments = F.array(
        build_assignment("w", "l", 2), build_assignment("l", "w", 1)
    )
    return lane_games.select(
        *games.columns,
        F.inline(
            F.when(is_same_lane, F.array(build_assignment("w", "l", 0))).otherwise(
                cross_lane_assignments
            )
        ),
    )


def _team_block_memberships(assigned_games: DataFrame, keys: list[str]) -> DataFrame:
    """Return the blocks in which each team (`ref`) plays within its own lane."""
    members = F.array(
        F.when(F.col("guest_side") != 1, F.col("w_team_id")),
        F.when(F.col("guest_side") != 2, F.col("l_team_id")),
    )
    teams = assigned_games.select(*keys, *BLOCK_KEYS, F.explode(members).alias("ref"))
    return (
        teams.filter(F.col("ref").isNotNull())
        .distinct()
        .withColumn("is_guest", F.lit(False))
    )


def _routes(
    assigned_games: DataFrame, memberships: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the source and destination of every rating exchanged between blocks."""
    guest_routes = assigned_games.filter(F.col("guest_side") > 0).select(
        *keys,
        *BLOCK_KEYS,
        F.lit(True).alias("is_guest"),
        F.col("game_seq").alias("ref"),
        "to_lane",
        "to_part",
    )
    next_part = F.lead("part").over(Window.partitionBy("ref", *keys).orderBy("part"))
    carryover_routes = memberships.withColumns(
        {"to_lane": F.col("lane"), "to_part": next_part}
    )
    return guest_routes.unionByName(
        carryover_routes.filter(F.col("to_part").isNotNull())
    )


def _initial_messages(
    memberships: DataFrame, initial_ratings: DataFrame, keys: list[str]
) -> DataFrame:
    """Route each team's initial rating to the first block in which it plays."""
    first_blocks = memberships.groupBy(*keys, "lane", "is_guest", "ref").agg(
        F.min("part").alias("to_part")
    )
    return first_blocks.withColumnRenamed("lane", "to_lane").join(
        initial_ratings, ["ref", *keys]
    )
