"""Tests for single-task and block-partitioned Elo against known values and a reference loop."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.operators.elo import (
    EloSettings,
    blocks,
    carried_ratings,
    final_ratings,
    rate_games,
)
from hoopcast.operators.elo.fold import rate_group, stream_games, stream_ratings
from hoopcast.plans.elo.queries import elo_carryover, elo_ratings
from hoopcast.schemas import TEAM_SEASON_KEY
from hoopcast.scratch import IterationCheckpoint
from hoopcast.session import GAMES_PER_TASK_CONF
from hoopcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_by_key,
    make_game,
    measure_peak_bytes,
    read_rows,
    table,
    values_by_team,
)


@pytest.mark.parametrize(
    ("venue", "points"),
    [("N", 23.978953), ("H", 19.212091), ("A", 28.745815), ("h", 23.978953)],
)
def test_rating_change_after_first_ten_point_win(spark, venue, points):
    games_df = table(spark, "compact_results", [make_game(1, 2, w_loc=venue)])
    ratings = collect_by_key(final_ratings(games_df), "team_id")
    assert ratings[1].elo == pytest.approx(1500 + points, abs=1e-6)
    assert ratings[2].elo == pytest.approx(1500 - points, abs=1e-6)


def test_games_are_processed_in_day_order_not_input_order(spark):
    games = [
        make_game(1102, 1103, day_num=3, w_score=90),
        make_game(1101, 1102, day_num=1, w_loc="H"),
        make_game(1103, 1101, day_num=2, w_score=73, w_loc="A"),
    ]
    ratings_df = final_ratings(table(spark, "compact_results", games)).orderBy(
        "team_id"
    )
    expected = [1501.712923, 1515.009212, 1483.277865]
    assert [row.elo for row in ratings_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_ratings_use_custom_settings(spark, awkward_dir):
    expected = brute_force.elo(
        read_rows(awkward_dir, "compact_results"), k=32, start=1000, home=25
    )
    ratings_df = elo_ratings(
        spark, awkward_dir, EloSettings(k=32, start=1000, home_advantage=25)
    )
    expected_final = {team: pair[1] for team, pair in expected.items()}
    assert values_by_team(ratings_df, "elo") == pytest.approx(expected_final, abs=1e-9)


def assert_carried_over(ratings_df, games):
    expected = brute_force.elo(games, carryover=0.75)
    actual = collect_by_key(ratings_df, *TEAM_SEASON_KEY)
    assert actual.keys() == expected.keys()
    for team, row in actual.items():
        assert (row.start_elo, row.elo) == pytest.approx(expected[team], abs=1e-8)


def test_carryover_matches_reference_implementation(spark, awkward_dir):
    games = read_rows(awkward_dir, "compact_results")
    assert_carried_over(elo_carryover(spark, awkward_dir), games)


def test_block_ratings_match_single_task_ratings(spark, configure, medium_dir):
    games_df = read_table(spark, medium_dir, "compact_results").where("season = 2020")
    expected = rate_games(games_df).toArrow()
    configure({GAMES_PER_TASK_CONF: 1100})
    assert_same_table(rate_games(games_df), expected, tolerance=1e-11)


def test_block_ratings_recover_from_loss_of_all_executors(
    spark, configure, monkeypatch, small_dir
):
    original_keep = IterationCheckpoint.keep
    evicted_rdd_ids = []

    def checkpoint_and_simulate_executor_loss(checkpoint, df):
        checkpointed_df = original_keep(checkpoint, df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return checkpointed_df

    games_df = read_table(spark, small_dir, "compact_results").where(
        "season = 2020 and day_num < 30"
    )
    expected = final_ratings(games_df).toArrow()
    configure({GAMES_PER_TASK_CONF: 20})
    monkeypatch.setattr(
        IterationCheckpoint, "keep", checkpoint_and_simulate_executor_loss
    )
    assert_same_table(final_ratings(games_df), expected, tolerance=1e-11)
    assert evicted_rdd_ids


def test_ratings_carry_over_across_time_partitions_and_seasons(
    spark, configure, awkward_dir
):
    games = read_rows(awkward_dir, "compact_results")
    games = [row for row in games if row["season"] == 2025 or row["day_num"] < 12]
    configure({GAMES_PER_TASK_CONF: 40})
    assert_carried_over(carried_ratings(table(spark, "compact_results", games)), games)


def make_schedule(pairs, stake=40.0) -> pa.Table:
    winners, losers = zip(*pairs)
    constants = {"day_num": 1, "home_edge": 0.0, "stake": stake}
    columns = {name: [value] * len(pairs) for name, value in constants.items()}
    return pa.table(
        {
            "game_seq": range(len(pairs)),
            "w_team_id": winners,
            "l_team_id": losers,
            **columns,
        }
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 6), min_size=2, max_size=2, unique=True), min_size=1
    )
)
def test_rating_updates_are_zero_sum(pairs):
    result = rate_group(make_schedule(pairs), 1500.0)
    assert result.ratings.mean() == pytest.approx(1500)
    assert np.array_equal(result.team_ids, np.unique(pairs))


def test_excessive_step_size_raises():
    with pytest.raises(ValueError, match="smaller step size"):
        rate_group(make_schedule([(1, 2), (1, 2)], stake=1e9), 1500.0)


@pytest.mark.parametrize("stream", [stream_games, stream_ratings])
def test_peak_memory_does_not_grow_with_season_size(stream):
    (batch,) = make_schedule([(1, 2), (2, 3), (3, 1)] * 300).to_batches()
    for name, value in {"season": 2024, "margin": 5, "opening": None}.items():
        batch = batch.append_column(name, pa.repeat(value, batch.num_rows))

    def measure_stream_peak(num_batches: int) -> int:
        return measure_peak_bytes(
            lambda: sum(map(len, stream(["season"], 1500.0, [batch] * num_batches)))
        )

    assert 2 * min(
        measure_stream_peak(5), measure_stream_peak(5)
    ) > measure_stream_peak(100)


def test_current_and_initial_ratings_carry_over_across_arrow_batches(
    spark, configure, awkward_dir
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    configure({"spark.sql.shuffle.partitions": 1})
    games = read_rows(awkward_dir, "compact_results")
    assert_carried_over(elo_carryover(spark, awkward_dir), games)


def test_block_size_is_capped_independently_of_task_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_GAMES_PER_BLOCK", 100)
    games_df = spark.range(1000).selectExpr(
        "2024 as season",
        "1 as day_num",
        "id as game_seq",
        "1101L w_team_id",
        "1000L l_team_id",
    )
    sizes = (
        blocks._assign_games_to_blocks(games_df, ["season"])
        .groupBy(*blocks.BLOCK_KEYS)
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 2000 and sizes.max() <= 100
