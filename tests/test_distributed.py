"""Tests for distributed primitives, with low thresholds to force the large-group code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_team
from hoopcast.distributed.medians import column_medians
from hoopcast.distributed.neighbours import nearest_neighbours
from hoopcast.distributed.running import with_count_below
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.features.queries import rolling_form
from hoopcast.session import ROWS_PER_WINDOW_CONF
from tests.support import assert_same_table, collect_by_key, get_executed_plan, run_sql


@pytest.mark.parametrize("limit", [2, 40, 100_000])
def test_medians_are_exact_for_any_window_row_limit(spark, configure, limit):
    rng, num_rows = np.random.default_rng(1), 3001
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=num_rows),
            "tied": rng.choice([1.0, 2.0, 2.0, 3.0], num_rows),
            "two_ends": np.arange(num_rows) % 2 * 1e6,
            "outlier": np.append(rng.random(num_rows - 1), 1e15),
            "nearly_tied": 0.3 + rng.integers(0, 9, num_rows) * 1e-16,
            "sparse": np.where(
                rng.random(num_rows) < 0.01, rng.normal(size=num_rows), np.nan
            ),
            "unknown": np.nan,
        }
    )
    columns = list(pdf.columns)
    pdf["league"] = ["M"] * 2000 + ["X"] + ["W"] * 1000
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    configure({ROWS_PER_WINDOW_CONF: limit})
    medians = collect_by_key(
        column_medians(df, columns, by=["league"]), "league", "feature"
    )
    assert len(medians) == 3 * len(columns)
    for (league, feature), row in medians.items():
        values = pdf.loc[pdf["league"] == league, feature]
        assert (row.known, row.missing) == (values.count(), values.isna().sum())
        assert row.median == (values.median() if row.known else None)


def test_count_below_matches_window_rank_on_skewed_values(spark, configure):
    df = spark.range(600).selectExpr(
        "id", "id % 2 as side", "if(id % 3 = 0, 5, hash(id) % 200) as x"
    )
    configure({ROWS_PER_WINDOW_CONF: 7})
    rank = F.rank().over(Window.partitionBy("side").orderBy("x")).cast("bigint")
    counts_df = with_count_below(df, ["side"], F.col("x"), "below")
    assert_same_table(
        counts_df.select("id", "below"), df.select("id", (rank - 1).alias("below"))
    )


@pytest.mark.parametrize("limit", [10, 23])
def test_rolling_form_for_teams_exceeding_window_row_limit(
    spark, configure, awkward_dir, limit
):
    configure({ROWS_PER_WINDOW_CONF: limit})
    expected = run_sql(build_sql_definition("rolling_form"), awkward_dir)
    assert max(expected["game_no"].to_pylist()) > 2 * limit
    assert_same_table(rolling_form(spark, awkward_dir), expected)


def test_nearest_neighbours_are_exact_across_cells(spark):
    rng = np.random.default_rng(2)
    candidates = np.vstack([rng.normal(size=(400, 3)).round(1), np.zeros((200, 3))])
    queries = np.vstack([rng.normal(size=(40, 3)), np.zeros((60, 3)), [[50, 50, 50]]])

    def to_rows(points, space):
        return [
            (space, point_id, point) for point_id, point in enumerate(points.tolist())
        ]

    schema = "space string, id long, point array<double>"
    queries_df = spark.createDataFrame(
        to_rows(queries, "M") + to_rows(queries[:1], "W"), schema
    )
    candidates_df = spark.createDataFrame(
        to_rows(candidates, "M") + to_rows(candidates[:2], "W"), schema
    )
    neighbours = nearest_neighbours(
        queries_df, candidates_df, dimensions=3, k=4, cell_size=30
    )
    neighbours = collect_by_key(neighbours, "space", "query", "place")
    assert len(neighbours) == 4 * len(queries) + 2
    for query_id, point in enumerate(queries):
        expected = sorted(
            zip(np.linalg.norm(candidates - point, axis=1), range(len(candidates)))
        )[:4]
        for rank, (distance, candidate_id) in enumerate(expected, start=1):
            row = neighbours["M", query_id, rank]
            assert (row.candidate, row.distance) == (
                candidate_id,
                pytest.approx(distance),
            )


def lookup_with_hot_team(spark, hot_team_id):
    games_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "'M' as league",
        "2024 as season",
        "id",
        f"if(id % 3 = 0, {hot_team_id}, 5000 + id) as team_id",
    )
    counts_df = games_df.groupBy("league", "season", "team_id").count()
    return join_team(games_df, counts_df, "team_id", spread_by="id")


def test_lookup_join_spreads_catch_all_id_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_pdf = (
        lookup_with_hot_team(spark, 1000)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_key_partitions = joined_pdf.loc[joined_pdf["team_id"] == 1000, "task"]
    assert (len(joined_pdf), len(hot_key_partitions)) == (90_000, 30_000)
    assert hot_key_partitions.value_counts().max() < len(hot_key_partitions) / 2


def test_aqe_skew_join_splits_other_hot_keys(spark, configure):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    assert "skew=true" in get_executed_plan(lookup_with_hot_team(spark, 1105))
