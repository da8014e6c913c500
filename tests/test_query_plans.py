"""Regression tests for the query plan properties that determine cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_team
from hoopcast.plans.elo import queries as elo
from hoopcast.plans.features import queries as features
from hoopcast.plans.matchups import queries as matchups
from hoopcast.plans.rankings import queries as rankings
from hoopcast.plans.schedule import queries as schedule
from hoopcast.sources.result_files import parse_lines
from hoopcast.sources.tables import read_table
from tests.support import get_executed_plan, table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.team_games, 0),
        (features.game_efficiency, 0),
        (matchups.matchup_labels, 0),
        (features.season_profile, 1),
        (features.recent_form, 1),
        (features.rolling_form, 1),
        (features.venue_splits, 1),
        (rankings.ranking_consensus, 1),
    ],
)
def test_plan_has_one_scan_and_no_extra_shuffles(spark, small_dir, job, expected):
    plan = get_executed_plan(job(spark, small_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)
    assert "Python" not in plan


def test_head_to_head_scans_each_table_once(spark, small_dir):
    plan = get_executed_plan(schedule.head_to_head(spark, small_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 1)


def largest_partition_share(df) -> float:
    return (
        df.select(F.spark_partition_id()).toPandas().value_counts(normalize=True).max()
    )


def test_elo_seasons_are_balanced_across_partitions(spark, medium_dir):
    trajectories = elo.elo_trajectories(spark, medium_dir)
    assert count_shuffles(get_executed_plan(trajectories)) == 1
    assert largest_partition_share(trajectories) < 0.17


def test_large_result_file_is_parsed_in_parallel(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = "Season,DayNum,WTeamID,LTeamID\n" + "2015,1,1101,1102\n" * 40_000
    lines = parse_lines(
        table(spark, "result_files", [{"file_name": "M", "csv_text": text}])
    )
    plan = get_executed_plan(lines)
    assert count_shuffles(plan) == 1 and "Python" not in plan
    assert largest_partition_share(lines) < 0.3


def test_wide_feature_table_is_not_shuffled(spark, configure, small_dir):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(features.team_features(spark, small_dir))
    post_aggregation_plan = plan[: plan.index("HashAggregate")]
    assert post_aggregation_plan.count("SortMergeJoin") == 5
    assert count_shuffles(post_aggregation_plan) == 0
    # Box scores are scanned three times; results and rankings are scanned once each.
    assert plan.count("FileScan") == 5


def test_join_distributes_skewed_key_without_duplicating_rows(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 200}
    )
    key_exprs = (
        "'M' as league",
        "2025 as season",
        "if(id < 5000, 1000, id) as team_id",
    )
    skewed_df = spark.range(6000).selectExpr(*key_exprs, "id as opp_team_id")
    lookup_df = spark.range(1).selectExpr(*key_exprs, "1000L as other")
    joined_df = join_team(
        skewed_df, lookup_df, "team_id", spread_by="opp_team_id", how="inner"
    )
    assert joined_df.count() == 5000 and largest_partition_share(joined_df) < 0.1


def test_generated_methods_stay_below_jit_size_limit(
    spark, configure, capsys, small_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    parse_lines(read_table(spark, small_dir, "result_files")).explain("codegen")
    features.team_features(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_season_record_prunes_box_score_columns(spark, small_dir):
    plan = get_executed_plan(features.season_record(spark, small_dir))
    assert "struct<league:string,season:int,w_team_id:bigint,l_team_id:bigint>" in plan


def test_ranking_day_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(rankings.ranking_consensus(spark, small_dir))
    assert "EqualTo(ranking_day_num,133)" in plan


def test_recent_form_applies_window_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(features.recent_form(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
