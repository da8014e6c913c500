"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from hoopcast.operators.rankings import coverage_sketches, estimate_coverage
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.rankings.queries import approx_ranking_coverage
from hoopcast.plans.screening.queries import (
    approx_efficiency_quantiles,
    approx_imputation_medians,
)
from tests.support import collect_by_key, run_sql


def assert_rank_within(values, estimate, quantile, rank_error):
    assert np.mean(values < estimate - 1e-9) <= quantile + rank_error
    assert np.mean(values <= estimate + 1e-9) >= quantile - rank_error


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_efficiency_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    games_pdf = run_sql(build_sql_definition("game_efficiency"), data_dir).to_pandas()
    rows = collect_by_key(
        approx_efficiency_quantiles(spark, data_dir),
        "league",
        "period",
        "metric",
        "pct",
    )
    games_by_period = dict(
        iter(games_pdf.groupby(["league", games_pdf["season"].astype(str)]))
    )
    games_by_period |= {
        (league, "all"): group for league, group in games_pdf.groupby("league")
    }
    assert len(rows) == len(games_by_period) * 4 * 7
    for (league, period, metric, pct), row in rows.items():
        values = games_by_period[league, period][metric].dropna().to_numpy()
        assert row.known == len(values)
        assert_rank_within(values, row.estimate, pct / 100, 0.005)


def test_imputation_medians_are_within_rank_error(spark, awkward_dir):
    matchups_pdf = run_sql(
        build_sql_definition("training_matchups"), awkward_dir
    ).to_pandas()
    rows = collect_by_key(
        approx_imputation_medians(spark, awkward_dir), "league", "feature"
    )
    assert len(rows) == 2 * 111
    for (league, feature), row in rows.items():
        values = (
            matchups_pdf.loc[matchups_pdf["league"] == league, feature]
            .dropna()
            .to_numpy()
        )
        assert row.known == len(values)
        if row.known:
            assert_rank_within(values, row.approx_median, 0.5, 0.01)
        else:
            assert row.approx_median is None


def test_ranking_coverage_matches_exact_counts(spark, awkward_dir, tmp_path):
    exact_sql = """
        SELECT system_name, coalesce(season::VARCHAR, 'all'), count(*), count(DISTINCT team_id)
        FROM system_rankings WHERE ordinal_rank IS NOT NULL
        GROUP BY GROUPING SETS ((system_name, season), (system_name))
    """
    expected = {
        tuple(row.values()) for row in run_sql(exact_sql, awkward_dir).to_pylist()
    }
    estimates_df = approx_ranking_coverage(spark, awkward_dir, str(tmp_path))
    assert set(map(tuple, estimates_df.collect())) == expected

    sketches_df = spark.read.parquet(str(tmp_path / "coverage_sketches")).where(
        "season <= 2022"
    )
    assert estimate_coverage(sketches_df).first().approx_teams == 17


def test_coverage_estimate_ignores_duplicates_above_sketch_capacity(spark):
    rankings_df = spark.range(200_000).selectExpr(
        "'A' as system_name", "2024 as season", "id as team_id", "1 as ordinal_rank"
    )
    estimate, estimate_with_duplicates = (
        estimate_coverage(coverage_sketches(df)).first().approx_teams
        for df in (rankings_df, rankings_df.union(rankings_df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.05)
