"""Tests that batch job outputs match their reference SQL definitions."""

import pytest
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.elo import queries as elo
from hoopcast.plans.features import queries as features
from hoopcast.plans.forecast import queries as forecast
from hoopcast.plans.matchups import queries as matchups
from tests.support import assert_same_table, run_sql


def assert_matches_definition(spark, job, data_dir):
    expected = run_sql(build_sql_definition(job.__name__), data_dir)
    assert expected.num_rows
    assert_same_table(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [matchups.training_matchups, features.pregame_matchups, elo.elo_trajectories]
)
def test_job_matches_sql_definition_on_realistic_data(spark, medium_dir, job):
    assert_matches_definition(spark, job, medium_dir)
