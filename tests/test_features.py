"""Tests for per-game metrics and team features, using worked examples and invariants."""

import pytest

from hoopcast.operators import form
from hoopcast.operators.features import (
    FEATURES,
    SOURCE_TABLES,
    FeatureSettings,
    team_features,
)
from hoopcast.operators.games import unpivot_game_sides, compute_game_efficiency
from hoopcast.operators.matchups import join_pair_features, get_input_names
from hoopcast.operators.schedule import compute_schedule_strength
from hoopcast.operators.summaries import summarise_seasons
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.sources.tables import read_tables
from tests.support import (
    ZERO_BOX_SCORE,
    assert_same_table,
    collect_by_key,
    make_game,
    run_sql,
    table,
)


def make_efficiency_df(spark, *games):
    return compute_game_efficiency(table(spark, "detailed_results", list(games)))


def test_game_efficiency_matches_hand_computed_values(spark):
    sides = collect_by_key(
        make_efficiency_df(spark, make_game(1101, 1102, w_loc="H")), "win"
    )
    expected = {
        "loc": ("H", "A"),
        "score_diff": (10, -10),
        "poss": (71.5, 71.6),
        "avg_poss": (71.55, 71.55),
        "efg": (0.55, 0.5),
        "ts": (0.581395, 0.538130),
        "or_pct": (0.333333, 0.242424),
        "dr_pct": (0.757576, 0.666667),
        "to_pct": (0.167715, 0.195667),
        "ft_rate": (0.333333, 0.275862),
        "off_rtg": (111.809923, 97.833683),
        "net_rtg": (13.976240, -13.976240),
    }
    for name, values in expected.items():
        assert (sides[1][name], sides[0][name]) == pytest.approx(values, abs=1e-6), name


def test_zero_denominators_return_null_and_pace_is_clamped(spark):
    row = make_efficiency_df(spark, make_game(1101, 1102, **ZERO_BOX_SCORE)).first()
    assert (row.avg_poss, row.to_pct) == (1, 0)
    assert {row.efg, row.ts, row.or_pct, row.dr_pct, row.ft_rate} == {None}


def test_null_pace_is_not_clamped(spark):
    assert (
        make_efficiency_df(spark, make_game(1101, 1102, w_fga=None)).first().avg_poss
        is None
    )


def test_large_counts_do_not_overflow(spark):
    int32_max = 2**31 - 1
    winner = collect_by_key(
        make_efficiency_df(
            spark, make_game(1101, 1102, w_fga=int32_max, w_to=int32_max)
        ),
        "win",
    )[1]
    assert winner.poss == pytest.approx(2 * int32_max - 0.5)


@pytest.mark.parametrize("venue", ["X", "h", "H ", "", None])
def test_unknown_venue_sets_no_flag(spark, venue):
    sides = collect_by_key(
        make_efficiency_df(spark, make_game(1101, 1102, w_loc=venue)), "win"
    )
    assert (sides[1].loc, sides[0].loc) == (venue, None)
    assert all(
        row.is_home == row.is_away == row.is_neutral == 0 for row in sides.values()
    )


def test_season_rates_average_non_null_game_rates(spark):
    shots = [(5, 10), (0, 0), (70, 100)]
    games = (
        make_game(1101, 1102, w_fgm=made, w_fga=attempted, w_fgm3=0)
        for made, attempted in shots
    )
    row = collect_by_key(
        summarise_seasons(make_efficiency_df(spark, *games), "games", "efg"), "team_id"
    )[1101]
    assert (row.games, row.efg) == (3, pytest.approx(0.6))


def test_recent_form_orders_same_day_wins_before_losses(spark):
    first_day_games = [make_game(1102, 1101), make_game(1101, 1102)]
    later_games = [make_game(1101, 1102, day_num=day) for day in range(2, 11)]
    recent_form = collect_by_key(
        form.compute_recent_form(
            make_efficiency_df(spark, *first_day_games, *later_games)
        ),
        "team_id",
    )
    assert (recent_form[1101].games_used, recent_form[1101].last10_win_pct) == (10, 0.9)


def test_schedule_strength_counts_repeat_matchups(spark):
    games_df = table(
        spark, "compact_results", [make_game(1, 2), make_game(1, 2), make_game(3, 1)]
    )
    strength = dict(
        compute_schedule_strength(unpivot_game_sides(games_df))
        .select("team_id", "sos_win_pct")
        .collect()
    )
    assert strength == pytest.approx({1: 1 / 3, 2: 2 / 3, 3: 2 / 3})


def test_settings_override_ranking_day_and_form_length(spark):
    games = [make_game(1101, 1102), make_game(1102, 1101, day_num=2)]
    ranking_key = {
        "season": 2024,
        "ranking_day_num": 132,
        "system_name": "A",
        "team_id": 1101,
    }
    rankings = [ranking_key | {"ordinal_rank": rank} for rank in (1, 2, 3, 10, None)]
    tables = (
        table(spark, "detailed_results", games),
        table(spark, "compact_results", games),
        table(spark, "system_rankings", rankings),
    )
    default_row = collect_by_key(team_features(*tables), "team_id")[1101]
    settings = FeatureSettings(form_length=1, ranking_day=132)
    custom_row = collect_by_key(team_features(*tables, settings), "team_id")[1101]
    assert (default_row.median_rank, default_row.last10_win_pct) == (None, 0.5)
    assert (
        custom_row.mean_rank,
        custom_row.median_rank,
        custom_row.last10_win_pct,
    ) == (4, 2.5, 0)


def test_features_are_independent_of_input_partitioning(spark, awkward_dir):
    repartitioned_dfs = (
        df.repartition(5) for df in read_tables(spark, awkward_dir, *SOURCE_TABLES)
    )
    assert len(FEATURES) == 37
    expected = run_sql(build_sql_definition("team_features"), awkward_dir)
    assert_same_table(team_features(*repartitioned_dfs), expected)


def test_extra_feature_produces_three_model_inputs(spark):
    features_df = spark.createDataFrame(
        [("M", 2024, 1, 3), ("M", 2024, 2, 11)],
        "league string, season int, team_id long, seed int",
    )
    pairs_df = spark.createDataFrame(
        [("M", 2024, 1, 2), ("M", 2024, 2, 1), ("M", 2024, 1, 9)],
        "league string, season int, team1 long, team2 long",
    )
    joined_df = join_pair_features(pairs_df, features_df)
    assert get_input_names(joined_df) == ["t1_seed", "t2_seed", "d_seed"]
    differences = {
        pair: row.d_seed
        for pair, row in collect_by_key(joined_df, "team1", "team2").items()
    }
    assert differences == {(1, 2): -8, (2, 1): 8, (1, 9): None}
