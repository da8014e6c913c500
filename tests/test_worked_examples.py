"""Tests of jobs on a three-team league against hand-calculated values, independent of the SQL."""

import math
from datetime import date, datetime, timedelta
from statistics import mean

import pytest

from hoopcast.operators import screening
from hoopcast.plans.elo import queries as elo
from hoopcast.plans.features import queries as features
from hoopcast.plans.feeds import queries as feeds
from hoopcast.plans.forecast import queries as forecast
from hoopcast.plans.power import queries as power
from hoopcast.plans.quality import queries as quality
from hoopcast.plans.rankings import queries as rankings
from hoopcast.plans.schedule import queries as schedule
from hoopcast.session import create_small_df
from tests import brute_force
from tests.support import collect_by_key, make_game, write_tables

A, B, C, D = 1101, 1102, 1103, 1104
# Converts points to a per-100-possession rating; the default box score has 71.5 and 71.6 possessions.
RATING_PER_POINT = 100 / 71.55


def filed(day: int, hours: int = 0) -> datetime:
    return datetime(2023, 11, 1) + timedelta(days=day, hours=hours)


GAMES = [
    make_game(A, B, game_seq=1, day_num=1, w_loc="H", reported_at=filed(1)),
    make_game(B, C, game_seq=2, day_num=3, w_score=90, reported_at=filed(3)),
    make_game(C, A, game_seq=3, day_num=9, w_score=72, num_ot=1, reported_at=filed(9)),
    make_game(
        A, C, game_seq=4, day_num=3, w_score=75, w_loc="A", reported_at=filed(10)
    ),
]
BOX_DELAY_HOURS = (48, 49, -12, 1)
RANKS = [("X", 0, A, 1), ("X", 0, B, 3), ("X", 0, C, 2), ("X", 3, A, 2), ("X", 3, C, 1)]
RANKS += [("Y", 8, A, 3), ("Y", 8, A, 5), ("Y", 8, C, 3), ("Y", 9, A, None)]
CORRECTIONS = [
    GAMES[0] | {"correction_id": 1, "is_void": True, "reported_at": filed(21)},
    GAMES[1]
    | {"correction_id": 2, "is_void": False, "season": 2023, "reported_at": filed(20)},
    GAMES[0] | {"correction_id": 3, "is_void": False, "reported_at": filed(20)},
]


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory) -> str:
    rank_columns = ("system_name", "ranking_day_num", "team_id", "ordinal_rank")
    return write_tables(
        tmp_path_factory.mktemp("league"),
        compact_results=GAMES,
        detailed_results=[
            row | {"reported_at": row["reported_at"] + timedelta(hours=delay)}
            for row, delay in zip(GAMES, BOX_DELAY_HOURS)
        ],
        tourney_results=[make_game(A, B, day_num=134), make_game(C, D, day_num=134)],
        system_rankings=[dict(zip(rank_columns, rank), season=2024) for rank in RANKS],
        matchup_requests=[
            {"matchup_id": f"2024_{x}_{y}"} for x, y in ((A, B), (B, A), (A, D))
        ],
        result_corrections=CORRECTIONS,
    )


@pytest.fixture
def run(spark, league_dir, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return lambda job: job(spark, league_dir)


def assert_rows_equal(df, expected: list[tuple]) -> None:
    """Assert that the sorted rows approximately equal `expected`, ignoring `league` and `season`."""
    assert sorted(map(tuple, df.drop("league", "season").collect())) == [
        pytest.approx(row) for row in expected
    ]


def elo_before(day: int) -> dict[int, float]:
    ratings = brute_force.elo([row for row in GAMES if row["day_num"] < day])
    return dict.fromkeys((A, B, C, D), 1500) | {
        key[2]: final_elo for key, (_, final_elo) in ratings.items()
    }


def test_pregame_features_use_only_prior_days(run):
    elo_day_3 = elo_before(3)
    elo_day_9 = elo_before(9)
    cold_start = (0, None, None, None, 1500)
    assert_rows_equal(
        run(features.pregame_matchups),
        [
            (1, 1, A, B, 1, 1, *cold_start, *cold_start),
            (
                2,
                3,
                B,
                C,
                1,
                0,
                1,
                0,
                -10 * RATING_PER_POINT,
                2,
                elo_day_3[B],
                *cold_start,
            ),
            (
                3,
                9,
                A,
                C,
                0,
                0,
                2,
                1,
                7.5 * RATING_PER_POINT,
                6,
                elo_day_9[A],
                2,
                0,
                -12.5 * RATING_PER_POINT,
                6,
                elo_day_9[C],
            ),
            (
                4,
                3,
                A,
                C,
                1,
                -1,
                1,
                1,
                10 * RATING_PER_POINT,
                2,
                elo_day_3[A],
                *cold_start,
            ),
        ],
    )


def test_rolling_form_orders_by_game_day_not_arrival_time(run):
    assert_rows_equal(
        run(features.rolling_form).filter(f"team_id = {A}"),
        [
            (1, 1, A, 1, 1, 10, 10 * RATING_PER_POINT),
            (3, 0, A, 3, 2 / 3, 13 / 3, 13 / 3 * RATING_PER_POINT),
            (4, 1, A, 2, 1, 7.5, 7.5 * RATING_PER_POINT),
        ],
    )


def test_venue_splits(run):
    expected = (
        A,
        1,
        1,
        10 * RATING_PER_POINT,
        1,
        1,
        5 * RATING_PER_POINT,
        1,
        0,
        -2 * RATING_PER_POINT,
        0,
        0,
        None,
    )
    assert_rows_equal(run(features.venue_splits).filter(f"team_id = {A}"), [expected])


def test_league_trends(run):
    trends = (4, 3, 149.25, 9.25, 71.55, 40 / 118, 0.5, 0.25)
    assert_rows_equal(
        run(features.league_trends), [("2024", *trends), ("all", *trends)]
    )


def test_win_streaks(run):
    assert_rows_equal(
        run(schedule.win_streaks), [(A, 2, 1, 1, -1), (B, 1, 1, 3, 1), (C, 1, 2, 9, 1)]
    )


def test_head_to_head(run):
    assert_rows_equal(
        run(schedule.head_to_head),
        [
            (A, B, 2, 1, 2, 10, 2024, A),
            (A, C, 2, 0, 1, 1.5, 2024, C),
            (B, C, 1, 0, 1, 20, 2024, B),
            (C, D, 1, 1, 1, 10, 2024, C),
        ],
    )


def test_rating_percentage_index(run):
    assert_rows_equal(
        run(schedule.rating_percentage_index),
        [
            (A, 2 / 3, 1 / 3, 11 / 18, 35 / 72),
            (B, 1 / 2, 1 / 2, 1 / 2, 1 / 2),
            (C, 1 / 3, 2 / 3, 7 / 18, 37 / 72),
        ],
    )


def test_adjusted_efficiency(run):
    scores = {
        A: [(B, 80, 70), (C, 70, 72), (C, 75, 70)],
        B: [(A, 70, 80), (C, 90, 70)],
        C: [(B, 70, 90), (A, 72, 70), (A, 70, 75)],
    }
    average = 597 / 8
    offense = defense = dict.fromkeys(scores, average)
    for _ in range(20):
        offense, defense = (
            {
                t: average + mean(scored - defense[opp] for opp, scored, _ in scores[t])
                for t in scores
            },
            {
                t: average
                + mean(allowed - offense[opp] for opp, _, allowed in scores[t])
                for t in scores
            },
        )
    expected = [
        (
            t,
            len(scores[t]),
            RATING_PER_POINT * offense[t],
            RATING_PER_POINT * defense[t],
        )
        for t in scores
    ]
    assert_rows_equal(run(power.adjusted_efficiency).drop("adj_net"), expected)


def test_win_graph_rank(run):
    a = b = c = 1 / 3
    for _ in range(20):
        a, b, c = (
            0.05 + 0.85 * incoming_rank for incoming_rank in (b + c / 2, c / 2, a)
        )
    assert_rows_equal(run(power.win_graph_rank), [(A, a), (B, b), (C, c)])


def test_weekly_standings_forward_fill_ratings(run):
    standings = collect_by_key(
        run(elo.weekly_elo_standings), "checkpoint_day", "team_id"
    )
    assert len(standings) == 19 * 3
    for (day, team), row in standings.items():
        rank = (A, B, C).index(team) + 1
        rank_change = None if day == 7 else 0
        assert row[-3:] == (pytest.approx(elo_before(day + 1)[team]), rank, rank_change)


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    values = {2022: [1, 2], 2023: [3, 4], 2024: [3, 9, None]}
    rows = [("M", year, n, x) for year, xs in values.items() for n, x in enumerate(xs)]
    teams = create_small_df(
        spark, rows, "league string, season int, team_id bigint, elo double"
    )
    assert_rows_equal(screening.compute_drift(teams), [("elo", 2, 4, 6, 2.5, 0.5)])


def test_box_score_validation_detects_each_rule_violation(spark, tmp_path):
    # Synthetic invalid values, one case per validation rule.
    overrides_by_rule = {
        "same_team": {"l_team_id": A},
        "missing_score": {"l_score": None},
        "score_order": {"l_score": 80, "l_fgm": 30},
        "bad_venue": {"w_loc": "h"},
        "missing_count": {"w_ftm": None},
        "negative_count": {"l_pf": -1},
        "made_over_attempted": {"w_fga3": 5},
        "points_mismatch": {"w_score": 81},
    }
    games = [
        make_game(A, B) | overrides for overrides in (*overrides_by_rule.values(), {})
    ]
    violations = quality.validate_box_scores(
        spark, write_tables(tmp_path, detailed_results=games)
    )
    assert_rows_equal(violations, list(enumerate(overrides_by_rule, 1)))


def test_reconciliation_detects_each_mismatch_type(spark, tmp_path):
    compact = [make_game(A, B, day_num=day) for day in (1, 3, 4, 5, 6)] + [
        make_game(A, B, season=2016)
    ]
    cases = [(2, {}), (3, {"l_score": None}), (4, {"w_loc": "n"})]
    cases += [(5, {}), (5, {"w_score": 1}), (6, {})]
    detailed = [make_game(A, B, day_num=day, **overrides) for day, overrides in cases]
    data_dir = write_tables(
        tmp_path, compact_results=compact, detailed_results=detailed
    )
    assert_rows_equal(
        quality.reconcile_results(spark, data_dir).drop("w_team_id", "l_team_id"),
        [
            (1, 1, 0, "only_compact"),
            (2, 0, 1, "only_detailed"),
            (3, 1, 1, "score_differs"),
            (4, 1, 1, "venue_differs"),
            (5, 1, 2, "repeated"),
        ],
    )


def test_system_accuracy_uses_only_rankings_from_prior_days(run):
    assert_rows_equal(run(rankings.ranking_system_accuracy), [("X", 4, 3, 0.75)])


def test_weekly_consensus_uses_latest_ranking_per_system(run):
    later_weeks = [(A, day, 2, 2.5, 2.5, 2, 3) for day in range(14, 134, 7)]
    actual = run(rankings.weekly_ranking_consensus).filter(f"team_id = {A}")
    assert_rows_equal(actual, [(A, 7, 1, 2, 2, 2, 2), *later_weeks])


def test_streaming_season_profile(run):
    ratings = (80 * RATING_PER_POINT, 75 * RATING_PER_POINT, 5 * RATING_PER_POINT)
    efg_pct = mean([29 / 58, 33 / 60])
    expected = (B, 2, 1, 0.5, 5, 71.55, *ratings, efg_pct, 3)
    assert_rows_equal(
        run(feeds.stream_season_profile).filter(f"team_id = {B}"), [expected]
    )


def test_streaming_recent_form(run):
    expected = (
        A,
        3,
        1,
        9,
        2 / 3,
        13 / 3,
        75 * RATING_PER_POINT,
        212 / 3 * RATING_PER_POINT,
        13 / 3 * RATING_PER_POINT,
    )
    assert_rows_equal(
        run(feeds.stream_recent_form).filter(f"team_id = {A}"), [expected]
    )


def test_streaming_elo_applies_late_game_in_event_time_order(run):
    final_elo = elo_before(134)
    expected = [(A, 3, final_elo[A]), (B, 2, final_elo[B]), (C, 3, final_elo[C])]
    assert_rows_equal(run(feeds.stream_elo_ratings), expected)


def test_streaming_standings_apply_void_and_season_corrections(run):
    assert sorted(
        row[1:] for row in run(feeds.stream_corrected_standings).collect()
    ) == [
        (2023, B, 1, 0, 90, 70),
        (2023, C, 0, 1, 70, 90),
        (2024, A, 1, 1, 145, 142),
        (2024, C, 1, 1, 142, 145),
    ]


def test_streaming_box_score_match_window_is_inclusive(run):
    expected = [
        (1, 1, 48 * 3600, True),
        (2, None, None, None),
        (3, 3, -12 * 3600, True),
    ]
    assert_rows_equal(
        run(feeds.stream_box_score_match), [*expected, (4, 4, 3600, True)]
    )


def test_streaming_feed_monitor_aggregates_weekly_sliding_windows(run):
    windows = collect_by_key(run(feeds.stream_feed_monitor), "start_date")
    assert sum(window.reports for window in windows.values()) == 7 * len(GAMES)
    assert windows[date(2023, 11, 4)][2:] == (2, 151, 0)
    assert windows[date(2023, 11, 5)][2:] == (2, 143.5, 1)


def test_streaming_consensus(run):
    expected = [(A, 2, 2.5, 2.5, 8), (B, 1, 3, 3, 0), (C, 2, 2, 2, 8)]
    assert_rows_equal(run(feeds.stream_ranking_consensus), expected)


def test_streaming_deduplication_keeps_first_report(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2})
    reports = [
        make_game(A, B),
        make_game(A, B, w_score=81),
        make_game(B, A),
        make_game(A, B, w_score=82),
    ]
    deduplicated = feeds.stream_distinct_games(
        spark, write_tables(tmp_path, compact_results=reports)
    )
    assert_rows_equal(deduplicated.select("game_seq", "w_score"), [(1, 80), (3, 80)])
