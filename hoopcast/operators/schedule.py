"""Schedule metrics: strength of schedule, common opponents and head-to-head records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_both_teams, join_team
from hoopcast.functions.numbers import mean, weighted_mean
from hoopcast.operators.games import (
    drop_self_matches,
    unpivot_game_sides,
    build_schedule_edges,
    victory_margin,
)
from hoopcast.operators.matchups import label_games, team1_margin
from hoopcast.operators.teams import move_key_columns_first, aggregate_by_team
from hoopcast.schemas import TEAM_SHUFFLE_KEY, SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize

# RPI weights for the win rates of a team, its opponents and its opponents' opponents.
RPI_WEIGHTS = {"win_pct": 0.25, "opp_win_pct": 0.5, "opp_opp_win_pct": 0.25}


def _join_opponent(edges: DataFrame, team_stats: DataFrame) -> DataFrame:
    return join_team(
        edges, team_stats, "opp_team_id", spread_by="team_id", prefix="opp_"
    )


def _aggregate_win_records(edges: DataFrame) -> DataFrame:
    return aggregate_by_team(
        edges, F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )


def compute_schedule_strength(
    team_games: DataFrame, game_count: Column | None = None
) -> DataFrame:
    """Compute `sos_win_pct`, the opponent's season win rate averaged over a team's games.

    `game_count` is the number of games that each row of `team_games` represents (default 1).
    """
    game_count = F.lit(1) if game_count is None else game_count
    win_rates = aggregate_by_team(
        team_games, weighted_mean(F.col("win"), game_count).alias("win_pct")
    )
    opponent_rates = _join_opponent(
        team_games.select(*TEAM_SEASON_KEY, "opp_team_id", game_count.alias("n")),
        win_rates,
    )
    return aggregate_by_team(
        opponent_rates,
        weighted_mean(F.col("opp_win_pct"), F.col("n")).alias("sos_win_pct"),
    )


def compute_rpi(results: DataFrame) -> DataFrame:
    """Compute each team's Rating Percentage Index (RPI), weighting win rates by `RPI_WEIGHTS`.

    An opponent's win rate excludes its games against the team being rated.
    """
    edges = materialize(
        build_schedule_edges(unpivot_game_sides(drop_self_matches(results)))
    )
    games = F.col("games")
    opp_win_pct = F.try_divide(
        F.col("opp_wins") - (games - F.col("wins")), F.col("opp_games") - games
    )
    one_hop = materialize(
        _join_opponent(edges, _aggregate_win_records(edges))
        .groupBy(*TEAM_SHUFFLE_KEY)
        .agg(
            (F.sum("wins") / F.sum(games)).alias("win_pct"),
            weighted_mean(opp_win_pct, games).alias("opp_win_pct"),
        )
    )
    two_hop = (
        _join_opponent(edges, one_hop.drop("win_pct"))
        .groupBy(*TEAM_SHUFFLE_KEY)
        .agg(weighted_mean(F.col("opp_opp_win_pct"), games).alias("opp_opp_win_pct"))
    )
    rpi = sum(weight * F.col(name) for name, weight in RPI_WEIGHTS.items())
    return move_key_columns_first(one_hop.join(two_hop, TEAM_SHUFFLE_KEY)).withColumn(
        "rpi", rpi
    )


def compare_common_opponents(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Compute both teams' mean margin against common opponents for each distinct parsed request.

    The team with fewer opponents is the probe side: each of its opponents is looked up in the other
    team's schedule, so the cost of a request is bounded by the smaller schedule.
    """
    request_key = ["team1", "team2", *SEASON_KEY]
    team_games = unpivot_game_sides(
        drop_self_matches(results).filter(victory_margin().isNotNull())
    )
    margins = materialize(
        team_games.groupBy(*TEAM_SHUFFLE_KEY, "opp_team_id").agg(
            F.avg(F.col("score") - F.col("opp_score")).alias("margin")
        )
    )
    opponent_counts = margins.groupBy(*TEAM_SHUFFLE_KEY).agg(
        F.count("*").alias("reach")
    )
    pairs = materialize(
        join_both_teams(requests.select(*request_key).distinct(), opponent_counts)
    )
    team1_is_probe = F.col("t1_reach") <= F.col("t2_reach")

    def select_by_probe_side(if_team1: str, if_team2: str) -> Column:
        return F.when(team1_is_probe, F.col(if_team1)).otherwise(F.col(if_team2))

    probes = pairs.filter(team1_is_probe.isNotNull()).withColumns(
        {
            "team_id": select_by_probe_side("team1", "team2"),
            "other": select_by_probe_side("team2", "team1"),
        }
    )
    # A catch-all probe team's schedule is salted by opponent, and only its requests are replicated.
    probe_margins = join_team(
        margins, probes, "team_id", spread_by="opp_team_id", how="inner"
    )
    other_margins = margins.withColumnsRenamed(
        {"team_id": "other", "margin": "other_margin"}
    )
    common_opponents = probe_margins.join(
        other_margins, ["other", "opp_team_id", *SEASON_KEY]
    )
    comparisons = common_opponents.groupBy(*request_key).agg(
        F.count("*").alias("opponents"),
        mean(select_by_probe_side("margin", "other_margin")).alias("t1_margin"),
        mean(select_by_probe_side("other_margin", "margin")).alias("t2_margin"),
    )
    return (
        pairs.join(comparisons, request_key, "left")
        .fillna(0, ["opponents"])
        .select(
            "season", "team1", "team2", "league", "opponents", "t1_margin", "t2_margin"
        )
    )


def compute_head_to_head(regular: DataFrame, tourney: DataFrame) -> DataFrame:
    """Compute the all-time record and latest meeting for each pair of teams that have played."""
    games = regular.withColumn("is_tourney", F.lit(False)).unionByName(
        tourney.withColumn("is_tourney", F.lit(True))
    )
    latest_game = F.max(
        F.struct("season", "day_num", "is_tourney", "game_seq", "w_team_id")
    )
    return move_key_columns_first(
        label_games(drop_self_matches(games))
        .groupBy("team1", "team2", "league")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if("is_tourney").alias("tourney_meetings"),
            F.sum("target").alias("team1_wins"),
            F.avg(team1_margin()).alias("avg_margin"),
            latest_game["season"].alias("last_season"),
            latest_game["w_team_id"].alias("last_winner"),
        )
    )
