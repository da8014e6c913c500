"""Point-in-time features for both teams as of the start of each game day, to avoid leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_both_teams
from hoopcast.functions.numbers import snap_to_zero
from hoopcast.functions.teams import venue_sign
from hoopcast.operators.elo import EloSettings, rate_games
from hoopcast.operators.games import unpivot_game_sides, compute_game_efficiency
from hoopcast.operators.matchups import orient_to_team1, label_games
from hoopcast.schemas import TEAM_SHUFFLE_KEY, SEASON_KEY
from hoopcast.scratch import materialize

PREGAME_FEATURES = ("games", "win_pct", "net_rtg", "rest_days", "elo")

TEAM_DAY = [*TEAM_SHUFFLE_KEY, "day_num"]


def build_pregame_features(
    detailed: DataFrame, compact: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Compute `PREGAME_FEATURES` for each team and day with a box score, from earlier days only.

    Games are pre-aggregated by day, so each window partition holds one row per day, not per game.
    """
    daily_stats = (
        compute_game_efficiency(detailed)
        .groupBy(*TEAM_DAY)
        .agg(
            F.count("*").alias("played"),
            F.sum("win").alias("won"),
            F.sum("net_rtg").alias("net_total"),
            F.count("net_rtg").alias("net_known"),
        )
    )
    daily_elo = (
        unpivot_game_sides(rate_games(compact, settings))
        .groupBy(*TEAM_DAY)
        .agg(F.max_by("after", "game_seq").alias("closing_elo"))
    )
    prior_window = Window.partitionBy(*TEAM_SHUFFLE_KEY).orderBy("day_num")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    played, wins, net_rtg_sum, net_rtg_count = (
        F.sum(name).over(prior_window)
        for name in ("played", "won", "net_total", "net_known")
    )
    has_box_score = F.col("played").isNotNull()
    last_game_day = F.max(F.when(has_box_score, F.col("day_num"))).over(prior_window)
    last_elo = F.last("closing_elo", ignorenulls=True).over(prior_window)
    features = {
        "games": F.coalesce(played, F.lit(0)),
        "win_pct": wins / played,
        "net_rtg": snap_to_zero(F.try_divide(net_rtg_sum, net_rtg_count)),
        "rest_days": F.col("day_num") - last_game_day,
        "elo": F.coalesce(last_elo, F.lit(float(settings.start))),
    }
    team_days = daily_stats.join(daily_elo, TEAM_DAY, "full").withColumns(features)
    return team_days.filter(has_box_score).select(*TEAM_DAY, *PREGAME_FEATURES)


def build_pregame_matchups(
    detailed: DataFrame, compact: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Label each game with a box score and add team1's `venue` and both teams' pregame features."""
    games = label_games(detailed).select(
        "game_seq",
        *SEASON_KEY,
        "day_num",
        "team1",
        "team2",
        "target",
        orient_to_team1(venue_sign(F.col("w_loc"))).alias("venue"),
    )
    features = materialize(build_pregame_features(detailed, compact, settings))
    team_columns = (
        f"{side}_{name}" for side in ("t1", "t2") for name in PREGAME_FEATURES
    )
    return join_both_teams(games, features, on=[*SEASON_KEY, "day_num"]).select(
        *games.columns, *team_columns
    )
