"""Elo-based weekly standings, leaderboards and biggest upsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.running import with_count_below
from hoopcast.functions.numbers import to_fixed_point
from hoopcast.functions.teams import is_catch_all
from hoopcast.operators.calendar import explode_checkpoints, weekly_spans
from hoopcast.operators.games import unpivot_game_sides
from hoopcast.schemas import TEAM_SHUFFLE_KEY, SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize

LEADERBOARD_COLUMNS = (
    "elo",
    "wins",
    "losses",
    "net_rtg",
    "last10_win_pct",
    "sos_win_pct",
    "mean_rank",
)


def final_elo() -> Column:
    """Aggregate rated games from `unpivot_game_sides` to the rating after the last game."""
    return F.max(F.struct("day_num", "game_seq", "after"))["after"].alias("elo")


def compute_weekly_standings(rated_games: DataFrame) -> DataFrame:
    """Compute each team's rating, league rank and rank change at each weekly checkpoint."""
    checkpoint_key = [*SEASON_KEY, "checkpoint_day"]
    spans = materialize(
        weekly_spans(
            unpivot_game_sides(rated_games), TEAM_SHUFFLE_KEY, "day_num", final_elo()
        )
    )
    ranked = with_count_below(
        explode_checkpoints(spans),
        checkpoint_key,
        -to_fixed_point(F.col("elo")),
        "ahead",
    )
    prev_teams_ahead = F.lag("ahead").over(
        Window.partitionBy(*TEAM_SHUFFLE_KEY).orderBy("checkpoint_day")
    )
    return ranked.select(
        *checkpoint_key,
        "team_id",
        "elo",
        (F.col("ahead") + 1).alias("place"),
        (prev_teams_ahead - F.col("ahead")).alias("places_gained"),
    )


def build_leaderboard(
    features: DataFrame, teams: DataFrame, limit: int = 25
) -> DataFrame:
    """Return each season's top teams by Elo, with team names and key features."""
    rated_teams = features.filter(
        F.col("elo").isNotNull() & ~is_catch_all(F.col("team_id"))
    )
    rated_teams = rated_teams.select(*TEAM_SEASON_KEY, *LEADERBOARD_COLUMNS)
    top_teams = _top_n_per_season(rated_teams, limit, F.desc("elo"), F.col("team_id"))
    return _with_team_names(top_teams, teams, team_name="team_id").select(
        *SEASON_KEY, "place", "team_id", "team_name", *LEADERBOARD_COLUMNS
    )


def find_biggest_upsets(
    rated_games: DataFrame, teams: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each season's wins with the lowest pregame win probability, with both team names."""
    game_columns = ("game_seq", "day_num", "w_team_id", "l_team_id")
    games = rated_games.select(*SEASON_KEY, *game_columns, "margin", "expected")
    upsets = _top_n_per_season(games, limit, F.col("expected"), F.col("game_seq"))
    return _with_team_names(
        upsets, teams, winner_name="w_team_id", loser_name="l_team_id"
    ).select(
        *SEASON_KEY,
        "place",
        *game_columns,
        "winner_name",
        "loser_name",
        "margin",
        "expected",
    )


def _top_n_per_season(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the top `limit` rows per season. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*SEASON_KEY).orderBy(*order_by))
    return materialize(
        df.withColumn("place", row_number).filter(F.col("place") <= limit)
    )


def _with_team_names(df: DataFrame, teams: DataFrame, **id_columns: str) -> DataFrame:
    """Add team names to a small DataFrame.

    The `teams` table keeps growing, so it is first filtered with a broadcast semi join on the ids.
    """
    team_ids = df.select(F.explode(F.array(*id_columns.values())).alias("team_id"))
    team_names = teams.join(F.broadcast(team_ids), "team_id", "semi").select(
        "team_id", "team_name"
    )
    for name_column, id_column in id_columns.items():
        df = df.join(
            F.broadcast(team_names.toDF(id_column, name_column)), id_column, "left"
        )
    return df
