"""Unpivot games to one row per team and compute per-game efficiency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions import box_score
from hoopcast.functions.teams import VENUES, opposite_venue
from hoopcast.schemas import BOX_COUNTS, TEAM_SHUFFLE_KEY, SEASON_KEY

EFFICIENCY_COLUMNS = (
    "poss",
    "opp_poss",
    "avg_poss",
    "efg",
    "opp_efg",
    "ts",
    "or_pct",
    "dr_pct",
    "to_pct",
    "ft_rate",
    "off_rtg",
    "def_rtg",
    "net_rtg",
)


def victory_margin() -> Column:
    """Return the listed winner's score minus the loser's, or null if either is null."""
    return F.col("w_score") - F.col("l_score")


def total_points() -> Column:
    """Return the sum of both scores, or null if either is null."""
    return F.col("w_score").cast("bigint") + F.col("l_score")


def sum_known_scores() -> Column:
    """Return the sum of the non-null scores, or null if both are null."""
    return F.coalesce(total_points(), F.col("w_score"), F.col("l_score"))


def drop_self_matches(results: DataFrame) -> DataFrame:
    """Drop games that list the same team as both winner and loser."""
    return results.filter(F.col("w_team_id") != F.col("l_team_id"))


def unpivot_game_sides(results: DataFrame) -> DataFrame:
    """Unpivot each game into a winner row (`win` = 1) and a loser row (`win` = 0).

    Every pair of columns w_x and l_x becomes the team's own x and its opponent's opp_x. The table
    is scanned once, and pairs that the rest of the plan does not use are pruned from the scan.
    """
    columns = results.columns
    base_names = [
        name[2:]
        for name in columns
        if name.startswith("w_") and f"l_{name[2:]}" in columns
    ]
    paired_columns = {f"{side}_{name}" for side in "wl" for name in base_names}
    return results.withColumn("win", F.explode(F.array(F.lit(1), F.lit(0)))).selectExpr(
        *(name for name in columns if name not in paired_columns),
        "win",
        *(f"if(win = 1, w_{x}, l_{x}) as {BOX_COUNTS.get(x, x)}" for x in base_names),
        *(
            f"if(win = 1, l_{x}, w_{x}) as opp_{BOX_COUNTS.get(x, x)}"
            for x in base_names
        ),
    )


def build_team_games(detailed: DataFrame) -> DataFrame:
    """Build one box score row per team and game, with the team's venue, margin and venue flags."""
    loc = F.when(F.col("win") == 1, F.col("w_loc")).otherwise(
        opposite_venue(F.col("w_loc"))
    )
    return unpivot_game_sides(detailed).select(
        "game_seq",
        "win",
        *SEASON_KEY,
        "day_num",
        "team_id",
        "opp_team_id",
        "score",
        "opp_score",
        loc.alias("loc"),
        "num_ot",
        *BOX_COUNTS.values(),
        *(f"opp_{name}" for name in BOX_COUNTS.values()),
        (F.col("score") - F.col("opp_score")).alias("score_diff"),
        *(
            loc.eqNullSafe(code).cast("int").alias(f"is_{name}")
            for name, code in VENUES.items()
        ),
    )


def compute_game_efficiency(detailed: DataFrame) -> DataFrame:
    """Add the possession-based `EFFICIENCY_COLUMNS` to the output of `build_team_games`."""
    pace = F.col("avg_poss")
    off_rtg = box_score.points_per_100_possessions("score", pace)
    def_rtg = box_score.points_per_100_possessions("opp_score", pace)
    metrics = {
        "poss": box_score.possessions(),
        "opp_poss": box_score.possessions("opp_"),
        "efg": box_score.effective_field_goal_pct(),
        "opp_efg": box_score.effective_field_goal_pct("opp_"),
        "ts": box_score.true_shooting_pct(),
        "or_pct": box_score.rebound_pct("oreb", "opp_dreb"),
        "dr_pct": box_score.rebound_pct("dreb", "opp_oreb"),
        "to_pct": F.col("tov") / pace,
        "ft_rate": box_score.free_throw_rate(),
        "off_rtg": off_rtg,
        "def_rtg": def_rtg,
        "net_rtg": off_rtg - def_rtg,
    }
    return (
        build_team_games(detailed)
        .withColumn("avg_poss", box_score.pace())
        .withColumns(metrics)
    )


def build_schedule_edges(team_games: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute `games`, `wins` and any extra `aggregates` per team-season and opponent.

    Downstream joins see one edge in each direction, regardless of how often two teams met.
    """
    return team_games.groupBy(*TEAM_SHUFFLE_KEY, "opp_team_id").agg(
        F.count("*").alias("games"),
        F.sum("win").alias("wins"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
