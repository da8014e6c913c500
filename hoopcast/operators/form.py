"""Recent team performance: last games, rolling form and streaks.

A team's games are ordered by day. Within a day wins come before losses, then lower `game_seq`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopcast.distributed.running import with_running_totals
from hoopcast.functions.numbers import snap_to_zero, floor_div, mean
from hoopcast.operators.teams import aggregate_by_team
from hoopcast.schemas import TEAM_SHUFFLE_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize
from hoopcast.session import get_max_rows_per_window

FORM_LENGTH = 10

# Maps each form column to the per-game column that it averages.
RECENT_SOURCES = {
    "last10_win_pct": "win",
    "last10_margin": "score_diff",
    "last10_off_rtg": "off_rtg",
    "last10_def_rtg": "def_rtg",
    "last10_net_rtg": "net_rtg",
}
ROLLING_SOURCES = {
    "form_win_pct": "win",
    "form_margin": "score_diff",
    "form_net_rtg": "net_rtg",
}

# Caps the skewed keys collected. Any team-season beyond the cap has under 1/10,000 of the rows.
MAX_SKEWED_TEAMS = 10_000


def get_last_games(games: DataFrame, num_games: int = FORM_LENGTH) -> DataFrame:
    """Return the last `num_games` games of each team-season, with `recency` 1 for the latest.

    Spark also applies the limit before the shuffle, so each map task sends at most `num_games`
    rows per team.
    """
    recency_window = Window.partitionBy(*TEAM_SHUFFLE_KEY).orderBy(
        F.desc("day_num"), "win", F.desc("game_seq")
    )
    numbered = games.withColumn("recency", F.row_number().over(recency_window))
    return numbered.filter(F.col("recency") <= num_games)


def form_aggregates() -> list[Column]:
    """Return aggregates over `get_last_games`: game count, day range and metric means."""
    return [
        F.count("*").alias("games_used"),
        F.min("day_num").alias("from_day"),
        F.max("day_num").alias("to_day"),
        *(mean(source).alias(name) for name, source in RECENT_SOURCES.items()),
    ]


def compute_recent_form(games: DataFrame, num_games: int = FORM_LENGTH) -> DataFrame:
    """Compute `form_aggregates` per team-season from the output of `compute_game_efficiency`."""
    return aggregate_by_team(get_last_games(games, num_games), *form_aggregates())


def rolling_form(games: DataFrame, num_games: int = FORM_LENGTH) -> DataFrame:
    """Compute each row's `game_no` and rolling means over the team's last `num_games` games.

    `games` is the output of `compute_game_efficiency`. Most team-seasons fit in one window
    partition. Skewed ones are numbered in chunks, then split into blocks that overlap enough to
    cover the window frame.
    """
    spark = games.sparkSession
    max_rows = max(get_max_rows_per_window(spark), num_games)
    df = games.select(
        *TEAM_SEASON_KEY, "day_num", "game_seq", *ROLLING_SOURCES.values()
    )
    df = df.withColumn("loss", 1 - F.col("win"))
    skewed_counts = (
        df.groupBy(*TEAM_SHUFFLE_KEY).count().filter(F.col("count") > max_rows)
    )
    top_keys = (
        skewed_counts.orderBy(F.desc("count"))
        .limit(MAX_SKEWED_TEAMS)
        .drop("count")
        .toArrow()
    )
    if not top_keys.num_rows:
        return _compute_form_unblocked(df, num_games)
    skewed_keys = F.broadcast(spark.createDataFrame(top_keys))
    unskewed_form = _compute_form_unblocked(
        df.join(skewed_keys, TEAM_SHUFFLE_KEY, "anti"), num_games
    )
    return unskewed_form.union(
        _compute_form_in_blocks(
            df.join(skewed_keys, TEAM_SHUFFLE_KEY, "semi"), num_games, max_rows
        )
    )


def _game_order_window(*block: str) -> WindowSpec:
    return Window.partitionBy(*TEAM_SHUFFLE_KEY, *block).orderBy(
        "day_num", "loss", "game_seq"
    )


def _compute_rolling_means(df: DataFrame, num_games: int, *block: str) -> DataFrame:
    window = _game_order_window(*block).rowsBetween(1 - num_games, 0)
    means = (
        snap_to_zero(F.avg(source).over(window)).alias(name)
        for name, source in ROLLING_SOURCES.items()
    )
    return df.select("game_seq", "win", *TEAM_SEASON_KEY, "game_no", *means, *block)


def _compute_form_unblocked(df: DataFrame, num_games: int) -> DataFrame:
    game_no = F.row_number().over(_game_order_window()).cast("bigint")
    return _compute_rolling_means(df.withColumn("game_no", game_no), num_games)


def _compute_form_in_blocks(
    df: DataFrame, num_games: int, block_size: int
) -> DataFrame:
    chunked = df.withColumns(
        {"chunk": floor_div(F.col("game_seq"), block_size), "games": F.lit(1)}
    )
    numbered = with_running_totals(
        materialize(chunked),
        TEAM_SEASON_KEY,
        ["day_num", "loss", "chunk"],
        ["game_seq"],
        ["games"],
    )
    position = F.col("games_before")
    primary_block = floor_div(position, block_size)
    target_blocks = F.sequence(
        primary_block, floor_div(position + num_games - 1, block_size)
    )
    replicated = numbered.withColumn("game_no", position + 1).withColumn(
        "block", F.explode(target_blocks)
    )
    is_primary_block = F.col("block") == floor_div(F.col("game_no") - 1, block_size)
    return (
        _compute_rolling_means(replicated, num_games, "block")
        .filter(is_primary_block)
        .drop("block")
    )


def compute_win_streaks(team_games: DataFrame) -> DataFrame:
    """Compute each team-season's longest win streak, longest loss streak and final streak.

    A day's wins are adjacent and so are its losses. Pre-aggregating them limits the window to two
    rows per day, regardless of how many games a team has.
    """
    daily_counts = team_games.groupBy(*TEAM_SHUFFLE_KEY, "day_num", "win").agg(
        F.count("*").alias("games")
    )
    running_window = Window.partitionBy(*TEAM_SHUFFLE_KEY).orderBy(
        "day_num", F.desc("win")
    )
    is_win = F.col("win") == 1
    played = F.sum("games").over(running_window)
    wins = F.sum(F.col("games") * F.col("win")).over(running_window)
    # Gaps and islands: the running count of the opposite result is constant within a streak.
    streaks = (
        daily_counts.withColumns(
            {"played": played, "streak": F.when(is_win, played - wins).otherwise(wins)}
        )
        .groupBy(*TEAM_SHUFFLE_KEY, "win", "streak")
        .agg(
            F.sum("games").alias("length"),
            F.min("day_num").alias("start_day"),
            F.max("played").alias("last_game"),
        )
    )
    length = F.col("length")
    longest_first = F.struct((-length).alias("shortness"), "start_day")
    return aggregate_by_team(
        streaks,
        F.max(F.when(is_win, length).otherwise(0)).alias("longest_win_streak"),
        F.max(F.when(is_win, 0).otherwise(length)).alias("longest_loss_streak"),
        F.min(F.when(is_win, longest_first))["start_day"].alias("best_start_day"),
        F.max_by(F.when(is_win, length).otherwise(-length), "last_game").alias(
            "closing_streak"
        ),
    )
