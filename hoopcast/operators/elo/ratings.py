"""Elo as DataFrame transformations: per game, per season and across seasons."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import (
    Season,
    repartition_by_season,
    in_seasons,
    oversized_seasons,
    route_by_size,
    distinct_seasons,
)
from hoopcast.functions.probability import elo_win_probability
from hoopcast.functions.teams import venue_sign
from hoopcast.operators.elo.blocks import rate_games_in_blocks, final_ratings_in_blocks
from hoopcast.operators.elo.fold import (
    GAME_COLUMNS,
    OUTCOME_COLUMNS,
    stream_games,
    stream_ratings,
)
from hoopcast.operators.games import unpivot_game_sides, victory_margin
from hoopcast.schemas import SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize
from hoopcast.session import create_empty_df

RATINGS_SCHEMA = "league string, season int, team_id bigint, elo double"


@dataclass(frozen=True)
class EloSettings:
    """Elo parameters: K-factor, initial rating and home advantage in rating points."""

    k: float = 20
    start: float = 1500.0
    home_advantage: float = 70


def rate_games(
    results: DataFrame,
    settings: EloSettings = EloSettings(),
    initial_ratings: DataFrame | None = None,
) -> DataFrame:
    """Return both teams' pre-game and post-game ratings for every game that has both scores.

    `expected` is the winner's pre-game win probability, and `home_edge` is the venue adjustment to
    its rating lead. `initial_ratings` optionally sets `start_elo` for some rated team-seasons.
    """
    games = _prepare_scored_games(
        results, SEASON_KEY, F.lit(settings.k), F.lit(settings.home_advantage)
    )
    return _rate_seasons(
        games, (), float(settings.start), oversized_seasons(results), initial_ratings
    )


def rate_games_under(
    results: DataFrame,
    k_factors: Sequence[int],
    home_advantages: Sequence[int],
    start: float = EloSettings.start,
) -> DataFrame:
    """Compute `rate_games` for every combination of `k` and `home_advantage` in a single job."""
    variants = results.withColumn("k", F.explode(F.lit(list(k_factors)))).withColumn(
        "home_advantage", F.explode(F.lit(list(home_advantages)))
    )
    param_cols = ("k", "home_advantage")
    games = _prepare_scored_games(
        variants, [*SEASON_KEY, *param_cols], F.col("k"), F.col("home_advantage")
    )
    return _rate_seasons(games, param_cols, float(start), oversized_seasons(results))


def final_ratings(
    results: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Return each team-season's `elo` after its last game that has both scores."""
    return _compute_final_ratings(results, settings, oversized_seasons(results))


def carried_ratings(
    results: DataFrame, settings: EloSettings = EloSettings(), carryover: float = 0.75
) -> DataFrame:
    """Return each team-season's `start_elo` and `elo`, carrying ratings over between seasons.

    A team retains the fraction `carryover` of its difference from the starting rating, regardless
    of how many seasons it missed. Years are rated sequentially, each in a separate job.
    """
    team_window = Window.partitionBy("team_id", "league").orderBy("season")
    team_seasons = materialize(
        _get_rated_teams(results).withColumn("prior", F.lag("season").over(team_window))
    )
    oversized = oversized_seasons(results)

    def regress_to_mean(rating: Column) -> Column:
        regressed = settings.start + carryover * (rating - settings.start)
        return F.coalesce(regressed, F.lit(float(settings.start))).alias("start_elo")

    rated = create_empty_df(results.sparkSession, RATINGS_SCHEMA)
    for year in sorted({year for _, year in distinct_seasons(team_seasons)}):
        year_filter = F.col("season") == year
        history = rated.withColumnRenamed("season", "prior")
        returning_teams = team_seasons.filter(year_filter).join(
            history, ["team_id", "prior", "league"]
        )
        initial_ratings = returning_teams.select(
            *TEAM_SEASON_KEY, regress_to_mean(F.col("elo"))
        )
        year_oversized = [season for season in oversized if season[1] == year]
        year_ratings = _compute_final_ratings(
            results.filter(year_filter), settings, year_oversized, initial_ratings
        )
        rated = rated.union(materialize(year_ratings))
    return rated.select(
        *TEAM_SEASON_KEY, regress_to_mean(F.lag("elo").over(team_window)), "elo"
    )


def _get_rated_teams(results: DataFrame) -> DataFrame:
    scored = results.filter(victory_margin().isNotNull())
    return unpivot_game_sides(scored).select(*TEAM_SEASON_KEY).distinct()


def _prepare_scored_games(
    results: DataFrame, keys: Sequence[str], k: Column, home_advantage: Column
) -> DataFrame:
    """Filter to games with both scores and precompute the terms that do not depend on ratings."""
    margin = victory_margin()
    terms = {
        "margin": margin,
        "home_edge": (home_advantage * venue_sign(F.col("w_loc"))).cast("double"),
        "stake": k * F.log(F.abs(margin) + 1.0),
    }
    scored = results.filter(F.col("w_score").isNotNull() & F.col("l_score").isNotNull())
    return scored.withColumns(terms).select(*keys, *GAME_COLUMNS, "stake")


def _rate_seasons(
    games: DataFrame,
    param_cols: Sequence[str],
    start: float,
    oversized: list[Season],
    initial_ratings: DataFrame | None = None,
) -> DataFrame:
    """Rate each season separately for every combination of values in `param_cols`."""
    keys = [*SEASON_KEY, *param_cols]
    outcomes = (F.lit(None).cast("double").alias(name) for name in OUTCOME_COLUMNS)
    schema = games.select(*keys, *GAME_COLUMNS, *outcomes).schema.toDDL()
    initial_ratings = _to_rating_refs(initial_ratings)
    rate_partition = partial(stream_games, keys, start)
    rated = route_by_size(
        games,
        oversized,
        lambda df: _sort_in_play_order(
            df, param_cols, initial_ratings, oversized
        ).mapInArrow(rate_partition, schema),
        lambda df: rate_games_in_blocks(df, keys, start, initial_ratings, schema),
    )
    w_before, l_before, shift = map(F.col, OUTCOME_COLUMNS)
    is_same_team = F.col("w_team_id") == F.col("l_team_id")
    return rated.withColumns(
        {
            "expected": elo_win_probability(w_before + F.col("home_edge") - l_before),
            "w_after": F.when(is_same_team, l_before - shift).otherwise(
                w_before + shift
            ),
            "l_after": l_before - shift,
        }
    ).drop("shift")


def _compute_final_ratings(
    results: DataFrame,
    settings: EloSettings,
    oversized: list[Season],
    initial_ratings: DataFrame | None = None,
) -> DataFrame:
    """Compute final ratings. `initial_ratings` may set `start_elo` for some rated team-seasons."""
    keys = list(SEASON_KEY)
    start = float(settings.start)
    games = _prepare_scored_games(
        results, keys, F.lit(settings.k), F.lit(settings.home_advantage)
    )
    initial_ratings = _to_rating_refs(initial_ratings)

    def rate_by_season(df: DataFrame) -> DataFrame:
        ordered = _sort_in_play_order(df, (), initial_ratings, oversized)
        return ordered.mapInArrow(partial(stream_ratings, keys, start), RATINGS_SCHEMA)

    return route_by_size(
        games,
        oversized,
        rate_by_season,
        lambda df: final_ratings_in_blocks(df, keys, start, initial_ratings),
    )


def _to_rating_refs(initial_ratings: DataFrame | None) -> DataFrame | None:
    if initial_ratings is None:
        return None
    return initial_ratings.select(*TEAM_SEASON_KEY, "start_elo").toDF(
        *SEASON_KEY, "ref", "rating"
    )


def _sort_in_play_order(
    games: DataFrame,
    param_cols: Sequence[str],
    initial_ratings: DataFrame | None,
    oversized: list[Season],
) -> DataFrame:
    """Sort each season's rows with initial ratings first, then games in chronological order.

    The sort runs in Spark so that it can spill to disk.
    """
    df = games.withColumn("opening", F.lit(None).cast("double"))
    if initial_ratings is not None:
        small_season_ratings = initial_ratings.filter(
            ~in_seasons(oversized) & F.col("rating").isNotNull()
        )
        initial_rows = small_season_ratings.selectExpr(
            *SEASON_KEY, "ref as w_team_id", "rating as opening"
        )
        df = df.unionByName(initial_rows, allowMissingColumns=True)
    order_cols = (
        "season",
        "league",
        *param_cols,
        F.asc_nulls_first("day_num"),
        "game_seq",
    )
    return (
        repartition_by_season(df, *param_cols)
        .drop("task")
        .sortWithinPartitions(*order_cols)
    )
