"""Data quality checks: box score validation, source reconciliation and referential integrity."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import in_seasons, distinct_seasons
from hoopcast.functions.teams import MEN, VENUES
from hoopcast.operators.games import unpivot_game_sides
from hoopcast.schemas import BOX_COLUMNS, GAME_SHUFFLE_KEY, GAME_KEY, TEAM_SEASON_KEY

# Maps each shots-made column to the attempts column that it must not exceed.
MADE_TO_ATTEMPTED = {"fgm": "fga", "fgm3": "fga3", "ftm": "fta"}


def box_score_rules() -> dict[str, Column]:
    """Return the violation condition of each validation rule. A null result is not a violation."""

    def on_either_side(
        predicate: Callable[[Callable[[str], Column]], Column],
    ) -> Column:
        return predicate(lambda name: F.col(f"w_{name}")) | predicate(
            lambda name: F.col(f"l_{name}")
        )

    def made_exceeds_attempted(stat: Callable[[str], Column]) -> Column:
        return F.greatest(
            *(
                stat(made) > stat(attempted)
                for made, attempted in MADE_TO_ATTEMPTED.items()
            )
        )

    def has_points_mismatch(stat: Callable[[str], Column]) -> Column:
        return stat("score") != 2 * stat("fgm").cast("bigint") + stat("fgm3") + stat(
            "ftm"
        )

    return {
        "same_team": F.col("w_team_id") == F.col("l_team_id"),
        "missing_score": on_either_side(lambda stat: stat("score").isNull()),
        "score_order": F.col("w_score") <= F.col("l_score"),
        "bad_venue": F.col("w_loc").isNull() | ~F.col("w_loc").isin(*VENUES.values()),
        "missing_count": F.greatest(*map(F.isnull, BOX_COLUMNS)),
        "negative_count": F.least(*BOX_COLUMNS) < 0,
        "made_over_attempted": on_either_side(made_exceeds_attempted),
        "points_mismatch": on_either_side(has_points_mismatch),
    }


def split_box_scores(detailed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split box scores into valid and invalid rows, listing violations in `broken_rules`."""
    violations = [
        F.when(condition, name) for name, condition in box_score_rules().items()
    ]
    is_valid = F.coalesce(*violations).isNull()
    broken_rules = F.array_compact(F.array(*violations))
    return detailed.filter(is_valid), detailed.filter(~is_valid).withColumn(
        "broken_rules", broken_rules
    )


def reconcile(compact: DataFrame, detailed: DataFrame) -> DataFrame:
    """Find missing, duplicate or mismatched games across both sources, in seasons with box scores.

    Each source is deduplicated to one row per game first, so duplicates cannot fan out the join.
    """

    def aggregate_by_game(results: DataFrame, source: str) -> DataFrame:
        first_record = F.min(F.struct("game_seq", "w_score", "l_score", "w_loc"))
        return results.groupBy(*GAME_SHUFFLE_KEY).agg(
            F.count("*").alias(f"{source}_rows"), first_record.alias(source)
        )

    def differs(name: str) -> Column:
        return ~F.col(f"compact.{name}").eqNullSafe(F.col(f"detailed.{name}"))

    count_columns = ["compact_rows", "detailed_rows"]
    issue = (
        F.when(F.col("detailed_rows") == 0, "only_compact")
        .when(F.col("compact_rows") == 0, "only_detailed")
        .when(differs("w_score") | differs("l_score"), "score_differs")
        .when(differs("w_loc"), "venue_differs")
        .when(F.greatest(*count_columns) > 1, "repeated")
    )
    compact_in_scope = compact.filter(in_seasons(distinct_seasons(detailed)))
    return (
        aggregate_by_game(compact_in_scope, "compact")
        .join(aggregate_by_game(detailed, "detailed"), GAME_SHUFFLE_KEY, "full")
        .fillna(0, count_columns)
        .select(*GAME_KEY, *count_columns, issue.alias("issue"))
        .filter("issue is not null")
    )


def find_unknown_teams(
    teams: DataFrame, results: dict[str, DataFrame], rankings: dict[str, DataFrame]
) -> DataFrame:
    """Find the team ids in each named source that are missing from `teams` for that league."""
    sources = {name: unpivot_game_sides(df) for name, df in results.items()}
    sources |= {
        name: df.withColumn("league", F.lit(MEN)) for name, df in rankings.items()
    }
    references = (
        df.select(F.lit(name).alias("source"), *TEAM_SEASON_KEY)
        for name, df in sources.items()
    )
    referenced_teams = (
        reduce(DataFrame.union, references)
        .groupBy("source", "league", "team_id")
        .agg(
            F.count("*").alias("mentions"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    # An anti join would be pushed below the aggregate, where rows can be heavily skewed by team.
    known_teams = teams.select("league", "team_id", F.lit(True).alias("is_registered"))
    joined = referenced_teams.join(known_teams, ["league", "team_id"], "left")
    return joined.filter("is_registered is null").select(*referenced_teams.columns)
