"""Team and league season summaries.

Each uses a single partial aggregation, which limits skew: even a team with a third of all games
emits one row per map task. The median buffer stores one count per distinct margin, not every game.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.numbers import mean
from hoopcast.functions.teams import VENUES
from hoopcast.operators.teams import aggregate_by_team
from hoopcast.schemas import SEASON_KEY

RECORD_COLUMNS = ("games", "wins", "losses", "win_pct")

# Maps each profile column to the per-game column it aggregates.
PROFILE_SOURCES = {
    "avg_score": "score",
    "avg_opp_score": "opp_score",
    "avg_margin": "score_diff",
    "median_margin": "score_diff",
    "avg_poss": "avg_poss",
    "off_rtg": "off_rtg",
    "def_rtg": "def_rtg",
    "net_rtg": "net_rtg",
    "efg": "efg",
    "opp_efg": "opp_efg",
    "ts": "ts",
    "or_pct": "or_pct",
    "dr_pct": "dr_pct",
    "to_pct": "to_pct",
    "ft_rate": "ft_rate",
    "ast": "ast",
    "tov": "tov",
    "stl": "stl",
    "blk": "blk",
    "pf": "pf",
    "home_rate": "is_home",
    "away_rate": "is_away",
    "neutral_rate": "is_neutral",
    "ots": "num_ot",
}
PROFILE_COLUMNS = tuple(PROFILE_SOURCES)

ALL_SEASONS = "all"


def _metric_aggregate(name: str) -> Column:
    match name:
        case "games":
            return F.count("*")
        case "wins":
            return F.sum("win")
        case "losses":
            return F.count("*") - F.sum("win")
        case "win_pct":
            return F.sum("win") / F.count("*")
        case "last_day":
            return F.max("day_num")
        case "median_margin":
            return F.median(PROFILE_SOURCES[name])
        case _:
            return mean(PROFILE_SOURCES[name])


def summarise_seasons(games: DataFrame, *metrics: str) -> DataFrame:
    """Aggregate `metrics` per team-season from batch or streaming `compute_game_efficiency` output.

    Rates are means of per-game ratios, and each mean ignores nulls independently.
    """
    return aggregate_by_team(
        games, *(_metric_aggregate(name).alias(name) for name in metrics)
    )


def compute_venue_splits(games: DataFrame) -> DataFrame:
    """Compute team-season games, wins and net rating at home, away, neutral and unknown venues."""
    venue_filters = {name: F.col(f"is_{name}") == 1 for name in VENUES}
    venue_filters["unknown"] = ~(
        venue_filters["home"] | venue_filters["away"] | venue_filters["neutral"]
    )
    aggregates = []
    for name, at_venue in venue_filters.items():
        aggregates += [
            F.count_if(at_venue).alias(f"{name}_games"),
            F.count_if(at_venue & (F.col("win") == 1)).alias(f"{name}_wins"),
            mean(F.when(at_venue, F.col("net_rtg"))).alias(f"{name}_net_rtg"),
        ]
    return aggregate_by_team(games, *aggregates)


def with_period(df: DataFrame) -> DataFrame:
    """Explode each row into two, with `period` set to its season and to `ALL_SEASONS`."""
    periods = F.array(F.col("season").cast("string"), F.lit(ALL_SEASONS))
    return df.withColumn("period", F.explode(periods))


def compute_league_trends(games: DataFrame) -> DataFrame:
    """Compute scoring, pace and three-point, home win and overtime rates per league and period."""

    def sum_both_teams(name: str) -> Column:
        return F.col(name).cast("bigint") + F.col(f"opp_{name}")

    total_fga3 = sum_both_teams("fga3")
    total_fga = sum_both_teams("fga")
    trends = (
        with_period(games.filter(F.col("win") == 1))
        .groupBy("league", "period")
        .agg(
            F.count("*").alias("games"),
            F.avg(sum_both_teams("score")).alias("avg_points"),
            F.avg("score_diff").alias("avg_margin"),
            F.avg("avg_poss").alias("pace"),
            F.try_divide(
                F.sum(F.when(total_fga.isNotNull(), total_fga3)),
                F.sum(F.when(total_fga3.isNotNull(), total_fga)),
            ).alias("three_share"),
            F.avg(F.when(F.col("loc").isin("H", "A"), F.col("is_home"))).alias(
                "home_win_rate"
            ),
            F.avg((F.col("num_ot") > 0).cast("int")).alias("overtime_rate"),
        )
    )
    team_counts = (
        with_period(games.select(*SEASON_KEY, "team_id"))
        .groupBy("league", "period")
        .agg(F.count_distinct("team_id").alias("teams"))
    )
    leading_columns = trends.columns[:3]
    metric_columns = trends.columns[3:]
    return trends.join(team_counts, ["league", "period"]).select(
        *leading_columns, "teams", *metric_columns
    )
