"""Published rankings of men's teams: their consensus, accuracy, agreement and coverage.

Ranks are bounded by circuit size, so the aggregation buffer for a median over ranks stays small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.lookup import join_team
from hoopcast.functions.numbers import correlation
from hoopcast.functions.teams import MEN, circuit_of
from hoopcast.operators.calendar import SELECTION_DAY, explode_checkpoints, weekly_spans
from hoopcast.operators.teams import move_key_columns_first

RANKED_TEAM_KEY = ("team_id", "season")
SYSTEM_RANK_KEY = (*RANKED_TEAM_KEY, "system_name")

# Sketches keep 2^14 hashes: exact up to that many teams, with a standard error of 0.8% beyond.
SKETCH_BITS = 14


def drop_null_ranks(rankings: DataFrame) -> DataFrame:
    """Drop rows with a null `ordinal_rank`."""
    return rankings.filter(F.col("ordinal_rank").isNotNull())


def latest_rank() -> Column:
    """Return an aggregate for the latest `ordinal_rank`, breaking ties by best rank."""
    newest_first = F.struct(-F.col("ranking_day_num").cast("bigint"), "ordinal_rank")
    return F.min(newest_first)["ordinal_rank"].alias("ordinal_rank")


def consensus_aggregates(count_alias: str) -> list[Column]:
    """Return aggregates for the count, mean and exact median of the ranks."""
    return [
        F.count("ordinal_rank").alias(count_alias),
        F.avg("ordinal_rank").alias("mean_rank"),
        F.median("ordinal_rank").alias("median_rank"),
    ]


def consensus(rankings: DataFrame, day: int = SELECTION_DAY) -> DataFrame:
    """Compute each team's consensus over all ranks published on exactly `day`."""
    snapshot = rankings.filter(F.col("ranking_day_num") == day)
    return move_key_columns_first(
        snapshot.groupBy(*RANKED_TEAM_KEY).agg(*consensus_aggregates("ranks"))
    )


def compute_weekly_consensus(rankings: DataFrame) -> DataFrame:
    """Compute each team's consensus at every checkpoint, using its latest rank from each system."""
    spans = weekly_spans(
        drop_null_ranks(rankings), SYSTEM_RANK_KEY, "ranking_day_num", latest_rank()
    )
    # Repartition before exploding to shuffle less: a team has at most one span per system and week.
    checkpoint_ranks = explode_checkpoints(spans.repartition(*RANKED_TEAM_KEY))
    weekly = checkpoint_ranks.groupBy(*RANKED_TEAM_KEY, "checkpoint_day").agg(
        *consensus_aggregates("systems"),
        F.min("ordinal_rank").alias("best_rank"),
        F.max("ordinal_rank").alias("worst_rank"),
    )
    return move_key_columns_first(weekly)


def compute_system_accuracy(rankings: DataFrame, results: DataFrame) -> DataFrame:
    """Compute how often each system's better-ranked team won, using its latest pregame ranks.

    Each rank gets a validity interval, which turns the as-of lookup into an equi-join on the team.
    Only games within a circuit count, since ranks are not comparable across circuits.
    """
    daily_ranks = (
        drop_null_ranks(rankings)
        .groupBy(*SYSTEM_RANK_KEY, F.col("ranking_day_num").alias("published"))
        .agg(F.min("ordinal_rank").alias("rank"))
    )
    window = Window.partitionBy(*SYSTEM_RANK_KEY).orderBy("published")
    spans = daily_ranks.withColumn("replaced", F.lead("published").over(window))

    def is_current(side: str) -> Column:
        day = F.col("day_num")
        return (F.col(f"{side}_published") < day) & (
            day <= F.coalesce(f"{side}_replaced", day)
        )

    games = (
        results.filter(F.col("league") == MEN)
        .filter(circuit_of(F.col("w_team_id")) == circuit_of(F.col("l_team_id")))
        .groupBy("season", "day_num", "w_team_id", "l_team_id")
        .agg(F.count("*").alias("reports"))
    )
    winner_ranks = join_team(
        games, spans, "w_team_id", "l_team_id", "w_", ["season"], "inner"
    )
    winner_ranks = winner_ranks.filter(is_current("w")).withColumnRenamed(
        "w_system_name", "system_name"
    )
    system_key = ["season", "system_name"]
    game_ranks = join_team(
        winner_ranks, spans, "l_team_id", "w_team_id", "l_", system_key, "inner"
    )
    predictions = game_ranks.filter(
        is_current("l") & (F.col("w_rank") != F.col("l_rank"))
    )
    correct = F.sum(
        F.when(F.col("w_rank") < F.col("l_rank"), F.col("reports")).otherwise(0)
    )
    return predictions.groupBy(*system_key).agg(
        F.sum("reports").alias("games"),
        correct.alias("correct"),
        (correct / F.sum("reports")).alias("accuracy"),
    )


def compute_system_agreement(
    rankings: DataFrame, day: int = SELECTION_DAY, min_teams: int = 10
) -> DataFrame:
    """Compute the mean rank gap and correlation of system pairs sharing at least `min_teams` teams.

    Ranks are first deduplicated to one per team and system, so the work per team is bounded by the
    number of systems. The joined pairs are aggregated map-side and never shuffled.
    """
    ranks = (
        drop_null_ranks(rankings)
        .filter(F.col("ranking_day_num") == day)
        .groupBy(*SYSTEM_RANK_KEY)
        .agg(F.min("ordinal_rank").cast("double"))
    )
    rank_pairs = ranks.toDF(*RANKED_TEAM_KEY, "system_a", "a").join(
        ranks.toDF(*RANKED_TEAM_KEY, "system_b", "b"), list(RANKED_TEAM_KEY)
    )
    return (
        rank_pairs.filter(F.col("system_a") < F.col("system_b"))
        .groupBy("season", "system_a", "system_b")
        .agg(
            F.count("*").alias("teams"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_gap"),
            correlation(F.col("a"), F.col("b")).alias("correlation"),
        )
        .filter(F.col("teams") >= min_teams)
    )


def coverage_sketches(rankings: DataFrame) -> DataFrame:
    """Compute `rank_rows` and a mergeable theta sketch of ranked teams per system and season."""
    return (
        drop_null_ranks(rankings)
        .groupBy("system_name", "season")
        .agg(
            F.count("*").alias("rank_rows"),
            F.theta_sketch_agg("team_id", SKETCH_BITS).alias("teams"),
        )
    )


def estimate_coverage(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Merge `coverage_sketches` rows from any seasons to estimate distinct teams per group."""
    merged = F.theta_union_agg("teams", SKETCH_BITS)
    return sketches.groupBy(*group_columns).agg(
        F.sum("rank_rows").alias("rank_rows"),
        F.theta_sketch_estimate(merged).alias("approx_teams"),
    )
