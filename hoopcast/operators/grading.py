"""Evaluate published forecasts against actual tournament results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.probability import forecast_metrics
from hoopcast.operators.matchups import label_games
from hoopcast.operators.requests import parse_requests
from hoopcast.schemas import SEASON_KEY


def evaluate_forecasts(forecasts: DataFrame, tourney: DataFrame) -> DataFrame:
    """Compute coverage and metrics for `forecasts` (`matchup_id`, `pred`) per league and season.

    An id may list its teams in either order, and multiple forecasts of one matchup are averaged.
    Games without a forecast are counted but not scored.
    """
    pred = F.col("pred")
    predictions = (
        parse_requests(forecasts.select("matchup_id", "pred"))
        .filter("is_valid")
        .withColumn(
            "pred", F.when(F.col("team1") <= F.col("team2"), pred).otherwise(1 - pred)
        )
        .withColumns(
            {"team1": F.least("team1", "team2"), "team2": F.greatest("team1", "team2")}
        )
        .groupBy("team1", "team2", *SEASON_KEY)
        .agg(F.avg(pred).alias("pred"))
    )
    outcomes = (
        label_games(tourney).groupBy("team1", "team2", *SEASON_KEY, "target").count()
    )
    joined = outcomes.join(predictions, ["team1", "team2", *SEASON_KEY], "left")
    winner_prob = F.when(F.col("target") == 1, pred).otherwise(1 - pred)
    return joined.groupBy(*SEASON_KEY).agg(
        F.sum("count").alias("games"),
        F.sum(F.when(pred.isNull(), 0).otherwise(F.col("count"))).alias(
            "forecast_games"
        ),
        *forecast_metrics(winner_prob, weight=F.col("count")),
    )
