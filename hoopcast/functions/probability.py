"""Win probabilities and forecast evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopcast.functions.numbers import clip, weighted_mean

# Minimum and maximum probability allowed in a published forecast.
FORECAST_BOUNDS = (0.02, 0.98)

# The Elo rating difference that corresponds to 10:1 odds of winning.
ELO_SCALE = 400.0


def elo_win_probability(elo_diff: Column) -> Column:
    """Convert an Elo rating difference to a win probability."""
    return 1 / (1 + F.pow(10.0, -elo_diff / ELO_SCALE))


def logistic(log_odds: Column) -> Column:
    """Convert natural log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clip_forecast(
    prob: Column, bounds: tuple[float, float] = FORECAST_BOUNDS
) -> Column:
    """Clip a probability to `bounds` to limit the loss from an overconfident prediction."""
    return clip(prob, *bounds)


def brier_score(prob: Column, outcome: Column) -> Column:
    """Aggregate: the mean squared error of probabilities against binary (0/1) outcomes."""
    return F.avg((prob - outcome) * (prob - outcome))


def forecast_metrics(winner_prob: Column, weight: Column | int = 1) -> list[Column]:
    """Aggregates: `brier` and `log_loss` of the probabilities predicted for the actual winners."""
    losses = {"brier": (1 - winner_prob) ** 2, "log_loss": -F.log(winner_prob)}
    return [
        weighted_mean(loss, F.lit(weight)).alias(name) for name, loss in losses.items()
    ]
