"""Season calendar helpers: game dates and weekly checkpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7

# The last day before the tournaments, and therefore the final checkpoint and ranking release.
SELECTION_DAY = 133


def game_date(season: Column, day_num: Column) -> Column:
    """Convert `day_num` to a date. Day 0 is 1 November of the year before the season ends."""
    return F.date_add(F.make_date(season - 1, F.lit(11), F.lit(1)), day_num)


def weekly_spans(
    df: DataFrame, keys: Sequence[str], day_col: str, latest_agg: Column
) -> DataFrame:
    """Return each key's values with their inclusive checkpoint range, `since` to `until`.

    `latest_agg` is an aggregate that selects the effective value from one week's rows. That value
    is carried forward until the key's next week with data, so the window sees one row per week.
    """
    checkpoint = (
        F.greatest(F.ceil(F.col(day_col) / DAYS_PER_WEEK), F.lit(1)) * DAYS_PER_WEEK
    ).cast("int")
    weekly = (
        df.filter(F.col(day_col) <= SELECTION_DAY)
        .groupBy(*keys, checkpoint.alias("since"))
        .agg(latest_agg)
    )
    next_since = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return weekly.withColumn(
        "until", F.coalesce(next_since - DAYS_PER_WEEK, F.lit(SELECTION_DAY))
    )


def explode_checkpoints(spans: DataFrame) -> DataFrame:
    """Explode each `weekly_spans` row into one row per `checkpoint_day` in its range."""
    days = F.explode(F.sequence("since", "until", F.lit(DAYS_PER_WEEK)))
    return spans.withColumn("checkpoint_day", days).drop("since", "until")
