"""Feature screening statistics for use before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.cells import (
    to_double_array,
    column_name_at,
    unpivot_by_position,
)
from hoopcast.distributed.running import cumulative_counts_by_value, with_count_below
from hoopcast.distributed.seasons import in_seasons, latest_seasons
from hoopcast.functions.numbers import (
    ZERO_TOLERANCE,
    correlation,
    snap_to_zero,
    mean,
    to_fixed_point,
)
from hoopcast.operators.matchups import get_feature_names, get_input_names
from hoopcast.operators.summaries import with_period
from hoopcast.schemas import SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.session import get_shuffle_partitions

STRENGTH_FEATURES = (
    "elo",
    "off_rtg",
    "def_rtg",
    "net_rtg",
    "last10_net_rtg",
    "sos_win_pct",
)
QUANTILE_METRICS = ("avg_poss", "off_rtg", "net_rtg", "efg")
QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def compute_percentiles(
    features: DataFrame, feature_names: Sequence[str] = STRENGTH_FEATURES
) -> DataFrame:
    """Compute each non-null feature value's `percentile` and `z_score` per league and season.

    `features` is read several times, so it should be materialized.
    """
    group_keys = [*SEASON_KEY, "position"]
    value = F.col("value")
    unpivoted = unpivot_by_position(
        features, feature_names, keep=TEAM_SEASON_KEY
    ).filter(value.isNotNull())
    stats = unpivoted.groupBy(*group_keys).agg(
        F.count("*").alias("peers"),
        F.avg(value).alias("centre"),
        F.stddev_pop(value).alias("sd"),
    )
    percentile = F.col("lower") / F.greatest(F.col("peers") - 1, F.lit(1))
    z_score = F.when(
        F.col("sd") >= ZERO_TOLERANCE, F.try_divide(value - F.col("centre"), "sd")
    )
    return (
        with_count_below(unpivoted, group_keys, to_fixed_point(value), "lower")
        .join(F.broadcast(stats), group_keys)
        .select(
            *TEAM_SEASON_KEY,
            column_name_at(feature_names).alias("feature"),
            value.alias("feature_value"),
            percentile.alias("percentile"),
            snap_to_zero(z_score).alias("z_score"),
        )
    )


def compute_target_correlation(matchups: DataFrame) -> DataFrame:
    """Compute each model input's null rate, class means and target correlation per league."""
    input_names = get_input_names(matchups)
    value, target = F.col("value"), F.col("target")
    aggregates = {
        "known": F.count(value),
        "missing_share": F.avg(value.isNull().cast("int")),
        "mean_if_won": mean(F.when(target == 1, value)),
        "mean_if_lost": mean(F.when(target == 0, value)),
        "correlation": correlation(value, target),
    }
    return (
        unpivot_by_position(matchups, input_names, keep=["league", "target"])
        .groupBy("league", "position")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("league", column_name_at(input_names).alias("feature"), *aggregates)
    )


def compute_correlation_matrix(features: DataFrame) -> DataFrame:
    """Compute pairwise feature correlations per league, using rows where both are non-null.

    Feature pairs are partially aggregated in the task that generates them. This is CPU-heavy for
    such a small input, so the rows are first repartitioned to the full shuffle partition count.
    """
    feature_names = sorted(get_feature_names(features))
    a, b = F.col("a"), F.col("b")
    return (
        features.repartition(
            get_shuffle_partitions(features.sparkSession), *TEAM_SEASON_KEY
        )
        .select("league", to_double_array(feature_names).alias("values"))
        .select("*", F.posexplode("values").alias("second", "b"))
        .select(
            "*", F.posexplode(F.slice("values", 1, F.col("second"))).alias("first", "a")
        )
        .groupBy("league", "first", "second")
        .agg(
            F.count(a + b).alias("team_seasons"), correlation(a, b).alias("correlation")
        )
        .select(
            "league",
            column_name_at(feature_names, "first").alias("feature_a"),
            column_name_at(feature_names, "second").alias("feature_b"),
            "team_seasons",
            "correlation",
        )
    )


def compute_drift(features: DataFrame) -> DataFrame:
    """Measure feature drift between each league's latest season and all earlier seasons.

    `max_gap` is the exact two-sample Kolmogorov-Smirnov statistic. `features` should be
    materialized.
    """
    feature_names = get_feature_names(features)
    group_keys = ["league", "position"]
    flagged = features.withColumn("is_latest", in_seasons(latest_seasons(features)))
    unpivoted = unpivot_by_position(
        flagged, feature_names, keep=["league", "is_latest"]
    )
    latest = F.when(F.col("is_latest"), F.col("value"))
    earlier = F.when(~F.col("is_latest"), F.col("value"))
    sample_stats = unpivoted.groupBy(*group_keys).agg(
        F.count(latest).alias("latest_known"),
        F.count(earlier).alias("earlier_known"),
        mean(latest).alias("latest_mean"),
        mean(earlier).alias("earlier_mean"),
    )
    non_null = unpivoted.filter("value is not null").withColumn(
        "rung", to_fixed_point(F.col("value"))
    )
    cumulative_counts = cumulative_counts_by_value(
        non_null, group_keys, "rung", latest=F.count(latest), earlier=F.count(earlier)
    )
    latest_cdf, earlier_cdf = (
        F.try_divide(F.col(f"{sample}_before") + F.col(sample), f"{sample}_known")
        for sample in ("latest", "earlier")
    )
    ks_stats = (
        cumulative_counts.join(F.broadcast(sample_stats), group_keys)
        .groupBy(*group_keys)
        .agg(snap_to_zero(F.max(F.abs(latest_cdf - earlier_cdf))).alias("max_gap"))
    )
    return sample_stats.join(ks_stats, group_keys, "left").select(
        "league",
        column_name_at(feature_names).alias("feature"),
        *sample_stats.columns[len(group_keys) :],
        "max_gap",
    )


def estimate_game_quantiles(
    games: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate game metric quantiles by league and period, with relative rank error 1/accuracy."""
    probabilities = [percent / 100 for percent in percents]
    return (
        unpivot_by_position(with_period(games), metrics, keep=["league", "period"])
        .filter("value is not null")
        .groupBy("league", "period", "position")
        .agg(
            F.count("*").alias("known"),
            F.percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "league",
            "period",
            column_name_at(metrics).alias("metric"),
            F.lit(list(percents))[F.col("index")].alias("pct"),
            "known",
            "estimate",
        )
    )
