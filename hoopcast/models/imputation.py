"""Median imputation for missing feature values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.medians import column_medians
from hoopcast.operators.matchups import Holdout, get_input_names


def medians_by_fit(matchups: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Compute exact feature medians per league for the "validation" and "final" fits."""
    fit_names = F.when(holdout.contains(), F.lit(["final"])).otherwise(
        F.lit(["validation", "final"])
    )
    matchups_by_fit = matchups.withColumn("fit", F.explode(fit_names))
    medians = column_medians(
        matchups_by_fit, get_input_names(matchups), by=["league", "fit"]
    )
    return medians.withColumn("dropped", F.col("known") == 0)


def impute(matchups: DataFrame) -> DataFrame:
    """Fill null features in materialized `matchups` with per-league medians, as in the final fit.

    A feature that is entirely null in a league stays null, and that league's model omits it.
    """
    feature_names = get_input_names(matchups)
    median_entries = F.collect_list(F.struct("feature", "median"))
    fill_values = (
        column_medians(matchups, feature_names, by=["league"])
        .groupBy("league")
        .agg(F.map_from_entries(median_entries).alias("fills"))
        .selectExpr(
            "league", *(f"fills['{name}'] as `fill_{name}`" for name in feature_names)
        )
    )
    impute_exprs = {
        name: f"coalesce(double(`{name}`), `fill_{name}`) as `{name}`"
        for name in feature_names
    }
    return matchups.join(F.broadcast(fill_values), "league").selectExpr(
        *(impute_exprs.get(name, name) for name in matchups.columns)
    )
