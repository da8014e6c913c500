"""Corrections to previously reported results. Each one upserts or deletes a whole game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import Season, distinct_seasons
from hoopcast.schemas import GAME_SCHEMA, SEASON_KEY

# When a game has multiple corrections, the one that sorts last by these columns takes precedence.
PRECEDENCE_COLUMNS = ("reported_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per `game_seq`, regardless of duplicates or arrival order."""
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, "is_void", *GAME_SCHEMA)).alias(
        "change"
    )
    return corrections.groupBy("game_seq").agg(latest).select("game_seq", "change.*")


def corrected_games(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_corrections` to `results`."""
    unchanged = results.join(corrections, "game_seq", "anti")
    upserts = corrections.filter("not is_void")
    return unchanged.select("game_seq", *GAME_SCHEMA).union(
        upserts.select("game_seq", *GAME_SCHEMA)
    )


def get_affected_seasons(results: DataFrame, corrections: DataFrame) -> list[Season]:
    """Return the seasons whose games are changed by the output of `get_latest_corrections`."""
    old_seasons = results.join(corrections, "game_seq", "semi").select(*SEASON_KEY)
    return distinct_seasons(
        old_seasons.union(corrections.filter("not is_void").select(*SEASON_KEY))
    )
