"""Jobs that load CSV input and keep the stored results, ratings and features up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import distinct_seasons
from hoopcast.operators.corrections import (
    corrected_games,
    get_latest_corrections,
    get_affected_seasons,
)
from hoopcast.operators.elo import final_ratings
from hoopcast.operators.features import FEATURES, SOURCE_TABLES, team_features
from hoopcast.operators.games import unpivot_game_sides
from hoopcast.plans.ingest.refresh import refresh_features, restate_ratings
from hoopcast.schemas import TEAM_SHUFFLE_KEY, GAME_SCHEMA, SEASON_KEY, TEAM_SEASON_KEY
from hoopcast.scratch import materialize, new_output_dir, spool, create_temp_dir
from hoopcast.session import run_concurrently
from hoopcast.sources.parquet import write_table, initialise_season_partitions
from hoopcast.sources.result_files import (
    LINE_KEY,
    get_accepted_games,
    parse_lines,
    get_rejected_lines,
)
from hoopcast.sources.results_store import ResultsStore
from hoopcast.sources.tables import read_table, read_tables


def parse_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse result files into games, quarantining invalid lines with a rejection reason."""
    lines = spool(parse_lines(read_table(spark, data_dir, "result_files")), "lines")
    write_table(
        get_rejected_lines(lines),
        out_dir or new_output_dir(spark, "result-files"),
        "quarantine",
    )
    return get_accepted_games(lines)


def backfill_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill archived games missing from the results store and return a per-season summary."""
    store_dir = store_dir or new_output_dir(spark, "store")
    store = ResultsStore(spark, f"{store_dir}/results")
    _, archived_games = run_concurrently(
        spark,
        lambda: store.start_with(read_table(spark, data_dir, "compact_results")),
        lambda: parse_result_files(spark, data_dir, store_dir),
    )
    store.add_archive(archived_games)
    stored_games = store.games()
    season_totals = (
        unpivot_game_sides(stored_games)
        .groupBy(*SEASON_KEY)
        .agg(
            F.sum("win").alias("games"),
            F.count_distinct("team_id").alias("teams"),
            F.zeroifnull(F.sum("score")).alias("points"),
        )
    )
    backfill_counts = (
        archived_games.join(
            stored_games.select(*LINE_KEY, "game_seq"), list(LINE_KEY), "left"
        )
        .groupBy(*SEASON_KEY)
        .agg(
            F.count("game_seq").alias("added"),
            F.count_if(F.isnull("game_seq")).alias("skipped"),
        )
    )
    return (
        season_totals.join(backfill_counts, list(SEASON_KEY), "left")
        .fillna(0, ["added", "skipped"])
        .select(*SEASON_KEY, "games", "added", "skipped", "teams", "points")
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the results store and return each game with its change status."""
    store = ResultsStore(
        spark, f"{store_dir or new_output_dir(spark, 'store')}/results"
    )
    store.start_with(read_table(spark, data_dir, "compact_results"))
    store.apply(read_table(spark, data_dir, "result_corrections"))
    change_status = (
        F.when(F.isnull("correction_id"), "unchanged")
        .when(F.col("origin") == "correction", "added")
        .otherwise("replaced")
    )
    return store.games().select(
        "game_seq", *GAME_SCHEMA, change_status.alias("state"), "correction_id"
    )


def elo_after_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute stored ratings for seasons affected by corrections and return old and new values.

    A new store is initialised with ratings from the uncorrected results. That initial snapshot is
    kept alongside the current version, so reruns return the same ratings.
    """
    store_dir = store_dir or new_output_dir(spark, "store")
    path = f"{store_dir}/ratings"
    results, corrections = read_tables(
        spark, data_dir, "compact_results", "result_corrections"
    )
    latest_corrections = materialize(get_latest_corrections(corrections))
    initial_ratings = initialise_season_partitions(
        final_ratings(results), f"{store_dir}/first_ratings"
    )
    initialise_season_partitions(initial_ratings, path)
    updated_ratings = restate_ratings(
        path,
        get_affected_seasons(results, latest_corrections),
        corrected_games(results, latest_corrections),
    ).filter("elo is not null")
    comparison = initial_ratings.withColumnRenamed("elo", "elo_before").join(
        updated_ratings, TEAM_SHUFFLE_KEY, "full"
    )
    return comparison.select(
        *TEAM_SEASON_KEY, "elo_before", F.col("elo").alias("elo_after")
    )


def refresh_feature_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    built_at: str = "2025-02-01 00:00:00",
) -> DataFrame:
    """Incrementally refresh the stored features with results reported since `built_at`.

    A new store is initialised with the features as of that time. Returns the refreshed table with
    each row's game count from that initial snapshot, which is kept for reruns.
    """
    store_dir = store_dir or new_output_dir(spark, "store")
    path = f"{store_dir}/features"
    detailed, compact, rankings = read_tables(spark, data_dir, *SOURCE_TABLES)
    is_new = F.col("reported_at") >= F.lit(built_at).cast("timestamp_ntz")
    is_existing = F.isnull("reported_at") | ~is_new
    stored_features = initialise_season_partitions(
        team_features(
            detailed.filter(is_existing), compact.filter(is_existing), rankings
        ),
        path,
    )
    game_counts = stored_features.select(
        *TEAM_SEASON_KEY, F.col("games").alias("games_before")
    )
    initial_counts = initialise_season_partitions(
        game_counts, f"{store_dir}/first_games"
    )
    affected_seasons = (
        detailed.filter(is_new)
        .select(*SEASON_KEY)
        .union(compact.filter(is_new).select(*SEASON_KEY))
    )
    refreshed = refresh_features(
        path, distinct_seasons(affected_seasons), detailed, compact, rankings
    )
    return refreshed.join(initial_counts, TEAM_SHUFFLE_KEY, "left").select(
        *TEAM_SEASON_KEY, F.zeroifnull("games_before").alias("games_before"), *FEATURES
    )
