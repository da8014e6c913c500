"""Tests that table writes are incremental, idempotent and recoverable after interruption."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from hoopcast.operators.elo import final_ratings
from hoopcast.operators.features import SOURCE_TABLES, team_features
from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.ingest.queries import (
    apply_corrections,
    backfill_archive,
    elo_after_corrections,
    refresh_feature_store,
)
from hoopcast.plans.ingest.refresh import refresh_features, restate_ratings
from hoopcast.schemas import GAME_KEY
from hoopcast.scratch import SHARED_DIR_CONF, new_output_dir, get_shared_dir
from hoopcast.session import create_small_df
from hoopcast.sources.parquet import (
    AppendTable,
    KeyedTable,
    write_table,
    overwrite_season_partitions,
)
from hoopcast.sources.results_store import ResultsStore
from hoopcast.sources.tables import read_tables
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_by_key,
    make_game,
    read_rows,
    run_sql,
    table,
    write_tables,
)


def list_data_files(directory: Path) -> set[Path]:
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}


def test_backfill_adds_each_missing_game_once(spark, awkward_dir, tmp_path):
    stored_rows = read_rows(awkward_dir, "compact_results")
    seen_keys = {tuple(row[name] for name in GAME_KEY) for row in stored_rows}
    added, skipped = Counter(), Counter()
    for file in sorted(
        read_rows(awkward_dir, "result_files"), key=lambda file: file["file_name"]
    ):
        for row in brute_force.parse_file(file["file_name"], file["csv_text"])[0]:
            key = tuple(row[name] for name in GAME_KEY)
            if key in seen_keys:
                skipped[key[:2]] += 1
            else:
                added[key[:2]] += 1
                seen_keys.add(key)
                stored_rows.append(row | {"game_seq": 0})
    expected = {
        (
            *season,
            len(games),
            added[season],
            skipped[season],
            len({row[f"{side}_team_id"] for row in games for side in "wl"}),
            sum(row[f"{side}_score"] or 0 for row in games for side in "wl"),
        )
        for season, games in brute_force.group_by_season(stored_rows).items()
    }

    def run_backfill() -> set[tuple]:
        return set(
            map(tuple, backfill_archive(spark, awkward_dir, str(tmp_path)).collect())
        )

    assert run_backfill() == expected
    files = list_data_files(tmp_path / "results")
    assert {path.parts[2] for path in files if path.parts[0] == "version=1"} == {
        "season=2015"
    }
    assert run_backfill() == expected
    assert files == list_data_files(tmp_path / "results")
    assert not (tmp_path / "results" / "version=2").exists()


def test_backfill_and_corrections_are_order_independent(spark, medium_dir, tmp_path):
    dir_a = str(tmp_path / "one")
    dir_b = str(tmp_path / "other")
    backfilled_count = sum(
        row.added for row in backfill_archive(spark, medium_dir, dir_a).collect()
    )
    corrected = apply_corrections(spark, medium_dir, dir_b).toArrow()
    assert backfilled_count and "added" in corrected["state"].to_pylist()
    combined = apply_corrections(spark, medium_dir, dir_a)
    assert_same_table(combined.filter("season > 2015"), corrected)
    assert (
        combined.filter("season = 2015 and state = 'unchanged'").count()
        == backfilled_count
    )
    backfill_archive(spark, medium_dir, dir_b)
    assert_same_table(
        *(ResultsStore(spark, f"{path}/results").games() for path in (dir_a, dir_b))
    )


def test_corrections_handle_out_of_order_batches_and_interrupted_write(
    spark, awkward_dir, tmp_path
):
    results, corrections = read_tables(
        spark, awkward_dir, "compact_results", "result_corrections"
    )
    store = ResultsStore(spark, str(tmp_path / "results"))
    store.start_with(results)
    store.apply(corrections.filter("correction_id > 60"))
    store.apply(corrections.filter("correction_id < 30"))
    (tmp_path / "results" / "version=2" / "_SUCCESS").unlink()
    expected = run_sql(build_sql_definition("apply_corrections"), awkward_dir)
    assert_same_table(apply_corrections(spark, awkward_dir, str(tmp_path)), expected)
    assert store.apply(corrections).isEmpty()


def test_feature_refresh_overwrites_only_requested_partitions(
    spark, small_dir, tmp_path
):
    detailed, compact, rankings = read_tables(spark, small_dir, *SOURCE_TABLES)
    cutoff_filter = "league = 'W' or season < 2025 or day_num < 60"
    initial_features = team_features(
        detailed.filter(cutoff_filter), compact.filter(cutoff_filter), rankings
    )
    overwrite_season_partitions(initial_features, str(tmp_path))
    files_before = list_data_files(tmp_path)
    refreshed = refresh_features(
        str(tmp_path), [("M", 2025)], detailed, compact, rankings
    )
    assert {str(path.parent) for path in files_before ^ list_data_files(tmp_path)} == {
        "league=M/season=2025"
    }
    assert_same_table(
        refreshed, run_sql(build_sql_definition("team_features"), small_dir)
    )


def test_feature_refresh_recovers_from_interrupted_partition_swap(
    spark, small_dir, tmp_path
):
    expected = refresh_feature_store(spark, small_dir, str(tmp_path)).toArrow()
    (tmp_path / "features" / "league=M" / "season=2025").rename(tmp_path / "lost")
    historical_files = {
        path
        for path in list_data_files(tmp_path / "features")
        if "=2025" not in str(path)
    }
    recovered = refresh_feature_store(spark, small_dir, str(tmp_path))
    assert_same_table(recovered, expected)
    assert expected["games_before"] != expected["games"]
    assert historical_files <= list_data_files(tmp_path / "features")


def test_restatement_preserves_prior_ratings_after_rerun_or_interruption(
    spark, tmp_path
):
    void = make_game(
        3,
        4,
        game_seq=2,
        correction_id=1,
        is_void=True,
        reported_at=datetime(2024, 1, 1),
    )
    data_dir = write_tables(
        tmp_path / "tables",
        compact_results=[make_game(1, 2), make_game(2, 3)],
        result_corrections=[void],
    )

    def run_restatement() -> dict:
        return collect_by_key(
            elo_after_corrections(spark, data_dir, str(tmp_path)), "team_id"
        )

    first_run = run_restatement()
    assert (
        first_run[2].elo_before > first_run[2].elo_after
        and first_run[3].elo_after is None
    )
    assert run_restatement() == first_run
    (tmp_path / "ratings" / "league=M" / "season=2024").rename(tmp_path / "lost")
    assert run_restatement() == first_run


def test_compaction_does_not_restore_moved_game_to_old_partition(spark, tmp_path):
    store = ResultsStore(spark, str(tmp_path))
    store.start_with(
        table(spark, "compact_results", [make_game(1, 2), make_game(1, 2, season=2020)])
    )
    correction = make_game(
        1,
        2,
        season=2023,
        correction_id=1,
        is_void=False,
        reported_at=datetime(2024, 1, 1),
    )
    store.apply(table(spark, "result_corrections", [correction]))
    store.table.compact()
    assert dict(store.games().select("season", "game_seq").collect()) == {
        2023: 1,
        2020: 2,
    }
    assert sum("season=2020" in path.parts for path in list_data_files(tmp_path)) == 1


def test_restatement_removes_ratings_for_season_with_no_games(spark, tmp_path):
    games = table(
        spark, "compact_results", [make_game(1, 2), make_game(1, 2, season=2023)]
    )
    overwrite_season_partitions(final_ratings(games), str(tmp_path))
    restated = restate_ratings(
        str(tmp_path), [("M", 2024)], games.filter("season = 2023")
    )
    assert {row.season for row in restated.dropna().collect()} == {2023}


def test_backfill_does_not_restore_voided_game(spark, tmp_path):
    store = ResultsStore(spark, str(tmp_path))
    games = table(spark, "compact_results", [make_game(1, 2)])
    store.start_with(games)
    void = make_game(
        1, 2, correction_id=1, is_void=True, reported_at=datetime(2024, 1, 1)
    )
    store.apply(table(spark, "result_corrections", [void]))
    store.add_archive(games.selectExpr("*", "'M.csv' as file_name", "2 as line_no"))
    assert store.games().isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_keyed_table_handles_upserts_deletes_and_compaction(
    spark, tmp_path, partition_by
):
    schema = "key int, amount int"
    log = AppendTable(spark, str(tmp_path), schema, partition_by)
    keyed_table = KeyedTable(log, ["key"], is_live="amount > 0")
    batches = [
        {1: 1, 2: 1, None: 1},
        {2: 2},
        {1: 0, 2: 3},
        {3: 1, None: 2},
        {1: 5, 3: 0},
    ]
    expected = {}
    for version, batch in enumerate(batches):
        assert dict(keyed_table.read().collect()) == expected
        keyed_table.upsert(create_small_df(spark, batch.items(), schema), version)
        if version in (2, 3):
            keyed_table.compact()
        assert dict(keyed_table.read(before=version).collect()) == expected
        expected = {key: amount for key, amount in (expected | batch).items() if amount}
    assert {
        key: row.amount
        for key, row in collect_by_key(keyed_table.read(), "key").items()
    } == expected
    compacted_dirs = (f"{tmp_path.name}/version={version}" for version in (1, 2, 3))
    assert not any(
        directory in file
        for directory in compacted_dirs
        for file in keyed_table.read().inputFiles()
    )


def test_write_table_overwrites_table_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    (tmp_path / "numbers" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(tmp_path), "numbers")


def test_scratch_dir_is_inside_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get(SHARED_DIR_CONF, shared_dir)
    assert shared_dir in new_output_dir(spark, "example")


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
