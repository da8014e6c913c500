"""Tests that streaming jobs produce correct tables after a mid-batch failure and restart."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopcast.plans.definitions import build_sql_definition
from hoopcast.plans.feeds import queries as feeds
from hoopcast.session import ROWS_PER_WINDOW_CONF
from hoopcast.sources.parquet import KeyedTable
from hoopcast.streaming.files import ResultFileIngest, read_file_feed
from hoopcast.streaming.job import COMPACTION_INTERVAL, read_feed
from hoopcast.streaming.reports import BoxScoreMatcher
from hoopcast.streaming.teams import LiveElo
from tests import brute_force
from tests.awkward_tables import HEADER
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_game,
    read_rows,
    run_sql,
    table,
    values_by_team,
)


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_season_profile,
        feeds.stream_recent_form,
        feeds.stream_elo_ratings,
        feeds.stream_corrected_standings,
        feeds.stream_distinct_games,
        feeds.stream_box_score_match,
        feeds.stream_feed_monitor,
        feeds.stream_ranking_consensus,
    ],
)
def test_job_matches_sql_definition(spark, awkward_dir, crash_once, job):
    assert_same_table(
        job(spark, awkward_dir),
        run_sql(build_sql_definition(job.__name__), awkward_dir),
    )


def test_ingest_log_matches_reference_parser(spark, awkward_dir, crash_once):
    expected = []
    for file in read_rows(awkward_dir, "result_files"):
        name = file["file_name"]
        games, rejected_lines = brute_force.parse_file(name, file["csv_text"])
        days = [row["day_num"] for row in games] or [None]
        expected.append(
            (name, name[0], len(games), len(rejected_lines), min(days), max(days))
        )
    ingest_log = feeds.stream_result_files(spark, awkward_dir)
    assert sorted(map(tuple, ingest_log.collect())) == sorted(expected)


def test_landing_files_are_ingested_exactly_once(spark, configure, tmp_path):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": 2})
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The second data row of M_1.csv is deliberately malformed so that it is rejected.
    input_files = {
        "M_1.csv": f"{HEADER}\n2015,1,1101,70,1102,60,H,0\nnonsense\n",
        "W_2.csv": "",
    }
    for name, text in input_files.items():
        (landing_dir / name).write_text(text)
        job = ResultFileIngest(spark, str(tmp_path / "job"))
        job.catch_up(read_file_feed(spark, str(landing_dir)))
    ingest_log = sorted(
        (row.file_name, row.accepted, row.rejected) for row in job.result().collect()
    )
    assert ingest_log == [("M_1.csv", 1, 1), ("W_2.csv", 0, 0)]
    assert [row.w_team_id for row in job.games.read().collect()] == [1101]
    assert [row.line for row in job.quarantine.read().collect()] == ["nonsense"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_cost_scales_with_changes_not_history(spark, configure, tmp_path):
    configure(
        {"spark.sql.shuffle.partitions": 1, "spark.sql.codegen.wholeStage": "false"}
    )
    landing_dir = tmp_path / "landing"
    job = LiveElo(spark, str(tmp_path / "job"))
    games = []
    landing_dir.mkdir()

    def ingest_batches(*batches: list[dict]) -> None:
        for batch in batches:
            sequenced_rows = [
                row | {"game_seq": n} for n, row in enumerate(batch, len(games))
            ]
            games.extend(sequenced_rows)
            file = landing_dir / f"{len(games)}.parquet"
            pq.write_table(make_arrow_table("compact_results", sequenced_rows), file)
            os.utime(file, (len(games), len(games)))
        job.catch_up(
            read_feed(spark, str(landing_dir), "compact_results", batch_bytes=1)
        )

    ingest_batches(
        [
            make_game(1, 2, season=2023),
            make_game(8, 9, day_num=28),
            make_game(1, 2, day_num=0),
        ]
    )
    # Corrupt the completed season's files so that any batch that reads one fails.
    historical_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("job/**/season=2023/*.parquet")
    }
    for path in historical_files:
        path.write_bytes(b"made up for the test")
    ingest_batches(
        *(
            [make_game(1 + day % 3, 4 + day % 2, day_num=day)]
            for day in (*range(1, 29), 27)
        )
    )
    for path, content in historical_files.items():
        path.write_bytes(content)

    assert job.ratings.next_version() == 30 > COMPACTION_INTERVAL
    assert set(tmp_path.glob("job/**/season=2023/*.parquet")) == set(historical_files)
    assert len(job.games.read().inputFiles()) < 8
    # The late-arriving game (1 vs. 5) affects neither day 28's teams nor its start-of-day ratings.
    assert {row.team_id for row in job.ratings.log.read_versions([29]).collect()} == {
        1,
        5,
    }
    assert job.mornings.log.read_versions([29]).isEmpty()
    expected = {
        team: final_elo for team, (_, final_elo) in brute_force.elo(games).items()
    }
    assert values_by_team(job.result(), "elo") == pytest.approx(expected)


def test_box_score_join_distributes_skewed_key_across_partitions(
    spark, configure, monkeypatch, tmp_path
):
    configure({ROWS_PER_WINDOW_CONF: 1000})
    report = make_game(1, 2, reported_at=datetime(2024, 1, 1))
    results = table(spark, "compact_results", [report] * 3000)
    job = BoxScoreMatcher(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    pairs_by_partition = {}

    def count_pairs(keyed_table: KeyedTable, changes, version: int) -> None:
        if keyed_table is job.matches:
            pairs_by_partition.update(
                changes.groupBy(F.spark_partition_id()).count().collect()
            )
        else:
            original_upsert(keyed_table, changes, version)

    monkeypatch.setattr(KeyedTable, "upsert", count_pairs)
    job.store(job.plan(results, table(spark, "detailed_results", [report] * 100)), 0)
    assert (
        sum(pairs_by_partition.values())
        == 300_000
        > 2 * max(pairs_by_partition.values())
    )
