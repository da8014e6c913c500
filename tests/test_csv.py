"""Tests for the CSV input directory, result file ingestion and the forecast file."""

import csv

import pytest

from hoopcast.plans.ingest.queries import parse_result_files
from hoopcast.sources.tables import read_table
from tests import brute_force
from tests.support import collect_by_key, read_rows, write_tables


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_parse_result_files_matches_reference_parser(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    quarantine_path = str(tmp_path / "quarantine")
    accepted, rejected = {}, set()
    for file in read_rows(data_dir, "result_files"):
        games, bad_lines = brute_force.parse_file(file["file_name"], file["csv_text"])
        accepted |= {(row["file_name"], row["line_no"]): row for row in games}
        rejected |= {(file["file_name"], line_no) for line_no in bad_lines}
    parsed = collect_by_key(
        parse_result_files(spark, data_dir, str(tmp_path)), "file_name", "line_no"
    )
    assert {key: row.asDict() for key, row in parsed.items()} == accepted
    assert (
        collect_by_key(
            spark.read.parquet(quarantine_path), "file_name", "line_no"
        ).keys()
        == rejected
    )


def test_quarantine_records_rejection_reason(spark, tmp_path):
    # These malformed lines are synthetic test data.
    reasons = {
        '1,2,3,"4': "open_quote",
        "1,2,3": "field_count",
        "1,2,x,4": "bad_number",
        "1,,3,4": "missing_key",
    }
    file = {
        "file_name": "M",
        "csv_text": "\n".join(["Season,DayNum,WTeamID,LTeamID", *reasons]),
    }
    data_dir = write_tables(tmp_path, result_files=[file])
    quarantine_path = str(tmp_path / "quarantine")
    assert parse_result_files(spark, data_dir, str(tmp_path)).isEmpty()
    assert {
        row.line: row.reason for row in spark.read.parquet(quarantine_path).collect()
    } == reasons
