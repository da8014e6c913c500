"""Parsing of incoming CSV result files, which vary in layout and may contain malformed lines.

Columns are resolved from each file's own header. Lines are repartitioned in chunks before their
cells are parsed, so one very large file does not cause a straggler task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.numbers import floor_div
from hoopcast.functions.text import csv_cells, text_lines, unquote, whole_number
from hoopcast.schemas import GAME_SCHEMA, GAME_KEY
from hoopcast.sources.csv_format import HEADERS

CSV_FIELDS = {name: dtype for name, dtype in GAME_SCHEMA.items() if name != "league"}
LINE_KEY = ("file_name", "line_no")
LINES_PER_CHUNK = 1000


def league_from_file_name() -> Column:
    """Extract the league code from the first character of the file name."""
    return F.substring("file_name", 1, 1).alias("league")


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse `files` (`file_name`, `csv_text`) into one typed game row per data line.

    `reason` holds the rejection reason, or null if the line is accepted.
    """
    raw_fields = {name: F.col("texts")[index] for index, name in enumerate(CSV_FIELDS)}
    numeric_fields = {
        name: whole_number(raw_fields[name], dtype, signed=True)
        for name, dtype in CSV_FIELDS.items()
        if dtype != "string"
    }
    parse_failures = (
        raw_fields[name].isNotNull() & F.isnull(name) for name in numeric_fields
    )
    reason = (
        F.when(F.isnull("cells"), "open_quote")
        .when(~F.array_size("cells").eqNullSafe(F.col("width")), "field_count")
        .when(F.greatest(*parse_failures), "bad_number")
        .when(
            F.greatest(*(F.isnull(name) for name in GAME_KEY if name in CSV_FIELDS)),
            "missing_key",
        )
    )
    parsed = _extract_raw_fields(files).withColumns(raw_fields | numeric_fields)
    return parsed.select(
        *LINE_KEY,
        league_from_file_name(),
        *CSV_FIELDS,
        _prevent_inlining(reason).alias("reason"),
        "line"
    )


def _extract_raw_fields(files: DataFrame) -> DataFrame:
    """Return each data `line` with its `cells`, header `width` and raw `CSV_FIELDS` as `texts`."""
    lines = F.col("lines")
    field_indices = (
        F.array_position("header", HEADERS[name]).cast("int") - 1 for name in CSV_FIELDS
    )
    return (
        files.select("file_name", text_lines(F.col("csv_text")).alias("lines"))
        .withColumn(
            "header", _prevent_inlining(F.transform(csv_cells(lines[0]), unquote))
        )
        .withColumns(
            {"places": F.array(*field_indices), "width": F.array_size("header")}
        )
        .select(
            "file_name", "places", "width", F.posexplode(lines).alias("index", "line")
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .repartition("file_name", floor_div(F.col("index"), LINES_PER_CHUNK))
        .withColumns({"line_no": F.col("index") + 1, "cells": csv_cells(F.col("line"))})
        .withColumn("texts", F.transform("places", lambda index: F.get("cells", index)))
        .withColumn("texts", F.transform("texts", unquote))
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a generator so the optimizer does not inline it at every reference."""
    return F.explode(F.array(expr))


def get_accepted_games(lines: DataFrame) -> DataFrame:
    """Return the valid games from `parse_lines` output, with their source file and line number."""
    return lines.filter("reason is null").select(*LINE_KEY, *GAME_SCHEMA)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine from `parse_lines` output, with the reason and raw text."""
    return lines.filter("reason is not null").select(*LINE_KEY, "reason", "line")
