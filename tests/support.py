"""Helpers for building small test inputs and comparing tables."""

import csv
import math
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hoopcast.schemas import (
    BOX_COLUMNS,
    BOX_COUNTS,
    TABLE_SCHEMAS,
    TEAM_SEASON_KEY,
    to_ddl,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Box score counts for a valid 80-70 game, in BOX_COUNTS order.
WINNER_BOX = (30, 60, 6, 18, 14, 20, 10, 25, 15, 12, 7, 3, 16)
LOSER_BOX = (25, 58, 8, 22, 12, 16, 8, 20, 12, 14, 5, 2, 18)
ZERO_BOX_SCORE = dict.fromkeys(BOX_COLUMNS, 0)


def make_game(winner_id: int, loser_id: int, **values) -> dict:
    """Build a valid men's neutral-court game record, with `values` overriding the defaults."""
    return {
        "league": "M",
        "season": 2024,
        "day_num": 1,
        "w_team_id": winner_id,
        "w_score": 80,
        "l_team_id": loser_id,
        "l_score": 70,
        "w_loc": "N",
        "num_ot": 0,
        **{f"w_{name}": count for name, count in zip(BOX_COUNTS, WINNER_BOX)},
        **{f"l_{name}": count for name, count in zip(BOX_COUNTS, LOSER_BOX)},
        **values,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. `game_seq` defaults to the row number."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [{"game_seq": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by `key_cols`, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values_by_team(df: DataFrame, column: str) -> dict:
    return {
        team: row[column] for team, row in collect_by_key(df, *TEAM_SEASON_KEY).items()
    }


def assert_same_table(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles match within `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for row_index, (x, y) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_floats = isinstance(x, float) and isinstance(y, float)
            is_close = both_floats and math.isclose(
                x, y, rel_tol=tolerance, abs_tol=tolerance
            )
            assert (
                is_close or x == y
            ), f"{name}: {x} != {y} in {actual.slice(row_index, 1).to_pylist()}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory in bytes allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
