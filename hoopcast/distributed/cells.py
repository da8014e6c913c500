"""Unpivot wide tables to long format, so one small aggregation covers any number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine `columns` into an array of doubles."""
    return F.expr(
        f"cast(array({', '.join(f'`{name}`' for name in columns)}) as array<double>)"
    )


def unpivot_by_position(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` to `keep`, `position` and `value`. Positions shuffle faster than names."""
    return df.select(
        *keep, F.posexplode(to_double_array(columns)).alias("position", "value")
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Map an unpivoted position back to its source column name."""
    return F.expr(f"array({', '.join(map(repr, columns))})")[F.col(position_col)]
