"""Null-preserving numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Set values within ZERO_TOLERANCE of zero to 0 to remove floating-point round-off error."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def mean(value: Column | str) -> Column:
    """Aggregate: the mean of the non-null values, with near-zero results snapped to zero."""
    return snap_to_zero(F.avg(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r over rows where both are non-null, or null if either is constant."""
    stddev_x = F.stddev_pop(F.when(y.isNotNull(), x))
    stddev_y = F.stddev_pop(F.when(x.isNotNull(), y))
    r = F.try_divide(F.covar_pop(x, y), stddev_x * stddev_y)
    return F.when(
        (stddev_x >= ZERO_TOLERANCE) & (stddev_y >= ZERO_TOLERANCE),
        snap_to_zero(clip(r, -1.0, 1.0)),
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond double precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def to_fixed_point(value: Column) -> Column:
    """Convert `value` to a six-decimal fixed-point integer so near-equal values compare as ties."""
    magnitude = F.floor(F.abs(value) * 1e6 + 0.5)
    return F.when(value < 0, -magnitude).otherwise(magnitude)
