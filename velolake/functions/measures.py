"""Trip durations and exact aggregates over them."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, when

from velolake.functions.clock import seconds_between


def trip_duration() -> Column:
    """Return the reported duration in seconds, falling back to the elapsed time if positive."""
    elapsed = when(
        expr("stoptime > starttime"), seconds_between("starttime", "stoptime")
    )
    return coalesce("tripduration", elapsed)


def exact_sum(column: str) -> Column:
    """Sum a bigint column as a decimal so that extreme values cannot overflow.

    The high and low 32 bits are summed separately to keep the per-row arithmetic in longs.
    """
    high = f"sum(shiftright({column}, 32))"
    low = f"sum({column} & 4294967295)"
    return expr(f"CAST({high} AS DECIMAL(20, 0)) * 4294967296 + {low}")


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide a non-negative integer `total` by `count`, rounding half up; null if `count` is 0.

    Uses integer arithmetic because floating-point error can round values near .5 the wrong way.
    """
    return when(count > 0, call_function("div", total * 2 + count, count * 2))


def rounded_mean(column: str) -> Column:
    """Return the exact mean of a non-negative bigint column, rounded half up; null if no values."""
    return rounded_ratio(exact_sum(column), expr(f"count({column})"))
