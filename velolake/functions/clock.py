"""Wall-clock date and time arithmetic that is independent of the session time zone.

`timestampdiff`, `unix_timestamp` and `date_trunc` convert through the session time zone and are
affected by daylight saving gaps, so none of them is used on trip timestamps.
"""

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SECONDS_PER_DAY = 86_400


def seconds_between(start: str, stop: str) -> Column:
    """Return the whole seconds from `start` to `stop`, negative if `stop` is earlier."""
    return expr(f"CAST(({stop}) - ({start}) AS BIGINT)")


def to_day(timestamp: str) -> Column:
    return expr(f"CAST({timestamp} AS DATE)")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def month_index(timestamp: str) -> Column:
    """Return an index that increases by one per calendar month."""
    return expr(f"year({timestamp}) * 12 + month({timestamp})")


def hour_index(timestamp: str) -> Column:
    """Return the number of wall-clock hours since 1970-01-01 00:00."""
    return expr(f"unix_date(CAST({timestamp} AS DATE)) * 24L + hour({timestamp})")


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_year(timestamp: str, year: int) -> Column:
    """Check whether `timestamp` falls in `year`, using a range that allows predicate pushdown."""
    column = col(timestamp)
    return (column >= start_of_day(date(year, 1, 1))) & (
        column < start_of_day(date(year + 1, 1, 1))
    )


def on_days(day_column: str, days: Iterable[date]) -> Column:
    """Check whether a date is in `days`, using ranges that allow pruning by Parquet statistics."""
    predicates = ["false"]
    for _, group in groupby(
        enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
    ):
        literals = [f"DATE '{day.isoformat()}'" for _, day in group]
        predicates.append(
            f"{day_column} >= {literals[0]} AND {day_column} <= {literals[-1]}"
        )
    return expr(" OR ".join(predicates))
