"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from wardlens.columns import CHARTED_TIME_COL, LOADED_TIME_COL

SECONDS_PER_DAY = 86_400


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"make_dt_interval(0, {int(hours)})")


def days_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    return (end - start).cast("decimal(18, 6)").cast("double") / SECONDS_PER_DAY


def is_late_arriving(max_delay_hours: int = 24) -> Column:
    """Check whether a diagnosis was loaded over ``max_delay_hours`` after charting. False if either timestamp is null."""
    return coalesce(
        col(LOADED_TIME_COL) > col(CHARTED_TIME_COL) + hours_interval(max_delay_hours),
        lit(False),
    )
