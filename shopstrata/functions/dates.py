"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, lit, to_date, trunc


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def contains(self, timestamp: Column) -> Column:
        """Return a range predicate on the column that Spark can push down to the scan."""
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.end)
        )


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the formatted label."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, e.g. ``2017-11``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_name(timestamp: Column | str) -> Column:
    """Format the month as ``MMMM/yyyy``, e.g. ``November/2017``."""
    return date_format(to_date(timestamp), "MMMM/yyyy")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(to_date(end), to_date(start))


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional wall-clock hours from ``start`` to ``end``, ignoring daylight saving time."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600
