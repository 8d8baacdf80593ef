"""Calendar month ranges derived from a job's run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from hubsync.functions.sql import literal
from hubsync.functions.times import is_month


def date_to_month_number(day: date) -> int:
    """Convert a date to a month number, consistent with ``times.month_number``."""
    return day.year * 12 + day.month - 1


def month_number_to_period(month: int) -> str:
    """Format a month number as ``YYYYMM``."""
    return f"{month // 12:04d}{month % 12 + 1:02d}"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months; empty if ``last`` is before ``first``."""

    first: int
    last: int

    @classmethod
    def before(cls, run_date: date, n_months: int) -> MonthRange:
        """Return the ``n_months`` months preceding the run date's month."""
        return cls(
            date_to_month_number(run_date) - n_months,
            date_to_month_number(run_date) - 1,
        )

    @classmethod
    def within(cls, start: date, end: date) -> MonthRange:
        """Return the months fully contained between two dates."""
        return cls(
            date_to_month_number(start) + (start.day > 1),
            date_to_month_number(end + timedelta(days=1)) - 1,
        )

    @classmethod
    def closed_since(cls, year: int, run_date: date) -> MonthRange:
        """Return the range from January of ``year`` through the month before the run date."""
        return cls(year * 12, date_to_month_number(run_date) - 1)

    def periods(self) -> list[str]:
        """Return the months as ``YYYYMM`` strings, oldest first."""
        return [
            month_number_to_period(month) for month in range(self.first, self.last + 1)
        ]

    def as_array(self) -> str:
        """Return the periods as a SQL array."""
        return (
            f"CAST(array({', '.join(map(literal, self.periods()))}) AS ARRAY<STRING>)"
        )

    def contain(self, period: str) -> str:
        """Build a predicate on a period column; its range check is pushed down to the file scan."""
        bounds = f"'{month_number_to_period(self.first)}' AND '{month_number_to_period(self.last)}'"
        return f"({period} BETWEEN {bounds} AND {is_month(period)})"
