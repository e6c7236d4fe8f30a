"""Date ranges. Jobs take their dates as arguments and never read the system clock."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yesterday and the seven days before it, so a chart starts and ends on the same weekday.
REPORT_DAYS = 8


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def before(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days ending the day before ``day``."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def starting(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days starting on ``day``."""
        return cls(day, day + timedelta(num_days - 1))

    @classmethod
    def yesterday(cls, run_date: date) -> Period:
        """Return the one-day reporting period for the day before ``run_date``."""
        return cls.before(run_date, 1)

    @classmethod
    def report_window(cls, run_date: date) -> Period:
        """Return the period charted by the morning reports on ``run_date``."""
        return cls.before(run_date, REPORT_DAYS)

    @classmethod
    def all_before(cls, run_date: date) -> Period:
        """Return the period covering all dates before ``run_date``."""
        return cls(date.min, run_date - timedelta(1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.first <= day <= self.last

    def covers(self, time_col: Column | str = "time") -> Column:
        """Check if a date or timestamp is in the period. Supports predicate pushdown to scans."""
        return F.to_date(time_col).between(
            date_literal(self.first), date_literal(self.last)
        )

    def days(self, step: int = 1) -> Column:
        """Return an array column of every ``step``-th day of the period."""
        return F.sequence(
            date_literal(self.first),
            date_literal(self.last),
            F.expr(f"INTERVAL {step:d} DAYS"),
        )


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the JVM's time zone and calendar."""
    return F.lit(day.isoformat()).cast("date")
