"""The yearly periods that a run covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column


def to_date_int(day: date) -> int:
    """Convert ``day`` to the ``yyyyMMdd`` integer format used by the source tables."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Periods:
    """Calendar-year periods. The period containing ``as_of`` ends on that date."""

    years: tuple[int, ...]
    as_of: date

    def __post_init__(self) -> None:
        if not self.years or list(self.years) != sorted(set(self.years)):
            raise ValueError(
                f"years must be distinct, ascending and not empty: {self.years}"
            )

    @classmethod
    def since(cls, first_year: int, as_of: date) -> Periods:
        """Create periods for every year from ``first_year`` up to ``as_of``."""
        return cls(tuple(range(first_year, as_of.year + 1)), as_of)

    def bounds(self, year: int) -> tuple[int, int]:
        """Return the inclusive start and end of a period as ``yyyyMMdd`` integers."""
        end_date = self.as_of if year == self.as_of.year else date(year, 12, 31)
        return to_date_int(date(year, 1, 1)), to_date_int(end_date)

    def hold(self, date_int: Column) -> Column:
        """Return a predicate that checks whether a raw ``yyyyMMdd`` integer is in any period.

        Comparing integers rather than dates allows predicate pushdown. It also means that 20230229
        belongs to 2023, while 20231299 falls between two periods.
        """
        return reduce(
            or_, (date_int.between(*self.bounds(year)) for year in self.years)
        )

    @property
    def first_day(self) -> date:
        """1 January of the first year."""
        return date(self.years[0], 1, 1)

    @property
    def last_day(self) -> date:
        """The earlier of ``as_of`` and the end of the last year."""
        return min(self.as_of, date(self.years[-1], 12, 31))

    @property
    def yesterday(self) -> date:
        """The day before ``as_of``, which is the last complete day."""
        return self.as_of - timedelta(days=1)


DEFAULT_PERIODS = Periods.since(2020, as_of=date(2026, 11, 16))
