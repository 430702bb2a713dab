"""Retail calendar expressions. Weeks start on Monday, and two festive seasons increase demand."""

from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    make_date,
    sequence,
    trunc,
    weekday,
    when,
    year,
)

SATURDAY = 5


class Season(NamedTuple):
    """An annually recurring date range, from (month, day) to (month, day) inclusive."""

    name: str
    first: tuple[int, int]
    last: tuple[int, int]
    demand_factor: float

    @property
    def max_days(self) -> int:
        leap_year = 2000
        return (date(leap_year, *self.last) - date(leap_year, *self.first)).days + 1

    def start(self, day: Column) -> Column:
        """Return the season's start date in the year of ``day``."""
        return make_date(year(day), *map(lit, self.first))

    def holds(self, day: Column) -> Column:
        return day.between(self.start(day), make_date(year(day), *map(lit, self.last)))


# Festive seasons and their assumed demand multipliers.
FESTIVE_SEASONS = (
    Season("autumn", (10, 15), (11, 15), 1.6),
    Season("year_end", (12, 25), (12, 31), 1.4),
)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= SATURDAY


def is_festive(day: Column) -> Column:
    return reduce(or_, (season.holds(day) for season in FESTIVE_SEASONS))


def festive_factor(day: Column) -> Column:
    """Return the seasonal demand multiplier for ``day``, or 1 outside the festive seasons."""
    return coalesce(
        *(when(season.holds(day), season.demand_factor) for season in FESTIVE_SEASONS),
        lit(1.0)
    )


def dates_after(day: Column | str, num_days: int) -> Column:
    """Return an array of the ``num_days`` dates after ``day``."""
    return sequence(date_add(day, 1), date_add(day, num_days))
