"""The dashboard's filter context: period, title, states and cities.

A :class:`FilterContext` turns into one Spark predicate.  Conditions that are
not set are left out (an empty ``isin`` would match nothing).  Because every
condition is a plain column comparison, Catalyst pushes it into the scan when
the input is a stored canonical table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def period_predicate(start: DateLike, end: DateLike | None = None, day: str = "day") -> Column:
    """Inclusive date period; a single date means that one day."""
    lo = as_date(start)
    hi = as_date(end) if end is not None else lo
    return F.col(day).between(F.lit(lo), F.lit(hi))


def filter_period(df: DataFrame, start: DateLike, end: DateLike | None = None) -> DataFrame:
    """Rows whose day lies in the inclusive period; NULL days never match."""
    return df.where(period_predicate(start, end))


@dataclass(frozen=True)
class FilterContext:
    """Period (required) plus optional title, states and cities, combined with AND."""

    start: DateLike
    end: DateLike | None = None
    title: str | None = None
    states: tuple[str, ...] = field(default_factory=tuple)
    cities: tuple[str, ...] = field(default_factory=tuple)

    def predicate(self) -> Column:
        conds = [period_predicate(self.start, self.end)]
        if self.title is not None:
            conds.append(F.col("title") == F.lit(self.title))
        if self.states:
            conds.append(F.col("state").isin(list(self.states)))
        if self.cities:
            conds.append(F.col("city").isin(list(self.cities)))
        return reduce(and_, conds)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate())


def filter_combined(df: DataFrame, ctx: FilterContext) -> DataFrame:
    """Apply a filter context to canonical rows."""
    return ctx.apply(df)
