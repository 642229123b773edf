"""Reporting dates: the run date, the month-end cutoff and look-back windows.

Every history feature is measured against one cutoff, the last day of the
month before the run date. "Last N months" means
``add_months(cutoff, -N) <= date <= cutoff``, inclusive at both ends, so a
six-month window holds seven month-end snapshots. The dates are computed once
on the driver and passed to Spark as literals, which lets Catalyst fold them
and push the bounds into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def month_end_before(day: dt.date) -> dt.date:
    """Last day of the month before ``day``."""
    return day.replace(day=1) - dt.timedelta(days=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping the day to the target month's length.

    This is Spark's ``add_months`` rule: 2026-04-30 minus 6 months is
    2025-10-30, and 2026-04-30 minus 2 months is 2026-02-28.
    """
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportingDates:
    """The run date and the month-end cutoff derived from it."""

    as_of: dt.date
    cutoff: dt.date

    @classmethod
    def for_run(cls, as_of: dt.date | str, cutoff: dt.date | str | None = None) -> "ReportingDates":
        run = as_date(as_of)
        end = as_date(cutoff) if cutoff is not None else month_end_before(run)
        return cls(run, end)

    def start(self, months: int) -> dt.date:
        """First day of the inclusive ``months``-month window ending at the cutoff."""
        return add_months(self.cutoff, -months)

    def as_sql_params(self) -> dict[str, str]:
        """Dates as SQL literals, for rendering the SQL statements of the jobs."""
        return {
            "as_of": f"DATE '{self.as_of.isoformat()}'",
            "cutoff": f"DATE '{self.cutoff.isoformat()}'",
            "start_3m": f"DATE '{self.start(3).isoformat()}'",
            "start_6m": f"DATE '{self.start(6).isoformat()}'",
            "start_12m": f"DATE '{self.start(12).isoformat()}'",
            "start_18m": f"DATE '{self.start(18).isoformat()}'",
        }
