"""Run context: the as-of time and site configuration for a job."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from scanledger.codes import SiteCodes
from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.functions.times import DAY, EPOCH, instant

# Start and end dates, both inclusive.
Period = tuple[date, date]


@dataclass(frozen=True)
class Run:
    """Parameters for a single job run.

    Jobs never read the wall clock, so a run can be repeated or backfilled. Source timestamps are
    timezone-naive UTC, while reporting dates are local.

    Attributes:
        as_of: the logical run time, in UTC.
        utc_offset: local time minus UTC.
        centre_id: the facility id of the reading centre.
        site_codes: the code lists shared across marts.
        ai_monitored_since: the time from which SLAs apply to AI results.
    """

    as_of: datetime
    utc_offset: timedelta = timedelta(hours=3)
    centre_id: int = 770000000001
    site_codes: SiteCodes = SiteCodes()
    ai_monitored_since: datetime = datetime(2025, 9, 1)

    @property
    def today(self) -> date:
        return (self.as_of + self.utc_offset).date()

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def now(self) -> Column:
        return instant(self.as_of)

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def last_full_period(self, months: int) -> Period:
        """Return the last complete calendar period of `months` months (e.g. 3 for a quarter)."""
        start_month = (self.today.year * 12 + self.today.month - 1) // months * months
        start, next_start = (
            date(n // 12, n % 12 + 1, 1) for n in (start_month - months, start_month)
        )
        return start, next_start - DAY

    def local_time(self, utc_col: ColumnOrName) -> Column:
        return as_column(utc_col) + lit(self.utc_offset)

    def local_day(self, utc_col: ColumnOrName) -> Column:
        return self.local_time(utc_col).cast("date")

    def since(self, utc_col: ColumnOrName, start_date: date) -> Column:
        """Return a predicate for timestamps on or after the local `start_date`.

        Converts the bound to UTC instead of the column to local time, to allow predicate pushdown.
        """
        return as_column(utc_col) >= instant(self._midnight(start_date))

    def through(self, utc_col: ColumnOrName, end_date: date) -> Column:
        """Return a predicate for timestamps on or before the local `end_date`."""
        return as_column(utc_col) < instant(self._midnight(end_date + DAY))

    def on_days(
        self, utc_col: ColumnOrName, start_date: date, end_date: date
    ) -> Column:
        """Return a predicate for timestamps between two local dates, both inclusive."""
        return self.since(utc_col, start_date) & self.through(utc_col, end_date)

    def on_any_day(self, utc_col: str, days: Collection[date]) -> Column:
        """Return a predicate for timestamps on any of the local `days`.

        Consecutive days are merged into ranges, which are pushed down to the scan.
        """
        epoch_days = {(day - EPOCH).days for day in days}
        starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
        ends = sorted(day + 1 for day in epoch_days if day + 1 not in epoch_days)
        origin = f"timestamp_ntz'{self._midnight(EPOCH)}'"
        predicates = (
            f"{utc_col} >= {origin} + INTERVAL {start} DAY AND {utc_col} < {origin} + INTERVAL {end} DAY"
            for start, end in zip(starts, ends)
        )
        return expr(" OR ".join(predicates) or "false")

    def _midnight(self, day: date) -> datetime:
        return datetime.combine(day, time.min) - self.utc_offset


# Used when a job is called without a run. The CLI passes the current time instead.
DEFAULT_RUN = Run(as_of=datetime(2026, 7, 1, 9, 0))
