"""The reference time of a job run. All time windows are relative to it, which makes runs reproducible."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class Clock:
    """A UTC run timestamp and the length of the news lookback window in days."""

    now: datetime
    horizon_days: int = 180

    def __post_init__(self) -> None:
        aware_now = (
            self.now if self.now.tzinfo else self.now.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "now", aware_now.astimezone(timezone.utc))

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def horizon_start(self) -> datetime:
        return self.now - timedelta(days=self.horizon_days)

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def months_ago(self, months: int) -> date:
        """Return the same day ``months`` months earlier, clamped to the end of that month."""
        year, month = divmod(self.today.year * 12 + self.today.month - 1 - months, 12)
        return date(
            year,
            month + 1,
            min(self.today.day, calendar.monthrange(year, month + 1)[1]),
        )

    def last_months(self, count: int) -> list[date]:
        """Return the start dates of the last ``count`` calendar months, oldest first, including the current one."""
        return [
            self.months_ago(offset).replace(day=1) for offset in reversed(range(count))
        ]

    def horizon_months(self) -> list[date]:
        """Return the start dates of all calendar months that overlap the lookback window."""
        start = self.horizon_start
        return self.last_months(
            (self.today.year - start.year) * 12 + self.today.month - start.month + 1
        )


# Default run timestamp for named queries: a Monday, at the hour of the weekly refresh.
DEFAULT_CLOCK = Clock(datetime(2026, 7, 20, 6, tzinfo=timezone.utc))
