"""The parameters of the voting rule."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from electorate.functions.instants import SECONDS_PER_DAY, start_of_day, utc_date


@dataclass(frozen=True)
class Days:
    """A fixed-length interval in days. Its methods take and return epoch seconds."""

    count: int

    @property
    def shortest_seconds(self) -> int:
        """Lower bound on the interval's length, in seconds."""
        return self.count * SECONDS_PER_DAY

    def before(self, instant: Column) -> Column:
        """Return the cutoff one interval before ``instant``."""
        return instant - self.count * SECONDS_PER_DAY

    def after(self, instant: Column) -> Column:
        """Return the first second whose cutoff is at or after ``instant``."""
        return instant + self.count * SECONDS_PER_DAY


@dataclass(frozen=True)
class Months:
    """An interval in calendar months that preserves the day of month and time of day."""

    count: int

    @property
    def shortest_seconds(self) -> int:
        """Lower bound on the interval's length, in seconds."""
        return self.count * 28 * SECONDS_PER_DAY

    def before(self, instant: Column) -> Column:
        """Return the cutoff one interval before ``instant``, clamped to the month's last second."""
        return _shift_months(instant, -self.count, SECONDS_PER_DAY - 1)

    def after(self, instant: Column) -> Column:
        """Return the first second whose cutoff is at or after ``instant``."""
        return _shift_months(instant, self.count, SECONDS_PER_DAY)


def _shift_months(instant: Column, months: int, fallback_seconds: int) -> Column:
    """Shift ``instant`` by whole months.

    If the target month lacks that day, return the start of its last day plus ``fallback_seconds``.
    """
    day = utc_date(instant)
    shifted = F.add_months(day, months)
    same_day = F.dayofmonth(shifted) == F.dayofmonth(day)
    return start_of_day(shifted) + F.when(
        same_day, F.pmod(instant, SECONDS_PER_DAY)
    ).otherwise(fallback_seconds)


@dataclass(frozen=True)
class Policy:
    """Parameters of the five eligibility checks. The defaults match the current voting rule.

    Attributes:
        min_total_edits: Minimum for both the stored edit counter and all-time article edits.
        min_recent_edits: Minimum number of article edits strictly inside ``recent_window``.
        recent_window: Lookback window in which an edit counts as recent.
        tenure: Minimum time since the account's first edit, on any page.
        namespaces: The namespaces whose pages count as articles.
        excluded_groups: Groups whose members are treated as bots and are never eligible.
    """

    min_total_edits: int = 200
    min_recent_edits: int = 50
    recent_window: Days | Months = Days(365)
    tenure: Days | Months = Days(60)
    namespaces: tuple[int, ...] = (0,)
    excluded_groups: tuple[str, ...] = ("bot",)

    def __post_init__(self) -> None:
        if min(self.min_total_edits, self.min_recent_edits, self.tenure.count) < 0:
            raise ValueError("Thresholds and tenure must not be negative")
        if self.recent_window.count < 1:
            raise ValueError("The recent window must not be empty")


DEFAULT_POLICY = Policy()
CALENDAR_POLICY = Policy(recent_window=Months(12), tenure=Months(2))
