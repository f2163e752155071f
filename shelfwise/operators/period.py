"""The planning period."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfwise.functions.dates import months_apart, timestamp_literal


@dataclass(frozen=True)
class Period:
    """The range of invoice timestamps that count as demand. Both bounds are inclusive.

    The bounds are timestamps, so an end at midnight excludes the rest of that day.
    """

    start: datetime
    end: datetime

    @classmethod
    def from_table(cls, window_df: DataFrame) -> "Period":
        """Read the period from a control table, which must have one row with non-null bounds."""
        rows = window_df.select("start_ts", "end_ts").take(2)
        if len(rows) != 1:
            found = "several" if rows else "none"
            raise ValueError(
                f"The report window must have exactly one row, but has {found}"
            )
        if None in rows[0]:
            raise ValueError("The report window needs both start_ts and end_ts")
        return cls(*rows[0])

    @property
    def first_month(self) -> date:
        """The first day of the month in which the period starts."""
        return self.start.date().replace(day=1)

    @property
    def last_month(self) -> date:
        """The first day of the month in which the period ends."""
        return self.end.date().replace(day=1)

    @property
    def months(self) -> int:
        """The number of calendar months the period spans; at least 1."""
        month_diff = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return max(month_diff, 0) + 1

    @property
    def month_starts(self) -> list[date]:
        """The first day of each month in the period."""
        month_offsets = range(self.start.month - 1, self.start.month - 1 + self.months)
        return [
            date(self.start.year + offset // 12, offset % 12 + 1, 1)
            for offset in month_offsets
        ]

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the period. Literal bounds allow predicate pushdown."""
        return timestamp.between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def index_of(self, month: Column) -> Column:
        """Return the zero-based index of ``month`` within the period."""
        return months_apart(lit(self.first_month), month)

    def months_from(self, month: Column) -> Column:
        """Return the number of months from ``month`` to the period's last month, inclusive."""
        return self.months - self.index_of(month)
