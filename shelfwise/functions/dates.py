"""Date bucketing, formatting and parsing of text and spreadsheet dates. All are timezone-naive."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    datediff,
    expr,
    floor,
    from_json,
    hour,
    lit,
    lpad,
    minute,
    month,
    raise_error,
    struct,
    substring,
    to_json,
    to_timestamp_ntz,
    trunc,
    unix_date,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_SLASH_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)([0-9]{2}|[0-9]{4})\z"
_NUMERIC_FORMAT = re.compile(r"(?!.*MMM)[yMdHms/:. -]+")
_SPREADSHEET_EPOCH = datetime(1899, 12, 30)


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column, fmt: str = "yyyy-MM-dd[ HH:mm:ss]") -> Column:
    """Parse a timestamp strictly, failing the job if non-null text doesn't match ``fmt``."""
    parsed = to_timestamp_ntz(text, lit(fmt))
    parse_error = raise_error(concat(lit(f"Not a {fmt} timestamp: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def formatted_timestamp(text: Column, fmt: str) -> Column:
    """Parse a timestamp, returning null unless the entire string matches ``fmt``."""
    if _NUMERIC_FORMAT.fullmatch(fmt):
        # Pre-filter with a regex: the parser throws on each invalid value, which is much slower.
        pattern = re.sub("[yMdHms]+", "[-+0-9]+", fmt.replace(".", r"\."))
        text = when(text.rlike(rf"\A{pattern}\z"), text)
    # The JSON reader is the only permissive parser that ignores the session time zone.
    json_col = to_json(struct(text.alias("moment")))
    return from_json(json_col, "moment timestamp_ntz", {"timestampNTZFormat": fmt})[
        "moment"
    ]


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, returning null if invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def serial_timestamp(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second.

    Returns null outside the years 1 to 9999.
    """
    min_serial = (datetime.min - _SPREADSHEET_EPOCH).days
    max_serial = (datetime.max - _SPREADSHEET_EPOCH).days + 86399 / 86400
    elapsed = floor(days * 86400 + 0.5) * expr("INTERVAL 1 SECOND")
    return when(
        days.between(min_serial, max_serial),
        timestamp_literal(_SPREADSHEET_EPOCH) + elapsed,
    )


def leading_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix as a date, returning null if it is missing or invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def typed_date(text: Column) -> Column:
    """Parse a ``dd/MM/yy`` (20yy) or ``dd/MM/yyyy`` date, returning null if invalid."""
    year = lpad(substring(text, 7, 4), 4, "20")
    iso = concat_ws("-", year, substring(text, 4, 2), substring(text, 1, 2))
    return when(text.rlike(_SLASH_DATE_PATTERN), iso.try_cast("date"))


def days_until(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``; null if either is null or ``end`` is earlier."""
    days = datediff(end, start)
    return when(days >= 0, days)


def invoice_year(moment: Column) -> Column:
    """Extract the calendar year."""
    return F.year(moment)


def month_bucket(moment: Column) -> Column:
    """Truncate to the first day of the calendar month."""
    return trunc(moment, "month")


def minute_index(moment: Column) -> Column:
    """Return the number of whole minutes since the Unix epoch, in wall-clock time."""
    epoch_day = unix_date(moment.cast("date")).cast("long")
    return (epoch_day * 24 + hour(moment)) * 60 + minute(moment)


def months_apart(earlier: Column, later: Column) -> Column:
    """Return the difference in calendar months; 1 for consecutive months."""
    return (F.year(later) - F.year(earlier)) * 12 + month(later) - month(earlier)


def month_label(moment: Column) -> Column:
    """Format the month in English, e.g. ``Mar-2022``."""
    return date_format(moment.cast("date"), "MMM-yyyy")


def month_text(moment: Column) -> Column:
    """Format the month as ``yyyy-MM``, or ``none`` for a null date."""
    return coalesce(date_format(moment.cast("date"), "yyyy-MM"), lit("none"))


def run_stamp(run_date: Column | date) -> Column:
    """Format the run date as a ``ddMMyyyy`` run identifier, e.g. ``16092024``."""
    return date_format(lit(run_date), "ddMMyyyy")
