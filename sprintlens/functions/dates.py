"""Date and time column expressions.

Work-log times are local wall-clock times without a zone. They are built from
their parts with ``make_timestamp_ntz`` so that no session time zone (and no
daylight-saving gap) can move them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial dates count whole days after this day.
SHEET_EPOCH = "1899-12-30"

# Rollover time used when a person has no override: 12:00, in minutes.
DEFAULT_CUTOFF_MIN = 12 * 60

# Export file names: ``Jira_D-M-YY.csv`` with one- or two-digit day and month.
EXPORT_NAME_PATTERN = r"^Jira_(\d{1,2})-(\d{1,2})-(\d{2})\.csv$"

# ``H:MM`` or ``HH:MM`` with hour 0-23 and minute 0-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path (plain string scans, no regular expression)."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """Path segment before the file name: the sprint a file belongs to."""
    p = _col(path)
    return F.when(p.contains("/"), F.substring_index(F.substring_index(p, "/", -2), "/", 1)).otherwise(F.lit(""))


def export_name_date(name: Column | str) -> Column:
    """Snapshot date carried by an export file name (years are 20YY).

    Null for names that are not exactly ``Jira_D-M-YY.csv`` or that name an
    impossible date.
    """
    n = _col(name)
    day = F.regexp_extract(n, EXPORT_NAME_PATTERN, 1)
    month = F.regexp_extract(n, EXPORT_NAME_PATTERN, 2)
    year = F.regexp_extract(n, EXPORT_NAME_PATTERN, 3)
    text = F.concat_ws("/", day, month, F.concat(F.lit("20"), year))
    return F.when(n.rlike(EXPORT_NAME_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def sheet_serial_date(value: Column | str) -> Column:
    """Spreadsheet serial number (days after 1899-12-30) to a date; null if not a number."""
    v = _col(value).try_cast("double")
    return F.when(v.isNotNull(), F.date_add(F.lit(SHEET_EPOCH).cast("date"), F.floor(v).cast("int")))


def clock_minutes(text: Column | str) -> Column:
    """Minutes after midnight of an ``H:MM``/``HH:MM`` text; null when malformed."""
    t = _col(text)
    hours = F.regexp_extract(t, CLOCK_PATTERN, 1)
    minutes = F.regexp_extract(t, CLOCK_PATTERN, 2)
    return F.when(t.rlike(CLOCK_PATTERN), hours.cast("int") * 60 + minutes.cast("int"))


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds after midnight of a timestamp."""
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def rollover_day(ts: Column | str, cutoff_min: Column) -> Column:
    """Working day of a log: its own date when strictly after the cutoff, else the day before."""
    c = _col(ts)
    return F.when(second_of_day(c) > cutoff_min * 60, F.to_date(c)).otherwise(F.date_sub(F.to_date(c), 1))
