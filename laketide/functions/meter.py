"""Parsing semicolon-separated household meter readings.

A reading line is ``Date;Time`` followed by seven readings, in the column
order of the export files. Fields bind by position; further fields are
ignored. These functions are plain column expressions, so parsing stays in
Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column order of the export files, after Date and Time.
READINGS = [
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]
FIELDS = ["Date", "Time", *READINGS]

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_HMS = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """The ';'-separated fields of a line (an empty line has one)."""
    return F.split(_col(line), ";", -1)


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_number(text: Column) -> Column:
    """True when the text, trimmed of white space, is a decimal number."""
    return F.coalesce(trim_space(text).rlike(_NUMBER), F.lit(False))


def to_number(text: Column) -> Column:
    """The decimal number in the text, or null."""
    t = trim_space(text)
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def reading_fields(fields: Column) -> list[Column]:
    """The seven reading texts of a split line, in file order."""
    return [F.get(fields, i) for i in range(2, 9)]


def parse_reason(fields: Column) -> Column:
    """Null for a line that parses, else 'short' or 'bad_number'."""
    all_numbers = F.lit(True)
    for r in reading_fields(fields):
        all_numbers = all_numbers & is_number(r)
    return F.when(F.size(fields) < 9, "short").when(~all_numbers, "bad_number")


def is_outage(fields: Column) -> Column:
    """Nine or more fields whose readings are each '?' or empty, one '?' at least."""
    readings = reading_fields(fields)
    blank = F.lit(True)
    any_mark = F.lit(False)
    for r in readings:
        blank = blank & ((r == "?") | (r == ""))
        any_mark = any_mark | (r == "?")
    return F.coalesce((F.size(fields) >= 9) & blank & any_mark, F.lit(False))


def parse_dmy(text: Column | str) -> Column:
    """A day/month/year text (one- or two-digit day and month, four-digit
    year) as a date, or null when it names no real calendar date."""
    t = _col(text)
    d = F.regexp_extract(t, _DMY, 1)
    m = F.regexp_extract(t, _DMY, 2)
    y = F.regexp_extract(t, _DMY, 3)
    ok = F.coalesce(t.rlike(_DMY), F.lit(False))
    di, mi, yi = d.try_cast("int"), m.try_cast("int"), y.try_cast("int")
    in_range = ok & (mi >= 1) & (mi <= 12) & (di >= 1) & (di <= 31) & (yi >= 1)
    first = F.make_date(yi, mi, F.lit(1))
    day = F.date_add(first, di - 1)
    return F.when(in_range, F.when(F.month(day) == mi, day))


def normalize_date(text: Column | str) -> Column:
    """Day/month/year text as 'yyyy-MM-dd' text, or null if not a real date."""
    return F.date_format(parse_dmy(text), "yyyy-MM-dd")


def parse_hms(text: Column | str) -> Column:
    """Seconds since midnight of an HH:mm:ss text, or null if invalid."""
    t = _col(text)
    h = F.regexp_extract(t, _HMS, 1).try_cast("int")
    m = F.regexp_extract(t, _HMS, 2).try_cast("int")
    s = F.regexp_extract(t, _HMS, 3).try_cast("int")
    ok = F.coalesce(t.rlike(_HMS), F.lit(False)) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, h * 3600 + m * 60 + s)


def reading_time(date_text: Column | str, time_text: Column | str) -> Column:
    """The UTC timestamp of a Date and Time text pair, whatever the session
    time zone; null when either is invalid."""
    day = parse_dmy(date_text)
    secs = parse_hms(time_text)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + secs)
