"""Study calendar: weather years laid on a fixed, non-leap study year.

Profiles are keyed by (month, day, period) with hour-ending periods; the
study year's hours are numbered from 1 and begin at midnight on 1 January.
Timestamps are ``timestamp_ntz`` (local study time, no daylight saving).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STUDY_YEAR = 2030
HOURS_PER_YEAR = 8760


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def study_start(year: int = STUDY_YEAR) -> Column:
    """Midnight of 1 January of the study year as a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ'{year:04d}-01-01 00:00:00'")


def is_leap_day(month="month", day="day") -> Column:
    return (_c(month) == 2) & (_c(day) == 29)


def study_ts(month="month", day="day", hour_of_day=None, year: int = STUDY_YEAR) -> Column:
    """Timestamp of (month, day, hour-of-day) placed on the study year."""
    return F.make_timestamp_ntz(F.lit(year), _c(month), _c(day), _c(hour_of_day), F.lit(0), F.lit(0))


def period_ts(month="month", day="day", period="period", year: int = STUDY_YEAR) -> Column:
    """Hour-ending period 1..24 becomes the hour beginning period − 1."""
    return study_ts(month, day, _c(period) - 1, year)


def hour_index(ts="ts", year: int = STUDY_YEAR) -> Column:
    """1-based study hour of a timestamp (floor to the hour)."""
    return (F.timestamp_diff("HOUR", study_start(year), _c(ts)) + 1).cast("int")


def day_of_hour(hour="hour") -> Column:
    """Study day 1..365 of a 1-based hour."""
    return F.ceil(_c(hour) / F.lit(24)).cast("int")


def date_of_day(day="day", year: int = STUDY_YEAR) -> Column:
    return F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), _c(day) - 1)


def file_weather_year(source_file="source_file") -> Column:
    """Weather year encoded in a file name such as ``solar/Y1998.csv``."""
    return F.regexp_extract(_c(source_file), r"Y(\d{4})", 1).cast("int")


def source_class(source_file="source_file") -> Column:
    """The folder part of a profile file name: ``solar``, ``wind`` or ``rooftop``."""
    return F.substring_index(_c(source_file), "/", 1)


def member_weather_year(member="member", first_year: int = 1998) -> Column:
    """Load-ensemble column i (1-based) is weather year first_year − 1 + i."""
    return (_c(member) + F.lit(first_year - 1)).cast("int")


def days_in_year(year) -> Column:
    return F.dayofyear(F.make_date(_c(year), F.lit(12), F.lit(31)))


def run_label(weather_year="weather_year", sample="sample") -> Column:
    """Column label of one sampler run in wide exports, e.g. ``1998_x3``."""
    return F.format_string("%d_x%d", _c(weather_year), _c(sample))


def scenario_year(label) -> Column:
    """The weather year inside a scenario label: ``Y1998``, ``max_active_power_Y1998``,
    ``Sierra Y1998``, ``WY_1998`` or a run label ``1998_x3``; null when none is found."""
    text = _c(label)
    tagged = F.regexp_extract(text, r"(?:^|[ _])(?:W?Y)_?(\d{4})(?:\.csv)?$", 1)
    run = F.regexp_extract(text, r"^(\d{4})_x\d+$", 1)
    found = F.when(tagged != "", tagged).when(run != "", run)
    return found.cast("int")


def run_sample(label) -> Column:
    """The sample number of a run label such as ``1998_x3``; null otherwise."""
    found = F.regexp_extract(_c(label), r"^\d{4}_x(\d+)$", 1)
    return F.when(found != "", found).cast("int")


def year_label(weather_year="weather_year", prefix: str = "Y") -> Column:
    """``Y1998`` (or ``WY_1998`` with prefix ``WY_``, ``max_active_power_Y1998`` with that prefix)."""
    return F.concat(F.lit(prefix), _c(weather_year).cast("string"))
