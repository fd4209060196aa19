"""ISO dates and the year=/month=/day= staging layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null.

    ``2021-6-3``, ``2021-02-30`` and ``2021-06-23T00:00:00`` are all null; a
    plain cast would accept the first.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def format_iso_date(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_hour_of_day(ts: Column) -> Column:
    """Hours since UTC midnight, with the fraction of the hour."""
    return F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) / F.lit(float(HOUR_MICROS))


def staging_parts(date: Column) -> list[Column]:
    """Integer year, month and day of a date, as the staging folders name them."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]


def staging_path(date: Column) -> Column:
    """Folder of a staged day, with month and day zero-padded."""
    return F.format_string("year=%04d/month=%02d/day=%02d", F.year(date), F.month(date), F.dayofmonth(date))


def date_of_parts(year: Column, month: Column, day: Column) -> Column:
    """The date named by integer staging parts; day=5 and day=05 are the same day."""
    return F.make_date(year, month, day)
