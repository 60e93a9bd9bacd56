"""Time parsing and calendar features as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The register's timestamp text: exactly ``yyyy-MM-dd HH:mm:ss``.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SEASONS = ("Winter", "Spring", "Summer", "Fall")


def parse_register_time(text: Column) -> Column:
    """Timestamp (without zone) of text that is exactly ``yyyy-MM-dd HH:mm:ss`` and a real
    date-time; NULL for anything else (other layouts, junk, impossible dates or times). The
    pattern fixes the layout; the cast checks the calendar."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


# First day of each season, as month and day; the last one runs on into the new year.
SEASON_STARTS = {(3, 20): "Spring", (6, 22): "Summer", (9, 24): "Fall", (12, 21): "Winter"}


def season(ts: Column) -> Column:
    """The season of a date by ``SEASON_STARTS``. A missing time is labelled Spring, so that such
    rows still carry a season."""
    day = F.month(ts) * 100 + F.dayofmonth(ts)
    name = F.lit("Winter")
    for (month, first), begun in SEASON_STARTS.items():
        name = F.when(day >= 100 * month + first, begun).otherwise(name)
    return F.when(ts.isNull(), "Spring").otherwise(name)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour and weekday (Monday 0 to Sunday 6) of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
    }


def hour_of_day_fraction(cell: Column) -> Column:
    """Integer hour of a spreadsheet time cell given as a fraction of a day. Rounds to the
    nearest second first, so 0.0416666666666666 (a hair below 01:00) gives 1."""
    seconds = F.round(cell * F.lit(86400.0))
    return F.pmod(F.floor(seconds / F.lit(3600.0)), F.lit(24)).cast("int")


def local_to_utc(ts: Column, zone: str) -> Column:
    """Read a zone-less wall-clock time as local time in ``zone`` and return the UTC wall clock.
    In the autumn repeated hour the earlier (summer-time) instant is taken; a time in the
    spring gap moves forward by the gap."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
