"""Days and instants as the event export writes them: yyyyMMdd text and UTC microseconds."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# A calendar day, or None for the rows that have no date.
Day = date | None


def parse_day(name: str) -> Column:
    """Parse a yyyyMMdd column; anything but eight ASCII digits naming a real day gives null."""
    text = F.col(name)
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def day_text(day: date) -> str:
    """Write a day as yyyyMMdd. Such texts sort like the days, so scans can filter on them."""
    return day.isoformat().replace("-", "")


def month_start(day: Column | str) -> Column:
    """The first day of a day's month."""
    return F.trunc(day, "month")


def month_starts(days: Iterable[Day]) -> set[Day]:
    """The first days of the months that some days fall in."""
    return {day and day.replace(day=1) for day in days}


def time_bucket(micros: Column, width: int) -> Column:
    """Number the fixed time slot of ``width`` microseconds that an instant falls in."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_day(micros: Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(time_bucket(micros, DAY_MICROS).cast("int"))


def day_in(name: str, days: Iterable[Day]) -> Column:
    """Whether a date column is one of ``days``."""
    wanted = set(days)
    literals = ", ".join(f"DATE '{day}'" for day in sorted(wanted - {None}))
    listed = F.expr(f"`{name}` IN ({literals})") if literals else F.lit(False)
    return listed | F.col(name).isNull() if None in wanted else listed
