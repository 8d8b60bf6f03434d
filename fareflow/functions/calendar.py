"""Calendar column expressions that do not depend on the session time zone or locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date) -> Column:
    """Weekday number, 1 for Sunday through 7 for Saturday; null for a null date."""
    return F.dayofweek(_col(date))


def day_category(date) -> Column:
    """'Weekend' on Saturdays and Sundays, 'Weekdays' otherwise (a null date included)."""
    return F.when(day_of_week(date).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekdays"))


def month_name(date) -> Column:
    """Full English month name of a date, independent of the JVM locale; null stays null."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    d = _col(date)
    # element_at with a null index does not give null, so guard explicitly.
    return F.when(d.isNotNull(), F.element_at(names, F.month(d)))


def year_month(date) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_epoch_day(ts) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(utc_epoch_day(ts).cast("int"))


def utc_year_month(ts) -> Column:
    """'yyyy-MM' of a timestamp's UTC date."""
    return year_month(utc_date(ts))


def date_start_seconds(date) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(_col(date)).cast("long") * SECONDS_PER_DAY


def lag_days(date, ts) -> Column:
    """Whole days, rounded down, from 00:00 UTC of ``date`` to ``ts``."""
    return F.floor((F.unix_seconds(_col(ts)) - date_start_seconds(date)) / SECONDS_PER_DAY).cast("int")


def arrived_within(date, ts, days: int) -> Column:
    """True when ``ts`` is before 00:00 UTC of ``date`` plus ``days`` days."""
    return F.unix_seconds(_col(ts)) < date_start_seconds(date) + days * SECONDS_PER_DAY
