"""Typed parsing of landed trip CSV lines, as column expressions.

A line is split on commas into an array column; every check below is a
built-in expression, so parsing stays inside whole-stage code generation and
never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header of every landed trip file, in field order.
CSV_HEADER = ("Trip_ID,Cab_Driver_ID,Gender,PickUp_Zone_ID,DropOff_Zone_ID,N_Passengers,Date,"
              "PickUp_Time,Duration_Min,Tip,Total_Amount")
N_FIELDS = 11

# Field positions (0-based) and the typed column each one becomes.
TRIP_ID, DRIVER_ID, GENDER, PICKUP, DROPOFF, PASSENGERS, DATE, TIME, DURATION, TIP, TOTAL = range(N_FIELDS)
INT_FIELDS = {DRIVER_ID: ("driver_id", "bigint"), PICKUP: ("pickup_zone", "int"),
              DROPOFF: ("dropoff_zone", "int"), PASSENGERS: ("n_passengers", "int"),
              DURATION: ("duration_min", "int")}
DECIMAL_FIELDS = {TIP: "tip", TOTAL: "total_amount"}

INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, keeping empty trailing fields."""
    return F.split(text, ",", -1)


def unquote(field: Column) -> Column:
    """Drop one pair of surrounding double quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def clean_field(field: Column) -> Column:
    """Trimmed, unquoted field text; an empty field is null."""
    v = unquote(F.trim(field))
    return F.when(v != "", v)


def number_field(field: Column) -> Column:
    """Unquoted field text, then trimmed; an empty field is null."""
    v = F.trim(unquote(field))
    return F.when(v != "", v)


def raw_field(field: Column) -> Column:
    """Unquoted field text, spaces kept; an empty field is null."""
    v = unquote(field)
    return F.when(v != "", v)


def parse_integer(text: Column, type_name: str) -> Column:
    """A plain integer of ``type_name``, else null (also null when it overflows)."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """A plain decimal without thousands separators or exponent, else null."""
    return F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd or d/M/yyyy, else null."""
    return (F.when(text.rlike(ISO_DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(DMY_DATE_RE), F.try_to_date(text, "d/M/yyyy")))
