"""Normalisation of hand-typed codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENDERS = ("M", "F")
STATUSES = ("active", "suspended", "left")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_gender(c) -> Column:
    """'M' or 'F' after trimming and upper-casing; anything else is null."""
    v = F.upper(F.trim(_col(c)))
    return F.when(v.isin(*GENDERS), v)


def norm_pickup_time(c) -> Column:
    """'Day' or 'Night' when the trimmed value matches either case-insensitively; else null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "day", F.lit("Day")).when(v == "night", F.lit("Night"))


def norm_status(c) -> Column:
    """Register status lower-cased and trimmed when it is a known status; else null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(*STATUSES), v)


def tidy_name(c) -> Column:
    """Trim a name and collapse inner runs of spaces to one; letters and case are kept."""
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")


def norm_licence(c) -> Column:
    """Licence number trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))
