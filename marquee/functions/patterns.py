"""Text patterns used by the loads: numeric ids, date shapes, release years and title keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole cell made of ASCII digits only (no sign, no blanks, no trailing line break).
ASCII_DIGITS = r"^[0-9]+\z"

# Two digits, slash, two digits, slash, four digits, anywhere in the text. Digits are any Unicode
# decimal digit, as in the source system's regular expressions; there is no calendar check.
DATE_SHAPE = r"\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}"
_DATE_SHAPE_YEAR = r"\p{Nd}{2}/\p{Nd}{2}/(\p{Nd}{4})"


def is_ascii_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(ASCII_DIGITS), F.lit(False))


def id_key(c: Column) -> Column:
    """Canonical text of a digit-only id: leading zeros removed, so '004' and '4' are one id.

    The key is exact for ids of any length; :func:`id_number` gives the 64-bit value.
    """
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def id_number(c: Column) -> Column:
    """64-bit value of a digit-only id (NULL if it does not fit)."""
    return id_key(c).try_cast("bigint")


def has_date_shape(c: Column) -> Column:
    return F.coalesce(c.rlike(DATE_SHAPE), F.lit(False))


def release_year(c: Column) -> Column:
    """Year of the first NN/NN/NNNN match in the text, as an int; NULL when there is none."""
    year = F.regexp_extract(c, _DATE_SHAPE_YEAR, 1)
    return F.when(has_date_shape(c), year.try_cast("int"))


def export_date(src_file: Column) -> Column:
    """Date written after ``dt=`` in an export file path."""
    return F.regexp_extract(src_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
