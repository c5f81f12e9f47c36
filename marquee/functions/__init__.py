"""Column expressions shared by the jobs. All run as native Spark expressions except the rare
genre cells outside the canonical list shape (see :mod:`marquee.functions.literals`)."""

from marquee.functions.missing import MISSING_TOKENS, is_missing_token, null_if_missing, nullify_columns
from marquee.functions.money import format_currency, profit_cents, strip_currency, whole_dollars
from marquee.functions.numbers import read_finite_double, read_truncated_int
from marquee.functions.patterns import (
    export_date,
    has_date_shape,
    id_key,
    id_number,
    is_ascii_digits,
    release_year,
)

__all__ = [
    "MISSING_TOKENS",
    "export_date",
    "format_currency",
    "has_date_shape",
    "id_key",
    "id_number",
    "is_ascii_digits",
    "is_missing_token",
    "null_if_missing",
    "nullify_columns",
    "profit_cents",
    "read_finite_double",
    "read_truncated_int",
    "release_year",
    "strip_currency",
    "whole_dollars",
]
