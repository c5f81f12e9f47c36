"""Profit as currency text, and back.

The stored profit column is text such as ``$1,234.50`` or ``$-1,234.50``: a dollar sign, the sign,
comma-grouped whole units and two correctly rounded decimals. Reports rank on whole dollars
read back from that text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '$', optional minus, digits in comma groups of three, point, two decimals.
CURRENCY_TEXT = r"^\$-?[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"


def format_currency(c: Column) -> Column:
    """'$' + the value with comma grouping and two decimals; a loss reads '$-1,234.50'.

    ``format_number`` rounds half-even on the exact binary value, matching Python's
    ``'{:,.2f}'`` formatting. From 1e14 on it would see too few digits of the value, so the whole
    units and the cents are written separately there. From 2**63 on values are whole; their digits come
    from two 60-bit halves, up to 2**120, which is longer than any stored text.
    """
    size = F.abs(c)
    whole = c.cast("bigint")
    cents = F.bround((size - F.abs(whole)) * 100).cast("int").cast("string")
    apart = F.concat(F.format_number(whole, 0), F.lit("."), F.lpad(cents, 2, "0"))
    half = F.lit(2.0 ** 60)
    high = F.floor(size / half)
    exact = high.cast("decimal(19,0)") * F.lit(2 ** 60).cast("decimal(19,0)") + (size - high * half).cast("decimal(19,0)")
    large = F.concat(F.when(c < 0, "-").otherwise(""), F.format_number(exact, 2))
    text = F.when(size < 1e14, F.format_number(c, 2)).when(size < 2.0 ** 63, apart).when(size < 2.0 ** 120, large)
    return F.concat(F.lit("$"), text.otherwise(F.format_number(c, 2)))


def strip_currency(c: Column) -> Column:
    """Remove every '$' and ',' from the text."""
    return F.translate(c, "$,", "")


def profit_cents(c: Column) -> Column:
    """Exact decimal value of well-formed currency text; NULL otherwise."""
    return F.when(c.rlike(CURRENCY_TEXT), strip_currency(c).try_cast("decimal(20,2)"))


def whole_units(c: Column) -> Column:
    """Whole units of the currency text as a decimal, cents dropped toward zero.

    Any text that reads as a number after removing '$' and ',' is accepted, as in the reports.
    """
    value = strip_currency(c).try_cast("decimal(38,6)")
    return (value - value % 1).cast("decimal(38,0)")


def whole_dollars(c: Column) -> Column:
    """Whole units as a 64-bit number ('$-1,234.56' gives -1234); NULL beyond 64 bits."""
    return whole_units(c).try_cast("bigint")
