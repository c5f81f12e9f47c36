"""Reading numbers from raw text the way the export's consumers read them.

A raw money or rating cell is usable when it reads as a finite decimal number. Spark's own cast
accepts text such as ``1d`` (a Java double suffix) and ``Infinity``, so the cell must first match a
plain decimal pattern; non-finite results are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent,
# optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def read_finite_double(c: Column) -> Column:
    """The cell as a double, or NULL when it is not a finite decimal number."""
    value = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def read_truncated_int(c: Column) -> Column:
    """The cell read as a number and truncated toward zero to a 32-bit int ('12.0' gives 12).

    NULL when the text is not a finite number or the value does not fit in 32 bits.
    """
    value = read_finite_double(c)
    return F.when(
        (value >= F.lit(-2147483648.0)) & (value < F.lit(2147483648.0)),
        F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("int"),
    )
