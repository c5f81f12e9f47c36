"""Missing-value tokens of the export format.

The exports were written by a pandas-based tool, so a cell that holds one of pandas' default
missing-value markers means "no value". These cells become SQL NULL; every other cell is kept
byte for byte (no trimming, case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value markers of pandas' CSV reader, in the order pandas documents them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(c: Column, tokens=MISSING_TOKENS) -> Column:
    """True when a non-null cell is exactly one of the tokens."""
    return c.isin(list(tokens))


def null_if_missing(c: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for a missing-value token, the cell unchanged otherwise."""
    return F.when(c.isNull() | is_missing_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def nullify_columns(df, columns, tokens=MISSING_TOKENS):
    """Apply :func:`null_if_missing` to the given columns of a DataFrame, keeping column order."""
    wanted = set(columns)
    return df.select(*[
        null_if_missing(F.col(name), tokens).alias(name) if name in wanted else F.col(name)
        for name in df.columns
    ])


def null_if_missing_sql(column: str, tokens=MISSING_TOKENS) -> str:
    """The same mapping as :func:`null_if_missing`, as a plain SQL select item named ``column``."""
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"CASE WHEN {column} IN ({quoted}) THEN NULL ELSE {column} END AS {column}"
