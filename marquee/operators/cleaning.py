"""Row-level cleaning steps of the movies load.

Each raw line gets the first step that removes it (its reject reason) in one projection, so the
load, the quarantine, the loss funnel and the streaming versions all share one definition of the
rules. Steps, in order:

1. ``missing_field``: id, title, revenue, budget, release_date, vote_average or vote_count missing;
2. ``id_not_numeric``: the id is not ASCII digits only;
3. ``revenue_is_date``: the revenue holds a NN/NN/NNNN date (a column-shifted line);
4. ``bad_number``: revenue, budget or vote_average does not read as a finite decimal;
5. ``date_shape``: the release date holds no NN/NN/NNNN;
6. ``bad_vote_count``: the vote count does not read as a number;
7. ``zero_profit``: revenue minus budget is exactly zero.

Two more steps need the whole feed: ``duplicate_id`` (an earlier line of the same id survived)
and ``constraint`` (the winning line's title is over 255 characters or its id over int range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import format_currency
from marquee.functions.numbers import read_finite_double, read_truncated_int
from marquee.functions.patterns import DATE_SHAPE, has_date_shape, id_key, id_number, is_ascii_digits

MOVIE_FIELDS = ("id", "title", "revenue", "budget", "release_date", "vote_average", "vote_count")
REJECT_STEPS = (
    "missing_field",
    "id_not_numeric",
    "revenue_is_date",
    "bad_number",
    "date_shape",
    "bad_vote_count",
    "zero_profit",
    "duplicate_id",
    "constraint",
)
# Steps that flag data the load cannot store; in fail mode they abort the load.
BAD_ROW_STEPS = ("bad_number", "bad_vote_count", "constraint")
INT_MAX = 2147483647
TITLE_MAX = 255
RELEASE_DATE_MAX = 15
LUCRO_MAX = 50


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Add typed values and the row-level reject reason (NULL for lines that pass)."""
    revenue = read_finite_double(F.col("revenue"))
    budget = read_finite_double(F.col("budget"))
    rating = read_finite_double(F.col("vote_average"))
    votes = read_truncated_int(F.col("vote_count"))
    typed = lines.select(
        "*",
        revenue.alias("_revenue"),
        budget.alias("_budget"),
        rating.alias("_rating"),
        votes.alias("_votes"),
        id_key(F.col("id")).alias("_id_key"),
    )
    any_missing = F.lit(False)
    for name in MOVIE_FIELDS:
        any_missing = any_missing | F.col(name).isNull()
    profit = F.col("_revenue") - F.col("_budget")
    reason = (
        F.when(any_missing, "missing_field")
        .when(~is_ascii_digits(F.col("id")), "id_not_numeric")
        .when(F.col("revenue").rlike(DATE_SHAPE), "revenue_is_date")
        .when(F.col("_revenue").isNull() | F.col("_budget").isNull() | F.col("_rating").isNull(), "bad_number")
        .when(~has_date_shape(F.col("release_date")), "date_shape")
        .when(F.col("_votes").isNull(), "bad_vote_count")
        .when(profit == F.lit(0.0), "zero_profit")
    )
    return typed.withColumn("_profit", profit).withColumn("reason", reason)


def violates_movie_constraints() -> F.Column:
    """Winning line that the stored table cannot hold: id beyond 32 bits, or over-long text."""
    number = id_number(F.col("id"))
    return (
        (F.char_length(F.col("title")) > TITLE_MAX)
        | number.isNull()
        | (number > F.lit(INT_MAX))
        | (F.char_length(F.col("release_date")) > RELEASE_DATE_MAX)
        | (F.char_length(format_currency(F.col("_profit"))) > LUCRO_MAX)
    )


def to_movie_rows(winners: DataFrame, keep=()) -> DataFrame:
    """Stored movie columns of surviving lines: 32-bit floats, formatted 64-bit profit.

    The lines' columns named in ``keep`` come first.
    """
    return winners.select(
        *keep,
        id_number(F.col("id")).try_cast("int").alias("id_movies"),
        F.col("title"),
        F.col("_revenue").cast("float").alias("revenue"),
        F.col("_budget").cast("float").alias("budget"),
        F.col("release_date").cast("string").alias("release_date"),
        F.col("_rating").cast("float").alias("vote_average"),
        F.col("_votes").alias("vote_count"),
        format_currency(F.col("_profit")).alias("lucro"),
    )
