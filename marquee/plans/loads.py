"""The two loads: raw feed to the movies table, and raw feed to the movie-to-genre bridge table.

Both loads read the raw feed independently; the genres load never starts from the cleaned
movies, so the bridge table may name movies the movies table lacks.

``on_error`` decides what happens to rows that cannot be stored: ``"quarantine"`` sets them aside
(they are listed in ``LoadResult.rejects`` with a reason) and ``"fail"`` aborts the load with
:class:`LoadError`, leaving any stored table untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.missing import null_if_missing_sql, nullify_columns
from marquee.operators.cleaning import (
    BAD_ROW_STEPS,
    MOVIE_FIELDS,
    classify_movie_lines,
    to_movie_rows,
    violates_movie_constraints,
)
from marquee.operators.genres import explode_genres, genre_candidates, genre_movie_reason, with_parsed_genres
from marquee.operators.ordering import first_per_key
from marquee.sources.feed import FEED_ORDER


class LoadError(RuntimeError):
    """A load met rows it cannot store and was asked to fail on them."""


@dataclass
class LoadResult:
    table: DataFrame
    find_rejects: Callable[[], DataFrame]

    @cached_property
    def rejects(self) -> DataFrame:
        """Line key columns, ``id`` and ``reason``; planned when first asked for."""
        return self.find_rejects()


def _lines(feed: DataFrame, columns, order, distinct: bool) -> DataFrame:
    selected = feed.select(*order, *columns)
    if distinct:
        selected = selected.distinct()
    return nullify_columns(selected, columns)


def _first_survivors(classified: DataFrame, order) -> DataFrame:
    """Per id, its first line in feed order among the lines that pass (reason NULL).

    All lines of an id are ranked with passing lines first, and the rank filter runs after the
    window. Filtering on the reason before the window would make Spark push the filter below the
    classification and evaluate every rule twice.
    """
    ranked = first_per_key(classified, ["_id_key"], [F.col("reason").isNull().desc(), *order])
    return ranked.where(F.col("reason").isNull())


def movie_rejects(feed: DataFrame, order=FEED_ORDER) -> DataFrame:
    """Every distinct line the movies load discards, with the first step that removes it.

    Each line is joined (on its line key, which spreads evenly) to the winner marks of its id, so
    no step needs all lines of one id in one task.
    """
    classified = classify_movie_lines(_lines(feed, MOVIE_FIELDS, order, distinct=True))
    # The winners need no distinct pass: the first-per-id step already keeps one of a line's copies.
    all_lines = classify_movie_lines(_lines(feed, MOVIE_FIELDS, order, distinct=False))
    winners = _first_survivors(all_lines, order).select(
        *order, (~violates_movie_constraints()).alias("_stored")
    )
    marked = classified.join(winners, list(order), "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_stored").isNull(), F.lit("duplicate_id"))
        .when(~F.col("_stored"), F.lit("constraint"))
    )
    return marked.select(*order, "id", reason.alias("reason")).where(F.col("reason").isNotNull())


def winning_lines(feed: DataFrame, extra=(), order=FEED_ORDER) -> DataFrame:
    """Per id its first valid line, with the line's key, typed values and ``extra`` raw columns.

    ``_stored`` tells whether the movies table can hold it; a winner that it can't hold still keeps
    later lines of its id out.
    """
    columns = (*MOVIE_FIELDS, *extra)
    winners = _first_survivors(classify_movie_lines(_lines(feed, columns, order, distinct=False)), order)
    return winners.withColumn("_stored", ~violates_movie_constraints())


def deciding_genre_lines(feed: DataFrame, order=FEED_ORDER) -> DataFrame:
    """Per numeric id the first line with a genre cell, parsed, with the ``reason`` it is set aside for."""
    candidates = genre_candidates(_lines(feed, ("id", "genres"), order, distinct=False))
    return with_parsed_genres(first_per_key(candidates, ["_id_key"], order)).withColumn("reason", genre_movie_reason())


def movies_load(feed: DataFrame, on_error: str = "quarantine", order=FEED_ORDER) -> LoadResult:
    """Clean the raw feed into the movies table: first valid line per id wins.

    Winners that the stored table cannot hold are set aside (see :func:`violates_movie_constraints`).

    Copies of a line need no separate pass: the first-per-id step keeps one line per id whatever
    the number of copies, and its partial group limit runs before the shuffle.
    """
    table = to_movie_rows(winning_lines(feed, order=order).where("_stored"))
    result = LoadResult(table, lambda: movie_rejects(feed, order))
    if on_error == "fail":
        bad = result.rejects.where(F.col("reason").isin(list(BAD_ROW_STEPS)))
        if not bad.isEmpty():
            first = bad.first()
            raise LoadError(f"movies load: line {tuple(first[c] for c in order)} fails '{first['reason']}'")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return result


def genres_load(feed: DataFrame, on_error: str = "quarantine", order=FEED_ORDER) -> LoadResult:
    """Unnest each movie's genre list from the raw feed into the bridge table.

    Per numeric id the first usable line in feed order decides the genre set. The list parser runs
    after the first-per-id step, so only the deciding lines are parsed.
    """
    judged = deciding_genre_lines(feed, order)
    table = explode_genres(judged)
    rejects = judged.where(F.col("reason").isNotNull()).select(*order, "id", "reason")
    if on_error == "fail":
        if not rejects.isEmpty():
            first = rejects.first()
            raise LoadError(f"genres load: movie {first['id']} fails '{first['reason']}'")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return LoadResult(table, lambda: rejects)


_DECIMAL_SQL = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
_DATE_SHAPE_SQL = r"'\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}'"


def _number_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, {_DECIMAL_SQL}) AND isfinite(TRY_CAST(trim({column}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({column}) AS DOUBLE) END")


# The movies load's row rules in plain SQL over a table ``movie_feed``: one row per distinct line
# with its typed values and the first rule it fails (NULL when it passes).
MOVIE_LINES_SQL = f"""
SELECT *, CASE
    WHEN id IS NULL OR title IS NULL OR revenue IS NULL OR budget IS NULL OR release_date IS NULL
         OR vote_average IS NULL OR vote_count IS NULL THEN 'missing_field'
    WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'id_not_numeric'
    WHEN regexp_matches(revenue, {_DATE_SHAPE_SQL}) THEN 'revenue_is_date'
    WHEN r IS NULL OR b IS NULL OR va IS NULL THEN 'bad_number'
    WHEN NOT regexp_matches(release_date, {_DATE_SHAPE_SQL}) THEN 'date_shape'
    WHEN vc IS NULL OR vc < -2147483648 OR vc >= 2147483648 THEN 'bad_vote_count'
    WHEN r - b = 0 THEN 'zero_profit'
  END AS reason,
  CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS k
FROM (
  SELECT *, {_number_sql("revenue")} AS r, {_number_sql("budget")} AS b,
         {_number_sql("vote_average")} AS va, {_number_sql("vote_count")} AS vc
  FROM (SELECT DISTINCT src_file, src_row, {", ".join(null_if_missing_sql(c) for c in MOVIE_FIELDS)} FROM movie_feed)
)
"""

_WINNERS_SQL = f"""
SELECT *, (length(title) <= 255 AND length(release_date) <= 15 AND length('$' || format('{{:,.2f}}', r - b)) <= 50
           AND coalesce(TRY_CAST(k AS BIGINT) <= 2147483647, FALSE)) AS stored FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY src_file, src_row) AS rn
  FROM ({MOVIE_LINES_SQL}) WHERE reason IS NULL
) WHERE rn = 1
"""

MOVIES_LOAD_SQL = f"""
SELECT CAST(k AS INTEGER) AS id_movies, title, CAST(r AS FLOAT) AS revenue, CAST(b AS FLOAT) AS budget,
       release_date, CAST(va AS FLOAT) AS vote_average, CAST(trunc(vc) AS INTEGER) AS vote_count,
       '$' || format('{{:,.2f}}', r - b) AS lucro
FROM ({_WINNERS_SQL}) WHERE stored
"""

MOVIE_REJECTS_SQL = f"""
SELECT src_file, src_row, id, reason FROM (
  SELECT c.src_file, c.src_row, c.id,
         coalesce(c.reason, CASE WHEN w.stored IS NULL THEN 'duplicate_id' WHEN NOT w.stored THEN 'constraint' END) AS reason
  FROM ({MOVIE_LINES_SQL}) c LEFT JOIN ({_WINNERS_SQL}) w ON c.src_file = w.src_file AND c.src_row = w.src_row
) WHERE reason IS NOT NULL
"""
