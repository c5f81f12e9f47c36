"""Taking one export file back out of the stored tables.

Only movies whose line in the withdrawn file decided their row can change. All lines of the movies that
occur in the file are therefore looked at again, with and without the file; every other row of the stored
tables is taken over as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.patterns import id_key, is_ascii_digits
from marquee.operators import constraints
from marquee.operators.constraints import TableSpec
from marquee.plans import loads
from marquee.plans.feed_quality import shifted_row_report
from marquee.plans.merges import MOVIE_VALUES
from marquee.sources import tables
from marquee.sources.tables import computed_once


def most_shifted_file(feed: DataFrame) -> str | None:
    """The export file with most column-shifted lines (ties: the smallest path); None if there is none."""
    worst = shifted_row_report(feed).orderBy(F.col("n_shifted").desc(), "src_file").first()
    return worst["src_file"] if worst else None


def _lines_of_same_movies(feed: DataFrame, src_file: str) -> DataFrame:
    """All lines of the movies that occur in a file."""
    keyed = feed.where(is_ascii_digits(F.col("id"))).withColumn("_movie", id_key(F.col("id")))
    movies = keyed.where(F.col("src_file") == src_file).select("_movie").distinct()
    return keyed.join(movies, "_movie", "left_semi").drop("_movie")


def movie_changes(feed: DataFrame, src_file: str) -> DataFrame:
    """Movies whose stored row differs without the file: ``id_movies``, ``change`` and the row after.

    ``change`` is ``replaced``, ``removed`` (the row's values are null) or ``added``: the file's line had
    decided the movie, but the table could not hold it.
    """
    lines = computed_once(_lines_of_same_movies(
        feed.select(*loads.FEED_ORDER, *loads.MOVIE_FIELDS), src_file), "withdrawn-movies")
    before = loads.movies_load(lines).table.select("id_movies", F.struct(*MOVIE_VALUES).alias("old"))
    after = loads.movies_load(lines.where(F.col("src_file") != src_file)).table.select(
        "id_movies", F.struct(*MOVIE_VALUES).alias("new"))
    both = before.join(after, "id_movies", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
    return both.select("id_movies", change.alias("change"), "new.*")


def genre_changes(feed: DataFrame, src_file: str) -> tuple[DataFrame, DataFrame]:
    """Movies whose genre line lies in the file, and the bridge rows they have without it."""
    lines = computed_once(_lines_of_same_movies(
        feed.select(*loads.FEED_ORDER, "id", "genres"), src_file), "withdrawn-genres")
    decided = loads.genres_load(lines).table.select("id_movies")
    after = computed_once(loads.genres_load(lines.where(F.col("src_file") != src_file)).table, "genres-after")
    return decided.union(after.select("id_movies")).distinct(), after


def _store_without(spark: SparkSession, table_dir: str, spec: TableSpec, movies: DataFrame, after: DataFrame) -> int:
    kept = tables.read_stored(spark, table_dir, spec).join(movies, "id_movies", "left_anti")
    return tables.replace_table(spark, kept.unionByName(after.select(kept.columns)), table_dir, spec)


def withdraw_export(spark: SparkSession, feed: DataFrame, src_file: str | None, movies_dir: str, genres_dir: str) -> DataFrame:
    """Store both tables without a file's lines; returns the movies that changed.

    Each table is replaced as a whole or, if that fails, not at all. The stored tables must be those
    loaded from ``feed``, with the file or already without it: a second run changes nothing. Without a
    ``src_file`` nothing is withdrawn.
    """
    changes = computed_once(movie_changes(feed, src_file or ""), "movie-changes")
    if src_file is not None:
        after = changes.where("change <> 'removed'").drop("change")
        _store_without(spark, movies_dir, constraints.MOVIES, changes.select("id_movies"), after)
        _store_without(spark, genres_dir, constraints.GENRES, *genre_changes(feed, src_file))
    return changes
