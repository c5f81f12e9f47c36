"""The history of every movie: each version of its data that the exports delivered.

A version is a run of successive lines with the same data. One movie can hold a large share of all
lines, so no step takes all lines of a movie into one task. Lines are first cut into segments of at most
``SEGMENT`` line numbers of one file, and the runs inside each segment are found. Then the segments of a
movie, of which there are few, are put in order: where the last run of one has the same data as the first
run of the next, the two are one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.patterns import export_date
from marquee.operators.cleaning import MOVIE_FIELDS, classify_movie_lines, to_movie_rows, violates_movie_constraints
from marquee.sources.feed import feed_lines
from marquee.sources.tables import computed_once

SEGMENT = 1 << 16
VALUES = ("title", "revenue", "budget", "release_date", "vote_average", "vote_count", "lucro")


def _storable_lines(feed: DataFrame) -> DataFrame:
    """Each line that the movies table would hold if it were the only one of its id, as its row there."""
    lines = classify_movie_lines(feed_lines(feed, MOVIE_FIELDS, extra=()))
    valid = lines.where(F.col("reason").isNull() & ~violates_movie_constraints())
    return to_movie_rows(valid, keep=("src_file", "src_row"))


def movie_history(feed: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """One row per movie and version, numbered from 1 in feed order.

    ``n_lines`` counts the version's lines. ``valid_from`` is the export date of the first of them (null
    if its path names none), ``valid_to`` that of the next version (null for the last one).
    """
    places = ["id_movies", "src_file", "segment"]
    values = F.struct(*VALUES)
    in_order = Window.partitionBy(*places).orderBy("src_row")
    lines = _storable_lines(feed).select("id_movies", "src_file", F.floor(F.col("src_row") / segment).alias("segment"),
                                         "src_row", values.alias("data"))
    changes = lines.withColumn("before", F.lag("data").over(in_order)).withColumn(
        "changed", (F.col("before").isNotNull() & (F.col("before") != F.col("data"))).cast("long"))
    runs = computed_once(
        changes.withColumn("run", F.sum("changed").over(in_order)).groupBy(*places, "run").agg(
            F.count("*").alias("n_lines"), F.min("src_row").alias("src_row"), F.first("data").alias("data")), "history-runs")

    movie = Window.partitionBy("id_movies").orderBy("src_file", "segment")
    segments = runs.groupBy(*places).agg(F.min_by("data", "run").alias("first"), F.max_by("data", "run").alias("last"),
                                         F.max("run").alias("changes"))
    segments = segments.withColumn("before", F.lag("last").over(movie)).withColumn(
        "new", F.when(F.col("before") == F.col("first"), 0).otherwise(1).cast("long"))
    earlier = F.coalesce(F.sum(F.col("new") + F.col("changes")).over(movie.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = segments.select(*places, (earlier + F.col("new")).alias("offset"))

    versions = computed_once(
        runs.join(offsets, places).groupBy("id_movies", (F.col("offset") + F.col("run")).alias("version_no")).agg(
            F.sum("n_lines").alias("n_lines"), F.min(F.struct("src_file", "src_row")).alias("place"), F.first("data").alias("data"))
        .select("id_movies", "version_no", "data.*", "n_lines", export_date(F.col("place.src_file")).alias("valid_from")),
        "history-versions")
    following = versions.select("id_movies", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["id_movies", "version_no"], "left")
