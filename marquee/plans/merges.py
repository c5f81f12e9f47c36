"""Merging a fresh load into the stored tables, and diffing the two.

Each merge is one full outer (or anti) join on the key; both sides are unique per key, so no
key is hot. Comparisons are null-safe, and floats compare as their stored 32-bit values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import constraints
from marquee.sources import tables

MOVIE_VALUES = ("title", "revenue", "budget", "release_date", "vote_average", "vote_count", "lucro")


def _movie_sides(stored: DataFrame, new: DataFrame) -> DataFrame:
    old = stored.select(
        F.col("id_movies").cast("bigint").alias("id_movies"),
        *[F.col(c).alias(f"_old_{c}") for c in MOVIE_VALUES],
        F.lit(True).alias("_in_old"),
    )
    fresh = new.select(
        F.col("id_movies").cast("bigint").alias("id_movies"),
        *[F.col(c).alias(f"_new_{c}") for c in MOVIE_VALUES],
        F.lit(True).alias("_in_new"),
    )
    return old.join(fresh, "id_movies", "full_outer")


def _differs(column: str) -> F.Column:
    return ~F.col(f"_old_{column}").eqNullSafe(F.col(f"_new_{column}"))


def movies_upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New ids inserted, present ids replaced, ids absent from the load kept; with the change kind."""
    both = _movie_sides(stored, new)
    in_new = F.col("_in_new").isNotNull()
    in_old = F.col("_in_old").isNotNull()
    any_diff = F.lit(False)
    for c in MOVIE_VALUES:
        any_diff = any_diff | _differs(c)
    change = (
        F.when(in_new & ~in_old, "insert")
        .when(in_new & any_diff, "update")
        .when(in_new, "same")
        .otherwise("keep")
    )
    return both.select(
        "id_movies",
        *[F.when(in_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in MOVIE_VALUES],
        change.alias("change"),
    )


def movies_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids inserted, deleted or updated between two versions, with the changed column names."""
    both = _movie_sides(old, new)
    in_new = F.col("_in_new").isNotNull()
    in_old = F.col("_in_old").isNotNull()
    changed = F.filter(
        F.array(*[F.when(_differs(c), F.lit(c)) for c in MOVIE_VALUES]), lambda x: x.isNotNull()
    )
    change = F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete").when(F.size(changed) > 0, "update")
    return both.select(
        "id_movies",
        change.alias("change"),
        F.when(in_new & in_old, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def rating_drift(old: DataFrame, new: DataFrame, min_rating_change: float = 1.0, min_vote_change: int = 1000) -> DataFrame:
    """Movies in both tables whose rating or vote count changed by more than a threshold.

    Ratings are compared as stored, and their difference is rounded to four decimals. A change from or to
    a value that is null or not finite is null and exceeds no threshold.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("id_movies").cast("bigint").alias("id_movies"),
                            F.col("vote_average").cast("float").alias(f"{name}_vote_average"),
                            F.col("vote_count").cast("int").alias(f"{name}_vote_count"))

    def finite(rating: str) -> Column:
        return F.when(F.abs(rating) < float("inf"), F.col(rating).cast("double"))

    rating = F.round(finite("new_vote_average") - finite("old_vote_average"), 4)
    votes = F.col("new_vote_count").cast("bigint") - F.col("old_vote_count")
    changes = side(old, "old").join(side(new, "new"), "id_movies").select(
        "id_movies", "old_vote_average", "new_vote_average", rating.alias("rating_change"),
        "old_vote_count", "new_vote_count", votes.alias("vote_change"))
    return changes.where((F.abs("rating_change") > min_rating_change) | (F.abs("vote_change") > min_vote_change))


def genres_upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Each reloaded movie's genre set replaced by the new one; other movies' rows kept."""
    reloaded = new.select(F.col("id_movies").alias("_id")).distinct()
    kept = stored.join(reloaded, stored["id_movies"] == F.col("_id"), "left_anti")
    cols = ["id_genres", "name_genres", "id_movies"]
    return new.select(*cols).unionByName(kept.select(*cols))


def genre_set_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per movie in either table whose genre set differs: genre ids added and removed by a new load.

    One full outer join on the (genre, movie) key, then one aggregation per movie; each movie's
    arrays are bounded by the number of genres.
    """
    old = stored.select("id_genres", "id_movies", F.lit(True).alias("_old")).distinct()
    fresh = new.select("id_genres", "id_movies", F.lit(True).alias("_new")).distinct()
    both = old.join(fresh, ["id_genres", "id_movies"], "full_outer")
    added = F.when(F.col("_old").isNull(), F.col("id_genres"))
    removed = F.when(F.col("_new").isNull(), F.col("id_genres"))
    return (
        both.groupBy("id_movies")
        .agg(
            F.sort_array(F.collect_list(added)).alias("added"),
            F.sort_array(F.collect_list(removed)).alias("removed"),
        )
        .where((F.size("added") > 0) | (F.size("removed") > 0))
    )


def upsert_movies_table(spark: SparkSession, table_dir: str, new: DataFrame) -> int:
    """Merge a fresh movies load into a stored table and commit the result as its next version.

    The merge reads the current version while the new one is written to its own folder, and the
    key constraints are checked before the commit; a rerun with the same load commits the same rows.
    """
    stored = tables.read_stored(spark, table_dir, constraints.MOVIES)
    merged = movies_upsert(stored, new).drop("change")
    return tables.replace_table(spark, merged, table_dir, constraints.MOVIES)


def upsert_genres_table(spark: SparkSession, table_dir: str, new: DataFrame) -> int:
    """Merge a fresh genres load into a stored bridge table and commit it as the next version."""
    stored = tables.read_stored(spark, table_dir, constraints.GENRES)
    return tables.replace_table(spark, genres_upsert(stored, new), table_dir, constraints.GENRES)
