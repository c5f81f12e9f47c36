"""Approximate reports: distinct ids per export file, profit quartiles, frequent genres, medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.patterns import release_year
from marquee.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from marquee.plans.feed_quality import valid_genre_elements
from marquee.plans.reports import profit_whole_dollars
from marquee.sources.feed import feed_lines


def approx_distinct_ids_per_file(feed: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Per export file: exact distinct lines and an estimate of distinct non-null raw ids."""
    lines = feed_lines(feed, ("id",), extra=())
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        approx_distinct(F.col("id"), rel_error).alias("approx_ids"),
    )


def approx_profit_quantiles_by_genre(genres: DataFrame, movies: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per genre: joined movies with a profit, and approximate quartiles of whole-dollar profit."""
    profits = profit_whole_dollars(movies).select("id_movies", "profit_dollars")
    rows = genres.select("id_genres", F.col("id_movies").cast("bigint").alias("id_movies")).join(
        profits.where(F.col("profit_dollars").isNotNull()), "id_movies")
    q = approx_quantiles(F.col("profit_dollars"), (0.25, 0.5, 0.75), rank_error)
    return rows.groupBy("id_genres").agg(F.count(F.lit(1)).alias("n_movies"), q.alias("_q")).select(
        "id_genres", "n_movies",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_top_genres(feed: DataFrame, support: float = 0.05, error: float = 0.01) -> DataFrame:
    """Genres carrying at least ``support`` of all elements of valid genre lists, one pass."""
    elements = valid_genre_elements(feed).select(F.col("id").alias("id_genres"))
    return frequent_items(elements, "id_genres", support, error).select("id_genres", "approx_count", "n_total")


def approx_median_rating_by_year(movies: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per release year: movies with a rating and their approximate median rating."""
    rows = movies.withColumn("release_year", release_year(F.col("release_date"))).where(
        F.col("release_year").isNotNull() & F.col("vote_average").isNotNull()
    )
    return rows.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        approx_quantiles(F.col("vote_average"), (0.5,), rank_error)[0].alias("median_rating"),
    )
