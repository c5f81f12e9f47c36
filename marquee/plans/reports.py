"""Reports over the stored movies and genre bridge tables.

Every ordering ends with the primary key, so each report has exactly one answer. Top-k reports
plan as ``TakeOrderedAndProject``; per-genre winners use a rank filter that Spark limits on the map
side, so the few dominant genres do not overload one task. Joins carry no broadcast hint: both
tables grow with the data, and adaptive execution picks broadcast only when the runtime size
allows it.

The ``*_SQL`` constants state the same reports in plain SQL over tables named ``movies_current``
and ``genres_current``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import profit_cents, whole_dollars, whole_units
from marquee.functions.patterns import id_number
from marquee.operators.neighbours import nearest_texts
from marquee.operators.ordering import top_k, top_per_group
from marquee.plans.loads import winning_lines

MOVIE_COLUMNS = ("id_movies", "title", "revenue", "budget", "release_date", "vote_average", "vote_count", "lucro")


def least_profitable(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the lowest whole-dollar profit read from the profit text."""
    ranked = movies.withColumn("_dollars", whole_units(F.col("lucro"))).where(F.col("_dollars").isNotNull())
    return top_k(ranked, [F.col("_dollars").asc(), F.col("id_movies").asc()], k).select(*MOVIE_COLUMNS)


def most_profitable(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the highest whole-dollar profit; cents are ignored, so $30.75 ties $30.00."""
    ranked = movies.withColumn("_dollars", whole_units(F.col("lucro"))).where(F.col("_dollars").isNotNull())
    return top_k(ranked, [F.col("_dollars").desc(), F.col("id_movies").asc()], k).select(*MOVIE_COLUMNS)


def worst_rated(movies: DataFrame, k: int = 10, votes_above: int = 1) -> DataFrame:
    """The k lowest-rated movies among those with more than ``votes_above`` votes."""
    kept = movies.where((F.col("vote_count") > votes_above) & F.col("vote_average").isNotNull())
    return top_k(kept, [F.col("vote_average").asc(), F.col("id_movies").asc()], k).select(*MOVIE_COLUMNS)


def best_rated(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rated movies, with no vote threshold."""
    kept = movies.where(F.col("vote_average").isNotNull())
    return top_k(kept, [F.col("vote_average").desc(), F.col("id_movies").asc()], k).select(*MOVIE_COLUMNS)


def top_genres(genres: DataFrame, k: int = 10) -> DataFrame:
    """The k genres with the most bridge rows; no join, so rows of absent movies count."""
    counts = genres.groupBy("id_genres").agg(F.count("id_genres").alias("qtd_repete_genero"))
    return top_k(counts, [F.col("qtd_repete_genero").desc(), F.col("id_genres").asc()], k)


def preview_genres(genres: DataFrame, k: int = 5) -> DataFrame:
    """The k bridge rows with the highest genre ids."""
    return top_k(genres, [F.col("id_genres").desc(), F.col("id_movies").asc()], k).select(
        "id_genres", "name_genres", "id_movies"
    )


def preview_movies(movies: DataFrame, k: int = 5) -> DataFrame:
    """Any k stored movies, unchanged (the k smallest ids, so the preview is repeatable)."""
    return top_k(movies, [F.col("id_movies").asc()], k).select(*MOVIE_COLUMNS)


def movie_genre_join(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Bridge rows joined to their movie; rows without a movie drop out."""
    g = genres.select(
        "id_genres", "name_genres", F.col("id_movies").cast("bigint").alias("id_movies")
    )
    m = movies.select("id_movies", "title", "vote_average", "vote_count", "lucro")
    return g.join(m, "id_movies", "inner").select(
        "id_genres", "id_movies", "name_genres", "title", "vote_average", "vote_count", "lucro"
    )


def top_k_movies_per_genre(genres: DataFrame, movies: DataFrame, k: int = 3, min_votes: int = 0) -> DataFrame:
    """Per genre, the k best-rated movies with at least ``min_votes`` votes, with their rank."""
    joined = movie_genre_join(genres, movies).where(
        (F.col("vote_count") >= min_votes) & F.col("vote_average").isNotNull()
    )
    order = [F.col("vote_average").desc(), F.col("vote_count").desc(), F.col("id_movies").asc()]
    return top_per_group(joined, ["id_genres"], order, k, rank_col="rank").select(
        "id_genres", F.col("rank").cast("int"), "id_movies", "title", "vote_average", "vote_count"
    )


def similar_movies(feed: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` others whose overviews use the most similar words."""
    movies = winning_lines(feed, extra=("overview",)).where("_stored AND overview IS NOT NULL")
    found = nearest_texts(movies.select(id_number(F.col("id")).alias("id"), F.col("overview").alias("text")), k)
    return found.select(F.col("id").cast("int").alias("id_movies"), "rank", F.col("other").cast("int").alias("similar_id"), "similarity")


def best_movie_per_genre(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the best-rated joined movie; ties go to more votes, then the smaller id."""
    joined = movie_genre_join(genres, movies)
    order = [
        F.col("vote_average").desc_nulls_last(),
        F.col("vote_count").desc_nulls_last(),
        F.col("id_movies").asc(),
    ]
    return top_per_group(joined, ["id_genres"], order, 1).select(
        "id_genres", "id_movies", "title", "vote_average", "vote_count"
    )


def profit_whole_dollars(movies: DataFrame) -> DataFrame:
    """Every stored profit text as exact cents, whole dollars and a loss flag."""
    cents = profit_cents(F.col("lucro"))
    return movies.select(
        "id_movies",
        cents.alias("profit_cents"),
        cents.try_cast("bigint").alias("profit_dollars"),
        (cents < 0).alias("is_loss"),
    )


def genre_counts_all(genres: DataFrame) -> DataFrame:
    """Bridge rows per genre, with the genre's most frequent non-null name (ties: smallest)."""
    per_name = genres.groupBy("id_genres", "name_genres").agg(F.count(F.lit(1)).alias("_n"))
    best = F.struct((-F.col("_n")).alias("neg"), F.col("name_genres").alias("name"))
    return per_name.groupBy("id_genres").agg(
        F.min(F.when(F.col("name_genres").isNotNull(), best))["name"].alias("name_genres"),
        F.sum("_n").cast("bigint").alias("n_movies"),
    )


def orphan_genre_rows(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Bridge rows whose movie is missing from the movies table (legal: there is no foreign key)."""
    ids = movies.select(F.col("id_movies").alias("_id"))
    return genres.join(ids, F.col("id_movies").cast("bigint") == F.col("_id"), "left_anti").select(
        "id_genres", "name_genres", "id_movies"
    )


def movies_without_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Stored movies that have no bridge row."""
    ids = genres.select(F.col("id_movies").cast("bigint").alias("_id"))
    return movies.join(ids, F.col("id_movies") == F.col("_id"), "left_anti").select("id_movies", "title")


_WHOLE = "TRY_CAST(TRY_CAST(replace(replace(lucro, '$', ''), ',', '') AS DECIMAL(38,6)) AS BIGINT)"
_MOVIE_COLS = ", ".join(MOVIE_COLUMNS)

LEAST_PROFITABLE_SQL = f"""
SELECT {_MOVIE_COLS} FROM movies_current
WHERE {_WHOLE} IS NOT NULL
ORDER BY trunc(TRY_CAST(replace(replace(lucro, '$', ''), ',', '') AS DECIMAL(38,6))) ASC, id_movies ASC
LIMIT 10
"""

MOST_PROFITABLE_SQL = f"""
SELECT {_MOVIE_COLS} FROM movies_current
WHERE {_WHOLE} IS NOT NULL
ORDER BY trunc(TRY_CAST(replace(replace(lucro, '$', ''), ',', '') AS DECIMAL(38,6))) DESC, id_movies ASC
LIMIT 10
"""

WORST_RATED_SQL = f"""
SELECT {_MOVIE_COLS} FROM movies_current
WHERE vote_count > 1 AND vote_average IS NOT NULL
ORDER BY vote_average ASC, id_movies ASC LIMIT 10
"""

BEST_RATED_SQL = f"""
SELECT {_MOVIE_COLS} FROM movies_current
WHERE vote_average IS NOT NULL
ORDER BY vote_average DESC, id_movies ASC LIMIT 10
"""

TOP_GENRES_SQL = """
SELECT id_genres, COUNT(id_genres) AS qtd_repete_genero FROM genres_current
GROUP BY id_genres ORDER BY qtd_repete_genero DESC, id_genres ASC LIMIT 10
"""

PREVIEW_GENRES_SQL = """
SELECT id_genres, name_genres, id_movies FROM genres_current
ORDER BY id_genres DESC, id_movies ASC LIMIT 5
"""

PREVIEW_MOVIES_SQL = f"""
SELECT {_MOVIE_COLS} FROM movies_current ORDER BY id_movies LIMIT 5
"""

MOVIE_GENRE_JOIN_SQL = """
SELECT g.id_genres, m.id_movies, g.name_genres, m.title, m.vote_average, m.vote_count, m.lucro
FROM genres_current g JOIN movies_current m ON CAST(g.id_movies AS BIGINT) = m.id_movies
"""

BEST_MOVIE_PER_GENRE_SQL = """
SELECT id_genres, id_movies, title, vote_average, vote_count FROM (
  SELECT g.id_genres, m.id_movies, m.title, m.vote_average, m.vote_count,
         ROW_NUMBER() OVER (PARTITION BY g.id_genres
                            ORDER BY m.vote_average DESC NULLS LAST, m.vote_count DESC NULLS LAST,
                                     m.id_movies ASC) AS rn
  FROM genres_current g JOIN movies_current m ON CAST(g.id_movies AS BIGINT) = m.id_movies
) WHERE rn = 1
"""

TOP_3_MOVIES_PER_GENRE_SQL = """
SELECT id_genres, CAST(rn AS INTEGER) AS rank, id_movies, title, vote_average, vote_count FROM (
  SELECT g.id_genres, m.id_movies, m.title, m.vote_average, m.vote_count,
         ROW_NUMBER() OVER (PARTITION BY g.id_genres
                            ORDER BY m.vote_average DESC, m.vote_count DESC, m.id_movies ASC) AS rn
  FROM genres_current g JOIN movies_current m ON CAST(g.id_movies AS BIGINT) = m.id_movies
  WHERE m.vote_count >= 0 AND m.vote_average IS NOT NULL
) WHERE rn <= 3
"""

PROFIT_WHOLE_DOLLARS_SQL = r"""
SELECT id_movies, c AS profit_cents, CAST(trunc(c) AS BIGINT) AS profit_dollars, c < 0 AS is_loss FROM (
  SELECT id_movies,
         CASE WHEN regexp_full_match(lucro, '\$-?[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}')
              THEN CAST(replace(replace(lucro, '$', ''), ',', '') AS DECIMAL(20,2)) END AS c
  FROM movies_current)
"""

GENRE_COUNTS_ALL_SQL = """
WITH per_name AS (
  SELECT id_genres, name_genres, COUNT(*) AS n FROM genres_current GROUP BY id_genres, name_genres
)
SELECT id_genres,
       arg_min(name_genres, (-n, name_genres)) FILTER (WHERE name_genres IS NOT NULL) AS name_genres,
       CAST(SUM(n) AS BIGINT) AS n_movies
FROM per_name GROUP BY id_genres
"""

ORPHAN_GENRE_ROWS_SQL = """
SELECT g.id_genres, g.name_genres, g.id_movies FROM genres_current g
WHERE NOT EXISTS (SELECT 1 FROM movies_current m WHERE m.id_movies = g.id_movies)
"""

MOVIES_WITHOUT_GENRES_SQL = """
SELECT m.id_movies, m.title FROM movies_current m
WHERE NOT EXISTS (SELECT 1 FROM genres_current g WHERE g.id_movies = m.id_movies)
"""
