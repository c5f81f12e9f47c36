"""Analytics over the stored movies and genre tables: profit, ratings, years, genre pairs, rankings.

Profit always comes from the stored profit text (exact cents), never from the 32-bit revenue and
budget columns, which lose precision.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee._shipping import ship_by_value
from marquee.functions.money import profit_cents
from marquee.functions.patterns import release_year
from marquee.operators.graph import connected_components, pagerank
from marquee.operators.ordering import top_k_ranked
from marquee.plans.reports import movie_genre_join

ship_by_value(__name__)


def _with_profit(df: DataFrame) -> DataFrame:
    return df.withColumn("_cents", profit_cents(F.col("lucro")))


def genre_profit_summary(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: movies with a profit, total and average profit, and how many lost money."""
    rows = _with_profit(movie_genre_join(genres, movies)).where(F.col("_cents").isNotNull())
    return rows.groupBy("id_genres").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("_cents").cast("decimal(30,2)").alias("total_profit"),
        (F.sum("_cents").cast("double") / F.count(F.lit(1))).alias("avg_profit"),
        F.count_if(F.col("_cents") < 0).alias("n_losses"),
    )


def genre_rating_summary(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: plain and vote-weighted average rating, and total votes."""
    rows = movie_genre_join(genres, movies).where(
        F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull()
    )
    rating = F.col("vote_average").cast("double")
    total_votes = F.sum(F.col("vote_count").cast("bigint"))
    return rows.groupBy("id_genres").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg(rating).alias("avg_rating"),
        total_votes.alias("total_votes"),
        F.when(total_votes != 0, F.sum(rating * F.col("vote_count")) / total_votes).alias("weighted_rating"),
    )


def release_year_summary(movies: DataFrame) -> DataFrame:
    """Per release year: movies, total whole-dollar profit and average rating."""
    rows = _with_profit(movies).withColumn("release_year", release_year(F.col("release_date")))
    return rows.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum(F.col("_cents").try_cast("bigint")).alias("total_profit_dollars"),
        F.avg(F.col("vote_average").cast("double")).alias("avg_rating"),
    )


def genre_by_year_counts(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined movies per genre and release year, and their share of that year's joined rows."""
    years = movies.select("id_movies", release_year(F.col("release_date")).alias("release_year"))
    rows = genres.select("id_genres", F.col("id_movies").cast("bigint").alias("id_movies")).join(
        years.where(F.col("release_year").isNotNull()), "id_movies")
    counts = rows.groupBy("id_genres", "release_year").agg(F.count(F.lit(1)).alias("n_movies"))
    # The window runs over the small per-(genre, year) table, one partition per year.
    per_year = Window.partitionBy("release_year")
    return counts.withColumn("share", F.col("n_movies") / F.sum("n_movies").over(per_year))


def genre_pairs(genres: DataFrame) -> DataFrame:
    """Distinct pairs ``genre_a < genre_b`` listed for the same movie, one row per movie and pair.

    Each movie's genre set is bounded by the number of genres; its pairs are generated inside the
    row and counted with partial aggregation, so the shuffle carries at most one row per pair and
    map task.
    """
    sets = genres.groupBy("id_movies").agg(F.sort_array(F.collect_set("id_genres")).alias("g"))
    pairs = F.flatten(F.transform(
        F.col("g"),
        lambda a, i: F.transform(
            F.slice(F.col("g"), i + 2, F.greatest(F.size("g"), F.lit(1))),
            lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
        ),
    ))
    return sets.select(F.inline(pairs))


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Per pair of genres sharing a movie: movies listing both, and their Jaccard index."""
    pair_counts = genre_pairs(genres).groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))
    per_genre = genres.groupBy("id_genres").agg(F.count_distinct("id_movies").alias("_m"))
    a = per_genre.select(F.col("id_genres").alias("genre_a"), F.col("_m").alias("_ma"))
    b = per_genre.select(F.col("id_genres").alias("genre_b"), F.col("_m").alias("_mb"))
    return (
        pair_counts.join(a, "genre_a").join(b, "genre_b")
        .withColumn("jaccard", F.col("n_movies") / (F.col("_ma") + F.col("_mb") - F.col("n_movies")))
        .select("genre_a", "genre_b", "n_movies", "jaccard")
    )


def roi_ranking(movies: DataFrame, k: int = 100, min_budget: float = 1) -> DataFrame:
    """Top k movies by profit over budget, among movies with a budget of at least ``min_budget``."""
    rows = _with_profit(movies).where(
        F.col("budget").isNotNull() & (F.col("budget") >= min_budget) & F.col("_cents").isNotNull()
    ).withColumn("roi", F.col("_cents").cast("double") / F.col("budget").cast("double"))
    ranked = top_k_ranked(rows, [F.col("roi").desc(), F.col("id_movies").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "id_movies", "title", "budget", "roi")


def weighted_rating_ranking(movies: DataFrame, m: float = 100, k: int = 100) -> DataFrame:
    """Top k movies by a rating pulled toward the overall mean for thinly voted movies."""
    rows = movies.where(F.col("vote_average").isNotNull() & (F.col("vote_count") >= 0))
    mean = rows.select(F.avg(F.col("vote_average").cast("double"))).scalar()
    v = F.col("vote_count").cast("double")
    r = F.col("vote_average").cast("double")
    scored = rows.withColumn("score", (v / (v + m)) * r + (F.lit(m) / (v + m)) * mean)
    ranked = top_k_ranked(scored, [F.col("score").desc(), F.col("id_movies").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "id_movies", "title", "vote_average", "vote_count", "score")


_SPACES = re.compile(r"\s+")


def normalize_title(title):
    """NFKC, case-folded, trimmed, inner white space runs made one space."""
    if title is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFKC", title).casefold()).strip()


@F.pandas_udf(T.StringType())
def _title_key_python(titles: pd.Series) -> pd.Series:
    return titles.map(normalize_title, na_action="ignore")


# The ASCII characters Python treats as white space when splitting text.
_ASCII_SPACE = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]"


def title_key(title: F.Column) -> F.Column:
    """Normalized title: NFKC, case-folded, trimmed, inner white space runs made one space.

    For pure-ASCII titles NFKC changes nothing and case folding is lower-casing, so the key is
    built on the JVM; only other titles go to the Python helper.
    """
    ascii_only = F.coalesce(title.rlike("^[\\x00-\\x7f]*\\z"), F.lit(False))
    collapsed = F.regexp_replace(F.lower(title), _ASCII_SPACE + "+", " ")
    jvm_key = F.regexp_replace(collapsed, "^ | $", "")
    return F.when(ascii_only, jvm_key).otherwise(_title_key_python(F.when(~ascii_only, title)))


def duplicate_title_candidates(movies: DataFrame) -> DataFrame:
    """Stored movies under different ids sharing a normalized title and release year."""
    rows = movies.where(F.col("title").isNotNull()).select(
        "id_movies",
        title_key(F.col("title")).alias("title_key"),
        release_year(F.col("release_date")).alias("release_year"),
    ).where(F.col("release_year").isNotNull())
    return (
        rows.groupBy("title_key", "release_year")
        .agg(
            F.count_distinct("id_movies").alias("n_ids"),
            F.sort_array(F.collect_set(F.col("id_movies").cast("int"))).alias("ids"),
        )
        .where(F.col("n_ids") >= 2)
    )


def genre_components(genres: DataFrame) -> DataFrame:
    """Connected components of the genre graph (two genres linked when a movie lists both)."""
    vertices = genres.select(F.col("id_genres").alias("id")).distinct()
    edges = genre_pairs(genres).select(F.col("genre_a").alias("src"), F.col("genre_b").alias("dst")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("id_genres"), F.col("label").alias("component"), "component_size"
    )


def genre_pagerank(genres: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of genres in the co-occurrence graph, edges weighted by shared movies."""
    vertices = genres.select(F.col("id_genres").alias("id")).distinct()
    pairs = genre_cooccurrence(genres)
    edges = pairs.select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("n_movies").cast("double").alias("weight")
    )
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(vertices, edges, damping=damping, tol=tol)
    return ranks.select(F.col("id").alias("id_genres"), F.col("rank").alias("pagerank"))


_YEAR_SQL = r"TRY_CAST(regexp_extract(release_date, '\p{Nd}{2}/\p{Nd}{2}/(\p{Nd}{4})', 1) AS INTEGER)"
_CENTS_SQL = (r"CASE WHEN regexp_full_match(lucro, '\$-?[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') "
              r"THEN CAST(replace(replace(lucro, '$', ''), ',', '') AS DECIMAL(20,2)) END")

GENRE_BY_YEAR_COUNTS_SQL = f"""
WITH counts AS (
  SELECT g.id_genres, {_YEAR_SQL} AS release_year, COUNT(*) AS n_movies
  FROM genres_current g JOIN movies_current m ON CAST(g.id_movies AS BIGINT) = m.id_movies
  WHERE {_YEAR_SQL} IS NOT NULL GROUP BY 1, 2
)
SELECT id_genres, release_year, n_movies, n_movies / SUM(n_movies) OVER (PARTITION BY release_year) AS share
FROM counts
"""

GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT id_genres, id_movies FROM genres_current),
pairs AS (
  SELECT a.id_genres AS genre_a, b.id_genres AS genre_b, COUNT(*) AS n_movies
  FROM g a JOIN g b ON a.id_movies = b.id_movies AND a.id_genres < b.id_genres GROUP BY 1, 2
),
per AS (SELECT id_genres, COUNT(*) AS m FROM g GROUP BY 1)
SELECT genre_a, genre_b, n_movies, n_movies / (pa.m + pb.m - n_movies) AS jaccard
FROM pairs JOIN per pa ON pa.id_genres = genre_a JOIN per pb ON pb.id_genres = genre_b
"""

ROI_RANKING_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY roi DESC, id_movies) AS INTEGER) AS rank, id_movies, title, budget, roi
FROM (
  SELECT id_movies, title, budget, CAST(c AS DOUBLE) / CAST(budget AS DOUBLE) AS roi
  FROM (SELECT *, {_CENTS_SQL} AS c FROM movies_current)
  WHERE budget IS NOT NULL AND budget >= 1 AND c IS NOT NULL
)
QUALIFY rank <= 100
"""

GENRE_PROFIT_SUMMARY_SQL = f"""
SELECT g.id_genres, COUNT(*) AS n_movies, CAST(SUM(c) AS DECIMAL(30,2)) AS total_profit,
       CAST(SUM(c) AS DOUBLE) / COUNT(*) AS avg_profit, COUNT(*) FILTER (WHERE c < 0) AS n_losses
FROM genres_current g JOIN (SELECT id_movies, {_CENTS_SQL} AS c FROM movies_current) m
  ON CAST(g.id_movies AS BIGINT) = m.id_movies
WHERE c IS NOT NULL GROUP BY g.id_genres
"""
