"""Reports and summaries against their plain-SQL statements run on DuckDB."""

import math
import os

import duckdb
import pytest

from marquee import jobs
from marquee.plans import reports

CASES = {
    "least_profitable": reports.LEAST_PROFITABLE_SQL,
    "most_profitable": reports.MOST_PROFITABLE_SQL,
    "worst_rated": reports.WORST_RATED_SQL,
    "best_rated": reports.BEST_RATED_SQL,
    "top_genres": reports.TOP_GENRES_SQL,
    "preview_genres": reports.PREVIEW_GENRES_SQL,
    "preview_movies": reports.PREVIEW_MOVIES_SQL,
    "movie_genre_join": reports.MOVIE_GENRE_JOIN_SQL,
    "best_movie_per_genre": reports.BEST_MOVIE_PER_GENRE_SQL,
    "top_k_movies_per_genre": reports.TOP_3_MOVIES_PER_GENRE_SQL,
    "profit_whole_dollars": reports.PROFIT_WHOLE_DOLLARS_SQL,
    "genre_counts_all": reports.GENRE_COUNTS_ALL_SQL,
    "orphan_genre_rows": reports.ORPHAN_GENRE_ROWS_SQL,
    "movies_without_genres": reports.MOVIES_WITHOUT_GENRES_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in ("movies_current", "genres_current"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    got = getattr(jobs, name)(spark, folder).collect()
    expected = con.execute(CASES[name]).fetchall()
    assert _rows(got) == _rows(expected)


def test_best_movie_equals_top_one(spark, sf001):
    best = jobs.best_movie_per_genre(spark, sf001)
    top = reports.top_k_movies_per_genre(jobs._genres(spark, sf001), jobs._movies(spark, sf001), k=1)
    assert _rows(best.collect()) == _rows(top.drop("rank").collect())


def test_plans_stay_on_the_jvm(spark, sf001):
    plan = jobs.best_movie_per_genre(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Python" not in plan
    topk = jobs.least_profitable(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in topk
