"""Merges, graph jobs, estimates and models against brute-force versions on small inputs."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import estimates, merges, summaries

MOVIE_DDL = ("id_movies bigint, title string, revenue float, budget float, release_date string, "
             "vote_average float, vote_count int, lucro string")


def test_movies_upsert_and_diff(spark):
    stored = spark.createDataFrame([
        (1, "A", 1.0, 1.0, "01/01/2000", 5.0, 1, "$0.00"),
        (2, "B", 2.0, 1.0, "01/01/2000", 5.0, 1, "$1.00"),
        (3, None, 3.0, 1.0, "01/01/2000", 5.0, 1, "$2.00"),
    ], MOVIE_DDL)
    new = spark.createDataFrame([
        (2, "B", 2.0, 1.0, "01/01/2000", 6.0, 1, "$1.00"),
        (3, None, 3.0, 1.0, "01/01/2000", 5.0, 1, "$2.00"),
        (4, "D", 3.0, 1.0, "01/01/2000", 5.0, 1, "$2.00"),
    ], MOVIE_DDL)
    merged = {r["id_movies"]: r for r in merges.movies_upsert(stored, new).collect()}
    assert {k: r["change"] for k, r in merged.items()} == {1: "keep", 2: "update", 3: "same", 4: "insert"}
    assert merged[2]["vote_average"] == 6.0
    rerun = merges.movies_upsert(merges.movies_upsert(stored, new).drop("change"), new)
    assert {r["change"] for r in rerun.collect()} <= {"same", "keep"}
    diff = {r["id_movies"]: (r["change"], r["changed_columns"]) for r in merges.movies_snapshot_diff(stored, new).collect()}
    assert diff == {1: ("delete", []), 2: ("update", ["vote_average"]), 4: ("insert", [])}


def test_genres_upsert_replaces_sets(spark):
    stored = spark.createDataFrame([(1, "A", 10), (2, "B", 10), (1, "A", 11)], "id_genres int, name_genres string, id_movies int")
    new = spark.createDataFrame([(3, "C", 10)], "id_genres int, name_genres string, id_movies int")
    got = sorted(map(tuple, merges.genres_upsert(stored, new).collect()))
    assert got == [(1, "A", 11), (3, "C", 10)]


def test_genre_set_changes(spark):
    stored = spark.createDataFrame([(1, "A", 10), (2, "B", 10), (1, "A", 11), (5, "E", 12)],
                                   "id_genres int, name_genres string, id_movies int")
    new = spark.createDataFrame([(1, "A", 10), (3, "C", 10), (1, "A", 11), (4, "D", 13)],
                                "id_genres int, name_genres string, id_movies int")
    got = {r["id_movies"]: (r["added"], r["removed"]) for r in merges.genre_set_changes(stored, new).collect()}
    assert got == {10: ([3], [2]), 12: ([], [5]), 13: ([4], [])}


@pytest.fixture(scope="module")
def bridge(data_root):
    path = f"{data_root}/sf0.01/genres_current.parquet"
    rows = pq.read_table(path).to_pylist()
    per_movie = defaultdict(set)
    for r in rows:
        per_movie[r["id_movies"]].add(r["id_genres"])
    return f"{data_root}/sf0.01", rows, per_movie


def test_cooccurrence_counts_pairs(spark, bridge):
    folder, rows, per_movie = bridge
    pairs = Counter()
    for genres in per_movie.values():
        pairs.update(itertools.combinations(sorted(genres), 2))
    per_genre = Counter(r["id_genres"] for r in rows)
    got = {(r["genre_a"], r["genre_b"]): (r["n_movies"], r["jaccard"]) for r in jobs.genre_cooccurrence(spark, folder).collect()}
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        assert got[(a, b)][0] == n
        assert got[(a, b)][1] == pytest.approx(n / (per_genre[a] + per_genre[b] - n))


def test_components_on_small_graph(spark):
    rows = [(1, 100), (2, 100), (2, 101), (3, 101), (7, 102), (8, 103), (9, 103)]  # movies 100-103
    genres = spark.createDataFrame(rows, "id_genres int, id_movies int")
    got = {r["id_genres"]: (r["component"], r["component_size"]) for r in summaries.genre_components(genres).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 1), 8: (8, 2), 9: (8, 2)}


def test_pagerank_matches_power_iteration(spark):
    rows = [(1, 100), (2, 100), (3, 100), (2, 101), (4, 101), (5, 102)]
    genres = spark.createDataFrame(rows, "id_genres int, id_movies int")
    got = {r["id_genres"]: r["pagerank"] for r in summaries.genre_pagerank(genres).collect()}
    ids = [1, 2, 3, 4, 5]
    w = np.zeros((5, 5))
    for a, b in [(1, 2), (1, 3), (2, 3), (2, 4)]:
        w[a - 1, b - 1] += 1
        w[b - 1, a - 1] += 1
    out = w.sum(1)
    r = np.full(5, 0.2)
    for _ in range(500):
        r = 0.15 / 5 + 0.85 * ((w / np.where(out == 0, 1, out)[:, None]).T @ r + r[out == 0].sum() / 5)
    assert sum(got.values()) == pytest.approx(1.0)
    for i, v in enumerate(ids):
        assert got[v] == pytest.approx(r[i], abs=1e-9)


def test_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = estimates.approx_distinct_ids_per_file(jobs._feed(spark, folder)).collect()
    exact = {r["src_file"]: r["n"] for r in jobs.normalize_raw_feed(spark, folder).groupBy("src_file")
             .agg(F.count_distinct("id").alias("n")).collect()}
    for r in got:
        assert abs(r["approx_ids"] - exact[r["src_file"]]) <= 0.05 * exact[r["src_file"]]
    medians = estimates.approx_median_rating_by_year(jobs._movies(spark, folder)).collect()
    movies = pq.read_table(f"{folder}/movies_current.parquet").to_pandas()
    movies["year"] = movies.release_date.str.extract(r"\d{2}/\d{2}/(\d{4})")[0].astype(float)
    for r in medians:
        values = np.sort(movies[(movies.year == r["release_year"]) & movies.vote_average.notna()].vote_average.values)
        assert len(values) == r["n_movies"]
        ranks = np.where(values == np.float32(r["median_rating"]))[0] + 1
        assert any(abs(k - 0.5 * len(values)) <= 0.01 * len(values) + 1 for k in ranks)


def test_top_genres_estimate_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["id_genres"]: (r["approx_count"], r["n_total"]) for r in jobs.approx_top_genres(spark, folder).collect()}
    parsed = jobs.parse_genre_lists(spark, folder).where("valid").select(F.explode("parsed").alias("e"))
    exact = {r["id"]: r["n"] for r in parsed.groupBy("e.id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for gid, n in exact.items():
        if n >= 0.05 * total:
            assert gid in got
        if n < 0.01 * total:
            assert gid not in got
    for gid, (n, t) in got.items():
        assert t == total and abs(n - exact[gid]) <= 0.01 * total


def test_title_key_matches_python(spark):
    from marquee.plans.summaries import normalize_title, title_key

    titles = ["  The  Long\tRoad ", "ÉCOLE   Ⅸ", "Straße", "a\x1cb", "plain", "ﬁne  Day", "  ", "Tab\x0bEnd\r\n", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(title_key(F.col("t"))).collect()]
    assert got == [normalize_title(t) for t in titles]
