"""Ordering operators against brute force, with one group holding most rows."""

import random

from pyspark.sql import functions as F

from marquee.operators.ordering import first_per_key, number_in_order, top_k_ranked, top_per_group
from marquee.plans import merges


def _rows(n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else f"g{rng.randint(0, 20)}"
        rows.append((group, rng.randint(-50, 10_000), rng.random()))
    unique = {(g, s): v for g, s, v in rows}
    return [(g, s, v) for (g, s), v in unique.items()]


def test_number_in_order_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, s bigint, v double").repartition(7)
    for bucket in (3, 1000, 1 << 20):
        got = {(r["g"], r["s"]): r["n"] for r in number_in_order(df, "g", "s", out="n", bucket_size=bucket).collect()}
        expected = {key: i + 1 for i, key in enumerate(sorted((g, s) for g, s, _ in rows))}
        assert got == expected
    keys = spark.createDataFrame([(g, s) for g, s, _ in rows] * 2, "g string, s bigint")
    got = {(r["g"], r["s"]): r["n"] for r in number_in_order(df, "g", "s", out="n", bucket_size=5, keys=keys).collect()}
    assert got == expected


def test_first_and_top_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, s bigint, v double").repartition(5)
    first = {r["g"]: r["s"] for r in first_per_key(df, ["g"], ["s"]).collect()}
    best = {}
    for g, s, _ in rows:
        best[g] = min(best.get(g, s), s)
    assert first == best
    top = top_per_group(df, ["g"], [F.col("v").desc()], 3, rank_col="r").where("g = 'hot'").orderBy("r").collect()
    expected = sorted((v for g, _, v in rows if g == "hot"), reverse=True)[:3]
    assert [r["v"] for r in top] == expected and [r["r"] for r in top] == [1, 2, 3]
    ranked = top_k_ranked(df, [F.col("v").asc()], 4).collect()
    assert [r["v"] for r in ranked] == sorted(v for _, _, v in rows)[:4]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]


def test_rating_drift_reports_changes_beyond_the_thresholds(spark):
    schema = "id_movies int, vote_average float, vote_count int"
    nan = float("nan")
    old = spark.createDataFrame([(1, 5.0, 10), (2, 5.0, 10), (3, 5.1, 10), (4, nan, 10), (5, None, 2000), (6, 1.0, 1)], schema)
    new = spark.createDataFrame([(1, 6.0, 1010), (2, 3.9, 10), (3, 5.1, 1011), (4, 9.0, 10), (5, 9.0, 0), (7, 9.0, 9)], schema)
    got = {r["id_movies"]: (r["rating_change"], r["vote_change"]) for r in merges.rating_drift(old, new).collect()}
    assert got == {2: (-1.1, 0), 3: (0.0, 1001), 5: (None, -2000)}
