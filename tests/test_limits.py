"""No silent cuts: long texts, long chains, large profits and large ids."""

import pytest
from pyspark.sql import functions as F
from marquee.functions.money import whole_dollars, whole_units
from marquee.operators.graph import connected_components
from marquee.plans import reports
from marquee.sources import landing


def _movies(spark, rows):
    return spark.createDataFrame(rows, "id_movies bigint, title string, revenue float, budget float, release_date string, "
                                       "vote_average float, vote_count int, lucro string")


def test_profits_beyond_64_bits_are_ranked(spark):
    movies = _movies(spark, [(1, "a", 1.0, 1.0, "01/01/2001", 5.0, 9, "$5.99"),
                             (2, "b", 1.0, 1.0, "01/01/2001", 5.0, 9, "$20,000,000,000,000,000,000.00"),
                             (3, "c", 1.0, 1.0, "01/01/2001", 5.0, 9, "$-1.99")])
    assert [r[0] for r in movies.select(whole_units(F.col("lucro"))).collect()] == [5, 2 * 10 ** 19, -1]
    assert [r[0] for r in movies.select(whole_dollars(F.col("lucro"))).collect()] == [5, None, -1]
    top = reports.most_profitable(movies).collect()
    assert len(top) == 3 and "20,000,000,000,000,000,000" in str(top[0])


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(149)], "src int, dst int")
    labels = connected_components(spark.range(150).select(F.col("id").cast("int")), edges)
    assert {r["label"] for r in labels.collect()} == {0}


def test_fetched_file_can_be_landed(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as out:
        out.write("id;title\n1;a\n")
    manifest = spark.createDataFrame([(1, f"file://{scratch}/export.csv", "exports/1.csv", True)],
                                     "source_id bigint, uri string, object_key string, enabled boolean")
    chosen = landing.choose_landing(landing.fetch_sources(manifest)).collect()
    assert [(r["object_key"], r["body"]) for r in chosen] == [("exports/1.csv", "id;title\n1;a\n")]
