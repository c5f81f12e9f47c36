"""The loads against plain-Python versions of their rules, on the shared tables and the odd copy."""

import pyarrow.parquet as pq
import pytest

from marquee.plans import feed_quality, loads
from marquee.sources.feed import read_table
from tests import plain_rules


def _raw_lines(path):
    cols = ["src_file", "src_row", "id", "title", "revenue", "budget", "release_date",
            "vote_average", "vote_count", "genres"]
    return pq.read_table(path, columns=cols).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movies_load_matches_rules(spark, data_root, folder):
    feed = read_table(spark, f"{data_root}/{folder}", "movie_feed")
    expected, expected_rejects = plain_rules.movies_load(_raw_lines(f"{data_root}/{folder}/movie_feed.parquet"))
    result = loads.movies_load(feed)
    got = {r["id_movies"]: tuple(r) for r in result.table.collect()}
    assert got == expected
    rejects = {(r["src_file"], r["src_row"]): r["reason"] for r in result.rejects.collect()}
    assert rejects == expected_rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genres_load_matches_rules(spark, data_root, folder):
    feed = read_table(spark, f"{data_root}/{folder}", "movie_feed")
    expected = plain_rules.genres_load(_raw_lines(f"{data_root}/{folder}/movie_feed.parquet"))
    got = loads.genres_load(feed).table.collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected


def test_funnel_adds_up(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "movie_feed")
    funnel = feed_quality.load_loss_funnel(spark, feed).collect()
    assert [r["step_no"] for r in funnel] == list(range(1, 11))
    assert funnel[-1]["rows_left"] == loads.movies_load(feed).table.count()
    rejects = loads.movie_rejects(feed).groupBy("reason").count().collect()
    by_reason = {r["reason"]: r["count"] for r in rejects}
    for row in funnel[1:]:
        assert row["rows_removed"] == by_reason.get(row["step"], 0)


def test_fail_mode_aborts_on_bad_numbers(spark):
    rows = [  # made-up export lines for the test
        ("f", 1, "1", "Alpha", "100", "abc", "01/01/2000", "5.0", "3", "[]"),
        ("f", 2, "x1", "Beta", "100", "abc", "01/01/2000", "5.0", "3", "[]"),
    ]
    feed = spark.createDataFrame(rows, "src_file string, src_row bigint, id string, title string, revenue string, "
                                       "budget string, release_date string, vote_average string, vote_count string, "
                                       "genres string")
    with pytest.raises(loads.LoadError):
        loads.movies_load(feed, on_error="fail")
    only_bad_id = feed.where("src_row = 2")
    assert loads.movies_load(only_bad_id, on_error="fail").table.count() == 0
