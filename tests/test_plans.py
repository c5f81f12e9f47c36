"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from marquee import jobs
from marquee.plans import feed_quality, loads
from marquee.sources.feed import read_table

# These jobs return what they stored; the plan that counts is the one they write.
WRITTEN = {
    "movies_load": lambda feed: loads.movies_load(feed).table,
    "genres_load": lambda feed: loads.genres_load(feed).table,
    "feed_rejects": feed_quality.feed_rejects,
}
LOADS = ["movies_load", "genres_load", "first_line_per_id", "feed_rejects", "duplicate_id_report"]
READ_ONLY_JOBS = [
    "movies_load", "genres_load", "normalize_raw_feed", "first_line_per_id", "parse_genre_lists",
    "feed_rejects", "duplicate_id_report", "shifted_row_report", "feed_column_profile",
    "genre_name_conflicts", "language_summary", "least_profitable", "best_movie_per_genre",
    "top_k_movies_per_genre", "genre_counts_all", "genre_cooccurrence", "duplicate_title_candidates",
    "approx_top_genres", "approx_profit_quantiles_by_genre", "movies_upsert", "movies_snapshot_diff",
]


def _plan(spark, folder, name):
    rows = WRITTEN[name](read_table(spark, folder, "movie_feed")) if name in WRITTEN else getattr(jobs, name)(spark, folder)
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["movies_load", "genres_load", "feed_rejects"])
def test_first_line_per_id_is_limited_before_the_shuffle(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", LOADS)
def test_loads_never_gather_rows_into_one_partition(spark, sf001, name):
    assert "SinglePartition" not in _plan(spark, sf001, name)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_row_at_a_time_python(spark, sf001, name):
    assert "BatchEvalPython" not in _plan(spark, sf001, name)


def test_scans_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(spark, sf001, "top_genres")
    assert "ReadSchema: struct<id_genres:int>" in plan
