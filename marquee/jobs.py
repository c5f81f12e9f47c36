"""Runnable jobs: each takes a session and the folder holding the Parquet tables.

The folder holds ``movie_feed``, ``fetch_attempts``, ``source_manifest``, ``movies_current`` and
``genres_current`` as ``<name>.parquet``. Each job returns a lazy DataFrame; jobs that also write
(loads, quarantines, landing, refreshes, exports) write under the session's checkpoint folder and return what
they wrote.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import constraints
from marquee.plans import (
    details,
    estimates,
    feed_quality,
    history,
    learning,
    loads,
    merges,
    refresh,
    reports,
    summaries,
    withdrawal,
)
from marquee.session import scratch_path
from marquee.sources import landing, tables
from marquee.sources.feed import normalize_raw_feed as _normalize_raw_feed
from marquee.sources.feed import read_table

_log = logging.getLogger(__name__)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_current")


def _genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres_current")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_feed")


# Loads over the raw feed.

def _stored(spark: SparkSession, table: DataFrame, spec: constraints.TableSpec) -> DataFrame:
    """Commit a load as its table's new version and return what was stored."""
    folder = scratch_path(spark, spec.name)
    _log.info("%s: %d rows written to %s", spec.name, tables.replace_table(spark, table, folder, spec), folder)
    return tables.read_stored(spark, folder)


def movies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, loads.movies_load(_feed(spark, data_dir)).table, constraints.MOVIES)


def genres_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, loads.genres_load(_feed(spark, data_dir)).table, constraints.GENRES)


def details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    result = details.details_load(_feed(spark, data_dir))
    folder = scratch_path(spark, "details_quarantine")
    _log.info("%d detail cells set aside in %s", tables.write_quarantine(spark, result.rejects, folder), folder)
    return _stored(spark, result.table, constraints.DETAILS)


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, history.movie_history(_feed(spark, data_dir)), constraints.HISTORY)


def withdraw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables, then take back the export file with most column-shifted lines."""
    feed = _feed(spark, data_dir)
    movies_dir, genres_dir = scratch_path(spark, "tbl_movies"), scratch_path(spark, "tbl_genres")
    tables.replace_table(spark, loads.movies_load(feed).table, movies_dir, constraints.MOVIES)
    tables.replace_table(spark, loads.genres_load(feed).table, genres_dir, constraints.GENRES)
    return withdrawal.withdraw_export(spark, feed, withdrawal.most_shifted_file(feed), movies_dir, genres_dir)


def franchise_sequels(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return details.franchise_sequels(loads.movies_load(feed).table, details.details_load(feed, schemas=details.DETAILS[:1]).table)


def normalize_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize_raw_feed(_feed(spark, data_dir))


# Reports over the stored tables.

def least_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.least_profitable(_movies(spark, data_dir))


def most_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_profitable(_movies(spark, data_dir))


def worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_rated(_movies(spark, data_dir))


def best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_rated(_movies(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_genres(_genres(spark, data_dir))


def preview_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_genres(_genres(spark, data_dir))


def preview_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_movies(_movies(spark, data_dir))


def best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_movie_per_genre(_genres(spark, data_dir), _movies(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.similar_movies(_feed(spark, data_dir))


def top_k_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k_movies_per_genre(_genres(spark, data_dir), _movies(spark, data_dir))


def movie_genre_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_genre_join(_genres(spark, data_dir), _movies(spark, data_dir))


def profit_whole_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_whole_dollars(_movies(spark, data_dir))


def genre_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_counts_all(_genres(spark, data_dir))


def orphan_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_genre_rows(_genres(spark, data_dir), _movies(spark, data_dir))


def movies_without_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movies_without_genres(_movies(spark, data_dir), _genres(spark, data_dir))


# Feed quality.

def first_line_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.first_line_per_id(_feed(spark, data_dir))


def parse_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.parse_genre_lists(_feed(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.duplicate_id_report(_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "movies_quarantine")
    count = tables.write_quarantine(spark, feed_quality.feed_rejects(_feed(spark, data_dir)), folder)
    _log.info("%d lines set aside in %s", count, folder)
    return tables.read_stored(spark, folder)


def load_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.load_loss_funnel(spark, _feed(spark, data_dir))


def shifted_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.shifted_row_report(_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.feed_column_profile(_feed(spark, data_dir))


def genre_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.genre_name_conflicts(_feed(spark, data_dir))


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.language_summary(_feed(spark, data_dir))


# Constraint checks.

def movies_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.constraint_report(_movies(spark, data_dir), constraints.MOVIES)


def genres_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.constraint_report(_genres(spark, data_dir), constraints.GENRES)


# Analytics over the stored tables.

def genre_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_profit_summary(_genres(spark, data_dir), _movies(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_rating_summary(_genres(spark, data_dir), _movies(spark, data_dir))


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.release_year_summary(_movies(spark, data_dir))


def genre_by_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_by_year_counts(_genres(spark, data_dir), _movies(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_cooccurrence(_genres(spark, data_dir))


def roi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.roi_ranking(_movies(spark, data_dir))


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weighted_rating_ranking(_movies(spark, data_dir))


def duplicate_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.duplicate_title_candidates(_movies(spark, data_dir))


def genre_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_components(_genres(spark, data_dir))


def genre_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_pagerank(_genres(spark, data_dir))


# Estimates.

def approx_distinct_ids_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_ids_per_file(_feed(spark, data_dir))


def approx_profit_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_profit_quantiles_by_genre(_genres(spark, data_dir), _movies(spark, data_dir))


def approx_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_genres(_feed(spark, data_dir))


def approx_median_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_median_rating_by_year(_movies(spark, data_dir))


# Fetching, landing and refreshing. Jobs that write put their output under the session's
# checkpoint folder, in a fresh folder per run.

def fetch_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.fetch_sources(read_table(spark, data_dir, "source_manifest"), timeout=5.0)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.fetch_outcomes(read_table(spark, data_dir, "fetch_attempts"))


def land_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = scratch_path(spark, "landing")
    return refresh.land_raw_objects(read_table(spark, data_dir, "fetch_attempts"), dest)


def parse_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = scratch_path(spark, "landing")
    return refresh.parse_landed_csv(spark, read_table(spark, data_dir, "fetch_attempts"), dest)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = scratch_path(spark, "warehouse")
    return refresh.refresh_all(spark, read_table(spark, data_dir, "fetch_attempts"), warehouse)


def _database(spark: SparkSession) -> str:
    """The JDBC address named by the session's ``spark.marquee.jdbc.url``.

    Without one, local sessions use an in-memory database inside their own process.
    """
    url = spark.conf.get("spark.marquee.jdbc.url", None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.marquee.jdbc.url is not set; name a database that all executors reach")
    return f"jdbc:derby:memory:marquee_{uuid.uuid4().hex};create=true"


def movies_jdbc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loads.movies_load(_feed(spark, data_dir)).table
    return refresh.jdbc_export(spark, table, _database(spark), "tbl_movies", constraints.MOVIES)


def genres_jdbc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loads.genres_load(_feed(spark, data_dir)).table
    return refresh.jdbc_export(spark, table, _database(spark), "tbl_genres", constraints.GENRES)


# Merges with the stored tables.

def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh load into the stored movies and commit the result; returns its rows with their change."""
    merged = tables.computed_once(merges.movies_upsert(
        _movies(spark, data_dir), loads.movies_load(_feed(spark, data_dir)).table), "merged-movies")
    _stored(spark, merged.drop("change"), constraints.MOVIES)
    return merged


def genres_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh load into the stored bridge table and commit the result."""
    new = tables.computed_once(loads.genres_load(_feed(spark, data_dir)).table, "new-genres")  # used twice
    return _stored(spark, merges.genres_upsert(_genres(spark, data_dir), new), constraints.GENRES)


def movies_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.movies_snapshot_diff(_movies(spark, data_dir), loads.movies_load(_feed(spark, data_dir)).table)


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.rating_drift(_movies(spark, data_dir), loads.movies_load(_feed(spark, data_dir)).table)


# Learned reports.

def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.movie_clusters(_movies(spark, data_dir))


def profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = learning.profitability_classifier(_feed(spark, data_dir), model_path=scratch_path(spark, "model"))
    return run.predictions


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.revenue_regression(_movies(spark, data_dir), _genres(spark, data_dir))


# Further monitoring.

def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.quarantine_by_file(_feed(spark, data_dir))


def stale_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.stale_sources(read_table(spark, data_dir, "source_manifest"),
                                 read_table(spark, data_dir, "fetch_attempts"))


def genre_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.genre_set_changes(_genres(spark, data_dir), loads.genres_load(_feed(spark, data_dir)).table)
