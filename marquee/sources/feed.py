"""The raw movie feed: one row per line of a semicolon-delimited export, every column raw text.

Lines are identified by ``(src_file, src_row)``; a line delivered twice is an exact copy and counts
once. Feed order is ``src_file`` (string order, which is export-date order), then ``src_row``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.missing import nullify_columns
from marquee.operators.ordering import number_in_order

LINE_KEY = ("src_file", "src_row")
FEED_ORDER = LINE_KEY
# The raw columns the movies and genres loads use.
LOAD_COLUMNS = ("id", "title", "revenue", "budget", "release_date", "vote_average", "vote_count", "genres")
# Every export column of the feed, in export header order (three blank headers at the end).
EXPORT_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
    "_c24", "_c25", "_c26",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_lines(feed: DataFrame, columns=LOAD_COLUMNS, extra=("landed_at",), distinct: bool = True) -> DataFrame:
    """Line key, ``extra`` columns and ``columns`` of the feed, missing-value tokens as NULL.

    Only the listed columns are read from storage. With ``distinct`` the copies of a line are
    merged by a hash aggregation that combines copies on the map side before the shuffle, so a
    line delivered many times does not load one task.
    """
    extra = tuple(c for c in extra if c in feed.columns)
    selected = feed.select(*LINE_KEY, *extra, *columns)
    if distinct:
        selected = selected.distinct()
    return nullify_columns(selected, columns)


def normalize_raw_feed(feed: DataFrame) -> DataFrame:
    """Distinct lines with the eight load columns, tokens as NULL, and their 1-based feed order."""
    lines = feed_lines(feed)
    numbered = number_in_order(lines, "src_file", "src_row", out="feed_order", keys=feed.select(*LINE_KEY))
    return numbered.select(
        "src_file", "src_row", "landed_at", "feed_order", *LOAD_COLUMNS
    )
