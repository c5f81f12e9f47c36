"""Jobs against the plain-SQL statements kept beside them, run on DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest
from marquee.plans import feed_quality, loads
from marquee.sources.feed import read_table


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if v.__class__.__name__ == "Decimal":
        return str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


def test_days_do_not_depend_on_the_session_time_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = read_table(spark, folder, "movie_feed")
    utc = _rows(feed_quality.export_day_counts(feed).collect()), _rows(feed_quality.new_ids_per_day(feed).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = (_rows(feed_quality.export_day_counts(feed).collect()),
                   _rows(feed_quality.new_ids_per_day(feed).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
