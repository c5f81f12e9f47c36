"""Landing, CSV parsing, stored tables, constraint checks and JDBC export."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from marquee.plans import loads
from marquee.sources import landing
from marquee.sources.delimited import read_delimited
from marquee.sources.feed import EXPORT_COLUMNS

HEADER = ";".join(EXPORT_COLUMNS[:24]) + ";;;"


def _line(**values):
    cells = [values.get(name, "") for name in EXPORT_COLUMNS[:24]] + ["", "", ""]
    return ";".join(cells)


# Made-up export lines in the edge-case style of the feed (quoted delimiters, doubled quotes,
# a quoted line break, a shifted line, a line with too many fields).
GOLDEN = "\n".join([
    HEADER,
    _line(id="1", title="Alpha", revenue="1500000", budget="500000", release_date="30/10/1995",
          vote_average="7.7", vote_count="5415", genres="[{'id': 16, 'name': 'Animation'}, {'id': 35, 'name': 'Comedy'}]"),
    _line(id="2", title='"Beta; the ""Sequel"""', revenue="100", budget="1334.5", release_date="15/12/1995",
          vote_average="7.7", vote_count="90", genres="[{'id': 35, 'name': 'Comedy'}]", overview='"two\nlines"'),
    _line(id="3", title="Gamma", revenue="0", budget="0", release_date="22/12/1995", vote_average="9.9",
          vote_count="10", genres="[{'id': 18, 'name': 'Drama'}]"),
    _line(id="004", title="Delta recut", revenue="80", budget="50", release_date="01/01/2002", vote_average="10.0",
          vote_count="1", genres="[{'id': 27, 'name': 'Horror'}]"),
    _line(id="5", title="Epsilon", revenue="12/05/2001", budget="1", release_date="01/01/2004", vote_average="5.0",
          vote_count="3", genres="[]"),
    _line(id="9", title="Iota", revenue="30.75", budget="0", release_date="01/01/2007", vote_average="2.5",
          vote_count="2.0", genres="[{'id': 18, 'name': 'Drama'}]"),
    _line(id="10", title="Overflow", revenue="5", budget="1") + ";extra;",
]) + "\n"


@pytest.fixture()
def attempts(spark):
    rows = [  # made-up fetch attempts for the test
        (1, 7, "http://example.invalid/a", "raw/a.csv", "2024-01-01 00:00:00", 200, None, GOLDEN),
        (2, 7, "http://example.invalid/a", "raw/a.csv", "2024-01-02 00:00:00", 503, None, None),
        (3, 8, "http://example.invalid/b", "raw/b.csv", "2024-01-01 00:00:00", 404, None, "not found"),
        (4, 8, "http://example.invalid/b", "raw/b.csv", "2024-01-03 00:00:00", None, "timeout", None),
    ]
    df = spark.createDataFrame(rows, "attempt_id bigint, source_id bigint, uri string, object_key string, "
                                     "attempt_at string, status_code int, error string, body string")
    return df.withColumn("attempt_at", F.to_timestamp("attempt_at"))


def test_choose_landing_keeps_last_success(spark, attempts):
    chosen = landing.choose_landing(attempts).collect()
    assert [(r["object_key"], r["attempt_id"]) for r in chosen] == [("raw/a.csv", 1)]
    assert chosen[0]["body"] == GOLDEN and chosen[0]["n_bytes"] == len(GOLDEN.encode())


def test_object_keys_stay_text_and_separators_are_literal(spark, scratch):
    spark.createDataFrame([("0012", "a|b\n1|2\n3|4|5|6")], "object_key string, body string").write.partitionBy(
        "object_key").text(f"{scratch}/piped")
    parsed = read_delimited(spark, f"{scratch}/piped", ("a", "b"), sep="|", group_col="object_key")
    assert [tuple(r) for r in parsed.records.collect()] == [("0012", 1, "1", "2")]
    assert [(r["object_key"], r["n_fields"]) for r in parsed.rejected.collect()] == [("0012", 4)]


def test_genres_fail_mode_aborts(spark):
    rows = [("f", 1, "1", "[{'id': 1, 'name': 'A'}, {'id': 1, 'name': 'A'}]")]  # made-up line: a genre twice
    feed = spark.createDataFrame(rows, "src_file string, src_row bigint, id string, genres string")
    with pytest.raises(loads.LoadError):
        loads.genres_load(feed, on_error="fail")
    assert loads.genres_load(feed).rejects.first()["reason"] == "duplicate_genre"
