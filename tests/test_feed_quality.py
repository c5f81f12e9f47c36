"""Feed-quality jobs against plain-Python computations over the raw feed."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from marquee import jobs
from tests import plain_rules


@pytest.fixture(scope="module")
def raw(data_root):
    path = f"{data_root}/odd/movie_feed.parquet"
    rows = pq.read_table(path).to_pylist()
    distinct = {}
    for r in rows:
        distinct[(r["src_file"], r["src_row"])] = r
    return f"{data_root}/odd", distinct


def test_normalize_raw_feed_numbers_lines_in_order(spark, raw):
    folder, distinct = raw
    got = {(r["src_file"], r["src_row"]): r for r in jobs.normalize_raw_feed(spark, folder).collect()}
    assert set(got) == set(distinct)
    for position, key in enumerate(sorted(distinct), start=1):
        assert got[key]["feed_order"] == position
        assert got[key]["title"] == plain_rules.clean(distinct[key]["title"])


def test_first_line_per_id(spark, raw):
    folder, distinct = raw
    expected = {}
    counts = defaultdict(int)
    for key in sorted(distinct):
        mid = plain_rules.clean(distinct[key]["id"])
        if mid is None or not plain_rules._DIGITS.fullmatch(mid):
            continue
        counts[int(mid)] += 1
        expected.setdefault(int(mid), (key, plain_rules.clean(distinct[key]["title"])))
    got = jobs.first_line_per_id(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        key, title = expected[r["id_movies"]]
        assert (r["src_file"], r["src_row"]) == key and r["title"] == title
        assert r["n_lines"] == counts[r["id_movies"]]


def test_parse_genre_lists_validity(spark, raw):
    folder, distinct = raw
    got = {(r["src_file"], r["src_row"]): r for r in jobs.parse_genre_lists(spark, folder).collect()}
    for key, row in distinct.items():
        cell = plain_rules.clean(row["genres"])
        parsed = plain_rules.parse_cell(cell) if cell is not None else None
        if parsed is not None and any(not (-2**31 <= g < 2**31) for g, _ in parsed):
            parsed = None
        assert got[key]["valid"] == (parsed is not None), cell
        if parsed is not None:
            assert [(e["id"], e["name"]) for e in got[key]["parsed"]] == parsed


def test_feed_rejects_partition_the_lines(spark, raw):
    folder, distinct = raw
    rejects = jobs.feed_rejects(spark, folder).collect()
    movies = jobs.movies_load(spark, folder).count()
    assert len(rejects) + movies == len(distinct)
    assert len({(r["src_file"], r["src_row"]) for r in rejects}) == len(rejects)


def test_duplicate_id_report(spark, raw):
    folder, distinct = raw
    lines = defaultdict(list)
    for key, row in distinct.items():
        mid = plain_rules.clean(row["id"])
        if mid is not None and plain_rules._DIGITS.fullmatch(mid):
            lines[int(mid)].append(row)
    fields = ("title", "revenue", "budget", "release_date", "vote_average", "vote_count", "genres")
    expected = {
        mid: (len(rs), len({tuple(plain_rules.clean(r[f]) for f in fields) for r in rs}),
              len({r["src_file"] for r in rs}))
        for mid, rs in lines.items() if len(rs) >= 2
    }
    got = {r["id_movies"]: (r["n_lines"], r["n_versions"], r["n_files"])
           for r in jobs.duplicate_id_report(spark, folder).collect()}
    assert got == expected


def test_column_profile(spark, raw):
    folder, distinct = raw
    got = {r["column_name"]: r for r in jobs.feed_column_profile(spark, folder).collect()}
    for column in ("id", "title", "genres"):
        values = [row[column] for row in distinct.values()]
        real = [v for v in values if v is not None and v not in plain_rules.MISSING_TOKENS]
        assert got[column]["n_rows"] == len(values)
        assert got[column]["n_null"] == sum(v is None for v in values)
        assert got[column]["n_distinct"] == len(set(real))


def test_genre_name_conflicts_on_built_rows(spark):
    from marquee.plans import feed_quality

    rows = [  # made-up feed lines: genre 7 is written two ways, genre 8 once with a null name
        ("f", 1, "1", "[{'id': 7, 'name': 'Sci-Fi'}, {'id': 8, 'name': None}]"),
        ("f", 2, "2", "[{'id': 7, 'name': 'Science Fiction'}, {'id': 8, 'name': 'War'}]"),
        ("f", 2, "2", "[{'id': 7, 'name': 'Science Fiction'}, {'id': 8, 'name': 'War'}]"),
        ("f", 3, "3", "junk"),
        ("f", 4, "4", "[{'id': 7, 'name': 'sci-fi'}]"),
    ]
    feed = spark.createDataFrame(rows, "src_file string, src_row bigint, id string, genres string")
    got = [tuple(r) for r in feed_quality.genre_name_conflicts(feed).collect()]
    assert got == [(7, ["Sci-Fi", "Science Fiction", "sci-fi"], 3)]
