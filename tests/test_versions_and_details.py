"""Movie history, withdrawn exports, details and franchises against plain versions on whole tables."""

import ast
import datetime
import decimal
import itertools
import re

import pyarrow.parquet as pq
import pytest

from marquee.functions.missing import MISSING_TOKENS
from marquee.functions.money import format_currency
from marquee.plans import details, history, loads
from marquee.sources.feed import read_table

USED = ["src_file", "src_row", "id", "title", "revenue", "budget", "release_date", "vote_average", "vote_count", "genres"]
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _lines(path, columns=USED):
    distinct = {(r["src_file"], r["src_row"]): r for r in pq.read_table(f"{path}/movie_feed.parquet", columns=columns).to_pylist()}
    return [distinct[key] for key in sorted(distinct)]


def _export_date(src_file):
    try:
        return datetime.date.fromisoformat(re.search(r"dt=(\d{4}-\d\d-\d\d)", src_file)[1])
    except (TypeError, ValueError):
        return None


def test_values_that_return_start_a_new_version_across_files(spark):
    # Made-up lines of one movie: A A | A B | A, with the bars between files.
    rows = [(f"dt=2024-01-0{day}", row, "7", title, "9", "1", "01/01/2000", "5", "3") for day, row, title in
            [(1, 1, "A"), (1, 2, "A"), (2, 1, "A"), (2, 2, "B"), (3, 1, "A"), (3, 1, "A")]]
    feed = spark.createDataFrame(rows, "src_file string, src_row bigint, id string, title string, revenue string, budget string, "
                                       "release_date string, vote_average string, vote_count string")
    found = history.movie_history(feed).orderBy("version_no").select("title", "n_lines", "valid_from", "valid_to").collect()
    day = [datetime.date(2024, 1, d) for d in (1, 2, 3)]
    assert list(map(tuple, found)) == [("A", 3, day[0], day[1]), ("B", 1, day[1], day[2]), ("A", 1, day[2], None)]


def _plain_details(lines):
    rows, bad = set(), set()
    for schema in details.DETAILS:
        seen = set()
        for line in lines:
            movie, cell = line["id"], line[schema.column]
            if {movie, cell} & {None, "[]", *MISSING_TOKENS} or not re.fullmatch("[0-9]+", movie) or int(movie) in seen:
                continue
            seen.add(int(movie))
            try:
                value = ast.literal_eval(cell)
                value = value if schema.is_list else [value]
                own = [(schema.kind, str(d[schema.code_key]), d["name"], int(movie)) for d in value]
                assert own and len({r[1] for r in own}) == len(own) and int(movie) < 2 ** 31
                rows.update(own)
            except (ValueError, SyntaxError, KeyError, TypeError, AssertionError):
                bad.add((schema.kind, movie))
    return rows, bad


@FOLDERS
def test_details_of_every_kind(spark, data_root, folder):
    lines = _lines(f"{data_root}/{folder}", ["src_file", "src_row", "id", *[schema.column for schema in details.DETAILS]])
    result = details.details_load(read_table(spark, f"{data_root}/{folder}", "movie_feed"))
    rows, bad = _plain_details(lines)
    found = result.table.collect()
    assert set(map(tuple, found)) == rows and len(found) == len(rows)
    assert {(r["kind"], r["id"]) for r in result.rejects.collect()} == bad


def test_bad_detail_cells_are_set_aside_for_their_kind_only(spark):
    cells = {  # made-up cells in the style of the exports, with the reason each is set aside for
        "[{'id': 12, 'name': 'A'}, {'name': None, 'id': '13'}]": None, "[{'id': 1, 'name': ''}]": None, "junk": "not_a_record",
        "{'id': 1, 'name': 'A'}": "not_a_record", "[ ]": "empty_list", "[{'id': 1}]": "missing_key", "[{'id': 1.5, 'name': 'A'}]": "bad_code",
        "[{'id': True, 'name': 'A'}]": "bad_code", "[{'id': 1, 'name': 7}]": "bad_name", "[{'id': 1, 'name': '\\ud800'}]": "bad_name",
        "[{'id': 1, 'name': 'A'}, {'id': '1', 'name': 'B'}]": "duplicate_code",
    }
    rows = [("f", i, str(i), "{'id': 5, 'name': \"It's\", 'poster_path': None}", cell) for i, cell in enumerate(cells, 1)]
    rows.append(("f", 99, "3000000000", None, "[{'id': 1, 'name': 'A'}]"))
    feed = spark.createDataFrame(rows, "src_file string, src_row bigint, id string, belongs_to_collection string, production_companies string")
    result = details.details_load(feed, schemas=details.DETAILS[:2])
    table = set(map(tuple, result.table.collect()))
    assert {r for r in table if r[0] == "collection"} == {("collection", "5", "It's", i) for i in range(1, len(cells) + 1)}
    assert {r for r in table if r[0] == "company"} == {("company", "12", "A", 1), ("company", "13", None, 1), ("company", "1", "", 2)}
    reasons = {r["src_row"]: r["reason"] for r in result.rejects.collect()}
    assert reasons == {i: reason for i, reason in enumerate(cells.values(), 1) if reason} | {99: "id_out_of_range"}


def test_sequels_are_compared_with_the_film_before(spark):
    movies = spark.createDataFrame([  # made-up films
        (1, "First", "on 31/12/1999", 5.1, "$-1,234.50"), (2, "Second", "01/02/2001", 6.3, "$12,345,678,901,234,567,890.25"),
        (3, "Same day", "01/02/2001", 6.0, "$0.25"), (4, "No such day", "31/02/2001", 6.0, "$1.00"), (5, "Alone", "29/02/2004", 1.0, "$1.00"),
    ], "id_movies int, title string, release_date string, vote_average float, lucro string")
    codes = spark.createDataFrame([*[("collection", "9", i) for i in (1, 2, 3, 4)], ("collection", "8", 5), ("collection", "8", 77),
                                   ("company", "9", 5)], "kind string, code string, id_movies int")
    found = {(r["collection_code"], r["id_movies"]): tuple(r)[3:] for r in details.franchise_sequels(movies, codes).collect()}
    day, dec = datetime.date, decimal.Decimal
    assert found == {
        ("9", 1): (day(1999, 12, 31), 1, dec("-1234.50"), None, None),
        ("9", 2): (day(2001, 2, 1), 2, dec("12345678901234567890.25"), dec("12345678901234569124.75"), 1.2),
        ("9", 3): (day(2001, 2, 1), 3, dec("0.25"), dec("-12345678901234567890.00"), -0.3),
        ("8", 5): (day(2004, 2, 29), 1, dec("1.00"), None, None),
    }


def test_money_text_is_exact_at_any_size(spark):
    sizes = [0.0, 0.005, 1234.5, 99999999999999.99, 1e14, 2.0 ** 53 + 2, 2.0 ** 63, 1.2345678901234567e22, 9.87654321e30, 2.0 ** 119]
    values = [sign * size for size, sign in itertools.product(sizes, (1, -1)) if size or sign > 0]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = {r[0]: r[1] for r in frame.select("v", format_currency(frame["v"])).collect()}
    assert found == {v: f"${v:,.2f}" for v in values}
