"""Column expressions: tokens, money text, numbers and the genre-list parser."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marquee.functions.missing import MISSING_TOKENS, null_if_missing
from marquee.functions.money import format_currency, profit_cents, whole_dollars
from marquee.functions.numbers import read_finite_double, read_truncated_int
from marquee.functions.patterns import has_date_shape, id_key, is_ascii_digits, release_year


def test_missing_tokens_become_null(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [("NA ",), ("na",), ("Alpha",), (None,)]
    out = spark.createDataFrame(rows, "c string").select(null_if_missing(F.col("c")).alias("c")).collect()
    values = [r["c"] for r in out]
    assert values[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert values[len(MISSING_TOKENS):] == ["NA ", "na", "Alpha", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=50))
def test_currency_matches_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_currency(F.col("v"))).collect()]
    assert got == ["${:,.2f}".format(v) for v in values]


def test_currency_of_large_sums(spark):
    values = [1e15 + 0.3, -(1e15 + 0.3), 1e14 + 0.015625, 123456789012345.625, 4e15 + 0.5, 2.0 ** 60 + 256, -1e14, 99999999999999.98]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(format_currency(F.col("v"))).collect()] == ["${:,.2f}".format(v) for v in values]


def test_whole_dollars_and_cents(spark):
    rows = [("$-1,234.56",), ("$30.75",), ("$30.00",), ("$1,000,000.00",), ("abc",), (None,), ("$1,23.00",)]
    df = spark.createDataFrame(rows, "lucro string")
    out = df.select(whole_dollars(F.col("lucro")), profit_cents(F.col("lucro")).cast("string")).collect()
    assert [r[0] for r in out] == [-1234, 30, 30, 1000000, None, None, 123]
    assert [r[1] for r in out] == ["-1234.56", "30.75", "30.00", "1000000.00", None, None, None]


def test_number_reading(spark):
    rows = [("12",), ("12.5",), (" 7 ",), ("1e3",), ("1d",), ("inf",), ("NaN",), ("abc",), ("-3.9",), ("1e400",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(read_finite_double(F.col("c")), read_truncated_int(F.col("c"))).collect()
    assert [r[0] for r in out] == [12.0, 12.5, 7.0, 1000.0, None, None, None, None, -3.9, None]
    assert [r[1] for r in out] == [12, 12, 7, 1000, None, None, None, None, -3, None]


def test_patterns(spark):
    rows = [("004",), (" 12",), ("12\n",), ("1997-08-20",), ("[]",), ("0",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(is_ascii_digits(F.col("c")), id_key(F.col("c"))).collect()
    assert [r[0] for r in out] == [True, False, False, False, False, True]
    assert out[0][1] == "4" and out[5][1] == "0"
    dates = spark.createDataFrame([("30/10/1995",), ("2005-01-01",), ("x 99/99/9999 y",), (None,)], "d string")
    got = dates.select(has_date_shape(F.col("d")), release_year(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(True, 1995), (False, None), (True, 9999), (False, None)]


CELLS = [
    ("[{'id': 16, 'name': 'Animation'}, {'id': 35, 'name': 'Comedy'}]", [(16, "Animation"), (35, "Comedy")], None),
    ("[{'id': 10751, 'name': \"Children's\"}]", [(10751, "Children's")], None),
    ("[{'id': 124, 'name': 'Road \"Trip\"'}]", [(124, 'Road "Trip"')], None),
    ("[{\"id\": 101, \"name\": \"Drama\"}]", [(101, "Drama")], None),
    ("[{'id': 1, 'name': None}]", [(1, None)], None),
    ("[{'id': '1', 'name': 'A'},]", [(1, "A")], None),
    ("[{'id': 2, 'name': 'It\\'s'}]", [(2, "It's")], None),
    ("[{'id': 3, 'name': 'x\\x41'}]", [(3, "xA")], None),
    ("[]", [], None),
    ("[ ]", [], None),
    ("junk", None, "not_a_list"),
    ("{'id': 122, 'name': 'Ação e Aventura'}", None, "not_a_list"),
    ("[{'id': 1}]", None, "missing_key"),
    ("[{'id': 1.5, 'name': 'A'}]", None, "bad_id"),
    ("[{'id': 'x1', 'name': 'A'}]", None, "bad_id"),
    ("[{'id': 1, 'name': 'A'}] [0]", None, "not_a_list"),
    ("[{'id': 1, 'name': null}]", None, "not_a_list"),
]
