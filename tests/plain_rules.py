"""Plain-Python versions of the loads, written straight from their rules, used as test oracles.

They run row by row over a pandas frame and are only meant for small inputs.
"""

from __future__ import annotations

import ast
import math
import re

import numpy as np

from marquee.functions.missing import MISSING_TOKENS

_DATE = re.compile(r"\d{2}/\d{2}/\d{4}")
_DIGITS = re.compile(r"[0-9]+")
_DECIMAL = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v in MISSING_TOKENS


def clean(v):
    return None if missing(v) else v


def finite(text):
    if text is None or not _DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def line_reason(row):
    fields = [row[c] for c in ("id", "title", "revenue", "budget", "release_date", "vote_average", "vote_count")]
    if any(v is None for v in fields):
        return "missing_field", None
    if not _DIGITS.fullmatch(row["id"]):
        return "id_not_numeric", None
    if _DATE.search(row["revenue"]):
        return "revenue_is_date", None
    revenue, budget, rating = finite(row["revenue"]), finite(row["budget"]), finite(row["vote_average"])
    if revenue is None or budget is None or rating is None:
        return "bad_number", None
    if not _DATE.search(row["release_date"]):
        return "date_shape", None
    votes = finite(row["vote_count"])
    if votes is None or not (-2147483648 <= votes < 2147483648):
        return "bad_vote_count", None
    profit = revenue - budget
    if profit == 0.0:
        return "zero_profit", None
    return None, (revenue, budget, rating, int(votes), profit)


def movies_load(lines):
    """lines: iterable of dicts with src_file, src_row and the raw columns, copies included.

    Returns (table rows keyed by id, rejects {(src_file, src_row): reason}).
    """
    distinct = {}
    for row in lines:
        distinct[(row["src_file"], row["src_row"])] = {k: clean(v) if k not in ("src_file", "src_row") else v
                                                       for k, v in row.items()}
    rejects, winners = {}, {}
    for key in sorted(distinct):
        row = distinct[key]
        reason, values = line_reason(row)
        if reason:
            rejects[key] = reason
            continue
        mid = int(row["id"])
        if mid in winners:
            rejects[key] = "duplicate_id"
            continue
        winners[mid] = (key, row, values)
    table = {}
    for mid, (key, row, values) in winners.items():
        revenue, budget, rating, votes, profit = values
        if (len(row["title"]) > 255 or mid > 2147483647 or len(row["release_date"]) > 15
                or len("${:,.2f}".format(profit)) > 50):
            rejects[key] = "constraint"
            continue
        table[mid] = (
            mid, row["title"], float(np.float32(revenue)), float(np.float32(budget)), row["release_date"],
            float(np.float32(rating)), votes, "${:,.2f}".format(profit),
        )
    return table, rejects


def parse_cell(text):
    try:
        value = ast.literal_eval(text)
    except Exception:
        return None
    if not isinstance(value, list):
        return None
    out = []
    for item in value:
        if not isinstance(item, dict) or "id" not in item or "name" not in item:
            return None
        gid = item["id"]
        if isinstance(gid, bool):
            return None
        if isinstance(gid, str):
            if not (gid.isascii() and gid.isdigit()):
                return None
            gid = int(gid)
        elif not isinstance(gid, int):
            return None
        name = item["name"]
        if name is not None and not isinstance(name, str):
            return None
        out.append((gid, name))
    return out


def genres_load(lines):
    """Returns the set of bridge rows (id_genres, name_genres, id_movies)."""
    distinct = {}
    for row in lines:
        distinct[(row["src_file"], row["src_row"])] = (clean(row["id"]), clean(row["genres"]))
    firsts = {}
    for key in sorted(distinct):
        mid, cell = distinct[key]
        if mid is None or cell is None or mid == "[]" or cell == "[]" or not _DIGITS.fullmatch(mid):
            continue
        firsts.setdefault(int(mid), cell)
    rows = set()
    for mid, cell in firsts.items():
        parsed = parse_cell(cell)
        if not parsed or mid > 2147483647:
            continue
        ids = [g for g, _ in parsed]
        if len(set(ids)) < len(ids):
            continue
        if any(not (-2147483648 <= g <= 2147483647) for g in ids):
            continue
        if any(n is not None and len(n) > 255 for _, n in parsed):
            continue
        rows.update((g, n, mid) for g, n in parsed)
    return rows
