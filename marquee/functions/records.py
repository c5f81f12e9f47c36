"""Reading cells that hold one Python-literal dict, or a list of them, by a small schema.

A :class:`RecordSchema` says which shape a cell must have and which key holds a record's code; its name is
always under ``name`` and other keys are ignored. Loads parse only the one line that decides a movie, so
the cells go to one vectorised Python helper that applies Python's own literal rules.
"""

from __future__ import annotations

import ast
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value

ship_by_value(__name__)

NOT_A_RECORD = "not_a_record"
EMPTY = "empty_list"
MISSING_KEY = "missing_key"
BAD_CODE = "bad_code"
BAD_NAME = "bad_name"
DUPLICATE_CODE = "duplicate_code"


@dataclass(frozen=True)
class RecordSchema:
    """How the cells of one column are written."""

    kind: str
    column: str
    code_key: str
    is_list: bool = True


def _is_text(value) -> bool:
    return isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value)  # half a character is none


def read_records(text: str, schema: RecordSchema):
    """The cell's records as dicts of ``code`` and ``name``, and why it cannot be used (one is None)."""
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None, NOT_A_RECORD
    if not isinstance(value, list if schema.is_list else dict):
        return None, NOT_A_RECORD
    records = []
    for item in value if schema.is_list else [value]:
        if not isinstance(item, dict):
            return None, NOT_A_RECORD
        if schema.code_key not in item or "name" not in item:
            return None, MISSING_KEY
        code, name = item[schema.code_key], item["name"]
        if isinstance(code, bool) or not (isinstance(code, int) or _is_text(code)):
            return None, BAD_CODE
        if name is not None and not _is_text(name):
            return None, BAD_NAME
        records.append({"code": str(code), "name": name})
    if not records:
        return None, EMPTY
    if len({record["code"] for record in records}) < len(records):
        return None, DUPLICATE_CODE
    return records, None


def parsed_records(kind: Column, cell: Column, schemas: tuple[RecordSchema, ...]) -> Column:
    """Struct of ``records`` and ``error`` for cells whose schema is named by ``kind``."""
    by_kind = {schema.kind: schema for schema in schemas}

    @F.pandas_udf("struct<records:array<struct<code:string,name:string>>,error:string>")
    def parse(kinds: pd.Series, cells: pd.Series) -> pd.DataFrame:
        found = [read_records(text, by_kind[own]) for own, text in zip(kinds, cells)]
        return pd.DataFrame({"records": [records for records, _ in found], "error": [error for _, error in found]},
                            dtype=object)

    # Declared nondeterministic so that filters on the result are not pushed below it, which would parse twice.
    return parse.asNondeterministic()(kind, cell)
