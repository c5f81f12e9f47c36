"""From a manifest of sources to both stored tables, with files made up for the test."""

import pathlib

import pytest
from marquee.sources import objects
from marquee.sources.delimited import read_landed

NAMES = ["id", "title", "revenue", "budget", "release_date", "vote_average", "vote_count", "genres"]
MANIFEST = "source_id bigint, uri string, object_key string, enabled boolean"


def _export(rows, names=NAMES, extra=""):
    """An export with its columns in the given order; every row is a list of values in the order of ``NAMES``."""
    lines = [";".join(names)] + [";".join(str(row[NAMES.index(n)]) if n in NAMES else "" for n in names) + extra for row in rows]
    return "\r\n".join(lines)


def _movie(number, title, genres="[{'id': 1, 'name': 'Drama'}]"):
    return [number, title, 5, 2, "01/01/2000", 7.5, 3, genres]


@pytest.fixture()
def sources(scratch):
    folder = pathlib.Path(scratch, "sources")
    folder.mkdir()
    (folder / "a.csv").write_bytes(_export([_movie(1, "Été"), _movie(2, '"Two; halves"', "[]")]).encode())
    reordered = ["", *reversed(NAMES), "unknown"]
    (folder / "b.csv").write_bytes(_export([_movie(2, "Later"), _movie(3, "Third", "[{'id': 1, 'name': 'A'}, {'id': 2, 'name': 'B'}]")],
                                           reordered).encode() + b"\n4;5;6;7;8;9;10;11;12;13;14;15\n\n")
    (folder / "c.csv").write_bytes(_export([_movie(9, "Not wanted")]).encode())
    return folder


def _manifest(spark, folder):
    return spark.createDataFrame([
        (1, f"file://{folder}/c.csv", "raw/a=1.csv", True), (2, f"file://{folder}/a.csv", "raw/a=1.csv", True),
        (3, f"file://{folder}/b.csv", "0012", True), (4, f"file://{folder}/none.csv", "raw/none.csv", True),
        (5, f"file://{folder}/c.csv", "raw/off.csv", False)], MANIFEST)


def test_a_download_cut_short_keeps_the_old_object(scratch):
    def broken():
        yield b"new"
        raise OSError("made-up loss of the connection")

    objects.write_object(scratch, "k", [b"old ", b"content"])
    with pytest.raises(OSError, match="made-up"):
        objects.write_object(scratch, "k", broken())
    path = pathlib.Path(objects.object_path(scratch, "k"))
    assert path.read_bytes() == b"old content" and len(list(path.parent.iterdir())) == 1


def test_columns_are_found_by_each_objects_header(spark, scratch):
    for key, body in (("a", b"title;id\nAlpha;1\n"), ("b", b'"id";title;more\n2;"Be;ta"\n3\n4;x;y;z\n'), ("c", b"other\n5\n")):
        objects.write_object(scratch, key, [body])
    parsed = read_landed(spark, scratch, ("id", "title"))
    assert sorted(map(tuple, parsed.records.collect()), key=str) == [
        ("a", 1, "1", "Alpha"), ("b", 1, "2", "Be;ta"), ("b", 2, "3", None), ("c", 1, None, None)]
    assert [(r["object_key"], r["record_no"], r["n_fields"]) for r in parsed.rejected.collect()] == [("b", 3, 4)]
