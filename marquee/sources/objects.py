"""Objects stored byte for byte, written by the tasks that hold them.

An object lies at ``object_key=<key>/object`` under its folder, with the key escaped as Spark expects it of a
partition. It is written under another name first and then renamed, so that readers see either the old
object or the whole new one, and a task that is run again does no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from marquee._shipping import ship_by_value

ship_by_value(__name__)

# Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = r"""[\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^]"""


def object_path(folder: str, key: str) -> str:
    return f"{folder.rstrip('/')}/object_key={re.sub(_ESCAPED, lambda m: f'%{ord(m[0]):02X}', key)}/object"


def write_object(folder: str, key: str, chunks: Iterable[bytes]) -> int:
    """Replace the object of a key; returns its length. If reading the chunks fails, the old one stays."""
    path = object_path(folder, key)
    if path.startswith("file:"):
        store, path = fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    else:
        store, path = fs.FileSystem.from_uri(path)
    parent, name = path.rsplit("/", 1)
    store.create_dir(parent)
    unfinished = f"{parent}/_{name}-{uuid.uuid4().hex}"  # Spark's readers skip names like this
    length = 0
    try:
        with store.open_output_stream(unfinished) as out:
            for chunk in chunks:
                out.write(chunk)
                length += len(chunk)
        if store.type_name == "hdfs" and store.get_file_info(path).is_file:
            store.delete_file(path)  # it does not rename over a file
        store.move(unfinished, path)
    except BaseException:
        if store.get_file_info(unfinished).is_file:
            store.delete_file(unfinished)
        raise
    return length


def write_objects(bodies: DataFrame, folder: str) -> DataFrame:
    """Write one object per row of ``object_key`` and ``body``, in the tasks that hold the rows.

    Returns each object's ``object_key``, ``path`` and ``n_bytes``; nothing is written until these are used.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            sizes = [write_object(folder, key, [body.as_py().encode()]) for key, body in zip(keys, batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([object_path(folder, key) for key in keys], pa.string()),
                 pa.array(sizes, pa.int64())], names=["object_key", "path", "n_bytes"])

    return bodies.select("object_key", "body").mapInArrow(write, "object_key string, path string, n_bytes bigint")
