"""Fetching export files from their sources and landing them as objects.

``fetch_sources`` downloads every enabled source of a manifest on the executors (the manifest is
spread over tasks; each task fetches its sources with a timeout) and reports one outcome per source.
``choose_landing`` picks, per object key, the newest successful fetch, and ``land_objects`` writes
each chosen body as one object under its key, replacing only the keys being landed.
``download_sources`` does both at once: every download goes straight into its object.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.operators.ordering import first_per_key
from marquee.sources.objects import write_object, write_objects

ship_by_value(__name__)

FETCH_SCHEMA = (
    "attempt_id bigint, source_id bigint, uri string, object_key string, attempt_at timestamp, status_code int, "
    "error string, content_length bigint, body string"
)
_ATTEMPT_SCHEMA = FETCH_SCHEMA.removesuffix(", body string")


def _fetch_one(uri: str, timeout: float):
    try:
        with urllib.request.urlopen(uri, timeout=timeout) as response:
            data = response.read()
            # Sources other than HTTP report no status; what could be read counts as a success.
            return response.status or 200, None, len(data), data.decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        data = err.read() if hasattr(err, "read") else b""
        return err.code, None, len(data) if data else None, data.decode("utf-8", errors="replace") if data else None
    except Exception as err:  # network failure: no status, the error text is reported
        return None, f"{type(err).__name__}: {err}", None, None


def _fetcher(timeout: float):
    def fetch(batches):
        for batch in batches:
            rows = []
            for source_id, uri, key in zip(batch["source_id"], batch["uri"], batch["object_key"]):
                status, error, length, body = _fetch_one(uri, timeout)
                rows.append({
                    "attempt_id": uuid.uuid4().int >> 65, "source_id": source_id, "uri": uri, "object_key": key,
                    "attempt_at": pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)),
                    "status_code": status, "error": error, "content_length": length, "body": body,
                })
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
    return fetch


def fetch_sources(manifest: DataFrame, partitions: int | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch every enabled source's URI on the executors; one outcome row per source.

    Sources are spread over ``partitions`` tasks (by default the cluster's parallelism) so that
    downloads run side by side rather than one after another in a single task.
    """
    enabled = manifest.where(F.col("enabled")).select("source_id", "uri", "object_key")
    count = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    return enabled.repartition(count, "source_id").mapInPandas(_fetcher(timeout), FETCH_SCHEMA)


def choose_landing(attempts: DataFrame) -> DataFrame:
    """Per object key, the successful attempt (status 200) with the latest time, then largest id.

    Failed attempts never replace an earlier success; keys without a success are absent.
    """
    ok = attempts.where(F.col("status_code") == 200)
    chosen = first_per_key(ok, ["object_key"], [F.col("attempt_at").desc(), F.col("attempt_id").desc()])
    return chosen.select(
        "object_key", "source_id", "attempt_id", "attempt_at", "body",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
    )


def land_objects(chosen: DataFrame, dest: str) -> None:
    """Write each chosen body, byte for byte, as the object of its key under ``dest``.

    Objects of other keys stay as they were, and a rerun writes the same objects.
    """
    write_objects(chosen.repartition("object_key"), dest).agg(F.sum("n_bytes")).collect()


def _chunks(response) -> Iterator[bytes]:
    expected, length = response.headers.get("Content-Length"), 0
    while chunk := response.read(1 << 20):
        length += len(chunk)
        yield chunk
    if expected and length != int(expected):
        raise OSError(f"{length} of {expected} bytes received")


def _download(uri: str, folder: str, key: str, timeout: float):
    """Status, error and length of one download; only a complete one replaces the object."""
    try:
        with urllib.request.urlopen(uri, timeout=timeout) as response:
            status = response.status or 200  # sources other than HTTP report none
            return status, None, write_object(folder, key, _chunks(response)) if status == 200 else None
    except urllib.error.HTTPError as err:
        return err.code, None, None
    except Exception as err:  # one source's failure is reported and stops no other
        return None, f"{type(err).__name__}: {err}", None


def download_sources(sources: DataFrame, dest: str, timeout: float = 10.0) -> DataFrame:
    """Download each source (``source_id``, ``uri``, ``object_key``) into its object under ``dest``.

    Returns one fetch attempt per source, with ``content_length`` null where nothing was stored. Downloads
    run in the tasks that compute these rows, side by side and in small pieces, so no body is ever held as
    a whole.
    """
    def download(batches):
        for batch in batches:
            rows = []
            for source_id, uri, key in zip(batch["source_id"], batch["uri"], batch["object_key"]):
                status, error, length = _download(uri, dest, key, timeout)
                rows.append((uuid.uuid4().int >> 65, source_id, uri, key, pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)),
                             status, error, length))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _ATTEMPT_SCHEMA.split(", ")]).astype(
                {"status_code": "Int32", "content_length": "Int64"})

    count = sources.sparkSession.sparkContext.defaultParallelism
    return sources.select("source_id", "uri", "object_key").repartition(count, "source_id").mapInPandas(download, _ATTEMPT_SCHEMA)
