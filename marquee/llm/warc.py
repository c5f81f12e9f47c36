"""Write page captures as WARC archives, read them back, and merge their indexes.

Captures with equal payloads are stored once: the one with the largest id becomes a ``response``
record and the others ``revisit`` records that refer to it. Each archive file holds many records
(gzip-compressed as a whole by default) in the WARC 1.1 text layout; Spark writes and reads the
files, so any file system that Spark knows will do.

Reading gives one index entry per record. The entries of each archive file are sorted where they are
read and stored as a run; the runs are then dealt by key range, and each range merges its runs with a
loser tree. The result is one capture history, in order of URL key, time and id over all archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.storage import saved
from marquee.session import scratch_path

ship_by_value(__name__)

#: Records in one archive file. Reading one takes memory for its whole content, and Spark reads no file
#: above 2 GB as a whole, which is 2 MB a record.
FILE_RECORDS = 1_000
#: Index entries that one task merges, about.
RANGE_ENTRIES = 50_000

_ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("record", pa.int64())])
_ENTRY_DDL = ("url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint, archive string, record bigint")


def payload_digest(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, without a prefix."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One column ``value``: the text of each capture's record.

    ``captures`` has ``page_id``, ``url``, ``html`` and the time ``captured_at``. Null payloads are
    empty, null addresses become empty ones. Payloads of fewer than ``min_bytes`` bytes and those of
    captures without an id are always stored in full.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = captures.select("page_id", "url", "captured_at", body.alias("body"), F.octet_length(body).alias("size"),
                            payload_digest(F.encode(body, "UTF-8")).alias("digest"))
    stored = (pages.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(stored, "digest", "left")
    revisit = (F.col("size") >= min_bytes) & (F.col("response_id") != F.col("page_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
                    F.col("size").cast("string"), F.lit(end + end))
    head = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.when(revisit, F.concat(
            F.lit(f"{end}WARC-Refers-To: <urn:capture:"), F.col("response_id").cast("string"),
            F.lit(f">{end}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
               ).otherwise(""),
        F.lit(f"{end}WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.lit("")),
        F.lit(f"{end}WARC-Date: "), F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
        F.lit(f"{end}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"), F.lit(end + end))
    return pages.select(F.concat(head, http, F.when(revisit, "").otherwise(F.col("body"))).alias("value"))


def write_archives(captures: DataFrame, path: str, min_bytes: int = 0, compression: str = "gzip") -> str:
    """Write the captures as archive files into a new folder and return its path."""
    (warc_records(captures, min_bytes).write.option("lineSep", "\r\n\r\n").option("compression", compression)
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))
    return path


_FIELD = re.compile(rb"^([A-Za-z-]+): (.*?)\r?$", re.M)


def _place(entry: tuple) -> tuple:
    """What an entry is ordered by: address, time, id; those without a time or an id come first."""
    key, time, page_id = entry[:3]
    return key, "" if time is None else time, page_id is not None, page_id or 0


def url_key(url: str) -> str:
    """An address in sortable form: the host's parts from the last to the first, then the path."""
    host, _, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + path


def read_records(content: bytes) -> Iterator[tuple[dict[bytes, bytes], dict[bytes, bytes], bytes]]:
    """The records of one archive file: WARC header, HTTP header and payload."""
    if content[:2] == b"\x1f\x8b":
        content = zlib.decompress(content, 31)
    at = 0
    while at < len(content):
        split = content.index(b"\r\n\r\n", at) + 4
        head = dict(_FIELD.findall(content[at:split]))
        end = split + int(head[b"Content-Length"])
        body = content.index(b"\r\n\r\n", split) + 4
        yield head, dict(_FIELD.findall(content[split:body])), content[body:end]
        at = end + 4


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*(column.to_pylist() for column in batch.columns)):
            run = []
            for number, (head, http, payload) in enumerate(read_records(content)):
                refers, own_id = head.get(b"WARC-Refers-To"), head[b"WARC-Record-ID"][13:-1]
                size, digest = int(http[b"Content-Length"]), head[b"WARC-Payload-Digest"][5:].decode()
                if head[b"WARC-Type"] == b"response" and (size, digest) != (
                        len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                    raise ValueError(f"{name}, record {number}: the payload does not match its headers")
                run.append((url_key(head[b"WARC-Target-URI"].decode()), head[b"WARC-Date"].decode() or None,
                            int(own_id) if own_id else None, size, digest, head[b"WARC-Type"].decode(),
                            refers and int(refers[13:-1]), name, number))
            run.sort(key=_place)
            if run:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*run), _ENTRY.types)],
                                                 schema=_ENTRY)


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: list[list]) -> None:
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        size = len(self.heads)
        self.losers = [-1] * max(size, 1)
        for leaf in range(size):
            self._play(leaf, filling=True)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (_place(x), a) < (_place(y), b))

    def _play(self, winner: int, filling: bool = False) -> None:
        node = (winner + len(self.heads)) // 2
        while node > 0:
            rival = self.losers[node]
            if rival < 0 and filling:
                self.losers[node] = winner
                return
            if self._before(rival, winner):
                self.losers[node], winner = winner, rival
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.heads and (head := self.heads[self.losers[0]]) is not None:
            winner = self.losers[0]
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(entry[7], []).append(entry)
    for run in runs.values():  # fetched blocks may arrive in any order; sorted stretches sort in one pass
        run.sort(key=_place)
    merged = list(LoserTree(list(runs.values())))
    for at in range(0, len(merged), 10_000):
        columns = zip(*merged[at:at + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ENTRY.types)], schema=_ENTRY)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives under ``path``: one row per record, in global order of address and time.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits. A stored
    payload that does not match its headers raises an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    runs = saved(files.mapInArrow(_entries, _ENTRY_DDL), "capture-runs")
    # All three keys decide the range, so that even one address with very many captures is split.
    ranges = 1 + runs.count() // RANGE_ENTRIES
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merged, _ENTRY_DDL)


def archive_pages(pages: DataFrame, captured_at: Column, min_bytes: int = 0) -> DataFrame:
    """Archive pages in a new folder under the checkpoint folder and return their capture history."""
    spark = pages.sparkSession
    captures = pages.select("page_id", "url", "html", captured_at.alias("captured_at"))
    return capture_history(spark, write_archives(captures, scratch_path(spark, "archives"), min_bytes))
