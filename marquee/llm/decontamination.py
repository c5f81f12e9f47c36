"""Find and remove documents that contain passages of benchmark items.

Words are runs of letters and digits after lower-casing A-Z (every character beyond ASCII counts as
a letter). Each run of ``WINDOW`` consecutive words of an item is a window; an item with fewer words
is one window as a whole, an item without words has none. A document word is hit if it lies inside
any occurrence of a window, and a document is contaminated if at least ``MIN_SHARE`` of its words
are hit.

The windows are broadcast as a sorted hash set. Up to ``MAX_BROADCAST`` windows are sent at once; a
larger benchmark is matched in several passes over the documents, whose hits are then merged. Every
hash match is verified against the words themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.hashing import hash_windows, hash_words, letter_codes, text_blocks
from marquee.llm.storage import saved

ship_by_value(__name__)

WINDOW = 13
MIN_SHARE = 0.05
MAX_BROADCAST = 1_000_000

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ANY_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>"


def _codes() -> np.ndarray:
    codes = letter_codes(b"")
    separators = np.frombuffer(_SEPARATORS, np.uint8)
    codes[separators[(separators < 65) | (separators > 90)]] = 0  # upper-case letters are folded
    return codes


def _item_windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _WORD.findall((text or "").encode().lower())
                n = min(size, len(words))
                rows += [(item, n, b" ".join(words[i:i + n])) for i in range(len(words) - n + 1) if n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int32(), pa.binary()))],
                names=["item_id", "size", "passage"])
    return windows


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The distinct windows of all items: ``item_id`` (text), ``size`` in words, ``passage``."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    return items.mapInArrow(_item_windows(size), "item_id string, size int, passage binary").distinct()


class _Matcher:
    """Finds the occurrences of a bounded set of windows in blocks of texts."""

    def __init__(self, rows: list) -> None:
        self.codes = _codes()
        self.items: dict[bytes, list[str]] = {}
        for row in rows:
            self.items.setdefault(bytes(row["passage"]), []).append(row["item_id"])
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes: dict[int, list[bytes]] = {}
        for passage in self.items:
            sizes.setdefault(passage.count(b" ") + 1, []).append(passage)
        for size, passages in sizes.items():
            data = np.frombuffer(b" ".join(passages), np.uint8)
            words = hash_words(data, np.array([0, len(data)]), self.codes)[0]
            known = np.unique(hash_windows(words, size)[::size])
            seen = np.zeros(1 << 20, bool)  # most windows fail this cheap test of their low bits
            seen[known & np.uint64(len(seen) - 1)] = True
            self.by_size[size] = known, seen

    def hits(self, column: pa.Array) -> pa.Array:
        n_words, spans, items = [], [], []
        for _, data, bounds in text_blocks(column):
            words, firsts, ends, counts = hash_words(data, bounds, self.codes)
            edges = np.zeros(len(words) + 1, np.int32)
            found: dict[int, set[str]] = {}
            for size, (known, seen) in self.by_size.items():
                windows = hash_windows(words, size)
                at = np.flatnonzero(seen[windows & np.uint64(len(seen) - 1)])
                at = at[np.isin(windows[at], known)]
                text = np.searchsorted(counts, at, "right") - 1
                whole = at + size <= counts[text + 1]
                for i, row in zip(at[whole].tolist(), text[whole].tolist()):
                    passage = b" ".join(_WORD.findall(data[firsts[i]:ends[i + size - 1]].tobytes().lower()))
                    if passage in self.items:
                        edges[i] += 1
                        edges[i + size] -= 1
                        found.setdefault(row, set()).update(self.items[passage])
            inside = np.cumsum(edges[:-1]) > 0
            n_words += np.diff(counts).tolist()
            for row in range(len(bounds) - 1):
                items.append(sorted(found.get(row, ())))
                own = np.zeros(0, np.int64)
                if row in found:
                    hit = np.concatenate(([0], inside[counts[row]:counts[row + 1]], [0])).astype(np.int8)
                    own = np.flatnonzero(np.diff(hit))
                spans.append([{"first": x, "end": y} for x, y in own.reshape(-1, 2).tolist()])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
             pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "spans", "items"])


def _hits(text: Column, rows: list) -> Column:
    @F.arrow_udf(_HITS)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(rows)
        for column in texts:
            yield matcher.hits(column)

    return find.asNondeterministic()(text)


def _judged(documents: DataFrame, benchmark: DataFrame, window: int, min_share: float,
            max_broadcast: int) -> DataFrame:
    """Each document as ``row``, with its word and hit counts, hit spans and items."""
    windows = benchmark_windows(benchmark, window)
    passes = max(1, math.ceil(windows.count() / max_broadcast))
    judged = documents.select(F.struct("*").alias("row"))
    for k in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == k).collect()
        judged = judged.withColumn(f"hits_{k}", _hits(F.col("row.text").cast("string"), rows))
        if passes > 1:  # so that only one part of the windows is in memory at a time
            judged = saved(judged, "benchmark-hits")
    spans = F.array_sort(F.concat(*[F.col(f"hits_{k}.spans") for k in range(passes)]))
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"hits_{k}.items") for k in range(passes)])))
    n_hit = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], x["end"]).alias("end")),
        lambda seen: seen["n"])
    counted = judged.select("row", F.col("hits_0.n_words").alias("n_words"), n_hit.alias("n_hit"),
                            spans.alias("spans"), items.alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * min_share))


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         min_share: float = MIN_SHARE, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and of which items.

    Null and empty texts have no words and are clean. Repeated documents are judged one by one.
    Items without an id or a word are ignored; an empty benchmark leaves every document clean.
    ``spans`` holds the hit word ranges (from 0, end exclusive).
    """
    judged = _judged(documents, benchmark, window, min_share, max_broadcast)
    return judged.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items", "spans")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  min_share: float = MIN_SHARE, max_broadcast: int = MAX_BROADCAST,
                  cut_spans: bool = False) -> DataFrame:
    """The documents that are not contaminated, with all of their columns.

    With ``cut_spans``, the documents kept also lose the words that are hit, with what stands
    between them.
    """
    clean = _judged(documents, benchmark, window, min_share, max_broadcast).where(~F.col("contaminated"))
    if cut_spans:
        cut = F.arrow_udf(_without_spans, "string")("row.text", "spans")
        text = F.when(F.size("spans") > 0, cut).otherwise(F.col("row.text"))
        clean = clean.withColumn("row", F.col("row").withField("text", text))
    return clean.select("row.*")


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        data, kept, at = (text or "").encode(), [], 0
        places = [m.span() for m in _ANY_WORD.finditer(data)] if cuts else []
        for cut in cuts or []:
            kept.append(data[at:places[cut["first"]][0]])
            at = places[cut["end"] - 1][1]
        out.append(None if text is None else b"".join([*kept, data[at:]]).decode())
    return pa.array(out, pa.string())
