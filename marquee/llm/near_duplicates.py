"""Group near-duplicate documents by the similarity of their word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words after lower-casing A-Z; a shorter text is
one shingle as a whole, and a text without words is never linked. Two documents are linked if their
sets have a Jaccard similarity of at least ``SIMILARITY``.

Each set gets a SetSketch: register ``i`` keeps the smallest of exponential values drawn for the set's
elements, on an exponential scale and truncated to 16 bits. Sketches of two sets merge by the maximum
of their registers, and equal registers are as likely as the sets are similar. Documents with equal
sets form one class; classes that agree in a band of registers are compared: first by the most likely
similarity given both sketches and set sizes, then on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.hashing import hash_windows, hash_words, letter_codes, mixed, text_blocks
from marquee.llm.linking import documents_with, link_buckets, shared_buckets
from marquee.llm.storage import saved

ship_by_value(__name__)

SHINGLE = 5
SIMILARITY = 0.8
#: 28 bands of 5 registers miss a pair of similarity 0.8 once in 70,000.
BANDS, ROWS = 28, 5
#: Base of the registers' scale, rate of the exponential values, and largest register.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: A pair goes on to the exact comparison unless its estimate is this far too low, which is over five
#: standard errors.
MARGIN = 0.2

BLANKS = b" \t\n\x0b\x0c\r"


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    codes = letter_codes(BLANKS)
    for _, data, bounds in text_blocks(column):
        words, _, _, counts = hash_words(data, bounds, codes)
        windows = hash_windows(words, size)
        for first, end in zip(counts[:-1].tolist(), counts[1:].tolist()):
            if end - first >= size:
                yield np.unique(windows[first:end - size + 1])
            else:
                yield hash_windows(words[first:end], end - first) if end > first else words[:0]


def set_sketch(elements: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The registers of one non-empty set of 64-bit hashes."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 2048):
        np.minimum(lowest, (elements[at:at + 2048, None] * factors).min(axis=0), out=lowest)
    value = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP).astype("<u2")


def _sketches(text: Column, size: int, registers: int) -> Column:
    @F.arrow_udf("struct<n_shingles:bigint,set_key:binary,registers:binary>")
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = mixed(np.arange(1, registers + 1, dtype=np.uint64)) | np.uint64(1)
        for column in texts:
            sizes, keys, sketches = [], [], []
            for elements in shingle_sets(column, size):
                sizes.append(len(elements))
                some = len(elements) > 0
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if some else None)
                sketches.append(set_sketch(elements, factors).tobytes() if some else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                names=["n_shingles", "set_key", "registers"])

    return sketch.asNondeterministic()(text)


def _shingles(text: Column, size: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sets = list(shingle_sets(column, size))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return shingles.asNondeterministic()(text)


def likely_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sketches, given the sizes of their sets."""
    share = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 101) * (np.minimum(n_left, n_right) / np.maximum(n_left, n_right))[:, None]

    def higher(x: np.ndarray) -> np.ndarray:  # chance that one side's register is the larger one
        return -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = higher(share - (1 - share) * grid), higher(1 - share - share * grid)
    n_up, n_down = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    n_same = left.shape[1] - n_up - n_down
    chance = n_up * np.log(up) + n_down * np.log(down) + n_same * np.log(np.maximum(1 - up - down, 1e-12))
    return grid[np.arange(len(grid)), chance.argmax(axis=1)]


def _estimate(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
    if not len(left):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(len(x), -1) for x in (left, right))
    return pa.array(likely_similarity(a, b, n_left.to_numpy(False), n_right.to_numpy(False)))


def near_duplicate_classes(documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``text_key`` is the text's 64-bit hash, which tells rows with the same id apart.

    ``component_id`` is the smallest id among the documents that can be reached over links; only that
    document is kept. Null, empty and blank texts, and rows without an id, are linked with nothing and
    kept. Rows that repeat an id belong to the component of their own text.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sketches = saved(documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                                      _sketches(F.col("text"), shingle, bands * rows).alias("s"))
                     .select("doc_id", "text_key", "s.*"), "sketches")
    classes = saved(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "classes")
    keys = F.array(*[F.xxhash64(F.substring("registers", 1 + 2 * rows * k, 2 * rows), F.lit(k)) for k in range(bands)])
    members = shared_buckets(classes.select(F.explode(keys).alias("bucket"), "id"), "candidates")
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    sets = saved(documents_with(documents, candidates)
                 .select(F.col("doc_id").alias("id"), _shingles(F.col("text"), shingle).alias("items")), "shingle-sets")

    def verify(pairs: DataFrame) -> DataFrame:
        one, two = (classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
                    for x in ("a", "b"))
        likely = pairs.join(one, "a").join(two, "b").withColumn(
            "estimate", F.arrow_udf(_estimate, "double").asNondeterministic()("r_a", "r_b", "n_a", "n_b"))
        likely = likely.where(F.col("estimate") >= similarity - MARGIN).select("a", "b")
        both = likely.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
        common = F.size(F.array_intersect("s_a", "s_b"))
        linked = common >= similarity * (F.size("s_a") + F.size("s_b") - common) - 1e-9
        return saved(both.where(linked).select("a", "b"), "verified")

    labels = link_buckets(members, sets, similarity, verify)
    of_class = classes.select("set_key", "id").join(labels, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    placed = sketches.join(of_class, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """The documents kept by ``near_duplicate_classes``, with all of their columns.

    Rows that repeat an id are judged by their own text. Of rows that are equal in id and set, all stay.
    """
    dropped = near_duplicate_classes(documents, **settings).where(~F.col("kept")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    own_key = F.xxhash64(documents["text"].cast("string"))
    return documents.join(dropped, (documents["doc_id"] == dropped["_id"]) & (own_key == dropped["_key"]), "left_anti")
