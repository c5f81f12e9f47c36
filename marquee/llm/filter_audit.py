"""How text filters interact: what each one removes, in every order they can be applied in.

Documents are first counted by part and by the set of filters they fail, which no longer depends on any
order. From these few counts, a walk over all sets of active filters finds how many documents each set
lets through. It follows the Gray code, so that one filter is switched on or off at a time; each count
remembers how many active filters its documents fail, and only counts that start or cease to be free
of failures change the number of survivors. What a filter removes at some step of an order is then the
difference between two of the stored sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.storage import saved

ship_by_value(__name__)

#: Filters by letter. A document fails one if it has: A few words, B few different words, C many capitals,
#: D symbols of markup or code, E the text of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_MEASURES = ("documents", "good", "toxic")
#: Parts whose rows are made at once.
_PARTS = 200


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits from A on."""
    data = text.encode()
    words = data.split()  # of bytes: at blanks, tabs and line breaks only
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text)) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def _judged(text: Column) -> Column:
    @F.arrow_udf("struct<mask:int,digest:binary>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            masks, digests = [], []
            for value in column:  # one text at a time, as some are very long
                own = value.as_py() or ""
                masks.append(text_failures(own))
                digests.append(hashlib.blake2b(own.encode(), digest_size=16).digest())
            yield pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                                             names=["mask", "digest"])

    return judge.asNondeterministic()(text)


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and ``mask``, the filters they fail as bits.

    ``documents`` counts all of them, ``good`` those labelled with quality 1 and ``toxic`` those labelled
    toxic. A null text or source is empty. Rows without an id have no labels and are nobody's copy; rows
    that repeat an id and its text are not copies of each other.
    """
    own = saved(documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                 _judged(F.col("text").cast("string")).alias("j")).select("doc_id", "part", "j.*"), "text-failures")
    # The join is by text and id together, so that a text with many copies is spread over all tasks.
    firsts = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << 4).otherwise(0)
    return (own.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.col("mask").bitwiseOR(copy).alias("mask"))
            .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What every set of active filters lets through, given counts by the set of failed filters.

    Both arrays are indexed by part, set of filters as bits, and measure.
    """
    masks = np.arange(cells.shape[1])
    failures = np.zeros_like(masks)  # active filters that each cell fails
    running = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = running
    active = 0
    for step in range(1, len(masks)):
        toggled = step & -step
        active ^= toggled
        concerned = (masks & toggled) > 0
        if active & toggled:
            running = running - cells[:, concerned & (failures == 0)].sum(axis=1)
            failures[concerned] += 1
        else:
            failures[concerned] -= 1
            running = running + cells[:, concerned & (failures == 0)].sum(axis=1)
        states[:, active] = running
    return states


def _steps(filters: str):
    """Turn one row per part, with its counts, into one row per part, order and step."""
    orders = ["".join(order) for order in permutations(filters)]
    which = np.array([[filters.index(letter) for letter in order] for order in orders])
    after = np.bitwise_or.accumulate(1 << which, axis=1)
    before, after, which = (after - (1 << which)).ravel(), after.ravel(), which.ravel()
    names = pa.array([order for order in orders for _ in filters])
    numbers = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
    masks, places = np.arange(1 << len(filters)), np.arange(len(filters))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _PARTS):
                parts, lists = (column.to_pylist() for column in batch.slice(first, _PARTS).columns)
                cells = np.zeros((len(parts), len(masks), len(_MEASURES)), np.int64)
                for row, own in enumerate(lists):
                    for cell in own:
                        cells[row, cell["mask"]] = [cell[name] for name in _MEASURES]
                states = survivors(cells)
                gone = states[:, before] - states[:, after]
                failing = np.stack([cells[:, masks >> k & 1 == 1, 0].sum(axis=1) for k in places], axis=1)
                in_all = np.stack([gone[:, which == k, 0].sum(axis=1) for k in places], axis=1)
                columns = [states[:, after, 0], gone[:, :, 0], failing[:, which] - gone[:, :, 0], cells[:, 1 << which, 0],
                           gone[:, :, 1], gone[:, :, 2], in_all[:, which]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(parts, object), len(which)), pa.string()),
                     pa.concat_arrays([names] * len(parts)), pa.array(np.tile(numbers, len(parts))),
                     *[pa.array(np.ascontiguousarray(column).ravel()) for column in columns]],
                    names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"])

    return audit


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of all filters (``filter_order``) and ``step`` from 1, zeros included.

    ``counts`` is as ``failure_counts`` returns it, with a bit for each of ``filters``. The document
    counts within the part are: ``kept`` after the step, ``removed`` by its filter there, ``redundant``
    (failing it, but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed there, by label), and ``shapley``, what the filter removes in all orders
    together. Divided by their number, that is the filter's share in the whole loss.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *_MEASURES)).alias("cells"))
    return parts.mapInArrow(_steps(filters), "part string, filter_order string, step int, kept bigint, removed bigint, "
                            "redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
