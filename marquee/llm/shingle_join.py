"""Link texts with similar word shingles by comparing each with whole groups of others.

A text's set holds its distinct runs of ``SHINGLE`` words after lower-casing A-Z; a shorter text is one
shingle as a whole, and a text without words is linked with nothing. Two texts are linked if their sets
have a Jaccard similarity of at least ``SIMILARITY``.

Texts with equal sets form one class. Classes that agree in a band of MinHash values may be similar; each
joins the group led by the one that shares most such bands. For every group a token-group matrix is
built, which says for each shingle of the group's union which members have it. A text that asks a group
for similar members first counts how many of its shingles the union holds at all. No member can have more
of them in common, so most groups are ruled out by this bound, and only the others are opened to count the
shingles shared with each member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.hashing import mixed
from marquee.llm.linking import connected_components, documents_with, shared_buckets
from marquee.llm.near_duplicates import shingle_sets
from marquee.llm.storage import saved

ship_by_value(__name__)

SHINGLE = 4
SIMILARITY = 0.85
#: 24 bands of 5 minima miss a pair of similarity 0.85 less than once in a million.
BANDS, ROWS = 24, 5
#: About how many members a group has, and how many shingles they have together, at most.
MEMBERS, ITEMS = 4096, 1 << 20
#: Texts that ask one copy of a group.
QUERIES = 8192


def band_keys(elements: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of a non-empty set's minima."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 2048):
        np.minimum(lowest, (elements[at:at + 2048, None] * factors).min(axis=0), out=lowest)
    places = factors.reshape(bands, -1)  # as good as any odd numbers, and different for each band
    return mixed((mixed(lowest.reshape(bands, -1)) * places).sum(axis=1)).view(np.int64)


def _signatures(text: Column, size: int, bands: int, rows: int) -> Column:
    @F.arrow_udf("struct<n_shingles:bigint,set_key:binary,bands:array<bigint>>")
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for column in texts:
            sizes, keys, signatures = [], [], []
            for elements in shingle_sets(column, size):
                some = len(elements) > 0
                sizes.append(len(elements))
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if some else None)
                signatures.append(band_keys(elements, factors, bands) if some else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                names=["n_shingles", "set_key", "bands"])

    return sign.asNondeterministic()(text)


def _sets(text: Column, size: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            own = list(shingle_sets(column, size))
            ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*own, np.empty(0, np.uint64)]).view(np.int64)))

    return sets.asNondeterministic()(text)


class TokenGroupMatrix:
    """Which members of a group have which shingle."""

    def __init__(self, components: list[int], sets: list[np.ndarray]):
        self.components = np.array(components)
        self.sizes = np.array([len(own) for own in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        self.union, first = np.unique(tokens[order], return_index=True)
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.edges = np.append(first, len(tokens))

    def similar(self, component: int, own: np.ndarray, similarity: float) -> np.ndarray:
        """The other components that have a member similar to a set."""
        at = np.minimum(np.searchsorted(self.union, own), len(self.union) - 1)
        at = at[self.union[at] == own]
        if len(at) < similarity * len(own) - 1e-9:  # not even all members together have enough
            return self.components[:0]
        first, counts = self.edges[at], self.edges[at + 1] - self.edges[at]
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        common = np.bincount(self.members[places], minlength=len(self.sizes))
        linked = common * (1 + similarity) >= similarity * (self.sizes + len(own)) - 1e-9
        return np.unique(self.components[linked & (self.components != component)])


def _asked(similarity: float):
    """Links between components, from rows sorted by group with its members before the texts that ask."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, matrix = None, [], None
        for batch in batches:
            groups, parts, asking, components = (column.to_pylist() for column in batch.columns[:4])
            items = batch.column(4)
            ends, values = items.offsets.to_numpy(), items.values.to_numpy()
            links = set()
            for row, (group, component) in enumerate(zip(zip(groups, parts), components)):
                own = values[ends[row]:ends[row + 1]]
                if group != key:
                    key, members, matrix = group, [], None
                if not asking[row]:
                    members.append((component, own.copy()))
                    continue
                matrix = matrix or TokenGroupMatrix(*zip(*members))
                links.update((component, other) for other in matrix.similar(component, own, similarity).tolist())
            ones = [pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ones, names=["a", "b"])

    return ask


def _links(groups: DataFrame, queries: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of components (``a``, ``b``) of which one asks a group that has a similar member of the other.

    Both tables have ``group``, ``id`` and ``component``. A group that many ask is copied, so that no task
    serves more than about ``QUERIES`` of them.
    """
    parts = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))
    held = groups.join(parts, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asking"),
        "id", "component")
    asking = queries.join(parts, "group").select(
        "group", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("asking"), "id", "component")
    rows = held.union(asking).join(sets, "id").select("group", "part", "asking", "component", "items")
    rows = rows.repartition("group", "part").sortWithinPartitions("group", "part", "asking")
    return saved(rows.mapInArrow(_asked(similarity), "a bigint, b bigint").distinct(), "group-links")


def _open_questions(members: DataFrame, labels: DataFrame, leads: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups and the texts that must still ask them, as two inputs of ``_links``.

    These are the members of buckets in which not all belong to one component yet. Those of a bucket's
    largest component need not ask, as all others ask them.
    """
    placed = members.join(labels, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                           F.count("*").alias("components")).where("components > 1")
    mixed_ones = saved(placed.join(largest, "bucket").join(leads, "id"), "mixed-buckets")
    own = mixed_ones.select("id", "component", "lead").distinct().join(sizes, "id")
    chunks = own.groupBy("lead").agg(F.ceil(F.greatest(F.count("*") / MEMBERS, F.sum("n") / ITEMS)).alias("chunks"))
    groups = saved(own.join(chunks, "lead").select(
        F.xxhash64("lead", F.pmod(F.xxhash64("id"), "chunks")).alias("group"), "id", "component"), "groups")
    in_bucket = mixed_ones.select("bucket", "id").join(groups.select("id", "group"), "id").select("bucket", "group").distinct()
    queries = (mixed_ones.where("component <> largest").select("bucket", "id", "component").join(in_bucket, "bucket")
               .select("group", "id", "component").distinct())
    return groups, queries


def similar_text_components(documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that can be reached over links, itself included.
    Null, empty and blank texts, and rows without an id, are linked with nothing. Rows that share an id are
    one document with several texts.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = saved(documents.select("doc_id", _signatures(F.col("text"), shingle, BANDS, ROWS).alias("s"))
                   .select("doc_id", "s.*"), "shingle-signatures")
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                                 F.first("bands").alias("bands")), "shingle-classes")
    members = shared_buckets(classes.select(F.explode("bands").alias("bucket"), "id").distinct(), "shingle-buckets")
    sets = saved(documents_with(documents, members.select(F.col("id").alias("doc_id")).distinct()).select(
        F.col("doc_id").alias("id"), _sets(F.col("text"), shingle).alias("items")).where(F.size("items") > 0), "shingle-sets")

    of_bucket = members.groupBy("bucket").agg(F.max_by("id", F.struct("central", "id")).alias("lead"))
    leads = saved(members.join(of_bucket, "bucket").groupBy("id", "lead").agg(F.count("*").alias("n"))
                  .groupBy("id").agg(F.max_by("lead", F.struct("n", "lead")).alias("lead")), "group-leads")
    # Most of a large group of copies are similar to its lead, which settles them with one comparison each.
    lead = leads.select(F.col("lead").alias("group"), F.col("lead").alias("id"), F.col("lead").alias("component")).distinct()
    followers = leads.where("id <> lead").select(F.col("lead").alias("group"), "id", F.col("id").alias("component"))
    labels = connected_components(_links(lead, followers, sets, similarity))
    sizes = classes.groupBy("id").agg(F.sum("n").alias("n"))
    links = _links(*_open_questions(members, labels, leads, sizes), sets, similarity)
    labels = connected_components(links.union(labels.toDF("a", "b")))

    of_class = classes.select("set_key", "id").join(labels, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return signed.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
