"""Link rows that share buckets, and find the connected components of the links.

Nothing here collects a bucket, a component or the links in one place: buckets are narrowed down by
joins and aggregations, and components come from repeated minima over the neighbours of each node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

#: Most members of a bucket, and about how many of their elements, that one row holds for comparison.
BLOCK, BLOCK_ITEMS = 512, 1 << 17
#: 64-bit words of the bit map that stands for a set when a pair is ruled out.
WORDS = 4
#: Bits of the map that tells which texts may be needed again; 4 MB, whatever the size of the corpus.
MAP_BITS = 1 << 25


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node has one edge at most, and it leads to a node without any."""
    ends = edges.select(F.col("id").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("component", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach. ``links`` has the columns ``a`` and ``b``.

    Returns ``id`` and ``component``; nodes that are their component's smallest have no row. Each
    round joins all of a node's neighbours with the smallest of them, first the larger ones and then
    the rest, until every component is a star; the number of rounds grows with the logarithm of the
    components' size.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
                  .distinct(), "links")
    while not _is_flat(edges):
        both = edges.union(edges.select("component", "id"))
        lowest = both.groupBy("id").agg(F.min("component").alias("low"))
        larger = both.where("component > id").join(lowest, "id").select(
            F.col("component").alias("id"), F.least("low", "id").alias("component")).distinct()
        lowest = larger.groupBy("id").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "id").where("component <> low").select(F.col("component").alias("id"), "low")
        edges = saved(smaller.union(lowest).distinct().withColumnRenamed("low", "component"), "links")
    return edges


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, with their own component.

    Similar rows meet in several buckets. Of buckets with the same members only one is returned.
    """
    members = members.join(labels, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    code = F.xxhash64("id")
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.sum(F.shiftright(code, 32)).alias("upper"), F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("lower"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("mixed"))
    mixed = (buckets.where("low < high").groupBy("n", "upper", "lower", "mixed").agg(F.min("bucket").alias("bucket"))
             .select("bucket"))
    return saved(members.join(mixed, "bucket"), "bucket-members")


def shared_buckets(members: DataFrame, name: str) -> DataFrame:
    """Members (``bucket``, ``id``) of buckets with several, stored with how ``central`` each is.

    That is the number of members in all of its buckets: the original of a group of copies is more
    similar to each copy than the copies are among each other, so it meets most of them.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(sizes, "bucket"), name)  # few of all members, and used twice
    return saved(shared.join(shared.groupBy("id").agg(F.sum("n").alias("central")), "id").select("bucket", "id", "central"), name)


def probably_in(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in ``ids``, a table of one column, and some of the others.

    A bit map of hashed ids tells them apart without a shuffle. Its size is fixed; if it is nearly full,
    it lets more of the others through.
    """
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MAP_BITS))

    own, place = bit(ids.columns[0]), F.bitmap_bit_position(bit(column))
    maps = ids.groupBy(F.bitmap_bucket_number(own).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("map", F.bitmap_bucket_number(bit(column))).join(F.broadcast(maps), "map").where(
        byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))) > 0).select(rows.columns)


def documents_with(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, which holds each once.

    Texts would all be shuffled by a join, so most of the others are left out before.
    """
    # A semi join would be moved below the map, and all texts be shuffled after all.
    return probably_in(documents, "doc_id", ids).join(ids, "doc_id")


def _bit_map(items: Column) -> Column:
    """``WORDS`` numbers in which each element flips one bit.

    Two sets differ in at least as many elements as their bit maps do in bits.
    """
    def word(k: int) -> Column:
        return F.aggregate(items, F.lit(0).cast("long"), lambda bits, x: F.when(
            F.pmod(x, F.lit(WORDS)) == k,
            bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(x, 8).bitwiseAND(63).cast("int")))
        ).otherwise(bits))

    return F.struct(*[word(k).alias(f"w{k}") for k in range(WORDS)])


def similar_in_buckets(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The components that have similar members in the same bucket, as pairs ``a`` and ``b``.

    ``sets`` has ``id`` and ``items``, an array of distinct 64-bit hashes. Members are compared inside
    rows that hold one or two blocks of a bucket, so that only linked components become rows and a
    large bucket is spread over many tasks. Sizes and bit maps rule out most pairs that are not
    similar; the full sets decide on the others.
    """
    sizes = sets.select("id", F.size("items").alias("n"))
    counts = members.join(sizes, "id").groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_ITEMS)).alias("blocks"))
    dealt = members.join(counts, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sets = sets.join(members.select("id").distinct(), "id", "left_semi").select(
        "id", "items", F.size("items").alias("n"), _bit_map(F.col("items")).alias("bits"))
    # The sets come last, so that only one shuffle carries them by bucket.
    blocks = dealt.join(sets, "id").groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("id", "component", "items", "n", "bits", "own")).alias("rows"))

    def linked(x: Column, y: Column) -> Column:
        both = x["n"] + y["n"]
        flipped = sum((F.bit_count(x["bits"][f"w{k}"].bitwiseXOR(y["bits"][f"w{k}"])) for k in range(WORDS)), F.lit(0))
        return ((x["component"] != y["component"]) & (y["id"] > x["id"])
                & ((F.col("i") == F.col("j")) | (x["own"] != y["own"]))  # each pair in one row only
                & (flipped * (1 + similarity) <= (1 - similarity) * both + 1e-9)
                & (F.size(F.array_intersect(x["items"], y["items"])) * (1 + similarity) >= similarity * both - 1e-9))

    def partners(x: Column) -> Column:
        # Distinct numbers are found by hashing, distinct structs by comparing all of them.
        others = F.array_distinct(F.transform(F.filter("rows", lambda y: linked(x, y)), lambda y: y["component"]))
        return F.transform(others, lambda other: F.struct(x["component"].alias("a"), other.alias("b")))

    links = F.flatten(F.transform("rows", partners))
    return saved(blocks.select(F.inline(links)).distinct(), "links-in-buckets")


def link_buckets(members: DataFrame, sets: DataFrame, similarity: float,
                 verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of all similar members of the same bucket.

    ``members`` comes from ``shared_buckets``, ``sets`` has ``id`` and ``items``. ``verify`` gets pairs
    (``a``, ``b``) and returns those that are linked. Returns the result of ``connected_components``.

    Every bucket first names its most central member, and each row is compared with the one that most
    of its buckets name. That joins nearly all of a large group of copies with one comparison for
    each. Then all members of a bucket that are not yet in the same component are compared, so nothing
    is left out.
    """
    pivot = members.groupBy("bucket").agg(F.max_by("id", F.struct("central", "id")).alias("other"))
    named = members.join(pivot, "bucket").where("id <> other").groupBy("id", "other").agg(F.count("*").alias("n"))
    pairs = (named.groupBy("id").agg(F.max_by("other", F.struct("n", "other")).alias("other"))
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    labels = connected_components(verify(saved(pairs, "pairs")))
    links = similar_in_buckets(_labelled(members, labels), sets, similarity)
    return connected_components(links.union(labels.toDF("a", "b")))
