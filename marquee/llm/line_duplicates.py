r"""Keep one of each group of equal or nearly equal lines in a corpus.

A line's set holds its character shingles of ``WIDTH`` characters. In lines of up to ``SHORT``
characters one starts at every character; in longer ones at the start of each word and, where a word
or a text without blanks goes on for more than ``WIDTH`` characters, at every further character.
Lines whose sets have a Jaccard similarity of at least ``SIMILARITY`` are linked, and of each
connected component only the first line stays. Equal lines are linked however short they are. Blank
lines hold no text but separate paragraphs; they stay.

Equal lines form one class, named by a 64-bit hash. MinHash signatures of the classes' sets are cut
into bands; lines that agree in a band are compared exactly. Everything is a Spark expression; no
Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.linking import link_buckets, probably_in, shared_buckets
from marquee.llm.storage import saved

WIDTH = 12
SIMILARITY = 0.8
SHORT = 80
#: Six bands of two minima find a pair of similarity 0.8 in 99.8 of 100 cases.
BANDS, ROWS = 6, 2


def _shingles(line: Column, starts: str) -> Column:
    """A line's shingles, repeated ones included. ``starts`` is a pattern with one group, the shingle."""
    return F.regexp_extract_all(line, F.lit(starts), F.lit(1))


def _sets(line: Column, name: Column, similarity: float) -> Column:
    """The line's sets, as an array of ``id`` and ``shingles``; null stands for a set that it doesn't have.

    A line just above ``SHORT`` characters can be similar to one below, so it has a set of either
    kind; the one with every character's shingles is then named by the complement of ``name``. Lines
    below ``WIDTH`` characters have none, as only equal ones are similar.
    """
    length, short = F.length(line), F.length(line) <= SHORT
    every = F.struct(F.when(short, name).otherwise(F.bitwise_not(name)).alias("id"),
                     _shingles(line, rf"(?s)(?=(.{{{WIDTH}}}))").alias("shingles"))
    words = F.struct(name.alias("id"), _shingles(
        # A match takes in the whole word, or else one character, so that few places are tried. Possessive
        # repeats find the same and are faster.
        line, rf"(?s)(?=(\S.{{0,{WIDTH - 1}}}+))(?:(?<!\S)\S{{1,{WIDTH}}}+|(?<=\S{{{WIDTH}}})(?=.{{{WIDTH}}})\S)"
    ).alias("shingles"))
    return F.array(F.when(length.between(WIDTH, WIDTH + (SHORT - WIDTH + 1) / similarity), every), F.when(~short, words))


def _signatures(lines: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``bands`` of each distinct set, the hashes of its signature's bands.

    Minimum ``i`` is the element nearest to a fixed random number in terms of differing high bits;
    for hashed elements each of them is equally likely to be that, as with a random permutation.
    Every shingle is a row of its own, so that Spark's aggregation finds all minima in one pass.
    """
    sets = lines.select(F.inline(_sets(F.col("line"), F.col("id"), similarity)))
    items = sets.select("id", F.explode("shingles").alias("shingle")).select("id", F.xxhash64("shingle").alias("item"))
    minima = items.groupBy("id").agg(*[
        F.min(F.col("item").bitwiseXOR(F.xxhash64(F.lit("line"), F.lit(i)))).alias(f"m{i}") for i in range(BANDS * ROWS)])
    return minima.select("id", F.array(*[
        F.xxhash64(*[f"m{band * ROWS + row}" for row in range(ROWS)], F.lit(band)) for band in range(BANDS)]).alias("bands"))


def _lines(documents: DataFrame) -> DataFrame:
    """Each line of each text that is not blank, with the text's key, the line's number from 0 and its hash."""
    lines = documents.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def _repeated_lines(documents: DataFrame, similarity: float) -> DataFrame:
    """``key`` and ``number`` of each line that goes."""
    lines = _lines(documents)
    # Texts are long, so they stay out of all that is kept or shuffled for every line.
    places = saved(lines.select("key", "doc_id", "number", "id"), "line-places")
    place = F.struct("doc_id", "number", "key")
    signatures = saved(_signatures(lines, similarity), "line-signatures")
    members = shared_buckets(signatures.select(F.explode("bands").alias("bucket"), "id"), "line-candidates")
    compared = members.select(F.explode(F.array("id", F.bitwise_not("id"))).alias("id")).distinct()
    # Equal lines become one before the join, so that a frequent line is no large group there.
    likely = probably_in(lines.select("id", "line"), "id", compared).groupBy("id").agg(F.first("line").alias("line"))
    sets = saved(likely.join(compared, "id").select(F.inline(_sets(F.col("line"), F.col("id"), similarity))).where(
        "id IS NOT NULL").select("id", F.array_distinct(F.transform("shingles", lambda x: F.xxhash64(x))).alias("items")), "line-sets")
    both_kinds = sets.select("id").join(sets.select(F.bitwise_not("id").alias("id")), "id")
    twins = both_kinds.select(F.col("id").alias("a"), F.bitwise_not("id").alias("b")).where("a < b")

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
        common = F.size(F.array_intersect("s_a", "s_b"))
        linked = common >= similarity * (F.size("s_a") + F.size("s_b") - common) - 1e-9
        return saved(both.where(linked).select("a", "b").union(twins), "line-links")

    labels = link_buckets(members, sets, similarity, verify)
    labels = labels.union(labels.select("component", "component")).distinct()
    classes = saved(places.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")), "line-classes")
    linked = classes.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("lines")).where("lines > 1")
    repeated = linked.join(kept, "component").select("id", "kept")
    return places.join(repeated, "id").where(place != F.col("kept")).select("key", "number")


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with all of their columns, ``text`` without the lines that repeat earlier ones.

    Earlier means a smaller ``doc_id``, then a smaller line number. A text whose lines all repeat
    becomes empty, its row stays; null texts stay null. Rows that are equal in id and text count as
    one and stay alike. Adds ``n_removed``, the number of lines removed, in place of any such column.
    """
    own = documents.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    texts = own.select("key", "row.doc_id", F.col("row.text").cast("string").alias("text")).where("text IS NOT NULL")
    gone = _repeated_lines(texts, similarity).distinct().groupBy("key").agg(F.collect_list("number").alias("gone"))

    def without(lines: Column) -> Column:
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")),
                                        lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.transform(F.array(F.split("row.text", "\n")), without)[0])
    cut = own.join(gone, "key", "left").select(
        F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed"))
    return cut.select("row.*", "removed").drop("n_removed").withColumnRenamed("removed", "n_removed")
