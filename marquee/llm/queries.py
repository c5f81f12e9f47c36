"""The operators applied to the whole tables of a data folder.

Each function takes the session and the folder that holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    centroids,
    decontamination,
    filter_audit,
    languages,
    line_duplicates,
    near_duplicates,
    packing,
    quality,
    repeats,
    shingle_join,
    toxicity,
    url_rules,
    warc,
)
from marquee.sources.feed import read_table

#: One document in five never serves to learn from; its scores show how well a model generalises.
HELD_OUT_FOLDS = 5


def tokenizer_path() -> str:
    """The vocabulary that sequences are counted in, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read their records back.

    The pages carry no capture time. Their ids rise as they are crawled, so each is dated by its id,
    in seconds.
    """
    pages = read_table(spark, sf_dir, "pages")
    return warc.archive_pages(pages, F.timestamp_seconds(F.pmod("page_id", F.lit(4_000_000_000))))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages."""
    report = decontamination.contamination_report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return report.drop("items", "spans")


def toxicity_grammar(documents: DataFrame, spark: SparkSession, sf_dir: str) -> toxicity.Grammar:
    """The grammar learned from the labels of documents that are not held out."""
    return toxicity.learn_grammar(documents, read_table(spark, sf_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = read_table(spark, sf_dir, "documents")
    grammar = toxicity_grammar(documents, spark, sf_dir)
    scored = documents.select("doc_id", held_out().alias("held_out"),
                              toxicity.toxicity_score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by runs of four words."""
    return near_duplicates.near_duplicate_classes(read_table(spark, sf_dir, "documents"), shingle=4)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return repeats.without_repeats(read_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of the corpus."""
    return line_duplicates.drop_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "n_removed", "text")


#: Addresses that are decided beforehand: host, start of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _document_of(url: Column) -> Column:
    """The id of the document taken from a page: the last number in the address's path."""
    return F.regexp_extract(url_rules.path(url), r"(\d{1,18})\D*$", 1).try_cast("long")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's address; what marks bad addresses is mined from the labels of their documents."""
    pages = read_table(spark, sf_dir, "pages")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.select("url", _document_of(F.col("url")).alias("doc_id")).join(labels, "doc_id")
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_rules(labelled))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from its text and the pages and sites that carry it."""
    url = F.col("url")
    pages = read_table(spark, sf_dir, "pages").select(
        _document_of(url).alias("doc_id"), url_rules.host(url).alias("site"), F.struct(
            "page_id", F.regexp_extract("html", r"(?i)<html[^>]{0,200}\blang=[\"']?([a-z]{2})", 1).alias("markup"),
            F.regexp_extract(url_rules.path(url), r"^/([a-z]{2})/", 1).alias("suffix")).alias("page"))
    newest = pages.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max_by("site", "page").alias("site"), F.max("page").alias("page"))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source").join(newest, "doc_id", "left")
    texts = documents.select("doc_id", "text", "lang", F.nullif("page.markup", F.lit("")).alias("markup"),
                             F.nullif("page.suffix", F.lit("")).alias("suffix"), F.coalesce("site", "source").alias("host"))
    return languages.identify_languages(texts, ~held_out()).withColumn("held_out", held_out())


def similar_document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of similar texts that every document belongs to."""
    return shingle_join.similar_text_components(read_table(spark, sf_dir, "documents"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each text filter removes from every source, in all orders of the filters."""
    counts = filter_audit.failure_counts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return filter_audit.audit_orders(counts)


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
