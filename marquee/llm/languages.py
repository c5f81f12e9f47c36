"""Identify languages by fusing what a text, its markup, its address and its site say.

For each language, the log-probabilities of all evidence add up:

* the text, by a model of byte triples learned from texts of known language;
* the language that the page's markup declares and the one its address suggests, each weighed by how
  often such declarations were right;
* the site: the share of each language on the host, smoothed towards that of its parent domain, and
  this one towards the whole corpus, so that a site with few known texts says little.

All counts come from grouped aggregations over all rows of known language. Only the text model is
fitted on a sample of about ``TRAINING_ROWS`` texts, in which every language has an equal part, so that
rare ones are learned too; every text is then scored as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.hashing import text_blocks
from marquee.llm.storage import saved

ship_by_value(__name__)

TRAINING_ROWS = 20_000
#: Texts that a language has in the sample at least, if there are so many.
LEAST_ROWS = 50
TRIPLES = 1 << 16
#: Share of each language's triples that is taken from all languages. Triples that a language with few
#: texts lacks then say as little against it as they do for it.
COMMON = 0.1
#: How many texts of its own a site needs to count as much as its parent domain.
SMOOTHING = 20.0


def _triples(data: np.ndarray) -> np.ndarray:
    """A number below ``TRIPLES`` for each three consecutive bytes."""
    data = data.astype(np.uint32)
    return (((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for row, data, bounds in text_blocks(batch.column(1)):
            for k, (first, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = counts.setdefault(langs[row + k], np.zeros(TRIPLES, np.int64))
                if end - first > 2:
                    own += np.bincount(_triples(data[first:end]), minlength=TRIPLES)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                         names=["lang", "triple", "n"])


def learn_texts(known: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """For each language the log-probability of each byte triple. ``known``: ``lang`` and ``text``."""
    known = known.where("lang IS NOT NULL").select("lang", "text")
    texts = dict(known.groupBy("lang").agg(F.count("text")).collect())
    if not texts:
        return {}
    part = max(rows / len(texts), LEAST_ROWS)
    sample = known.where("text IS NOT NULL").sampleBy("lang", {lang: min(1.0, part / max(n, 1)) for lang, n in texts.items()}, seed=11)
    counts = sample.mapInArrow(_count_triples, "lang string, triple bigint, n bigint").groupBy("lang", "triple").agg(F.sum("n"))
    found = {lang: np.zeros(TRIPLES) for lang in sorted(texts)}
    for lang, triple, n in counts.collect():  # at most TRIPLES rows for each language
        found[lang][triple] = n
    shares = {lang: own / own.sum() for lang, own in found.items() if own.any()}
    common = (sum(shares.values()) + 1 / TRIPLES) / (len(shares) + 1)
    return {lang: np.log((1 - COMMON) * shares.get(lang, common) + COMMON * common).astype(np.float32) for lang in found}


def text_evidence(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The log-likelihood of a text in each language of the model, in its order."""
    @F.arrow_udf("array<double>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = []
            for _, data, bounds in text_blocks(column):
                last = np.maximum(bounds[1:] - 2, bounds[:-1])  # triples do not cross texts
                triples = _triples(data) if len(data) > 2 else np.empty(0, np.uint32)
                out = np.empty((len(bounds) - 1, len(model)))
                for k, table in enumerate(model.values()):
                    total = np.concatenate(([0.0], np.cumsum(table[triples], dtype=np.float64)))
                    ends = np.minimum([last, bounds[:-1]], len(triples))
                    out[:, k] = (total[ends[0]] - total[ends[1]]) / 3  # each byte is in three triples
                parts.append(out.ravel())
            values = np.concatenate([np.empty(0), *parts])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * len(model)), pa.array(values))

    return score.asNondeterministic()(text)


def _shares(known: DataFrame, key: str, parent: Column, languages: list[str]) -> DataFrame:
    """For each value of ``key``, the share of each language, smoothed towards the array ``parent``."""
    counts = known.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array(*[F.count_if(F.col("lang") == lang) for lang in languages]).alias("n"), F.first(parent).alias("parent"))
    total = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)
    return counts.withColumn("total", total).select(key, F.zip_with(
        "n", "parent", lambda n, p: (n + SMOOTHING * p) / (F.col("total") + SMOOTHING)).alias("share"))


def identify_languages(texts: DataFrame, known: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per text: ``doc_id``, ``language`` and its probability ``confidence``.

    ``texts`` has ``doc_id``, ``text``, ``lang`` (used only where ``known`` holds), ``markup`` and
    ``suffix`` (language codes declared by the markup and suggested by the address) and ``host``; all
    may be null. A null or empty text is judged by the rest, a row without any evidence by the whole
    corpus. Without any known language the result is null.
    """
    learned = texts.where(known & F.col("lang").isNotNull())
    model = learn_texts(learned, rows)
    languages = list(model)
    if not languages:
        return texts.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    parent = F.substring_index("host", ".", -2)
    learned = learned.select("lang", "markup", "suffix", "host", parent.alias("domain"))
    counts = dict(learned.groupBy("lang").count().collect())
    everywhere = F.array(*[F.lit((counts.get(lang, 0) + 1) / (sum(counts.values()) + len(languages))) for lang in languages])
    domains = _shares(learned, "domain", everywhere, languages)
    hosts = _shares(learned.join(domains, "domain"), "host", F.col("share"), languages)

    def declared(column: str) -> DataFrame:
        """How likely each language is to come with a declaration."""
        said = learned.where(F.col(column).isNotNull()).groupBy(column).agg(
            *[F.count_if(F.col("lang") == lang).alias(f"n{k}") for k, lang in enumerate(languages)])
        return said.select(column, F.array(*[(F.col(f"n{k}") + 0.5) / (counts.get(lang, 0) + 1.0)
                                             for k, lang in enumerate(languages)]).alias(f"{column}_share"))

    scored = texts.select("doc_id", "markup", "suffix", "host", parent.alias("domain"),
                          text_evidence(F.col("text").cast("string"), model).alias("likelihood"))
    scored = (scored.join(hosts.withColumnRenamed("share", "host_share"), "host", "left")
              .join(domains.withColumnRenamed("share", "domain_share"), "domain", "left")
              .join(declared("markup"), "markup", "left").join(declared("suffix"), "suffix", "left"))
    none = F.array(*[F.lit(1.0)] * len(languages))
    evidence = F.col("likelihood")
    for share in (F.coalesce("host_share", "domain_share", everywhere), F.coalesce("markup_share", none),
                  F.coalesce("suffix_share", none)):
        evidence = F.zip_with(evidence, share, lambda x, p: x + F.log(p))
    names = F.array(*map(F.lit, languages))
    fused = scored.select("doc_id", evidence.alias("evidence")).withColumn("best", F.array_max("evidence"))
    return fused.select("doc_id", F.element_at(names, F.array_position("evidence", F.col("best")).cast("int")).alias("language"),
                        (1 / F.aggregate("evidence", F.lit(0.0), lambda t, x: t + F.exp(x - F.col("best")))).alias("confidence"))
