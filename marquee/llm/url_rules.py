"""Judge addresses by fixed rules and by token combinations mined from labelled addresses.

Fixed rules name a host and a path: they fit that host and its subdomains if the address's path starts
with the rule's. The longest fitting rule decides. All other addresses are judged by association
rules: frequent combinations of address tokens that mostly occur in addresses labelled bad. Each mined
rule is indexed by its rarest token, so that an address meets only the rules it may fulfil.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

BAD = "label:bad"
#: A rule must hold for this many labelled pages and this share of them. The share bounds the number of
#: frequent tokens, which Spark's FP-growth lists in one place.
MIN_PAGES, MIN_SHARE = 10, 1e-4
MIN_CONFIDENCE = 0.6


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """The distinct tokens of an address: hosts it belongs to, path parts without numbers, query names."""
    parts = F.split(host(url), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    folders = F.transform(F.split(F.lower(path(url)), r"[/._-]+|\d+"), lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda x: F.concat(F.lit("query:"), x))
    found = F.array_distinct(F.concat(hosts, folders, F.coalesce(names, F.array().cast("array<string>"))))
    return F.array_except(found, F.array(F.lit("host:"), F.lit("path:")))


def _baskets(labelled: DataFrame, min_pages: float) -> DataFrame:
    """The frequent tokens of each labelled address as ``items``, with ``BAD`` if it is labelled so.

    Tokens that occur in exactly the same addresses say the same, and all of their combinations would be
    frequent. Only the first of them stays, so that a long common path does not multiply the rules.
    """
    pages = saved(labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(
        F.monotonically_increasing_id().alias("page"), tokens(F.col("url")).alias("tokens"), "bad"), "url-tokens")
    spread = pages.select("page", F.explode("tokens").alias("token"))
    places = spread.groupBy("token").agg(F.count("*").alias("n"), *[
        F.bit_xor(F.xxhash64("page", F.lit(seed))).alias(f"place_{seed}") for seed in (0, 1)]).where(F.col("n") >= min_pages)
    first = places.groupBy("n", "place_0", "place_1").agg(F.min("token").alias("token")).select("token")
    items = spread.join(first, "token").groupBy("page").agg(F.collect_list("token").alias("items"))
    bad = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return pages.join(items, "page", "left").select(F.concat(found, bad).alias("items"))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE,
               min_share: float = MIN_SHARE) -> DataFrame:
    """Token combinations that mark bad addresses: ``tokens``, ``indexed``, ``confidence``, ``pages``.

    ``labelled`` has ``url`` and the boolean ``bad``. Of nested combinations only the smallest stay,
    unless a larger one is more reliable.
    """
    total = labelled.where("url IS NOT NULL AND bad IS NOT NULL").count()
    needed = max(min_pages, min_share * total)
    baskets = saved(_baskets(labelled, needed), "url-baskets")
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, needed / max(total, 1)),
                     minConfidence=min_confidence).fit(baskets)
    rules = saved(model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", (F.col("support") * total).cast("long").alias("pages")),
        "url-rules")
    single = (model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("indexed"), "freq"))
    spread = rules.select("*", F.explode("tokens").alias("indexed")).join(single, "indexed")
    rarest = spread.groupBy("tokens", "confidence", "pages").agg(F.min_by("indexed", F.struct("freq", "indexed")).alias("indexed"))
    smaller = rarest.select(F.col("tokens").alias("inner"), F.col("confidence").alias("sure"), "indexed")
    # A rule is superfluous if part of it is as reliable; that part shares one of its tokens.
    nested = (rarest.select("tokens", "confidence", F.explode("tokens").alias("indexed")).join(smaller, "indexed")
              .where((F.size("inner") < F.size("tokens")) & (F.col("sure") >= F.col("confidence"))
                     & (F.size(F.array_except("inner", "tokens")) == 0)).select("tokens").distinct())
    return saved(rarest.join(nested, "tokens", "left_anti").select("tokens", "indexed", "confidence", "pages"), "url-rules")


def fixed_rule(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits an address, as ``rule`` and ``verdict``, or null."""
    site, folder = F.concat(F.lit("."), host(url)), path(url)
    fitting = [F.when(site.endswith("." + name) & folder.startswith(start), F.struct(
        F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in rules]
    return F.array_max(F.array(*fitting))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule``.

    Null addresses and those without ``://`` have an empty host and path and are allowed. Pages that
    repeat an id are judged by their own address.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url.alias("url"), host(url).alias("host"), path(url).alias("path"),
                          fixed_rule(url, rules).alias("fixed"))
    found = judged.where("fixed IS NULL AND url IS NOT NULL").select("url").distinct().withColumn("own", tokens(F.col("url")))
    hits = (found.select("url", "own", F.explode("own").alias("indexed")).join(mined, "indexed")
            .where(F.size(F.array_except("tokens", "own")) == 0).groupBy("url")
            .agg(F.max_by(F.array_join("tokens", " "), F.struct("confidence", "pages", "tokens")).alias("mined_rule")))
    return judged.join(hits, "url", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("mined_rule").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        "mined_rule")
