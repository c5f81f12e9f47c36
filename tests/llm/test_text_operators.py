"""Each text operator against a plain-Python version on small rows made up for the test."""

import base64
import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import (
    decontamination,
    languages,
    line_duplicates,
    linking,
    near_duplicates,
    packing,
    quality,
    repeats,
    toxicity,
    url_rules,
    warc,
)
from marquee.session import checkpoint_root

WORDS = "alpha beta gamma delta épée zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()
BLANK = "[^\x20\x09-\x0D]+"


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


BASE = _text(1, 200)
#: Made-up documents: copies, near copies, odd and empty ones. Two columns clash with result names.
ROWS = [
    (1, BASE), (2, BASE), (3, BASE + " and more"), (4, BASE.replace("alpha", "changed", 1)), (5, _text(2, 150)), (6, None),
    (7, ""), (8, "  \n\t "), (9, "one two"), (10, "One TWO"), (11, "word " * 300), (12, "word " * 200),
    (13, _text(3, 80) + "\n" + _text(4, 60) + "\n" + _text(3, 80)), (14, "x" * 3000), (15, "\x1c  ÀÉ́ Σας 日本 <|endoftext|> 1/2²"),
    (16, _text(5, 4000)), (16, _text(5, 4000)), (17, _text(4, 60) + "\n" + _text(6, 70)),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", i) for i, t in ROWS],
                                 "doc_id bigint, text string, kept string, n_words bigint").repartition(3)


def _by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_quality_measures(documents):
    got = _by_id(quality.judge_quality(documents))
    for doc_id, text in ROWS:
        words = re.findall(BLANK, text or "")
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(BLANK, line)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), doc_id
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row["base_failed"] and row["kept"])


def test_contamination_and_cut(spark, documents):
    item = " ".join(BASE.split()[20:40])
    benchmark = spark.createDataFrame([(1, item), (2, "one, two!"), (3, None), (None, "word"), (4, "...")], "item_id bigint, text string")
    for passes in (1_000_000, 3):  # the second needs several passes over the documents
        got = _by_id(decontamination.contamination_report(documents, benchmark, max_broadcast=passes))
        assert (got[1]["n_hit"], got[1]["items"], got[1]["contaminated"]) == (20, ["1"], True)
        assert (got[10]["n_hit"], got[10]["items"], got[10]["contaminated"]) == (2, ["2"], True)
        assert got[1]["items_sha256"] == hashlib.sha256(b"1").hexdigest()
        assert [got[i]["n_hit"] for i in (5, 6, 7, 11, 16)] == [0] * 5
    kept = decontamination.decontaminate(documents, benchmark, min_share=0.5, cut_spans=True)
    assert kept.columns == documents.columns
    texts = _by_id(kept)
    assert 9 not in texts and item not in texts[1]["text"] and texts[6]["text"] is None
    assert decontamination.contamination_report(documents.limit(0), benchmark).count() == 0


def test_packing_round_trip(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    capacity = packing.Capacity(tokens=512, documents=5, attention=512 ** 2)
    rows = packing.pack_documents(documents, path, capacity, group=10).collect()
    got = collections.Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows)
    want = collections.Counter()
    for doc_id, text in ROWS:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((doc_id, k, a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512].tobytes()))
                    for k, a in enumerate(range(0, len(ids), 512)))
    assert got == want
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in bins.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512 and len(pieces) <= 5


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_fills_sequences(score):
    lengths = np.array([60, 40, 50, 50, 30, 30, 40])
    sequence, offset, n = packing.fill(lengths, packing.Capacity(100, 10, 10 ** 9, score=score))
    assert n == 3 and max(np.bincount(sequence, lengths)) <= 100


def _components(n, links):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(n)]


def test_components_of_chains_and_cliques(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(70, 200), rng.randrange(70, 200)) for _ in range(90)] + [(5, 5)]
    got = {r["id"]: r["component"] for r in linking.connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    want = _components(200, links)
    assert [got.get(i, i) for i in range(200)] == want


@pytest.mark.parametrize("block", [3, 512])
def test_buckets_compare_every_pair(spark, monkeypatch, block):
    # All share a bucket, in seven chains whose neighbours alone are similar, so no member reaches all others.
    monkeypatch.setattr(linking, "BLOCK", block)
    rows = [(i, [hash((i % 7, i // 7 + k)) for k in range(12)]) for i in range(40)]
    sets = spark.createDataFrame(rows, "id bigint, items array<bigint>")
    members = linking.shared_buckets(sets.select(F.lit(0).alias("bucket"), "id"), "members")
    labels = linking.link_buckets(members, sets, 0.8, lambda pairs: pairs.where("abs(a - b) = 7"))
    got = {r["id"]: r["component"] for r in labels.collect()}
    assert [got.get(i, i) for i in range(40)] == [i % 7 for i in range(40)]


def test_a_large_bucket_of_similar_rows_is_compared_in_good_time(spark):
    n = linking.BLOCK - 12
    sets = spark.range(n).select("id", F.array(*[F.lit(i).cast("long") for i in range(5)]).alias("items"))
    members = sets.select(F.lit(0).alias("bucket"), "id", F.col("id").alias("component"))
    start = time.monotonic()
    assert linking.similar_in_buckets(members, sets, 0.8).count() == n * (n - 1) // 2
    assert time.monotonic() - start < 30  # comparing the links with each other would take minutes


def test_near_duplicates(documents):
    got = _by_id(near_duplicates.near_duplicate_classes(documents))
    assert [got[i]["component_id"] for i in range(1, 18)] == [1, 1, 1, 1, 5, 6, 7, 8, 9, 9, 11, 11, 13, 14, 15, 16, 17]
    assert got[1]["kept"] and not got[3]["kept"] and got[6]["n_shingles"] == 0
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6, 7, 8, 9, 11, 13, 14, 15, 16, 16, 17]
    assert near_duplicates.near_duplicate_classes(documents.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    rows = [(1, BASE), (2, BASE), (2, _text(9, 90)), (3, _text(9, 90) + " end"), (None, BASE)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[2], rows[4]], key=repr)


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(3)
    factors = near_duplicates.mixed(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
    shared, own = rng.integers(0, 2 ** 63, 800).astype(np.uint64), rng.integers(0, 2 ** 63, 200).astype(np.uint64)
    one, two = (near_duplicates.set_sketch(x, factors)[None] for x in (np.r_[shared, own[:100]], np.r_[shared, own[100:]]))
    n = np.array([900])
    assert abs(near_duplicates.likely_similarity(one, two, n, n)[0] - 0.8) < 0.06


def test_repeated_lines(documents):
    got = _by_id(line_duplicates.drop_repeated_lines(documents))
    assert [got[i]["n_removed"] for i in (1, 2, 3, 5, 6, 13, 17)] == [0, 1, 1, 0, 0, 1, 1]
    assert got[13]["text"] == "\n".join(dict(ROWS)[13].split("\n")[:2]) and got[17]["text"] == _text(6, 70)
    assert got[6]["text"] is None and got[2]["text"] == "" and got[9]["text"] == "one two" and got[1]["kept"] == "x"


def test_repeated_short_lines_and_lines_without_blanks(spark):
    # Made-up lines: equal short ones, near copies of a few words, and long ones without blanks.
    rng = random.Random(8)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    address = "http://a.example/" + "".join(rng.choice("abcdefghij") for _ in range(62))  # 79 characters
    lines = ["Top", "", "All rights reserved.", chinese, address, "Entirely different"]
    again = ["Top", "", "All rights reserved", chinese[:150] + "x" + chinese[150:], address + "/12", "top"]
    frame = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(again))], "doc_id bigint, text string")
    got = _by_id(line_duplicates.drop_repeated_lines(frame))
    assert got[1]["text"] == "\n".join(lines) and got[2]["text"] == "\ntop" and got[2]["n_removed"] == 4


def test_lines_that_resemble_no_other_are_not_stored(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(20_000)) for _ in range(100)]  # made-up words
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    folder = checkpoint_root(spark).removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(where, name)) for where, _, names in os.walk(folder) for name in names)

    before = stored()
    got = _by_id(line_duplicates.drop_repeated_lines(frame))
    assert [got[i]["text"] for i in range(100)] == texts
    assert 0 < stored() - before < sum(map(len, texts)) / 2


@pytest.mark.parametrize("group", [1, 50_000])
def test_repeated_passages(documents, group):
    texts = [((i, t or ""), (t or "").encode()) for i, t in ROWS]
    length = 90
    seen = collections.Counter(b[i:i + length] for _, b in texts for i in range(len(b) - length + 1))
    got = collections.defaultdict(list)
    for row in repeats.without_repeats(documents, length, 20, group).collect():
        got[row["doc_id"]].append(row)
    for (doc_id, _), data in texts:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = True
        rest = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(np.r_[0, gone.astype(int), 0]) == 1).sum())
        for row in got[doc_id]:
            assert tuple(row)[1:5] == (len(data), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()), doc_id


def test_periodic_texts_side_by_side(spark):
    rows = spark.createDataFrame([(i, "a" * 1000) for i in range(3)], "doc_id bigint, text string").coalesce(1)
    got = _by_id(repeats.without_repeats(rows))
    assert [(got[i]["n_removed"], got[i]["n_spans"], got[i]["text"]) for i in range(3)] == [(1000, 1, "")] * 3


def test_common_prefix_intervals():
    # Suffixes a, ab, ab, abc, b: their neighbours share 1, 2, 2 and 0 letters.
    assert list(repeats.prefix_intervals([1, 2, 2, 0])) == [(2, 1, 4), (1, 0, 4), (0, 0, 5)]


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\r\n", None), (4, "x", ""),
            (5, "http://a.example/x", "WARC/1.1\r\n\r\n\r\nContent-Length: 5")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    for floor in (0, 6):
        got = warc.archive_pages(pages, F.timestamp_seconds(F.col("page_id")), floor).collect()
        assert [(r["url_key"], r["captured_at"]) for r in got] == sorted((r["url_key"], r["captured_at"]) for r in got)
        for r in got:
            data = (rows[r["page_id"] - 1][2] or "").encode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        refers = {r["page_id"]: r["refers_to"] for r in got if r["record_type"] == "revisit"}
        assert refers == ({1: 2, 3: 4} if floor == 0 else {1: 2})
    assert warc.archive_pages(pages.limit(0), F.timestamp_seconds(F.col("page_id"))).count() == 0


def test_captures_without_id_or_time(spark):
    pages = spark.createDataFrame([(None, "http://a.example/x", "same"), (None, "http://a.example/x", "same"),
                                   (7, "http://a.example/x", "same"), (8, None, "same"), (None, None, None)],
                                  "page_id bigint, url string, html string")
    got = warc.archive_pages(pages, F.timestamp_seconds(F.col("page_id"))).collect()
    assert [(r["page_id"], r["captured_at"], r["record_type"], r["refers_to"]) for r in got] == [
        (None, None, "response", None), (8, "1970-01-01T00:00:08Z", "response", None),
        (None, None, "response", None), (None, None, "response", None), (7, "1970-01-01T00:00:07Z", "revisit", 8)]


@pytest.mark.parametrize("damage", [lambda data: data.replace(b"<p>", b"<b>"), lambda data: data[:-6]])
def test_damaged_archives_raise(spark, damage):
    # The archive is damaged on purpose: one letter of the page differs, or its end is missing.
    page = spark.createDataFrame([(1, "http://a.example/x", "<p>text</p>")], "page_id bigint, url string, html string")
    record = warc.warc_records(page.withColumn("captured_at", F.timestamp_seconds("page_id"))).first()[0].encode() + b"\r\n\r\n"

    def read(content):
        batch = pa.RecordBatch.from_arrays([pa.array(["a.warc"]), pa.array([content])], names=["path", "content"])
        return [row for found in warc._entries(iter([batch])) for row in found.to_pylist()]

    assert read(record)[0]["payload_bytes"] == 11
    with pytest.raises(ValueError, match="record 0"):
        read(damage(record))


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted((rng.randrange(9), k, 0) for _ in range(rng.randrange(8))) for k in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(sum(runs, []))


def test_url_rules(spark):
    # Made-up addresses: those of one site under /bets/ are labelled bad.
    rows = [(i, f"http://s{i % 7}.example.net/{'bets' if i % 7 == 1 else 'news'}/{i}", i % 7 == 1) for i in range(140)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "n int, url string, bad boolean"))
    pages = spark.createDataFrame([
        (1, "http://S1.example.net/bets/9?x=http://y"), (2, "http://s2.example.net/news/1"), (3, None), (4, "no address"),
        (5, "https://a.org/es/1"), (6, "https://a.example.org/es/1"), (7, "https://example.org?es/"), (8, "https://notexample.org/es/")],
        "page_id bigint, url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules, mined).collect()}
    assert [got[i]["verdict"] for i in range(1, 9)] == ["block", "allow", "allow", "allow", "allow", "block", "allow", "allow"]
    assert [got[i]["rule"] for i in (5, 6, 7, 8)] == ["org/", "example.org/es/", None, "org/"]
    assert (got[1]["host"], got[1]["path"], got[4]["host"]) == ("s1.example.net", "/bets/9", "")


def test_long_common_paths_are_mined_as_one(spark):
    # Made-up addresses that share 25 folders, whose combinations alone would be over 33 million rules.
    folders = "/".join("abcdefghijklmnopqrstuvwxy")
    rows = [(f"http://bad.example.net/{folders}/{i}", True) for i in range(12)] + [
        (f"http://good.example.org/{i}", False) for i in range(12)] + [(None, True), ("http://x.example.org/", None)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    assert [(r["tokens"], r["confidence"], r["pages"]) for r in url_rules.mine_rules(labelled).collect()] == [
        (["host:bad.example.net"], 1.0, 12)]
    assert url_rules.mine_rules(labelled.limit(0)).count() == 0


def test_languages(spark):
    # Made-up texts in two invented languages; site and markup decide where the text says nothing.
    rows = [(i, " ".join(random.Random(i).choices(["tion", "ing", "the"] if i % 2 else ["ción", "que", "los"], k=30)),
             "en" if i % 2 else "es", "en" if i % 2 else "es", None, f"h{i % 2}.example.com") for i in range(80)]
    rows += [(100, None, None, "es", None, "h0.example.com"), (101, "", None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, markup string, suffix string, host string")
    got = _by_id(languages.identify_languages(frame, F.col("doc_id") < 60))
    assert all(got[i]["language"] == ("en" if i % 2 else "es") for i in range(80))
    assert got[100]["language"] == "es" and 0 < got[101]["confidence"] <= 1


def test_rare_languages_are_learned(spark):
    # Made-up texts: two of 3,000 are in a third invented language.
    words = [["tion", "ing", "the"], ["ción", "que", "los"], ["ssä", "kään", "yö"]]
    kinds = [2 if i in (700, 1900, 2999) else i % 2 for i in range(3000)]
    rows = [(i, " ".join(random.Random(i).choices(words[k], k=30)), ["en", "es", "fi"][k], None, None, None)
            for i, k in enumerate(kinds)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, markup string, suffix string, host string")
    got = _by_id(languages.identify_languages(frame, F.col("doc_id") < 2900, rows=100))
    assert all(got[i]["language"] == ["en", "es", "fi"][k] for i, k in enumerate(kinds))


def test_toxicity_grammar(spark):
    # Made-up texts; "blargh" is an invented insult.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [rng.choice(WORDS) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = "blargh" + rng.choice(["", "en", "s"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    grammar = toxicity.learn_grammar(frame.drop("toxic"), frame.where("doc_id < 300").drop("text"))
    scored = frame.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], frame.schema)).withColumn(
        "score", toxicity.toxicity_score(F.col("text"), grammar))
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored.collect())
    kept = toxicity.drop_toxic(frame, grammar)
    assert kept.columns == frame.columns and kept.count() == 300
    assert toxicity.parse_clause(["report", "insult"])[1] == "insult_reported"
    assert toxicity.parse_clause(["negation", "other", "insult"])[2] == "insult_denied"
    assert toxicity.parse_clause(["target", "other", "insult"])[2] == "insult_target"
    assert toxicity.parse_clause(["threat", "target"])[1] == "threat_target"
