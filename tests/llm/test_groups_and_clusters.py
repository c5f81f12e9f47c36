"""The shingle join, the filter audit and the clustering against plain versions, on rows made up for the test."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import centroids, filter_audit, shingle_join

BLANK = "[^\x20\x09-\x0D]+"
WORDS = "alpha beta gamma delta épée zeta eta theta iota kappa lambda mu".split()


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def _edited(text, seed, edits):
    rng = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


BASE = _text(1, 300)
TEXTS = [
    None, "", "  \n\t ", "one two", "One TWO", "one two three", BASE, BASE.upper(), BASE + " more", "word " * 300, "word " * 200,
    _text(2, 5000), _text(2, 5000) + " end", "$ & price #1", "A B C D E " * 20, "日本語 テキスト", _text(3, 60) + " " + BASE[:900],
    *[_edited(BASE, i, i % 9) for i in range(60)],  # a large group, some of its members only similar to the original
    *[_text(3, 60) + " " + _text(100 + i, 60) for i in range(20)],  # a passage that many texts share
]


def plain_components(texts, size, percent):
    """Per row: the number of shingles, and the smallest id reachable over links."""
    sets = {}
    for doc_id, text in texts:
        words = re.findall(BLANK, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    holders = {}
    for doc_id, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(doc_id)
    pairs = {pair for ids in holders.values() for pair in itertools.combinations(ids, 2)}
    for a, b in pairs:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {doc_id: (len(own), root(doc_id)) for doc_id, own in sets.items()}


def test_similar_texts_are_linked(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MEMBERS", 7)  # several groups for one lead, and copies of groups
    monkeypatch.setattr(shingle_join, "QUERIES", 5)
    rows = list(enumerate(TEXTS, 1))
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id bigint, text string, id bigint, bands string")
    found = shingle_join.similar_text_components(frame.repartition(3)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(rows, 4, 85)
    assert len({r["component_id"] for r in found}) < len(rows) - 30


def test_rows_without_an_id_or_with_the_same_one_are_linked_as_described(spark):
    frame = spark.createDataFrame([(None, BASE), (4, BASE), (4, BASE), (4, _text(9, 50)), (6, _text(9, 50))], "doc_id bigint, text string")
    found = [(r["doc_id"], r["component_id"]) for r in shingle_join.similar_text_components(frame).collect()]
    assert sorted(found, key=str) == [(4, 4), (4, 4), (4, 4), (6, 4), (None, None)]
    assert shingle_join.similar_text_components(frame.limit(0)).collect() == []


def test_a_group_is_opened_only_if_its_union_holds_enough():
    sets = [np.arange(0, 50), np.arange(50, 100)]
    matrix = shingle_join.TokenGroupMatrix([1, 2], sets)
    assert matrix.similar(7, np.arange(0, 52), 0.85).tolist() == [1]
    assert matrix.similar(1, np.arange(0, 52), 0.85).tolist() == []  # the same component
    assert matrix.similar(7, np.arange(25, 75), 0.85).tolist() == []  # passes the bound, but is like neither member
    assert matrix.similar(7, np.arange(90, 140), 0.85).tolist() == []


DOCUMENTS = [(i, text, ["web", "news", None, ""][i % 4]) for i, text in enumerate(TEXTS + TEXTS[:20] + [_text(7, 80), "x y " * 40])]
LABELS = [(i, i % 2, int(i % 7 == 0)) for i in range(0, len(DOCUMENTS), 3)]


def plain_audit(documents, labels):
    """Apply the filters one after another, in every order, to the documents themselves."""
    def failures(doc_id, text):
        text = text or ""
        words = re.findall(BLANK, text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc_id and (same or "") == text for other, same, _ in documents)}

    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    parts = {}
    for doc_id, text, source in documents:
        parts.setdefault(source or "", []).append((failures(doc_id, text), *marks.get(doc_id, (False, False))))
    rows = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[0][letter]]
                left = [d for d in left if not d[0][letter]]
                shapley[letter] += len(gone)
                failing = [d for d in docs if d[0][letter]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[0].values()) == 1 for d in failing),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (own, order, step), row in rows.items():
            if own == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_filters_are_audited_in_every_order(spark):
    frame = spark.createDataFrame([(*row, 1, b"x") for row in DOCUMENTS], "doc_id bigint, text string, source string, mask int, digest binary")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_counts(frame.repartition(3), labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == plain_audit(DOCUMENTS, LABELS)
    assert len(found) == 3 * 600
    assert filter_audit.audit_orders(filter_audit.failure_counts(frame.limit(0), labels)).collect() == []


def test_repeated_rows_and_rows_without_an_id_are_no_copies(spark):
    frame = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (2, "a", "s")], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counts = filter_audit.failure_counts(frame, labels).collect()
    assert {r["mask"]: r["documents"] for r in counts} == {1: 3, 17: 1}


def plain_clusters(vectors, clusters, rounds):
    """Whole numbers of any size throughout, one vector at a time."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]
    centres = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centres)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {k: sum(d for _, own, d in placed if own == k) for _, k, _ in placed}
    return [(i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
            for i, k, d in placed]


@pytest.mark.parametrize("clusters", [1, 7, 400])
def test_clusters_equal_plain_arithmetic(spark, clusters):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    vectors = [(i, [float(np.float32(x + rng.gauss(0, .3))) for x in rng.choice(centres)]) for i in range(150)]
    vectors += [(150, None), (151, [0.5] * 63), (152, [None] + [0.5] * 63), (153, [math.nan] + [0.5] * 63), (154, [math.inf] * 64),
                (155, []), (3, vectors[3][1]), (156, vectors[4][1]), (157, [0.0] * 64), (158, [100.0] + [0.0] * 63)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id bigint, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(frame.repartition(3), clusters=clusters).collect()
    assert sorted(tuple(r) for r in found) == sorted(plain_clusters(vectors, clusters, 5))


def test_vectors_without_usable_ones_or_beyond_the_range(spark):
    frame = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>")
    assert centroids.cluster_vectors(frame).collect() == []
    frame = spark.createDataFrame([(1, [1e9] + [0.0] * 63)], "vec_id bigint, embedding array<float>")
    with pytest.raises(ValueError, match="bits"):
        centroids.cluster_vectors(frame)
    frame = spark.createDataFrame([(None, [1.0] * 64), (2, [0.0] * 64)], "vec_id bigint, embedding array<float>")
    assert {(r["vec_id"], r["cluster"]) for r in centroids.cluster_vectors(frame).collect()} == {(None, 0), (2, 0)}
