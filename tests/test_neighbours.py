"""Nearest texts against all pairs compared in plain Python."""

import collections
import math
import random
import re

import pytest
from marquee.plans import loads, reports
from marquee.sources.feed import read_table


def all_similarities(texts):
    counts = {i: collections.Counter(w.lower() for w in re.findall(r"[^\W_]+", text)) for i, text in texts}
    counts = {i: own for i, own in counts.items() if own}
    holders = collections.Counter(word for own in counts.values() for word in own)
    weights = {i: {w: n * math.log(len(counts) / holders[w]) for w, n in own.items()} for i, own in counts.items()}
    length = {i: math.sqrt(sum(x * x for x in own.values())) for i, own in weights.items()}
    return {i: {j: sum(x * weights[j][w] for w, x in own.items() if w in weights[j]) / length[i] / length[j]
                for j in weights if j != i and length[i] and length[j]} for i, own in weights.items()}


def assert_nearest(found, expected, k):
    by_text = collections.defaultdict(dict)
    for r in found:
        by_text[r[0]][r[1]] = (r[2], r[3])
    for text, others in expected.items():
        best = sorted((s for s in others.values() if s > 1e-12), reverse=True)[:k]
        own = by_text.pop(text, {})
        assert sorted(own) == list(range(1, len(best) + 1))
        assert len({other for other, _ in own.values()}) == len(own)
        for rank, (other, similarity) in own.items():
            assert similarity == pytest.approx(best[rank - 1]) == pytest.approx(others[other])
    assert not by_text


def test_similar_movies_of_the_feed(spark, odd_dir):
    feed = read_table(spark, odd_dir, "movie_feed")
    movies = loads.winning_lines(feed, extra=("overview",)).where("_stored AND overview IS NOT NULL").select("id", "overview").collect()
    expected = all_similarities([(int(r["id"]), r["overview"]) for r in movies][:10**6])
    assert_nearest(reports.similar_movies(feed).collect(), expected, 10)
