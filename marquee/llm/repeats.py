"""Remove long passages that occur more than once in a corpus, within a text or across texts.

Texts are compared as UTF-8 bytes. Every byte that lies in a string of ``LENGTH`` bytes which also
starts anywhere else is removed.

Comparing all suffixes of a corpus would mean sorting each of its bytes. Instead, every string of
``LENGTH`` bytes names one of its short substrings as its anchor: the one with the smallest hash.
Equal strings have equal anchors, so only the suffixes that start at an anchor are sorted, and only
those whose anchor occurs again. Suffixes with the same anchor form an enhanced suffix array: sorted,
with the common prefix of each with the next. A stack scan turns it into the tree of common-prefix
intervals, each a group of occurrences that agree further to the right than any larger group. What
they share to the left of the anchor, and where it starts to differ, completes each repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.hashing import hash_windows, letter_codes, mixed, powers, text_blocks
from marquee.llm.storage import saved

ship_by_value(__name__)

LENGTH = 400
ANCHOR = 64
#: Suffixes with one anchor that are sorted in one task; anchors with more are counted instead.
GROUP = 50_000

_PLACE = pa.struct([("at", pa.int64()), ("anchor", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])
_AROUND = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("at", pa.int64()), ("before", pa.binary()),
                     ("after", pa.binary()), ("frequent", pa.bool_())])
_BITS = 21  # of a selection key for the position; texts are scanned in overlapping parts of 2**_BITS


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int, size: int) -> np.ndarray:
    """The anchors of all strings of ``length`` bytes inside the texts.

    Returns rows of the anchor's position and hash, and the first and last start of its strings.
    """
    codes = letter_codes(b"", fold_case=False)
    found = [np.empty((0, 4), np.int64)]
    part = 1 << _BITS
    low = np.uint64(part - 1)
    for a in range(0, max(len(data) - length + 1, 0), part - length + 1):
        piece = data[a:a + part]
        up, down = powers(np.uint64(0x9E3779B97F4A7C15), len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * up, out=total[1:])
        grams = mixed((total[size:] - total[:-size]) * down[:len(piece) - size + 1])
        best = _lowest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - size + 1)
        starts = np.arange(len(best)) + a
        ends = bounds[np.minimum(np.searchsorted(bounds, starts, "right"), len(bounds) - 1)]
        starts = np.flatnonzero(starts + length <= ends)
        chosen = (best[starts] & low).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(starts)) - 1
        found.append(np.column_stack((chosen[first] + a, grams[chosen[first]].view(np.int64),
                                      starts[first] + a, starts[last] + a)))
    return np.concatenate(found)


def _periodic(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Take out anchors whose strings all start again at the text's next anchor, and their spans.

    In a text that repeats a few words over and over, this leaves one anchor for all of them.
    """
    kept, spans = np.ones(len(rows), bool), []
    for k in np.flatnonzero((rows[1:, 1] == rows[:-1, 1]) & (rows[1:, 0] - rows[:-1, 0] < length)).tolist():
        first, end, shift = int(rows[k, 2]), int(rows[k, 3]) + length, int(rows[k + 1, 0] - rows[k, 0])
        # The next anchor's own strings must reach as far, so that they stand for these in other texts.
        if first + shift >= rows[k + 1, 2] and end - length + shift <= rows[k + 1, 3] and np.array_equal(
                data[first:end], data[first + shift:end + shift]):
            kept[k] = False
            if spans and spans[-1][1] > first:  # spans of neighbouring texts can touch
                spans[-1] = (spans[-1][0], end + shift)
            else:
                spans.append((first, end + shift))
    return rows[kept], spans


def _anchors(text: Column, length: int, size: int) -> Column:
    @F.arrow_udf("struct<places:array<struct<at:bigint,anchor:bigint,first:bigint,last:bigint>>,"
                 "spans:array<struct<first:bigint,end:bigint>>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = {"places": ([np.empty((0, 4), np.int64)], [np.zeros(1, np.int64)]),
                     "spans": ([np.empty((0, 2), np.int64)], [np.zeros(1, np.int64)])}
            for _, data, bounds in text_blocks(column):
                rows, spans = _periodic(data, anchors(data, bounds, length, size), length)
                for name, own in (("places", rows), ("spans", np.array(spans, np.int64).reshape(-1, 2))):
                    text = np.searchsorted(bounds, own[:, 0], "right") - 1
                    own = own - bounds[text][:, None] * ([1, 0, 1, 1] if name == "places" else [1, 1])
                    parts[name][0].append(own)
                    parts[name][1].append(np.bincount(text, minlength=len(bounds) - 1))
            lists = []
            for (rows, counts), kind in zip(parts.values(), (_PLACE, _SPAN)):
                rows = np.concatenate(rows)
                lists.append(pa.ListArray.from_arrays(
                    pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], fields=list(kind))))
            yield pa.StructArray.from_arrays(lists, names=["places", "spans"])

    return find.asNondeterministic()(text)


def _contexts(length: int, size: int):
    """What stands around each place as far as its strings reach: the bytes before it, last one first,
    and those from it on."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 100):  # contexts take several times the room of the texts
                out = []
                for key, text, places in zip(*(column.to_pylist() for column in batch.slice(row, 100).columns)):
                    data = text.encode()
                    out += [(p["anchor"], key, p["at"], data[p["first"]:p["at"]][::-1],
                             data[p["at"]:p["last"] + length], p["frequent"]) for p in places]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _AROUND.types)],
                                                     schema=_AROUND)

    return cut


def _shared(one: list[bytes], two: list[bytes], width: int) -> np.ndarray:
    """The length of the common prefix of each pair."""
    a, b = (np.frombuffer(b"".join([x.ljust(width, b"\0") for x in side]), np.uint8).reshape(-1, width)
            for side in (one, two))
    differ = a != b
    prefix = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.minimum(prefix, [min(len(x), len(y)) for x, y in zip(one, two)])


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of a sorted list, inner ones first, as (length, first, end).

    ``common[i]`` is the common prefix of suffix ``i`` and suffix ``i + 1``.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i + 1
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _group_repeats(before: list[bytes], common: np.ndarray, length: int, size: int) -> Iterator[tuple[int, int, int]]:
    """For suffixes in order: (suffix, bytes before its anchor, bytes from it on) of each repeat."""
    side = length - size
    open_ended = np.ones(len(before), bool)  # those that a larger group could still extend to the left
    full = np.array([len(x) for x in before])
    rank = np.empty(len(before), np.int64)
    rank[sorted(range(len(before)), key=before.__getitem__)] = np.arange(len(before))
    for shared, first, end in prefix_intervals(common.tolist()):
        if shared + side < length or not open_ended[first:end].any():
            continue
        members = first + np.argsort(rank[first:end])
        texts = [before[i] for i in members]
        left = _shared(texts[:-1], texts[1:], side)
        # Where a neighbour in left order differs, the group is diverse; what agrees extends the repeat.
        best = np.maximum(np.concatenate(([0], left)), np.concatenate((left, [0])))
        for i, n in zip(members[best + shared >= length].tolist(), best[best + shared >= length].tolist()):
            yield i, n, shared
        open_ended[members[best >= full[members]]] = False


def _repeats(length: int, size: int):
    def spans(keys: list, ats: list, before: list[bytes], after: list[bytes], groups: np.ndarray) -> pa.RecordBatch:
        order = sorted(range(len(keys)), key=lambda i: (groups[i], after[i]))
        before, after = [before[i] for i in order], [after[i] for i in order]
        groups = groups[order]
        common = _shared(after[:-1], after[1:], length)
        edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]  # most groups: one pair, one interval
        left = _shared([before[i] for i in pairs], [before[i + 1] for i in pairs], length - size)
        long = left + common[pairs] >= length
        found = [(i + k, n, c) for i, n, c in zip(pairs[long].tolist(), left[long].tolist(), common[pairs][long].tolist())
                 for k in (0, 1)]
        for first, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += [(first + i, x, y) for i, x, y in
                      _group_repeats(before[first:first + n], common[first:first + n - 1], length, size)]
        rows = [(keys[order[i]], ats[order[i]] - x, ats[order[i]] + y) for i, x, y in found]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                          names=["key", "first", "end"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            anchor = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield spans(*_columns([*waiting[:-1], batch.slice(0, cut)]))
                waiting = [batch.slice(cut)]
        if waiting:
            yield spans(*_columns(waiting))

    return repeats


def _columns(batches: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(batches)
    return (*(table.column(name).to_pylist() for name in ("key", "at", "before", "after")), table.column("anchor").to_numpy())


def _counted(places: DataFrame, length: int) -> DataFrame:
    """Repeats around very frequent anchors: all of their strings are hashed and counted."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes(b"", fold_case=False)
        for batch in batches:
            for key, at, before, after in zip(*(column.to_pylist() for column in batch.columns)):
                grams = hash_windows(codes[np.frombuffer(before[::-1] + after, np.uint8)], length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), key)), pa.array(np.arange(len(grams)) + at - len(before)), pa.array(grams)],
                    names=["key", "first", "string"])

    found = saved(places.select("key", "at", "before", "after").mapInArrow(
        strings, "key bigint, first bigint, string bigint"), "strings")
    again = found.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return found.join(again, "string").select("key", "first", (F.col("first") + length).alias("end"))


_REST = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,text:string>"


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        data = (text or "").encode()
        kept, at, removed, runs = [], 0, 0, 0
        for first, end in sorted((s["first"], s["end"]) for s in own or ()):
            if first > at or not runs:
                kept.append(data[at:first])
                runs += 1
                at = first
            removed += max(0, end - at)
            at = max(at, end)
        rest = b"".join([*kept, data[at:]])
        # A cut may fall inside a character that only partly repeats; what is left of it goes.
        out.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
    return pa.StructArray.from_arrays(
        [pa.array(column, t) for column, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
        if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())],
        names=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def without_repeats(documents: DataFrame, length: int = LENGTH, size: int = ANCHOR, group: int = GROUP) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``text``.

    ``n_spans`` counts the removed runs; ``kept_sha256`` is the digest of the bytes left, and ``text``
    holds them as text. A null text is empty. Copies of a document repeat each other: all lose what
    they share, the first one too.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    found = saved(texts.select("key", _anchors(F.col("text"), length, size).alias("a")).select("key", "a.*"), "anchors")
    places = found.select("key", F.inline("places"))
    again = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    of_text = places.join(again, "anchor").groupBy("key").agg(
        F.collect_list(F.struct("at", "anchor", "first", "last", (F.col("n") > group).alias("frequent"))).alias("places"))
    around = saved(texts.join(of_text, "key").select("key", "text", "places").mapInArrow(
        _contexts(length, size), "anchor bigint, key bigint, at bigint, before binary, after binary, frequent boolean"),
        "contexts")
    sorted_groups = (around.where("NOT frequent").select("anchor", "key", "at", "before", "after")
                     .repartition("anchor").sortWithinPartitions("anchor"))
    spans = sorted_groups.mapInArrow(_repeats(length, size), "key bigint, first bigint, end bigint").union(
        _counted(around.where("frequent"), length)).union(found.select("key", F.inline("spans")))
    of_text = spans.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    return texts.join(of_text, "key", "left").select(
        "doc_id", F.arrow_udf(_without, _REST).asNondeterministic()("text", "spans").alias("r")).select("doc_id", "r.*")
