"""Tokenize documents and pack them into training sequences by vector best-fit.

A document's tokens are its text's ids followed by one end id. Documents longer than a sequence are
cut into pieces of full length (the last one may be shorter); nothing else is ever cut. The pieces
then fill sequences with three capacities: tokens, number of documents, and attention cost (the sum
of squared piece lengths). Each piece, longest first, goes to the open sequence that fits it under
every constraint and has the best weighted score, or opens a new one.

Pieces are packed in groups of at most ``GROUP`` on average, each in one task. A group leaves at most
a few sequences half empty, so that the loss does not depend on the size of the corpus.
"""

from __future__ import annotations

import json
import math
import os
import struct
import sys
import types
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee._shipping import ship_by_value
from marquee.llm.storage import saved

ship_by_value(__name__)

END_ID = 1
GROUP = 40_000
#: Words whose ids a Python worker remembers; about 150 bytes each.
MEMORY = 800_000

_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and the weight of each dimension in choosing a sequence.

    By default only the tokens bind: a sequence of full-length attention is allowed.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    score: str = "norm"  # "norm": smallest residual left over; "dot": demand best aligned with the residual


class _Words(dict):
    """The little-endian ids of each stretch of text between blanks, found once.

    The tokenizer never joins text across white space, so its ids for a text are those of the parts.
    Plain Latin stretches are split into words by the tokenizer's own pattern and only new words go
    through its model; all others, and those that may hold a special token, through the tokenizer.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        if part and (max(part) > "\u024F" or "<|" in part):
            ids = _little_endian(self.tokenizer.encode(part, add_special_tokens=False).ids)
        else:
            ids = b"".join([self.known.get(word) or self.learn(word) for word in self.split(part.lower())])
        self[part] = ids
        return ids

    def learn(self, word: str) -> bytes:
        text = word.encode().decode("latin-1").translate(self.letters)
        ids = self.known[word] = _little_endian([token.id for token in self.model.tokenize(text)])
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > MEMORY:
            self.clear()
            self.known.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 0x100 + k for k, byte in enumerate(others)}


def _words(path: str) -> _Words:
    # Functions shipped by value get fresh globals with each task; this module object lives as long
    # as the worker process, and so do the ids that it has found.
    state = sys.modules.setdefault("_marquee_tokenizers", types.ModuleType("_marquee_tokenizers"))
    if path not in vars(state):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        vars(state)[path] = _Words(path)
    return vars(state)[path]


def _pieces(ids: bytes, end: bytes, size: int) -> list[dict]:
    ids += end
    return [{"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
            for k, at in enumerate(range(0, len(ids), 4 * size)) for part in (ids[at:at + 4 * size],)]


def tokenized(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and the CRC-32 of its ids."""
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(_PIECES)
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _words(tokenizer)
        for column in texts:
            out = []
            for at in range(0, len(column), 500):  # few texts at a time as Python strings
                out += [_pieces(words.ids(text or ""), end, size) for text in column[at:at + 500].to_pylist()]
            yield pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                    ("ids_crc32", pa.int64())])))

    pieces = documents.select("doc_id", cut.asNondeterministic()(F.col("text").cast("string")).alias("pieces"))
    return pieces.select("doc_id", F.inline("pieces"))


def fill(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray, int]:
    """Vector best-fit, longest piece first: each piece's sequence and offset, and their number."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights, np.float64) / limits ** (2 if capacity.score == "norm" else 1)
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    left = np.empty((3, max(1, len(lengths))), np.float64)  # residual capacities of the open sequences
    ids = np.empty(max(1, len(lengths)), np.int64)
    n_open = n_all = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    for k, piece in enumerate(order):
        need = np.array([lengths[piece], 1, float(lengths[piece]) ** 2])
        rest = left[:, :n_open] - need[:, None]
        fits = rest.min(axis=0) >= 0 if n_open else np.zeros(0, bool)
        if capacity.score == "norm":
            score = weights @ (rest * rest)
        else:
            score = -(weights * need / limits) @ left[:, :n_open]
        score[~fits] = np.inf
        best = int(score.argmin()) if n_open else 0
        if not n_open or not fits[best]:
            best, n_open = n_open, n_open + 1
            left[:, best] = np.maximum(limits, need)  # a piece too costly for any sequence gets its own
            ids[best] = n_all
            n_all += 1
        sequence[piece] = ids[best]
        offset[piece] = capacity.tokens - left[0, best]
        left[:, best] -= need
        if k % 256 == 0:  # forget sequences that no remaining piece fits
            usable = np.flatnonzero((left[:2, :n_open] >= [[shortest], [1]]).all(axis=0))
            left[:, :len(usable)], ids[:len(usable)] = left[:, usable], ids[usable]
            n_open = len(usable)
    return sequence, offset, n_all


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to tokenized pieces; each sequence is gapless from 0.

    ``sequence_id`` is unique but not consecutive. Pieces of one document may lie in different
    sequences. An empty table gives an empty result.
    """
    pieces = saved(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / group))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def fill_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "doc_id", "piece"], ignore_index=True)
        sequence, offset, _ = fill(rows["length"].to_numpy(), capacity)
        return rows[names].assign(sequence_id=rows["part"] * 2 ** 32 + sequence, offset=offset)

    dealt = pieces.select(*names, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("part"))
    return dealt.groupBy("part").applyInPandas(
        fill_group, pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(),
                   end_id: int = END_ID, group: int = GROUP) -> DataFrame:
    """Tokenize all documents and pack them: one row per piece.

    A null text counts as empty and gives one piece that holds only the end id. ``tokenizer`` is the
    path of a tokenizer file that every executor can read.
    """
    return pack(tokenized(documents, tokenizer, capacity.tokens, end_id), capacity, group)
