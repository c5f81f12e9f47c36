"""Vectorised hashing of the words and windows of whole texts, straight from Arrow buffers.

Texts are never copied into Python strings here: an Arrow column is one byte buffer with offsets,
and numpy finds and hashes all of its words at once. Equal words have equal 64-bit hashes wherever
they stand; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee._shipping import ship_by_value

ship_by_value(__name__)

#: Bytes hashed at once; temporary arrays take about 60 bytes for each.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A 64-bit code for each byte value, 0 for separators; A-Z count as a-z if ``fold_case``."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Tables of powers that this process has computed, by base and length.
_TABLES: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    if (base, n) not in _TABLES:
        up = np.full(n, base, np.uint64)
        down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
        up[:1] = down[:1] = 1
        _TABLES[base, n] = np.cumprod(up), np.cumprod(down)
    return _TABLES[base, n]


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    up, down = _power_table(int(base), 1 << max(10, int(n - 1).bit_length()))
    return up[:n], down[:n]


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; null texts are empty.

    Yields the run's first row, its bytes, and the offsets at which its texts begin and end.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        cut = offsets[row:end + 1].astype(np.int64)
        yield row, data[cut[0]:cut[-1]], cut - cut[0]
        row = end


def _pieces(data: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK`` bytes that end at a separator, so that no word is cut."""
    start = 0
    while start < len(data):
        end = start + BLOCK
        while end < len(data) and codes[data[end - 1]] != 0:
            end += 1
        yield start, min(end, len(data))
        start = end


def hash_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash all words of some texts.

    Returns the words' hashes, first bytes and end bytes, and for each of ``bounds`` the number of
    words before it, so that text ``i`` has the words ``[counts[i], counts[i + 1])``.
    """
    hashes, firsts, ends = [], [], []
    for a, b in _pieces(data, codes):
        code = codes[data[a:b]]
        inside = code != 0
        start, stop = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        stop[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, a, "right"):np.searchsorted(bounds, b)] - a
        start[cuts] = inside[cuts]
        stop[cuts - 1] = inside[cuts - 1]
        first, end = np.flatnonzero(start), np.flatnonzero(stop) + 1
        up, down = powers(_BASE, b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(code * up, out=total[1:])
        hashes.append(mixed((total[end] - total[first]) * down[first]))
        firsts.append(first + a)
        ends.append(end + a)
    if not hashes:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64)
    firsts = np.concatenate(firsts)
    return np.concatenate(hashes), firsts, np.concatenate(ends), np.searchsorted(firsts, bounds)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(_STEP, len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=total[1:])
    return mixed((total[size:] - total[:-size]) * down[:n] + np.uint64(size))
