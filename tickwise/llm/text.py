"""Words and hashes of whole texts, computed on Arrow buffers.

The functions here run inside Spark tasks. They look at a column of texts as
one run of UTF-8 bytes, so that splitting and hashing cost a few array
operations instead of one Python object for each word.

Long batches are worked off in pieces that end between words, so the
temporary arrays stay small however long a text is. Only a single word longer
than a piece makes a piece grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def classes(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
BETWEEN_SPACES = classes(b" \t\n\v\f\r")
#: Bytes of words made of digits, letters and anything outside ASCII.
ALPHANUMERIC = classes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """Words of a batch of texts, in order.

    ``hashes`` holds a 64-bit hash per word; ``first[i]`` to ``first[i + 1]``
    are the words of text ``i``; ``starts`` and ``ends`` are byte positions.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the position where each text starts (one more at the end). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers (at least) of the hash base and of its inverse, modulo 2**64."""
    size = max(PIECE, 1 << max(0, n - 1).bit_length())
    if size not in _powers:
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        if size > PIECE:
            return np.cumprod(up), np.cumprod(down)
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to ``ends``; equal bytes have equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def _pieces(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE - 1)
        while end < len(data):
            back = np.flatnonzero(~inside[data[max(at, end - 4096):end]])
            if len(back):
                end = max(at, end - 4096) + int(back[-1]) + 1
                break
            start_of_text = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            if start_of_text > at:
                end = start_of_text
                break
            end = min(len(data), end + PIECE)
        yield at, end
        at = end


def words(column: pa.Array | pa.ChunkedArray, inside: np.ndarray = BETWEEN_SPACES) -> Words:
    """Split every text of ``column`` into its lower-cased words (A-Z only) and hash them."""
    data, offsets = utf8(column)
    hashes, starts, ends = [], [], []
    for begin, end in _pieces(data, offsets, inside):
        lower = LOWER[data[begin:end]]
        in_word = inside[lower]
        cuts = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        edge = np.zeros(end - begin + 1, dtype=bool)
        edge[0] = edge[-1] = True
        edge[cuts] = True
        before = np.empty_like(in_word)
        before[0] = False
        before[1:] = in_word[:-1]
        after = np.empty_like(in_word)
        after[-1] = False
        after[:-1] = in_word[1:]
        first = np.flatnonzero(in_word & (~before | edge[:-1]))
        last = np.flatnonzero(in_word & (~after | edge[1:])) + 1
        hashes.append(span_hashes(prefix_hashes(lower), first, last))
        starts.append(first + begin)
        ends.append(last + begin)
    none = np.zeros(0, dtype=np.int64)
    at = np.concatenate(starts) if starts else none
    return Words(np.concatenate(hashes) if hashes else none.astype(np.uint64), np.searchsorted(at, offsets),
                 at, np.concatenate(ends) if ends else none)


def texts_in_parts(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20,
                   rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of at most ``rows`` texts of about ``limit`` bytes together (a longer text stands alone)."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, min(at + rows, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1))
            yield batch.slice(at, end - at)
            at = end


def word_runs(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and where each text's runs start.

    A text with fewer than ``n`` words, but not none, has its whole sequence as one run.
    """
    counts = np.diff(w.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(first[-1]) - first[text] + w.first[text]
    out = np.zeros(first[-1], dtype=np.uint64)
    for k in range(n):
        here = at + k
        there = here < w.first[text + 1]
        step = w.hashes[np.minimum(here, max(0, len(w.hashes) - 1))] if len(w.hashes) else out
        out = np.where(there, mix(out * np.uint64(3) + step + np.uint64(k + 1)), out)
    return out, first


def grams(symbols: np.ndarray, offsets: np.ndarray, n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``n`` symbols within a text as one number to ``base``, and the text it belongs to."""
    size = max(0, len(symbols) - n + 1)
    codes = np.zeros(size, dtype=np.uint32)
    for k in range(n):
        codes = codes * np.uint32(base) + symbols[k:k + size]
    starts = np.maximum(0, np.diff(offsets) - n + 1)
    text = np.repeat(np.arange(len(starts)), starts)
    if n == 1 or not size:
        return codes, text
    inside = np.ones(size, dtype=bool)
    for k in range(1, n):
        last = offsets[1:] - k
        inside[last[(last >= offsets[:-1]) & (last < size)]] = False
    return codes[inside], text
