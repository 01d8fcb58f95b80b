"""Words and word shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of characters other than space and the ASCII controls tab to
carriage return; the letters A to Z count as a to z. All separators are single
bytes in UTF-8, so the work runs on the column's byte buffer, in pieces of a
fixed size: memory follows the piece and the number of words, not the length
of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
_BYTE_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset at which each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about PIECE_BYTES that end at the end of a text or before a separator."""
    begin = 0
    while begin < len(data):
        end = begin + PIECE_BYTES
        if end < len(data):
            text_end = int(offsets[np.searchsorted(offsets, end)])
            while end < text_end:
                found = np.flatnonzero(_SEPARATOR[data[end : min(end + PIECE_BYTES, text_end)]])
                if len(found):
                    end += int(found[0])
                    break
                end = min(end + PIECE_BYTES, text_end)
        end = min(end, len(data))
        yield begin, end
        begin = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and for each text the index of its first word (n + 1 values)."""
    data, offsets = text_bytes(texts)
    begins, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    power = inverse = np.zeros(0, dtype=np.uint64)
    for begin, end in _pieces(data, offsets):
        piece = data[begin:end]
        if len(piece) > len(power):
            power, inverse = _powers(_RADIX, len(piece)), _powers(_RADIX_INVERSE, len(piece))
        gap = _SEPARATOR[piece]
        after_gap = np.empty(len(piece) + 1, dtype=bool)
        after_gap[0] = after_gap[-1] = True
        after_gap[1:-1] = gap[:-1]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, side="right")] - begin
        after_gap[edges] = True
        first = np.flatnonzero(after_gap[:-1] & ~gap)
        before_gap = after_gap[1:].copy()
        before_gap[:-1] = gap[1:]
        before_gap[edges[edges > 0] - 1] = True
        last = np.flatnonzero(before_gap & ~gap)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * power[: len(piece)], out=total[1:])
        begins.append(first + begin)
        hashes.append(mix((total[last + 1] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, starts = word_hashes(texts)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        own = words[a:b]
        if not len(own):
            yield own
            continue
        size = min(width, len(own))
        rolled = np.full(len(own) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            rolled = mix(rolled * _RADIX + own[i : len(own) - size + 1 + i])
        yield np.unique(rolled)
