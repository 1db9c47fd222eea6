"""Fingerprints of the words of many texts at once, for shingles and repeated passages.

Words are runs of characters other than ASCII white space. The texts of an Arrow column lie
behind one another in one byte buffer, so numpy can cut and hash all words of a block of texts
without creating a Python object per word: every byte is mapped to a random 64-bit number and
weighted by a power of an odd base for its place in the word; the sum modulo 2**64 identifies the
word. Equal words get equal fingerprints in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; bounds the memory of a task at about 60 times this size.
BLOCK_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = _U64(0xBF58476D1CE4E5B9), _U64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a one-to-one mapping)."""
    x = x ^ (x >> _U64(30))
    x = x * _MIX1
    x = x ^ (x >> _U64(27))
    x = x * _MIX2
    return x ^ (x >> _U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _BASE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = np.cumprod(np.full(4096, _BASE, dtype=_U64))


def _powers(n: int) -> np.ndarray:
    return _POWERS if n <= len(_POWERS) else np.cumprod(np.full(n, _BASE, dtype=_U64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts (a null text is empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def hash_block(raw: np.ndarray, cuts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and fingerprints of the words in ``raw``; words also end at every cut."""
    inside = ~WHITE_SPACE[raw]
    before = np.empty(len(raw), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[cuts[cuts < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=_U64)
    after = np.ones(len(raw) + 1, dtype=bool)
    after[:-1] = ~inside
    after[cuts] = True
    stops = np.flatnonzero(after)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    lengths = ends - starts
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    letters = raw[inside]
    place = np.arange(total) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[_LOWER[letters] if lower else letters] * _powers(int(lengths.max()))[place]
    return starts, ends, mix(np.add.reduceat(codes, firsts))


def hash_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word counts per text, fingerprints) for blocks of whole texts.

    With ``lower`` the letters A-Z count as a-z. A text longer than a block is hashed in pieces cut
    at white space, so memory stays bounded, and yielded whole.
    """
    raw, offsets = text_buffers(texts)
    first, n = 0, len(texts)
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        lo, hi = int(offsets[first]), int(offsets[last])
        if hi - lo <= BLOCK_BYTES:
            cuts = offsets[first:last + 1] - lo
            starts, _, hashes = hash_block(raw[lo:hi], cuts, lower)
            bounds = np.searchsorted(starts, cuts)
            yield first, np.diff(bounds), hashes
        else:
            parts = []
            while lo < hi:
                cut = min(lo + BLOCK_BYTES, hi)
                if cut < hi:
                    spaces = np.flatnonzero(WHITE_SPACE[raw[lo:cut]])
                    while not len(spaces) and cut < hi:
                        cut = min(cut + BLOCK_BYTES, hi)
                        spaces = np.flatnonzero(WHITE_SPACE[raw[lo:cut]])
                    cut = lo + int(spaces[-1]) + 1 if len(spaces) and cut < hi else cut
                parts.append(hash_block(raw[lo:cut], np.array([0, cut - lo]), lower)[2])
                lo = cut
            hashes = np.concatenate(parts)
            yield first, np.array([len(hashes)]), hashes
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=_U64)
    # Doubling: runs of 1, 2, 4, ... words combine to the wanted length in a few passes.
    result, covered, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            piece = power[covered:covered + n]
            result = piece if result is None else mix(result * _BASE + piece)
            covered += width
        width *= 2
        if width > size:
            return result
        half = width // 2
        power = mix(power[:len(power) - half] * _BASE + power[half:])


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a text, and the byte after it."""
    inside = np.concatenate([[False], ~WHITE_SPACE[np.frombuffer(raw, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
