"""Packing of tokenised documents into sequences of several lengths.

Training on windows of one long length makes short documents share a window with many strangers, or
pads it. Here every document goes to the shortest context tier that holds it, tiers being powers of
two. A tier's documents are packed into windows of its own length, longest tier first, and the gap
behind a document is filled from shorter tiers: with one or two documents that fit exactly, else
with the longest that fits. Only where nothing fits is a document cut. So windows are full, and
nearly all documents whole.

Windows are then dealt into step groups of equally many tokens and of like attention cost, so that
machines working on one step finish together.

Documents are packed in blocks of a few thousand within the task that encodes them. No row is
shuffled, memory is bounded by a block, and a lost task repeats its own blocks only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from targetflow.llm.word_ids import load

LONGEST = 4096
SHORTEST = 256
# Tokens of a step group: sixteen windows of the longest tier.
STEP_TOKENS = 16 * LONGEST
BLOCK_DOCUMENTS = 8192
BLOCK_TOKENS = 1 << 23
# Texts encoded at once, in characters.
BATCH_CHARS = 1 << 22
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long")
Piece = tuple[int, int, int]  # document, first token, length
Window = list[Piece]


class Waiting:
    """Pieces to be packed, found by length."""

    def __init__(self, pieces: list[Piece]):
        self._by_length: list[list[Piece]] = [[] for _ in range(LONGEST + 1)]
        self._there = self._mirrored = 0  # bit n, or LONGEST - n, is set while a piece of length n waits
        for piece in pieces:
            self.add(piece)

    def add(self, piece: Piece) -> None:
        self._by_length[piece[2]].append(piece)
        self._there |= 1 << piece[2]
        self._mirrored |= 1 << LONGEST - piece[2]

    def take(self, length: int) -> Piece:
        pieces = self._by_length[length]
        piece = pieces.pop()
        if not pieces:
            self._there ^= 1 << length
            self._mirrored ^= 1 << LONGEST - length
        return piece

    def longest(self, most: int = LONGEST) -> int:
        """Length of the longest piece of at most ``most`` tokens; 0 if there is none."""
        return max(0, (self._there & (2 << most) - 1).bit_length() - 1)

    def fitting(self, gap: int) -> int:
        """Length of the piece to put into a gap: one that fills it, alone or with another, or the longest."""
        if self._there >> gap & 1:
            return gap
        pairs = self._there & self._mirrored >> LONGEST - gap
        while pairs:
            length = pairs.bit_length() - 1
            if 2 * length != gap or len(self._by_length[length]) > 1:
                return length
            pairs ^= 1 << length
        return self.longest(gap)


def fill_windows(pieces: list[Piece]) -> list[Window]:
    """Pack pieces of at most LONGEST tokens into windows whose lengths are powers of two, all full."""
    waiting, windows = Waiting(pieces), []
    tier = LONGEST
    while longest := waiting.longest():
        while tier > SHORTEST and longest <= tier // 2:
            tier //= 2
        window, gap = [waiting.take(longest)], tier - longest
        while gap and waiting.longest():
            fits = waiting.fitting(gap)
            if fits:
                window.append(waiting.take(fits))
            else:
                document, start, length = waiting.take(waiting.longest())
                window.append((document, start, gap))
                waiting.add((document, start + gap, length - gap))
            gap -= window[-1][2]
        windows += [window] if not gap else _halved(window)
    return windows


def _halved(window: Window) -> list[Window]:
    """Cut what the last window holds into windows of falling powers of two."""
    left, out = sum(length for _, _, length in window), []
    pieces = window[::-1]
    while left:
        size = 1 << left.bit_length() - 1
        left -= size
        out.append([])
        while size:
            document, start, length = pieces.pop()
            used = min(size, length)
            out[-1].append((document, start, used))
            if used < length:
                pieces.append((document, start + used, length - used))
            size -= used
    return out


def step_groups(windows: list[Window]) -> list[tuple[int, int, Window]]:
    """(group, length, window): groups of STEP_TOKENS tokens, each of windows alike in length and attention cost.

    As lengths are powers of two in falling order, no window crosses the end of a group.
    """
    def cost(window: Window) -> tuple[int, int]:
        return sum(n for _, _, n in window), sum(n * n for _, _, n in window)
    done, out = 0, []
    for window in sorted(windows, key=cost, reverse=True):
        size = cost(window)[0]
        out.append((done // STEP_TOKENS, size, window))
        done += size
    return out


def _pack_block(keys: list[int | None], ids: list[np.ndarray], first_sequence: int, first_group: int) -> pa.RecordBatch:
    whole, rest = [], []
    for document, own in enumerate(ids):
        full = len(own) // LONGEST * LONGEST
        whole += [[(document, start, LONGEST)] for start in range(0, full, LONGEST)]
        if len(own) > full:
            rest.append((document, full, len(own) - full))
    rows = []
    for number, (group, size, window) in enumerate(step_groups(whole + fill_windows(rest))):
        offset = 0
        for document, start, length in window:
            own = ids[document]
            rows.append((keys[document], start, length, zlib.crc32(own[start:start + length].tobytes()), len(own),
                         first_sequence + number, offset, size, first_group + group))
            offset += length
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int32() if name == "context" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def pack_by_tier(docs: DataFrame, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place the tokens of all documents in windows of at most 4096 tokens.

    One row per piece: doc_id, start (the document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (its place there), context (the length of the window) and step_group. A
    document is its ids followed by ``end_id``; a null or empty text has the end id alone. Every
    window is full and its length a power of two. Repeated rows are packed as often as they occur; an
    empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        # Numbers of one task never meet those of another.
        sequence = group = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        tokens = 0
        for batch in batches:
            for lo, hi in _stretches(batch.column(1)):
                found, offsets = encoder.encode(batch.column(1)[lo:hi].to_pylist())
                keys += batch.column(0)[lo:hi].to_pylist()
                ids += [np.append(found[a:b], end_id).astype("<u4") for a, b in zip(offsets, offsets[1:])]
                tokens += len(found) + hi - lo
                if tokens >= BLOCK_TOKENS or len(ids) >= BLOCK_DOCUMENTS:
                    packed = _pack_block(keys, ids, sequence, group)
                    yield packed
                    sequence, group = packed["sequence_id"][-1].as_py() + 1, packed["step_group"][-1].as_py() + 1
                    keys, ids, tokens = [], [], 0
        if ids:
            yield _pack_block(keys, ids, sequence, group)
    return docs.select(id_col, text_col).mapInArrow(run, SCHEMA)


def _stretches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive texts of about BATCH_CHARS bytes together."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(texts):
        before = int(sizes[lo - 1]) if lo else 0
        hi = max(lo + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, side="right")))
        yield lo, hi
        lo = hi
