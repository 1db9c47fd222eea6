"""Similarity join of documents on their word n-grams (Jaccard), without comparing all pairs.

Two steps find every pair of sets that are alike enough:

* **Families.** The n-grams of a set are dealt by hash into one part more than a pair that links can
  have differences; so at least one part of such a pair is equal. A row per part and set is
  shuffled by the part's fingerprint, and sets that share a part belong to one family. Parts that hold
  nothing but n-grams of very many texts would join unrelated texts; a set whose other parts
  outnumber the differences by themselves leaves them out. Near copies share most of their parts. Sketches
  bring them into one task first, where they are linked once and each part is sent once for all of them.
* **Tries.** The sets of a family, each in the order of one ranking of all n-grams (rarest first),
  form a trie. All sets walk down the trie together: the overlap with a common beginning is counted
  once, and a branch is left as soon as its remaining length cannot lift the overlap far enough.

Documents with equal sets enter as one. Families are unbounded (copies of one page may make up a
third of a corpus), so large ones are split into blocks, and pairs of blocks are joined in tasks of
their own. Each task returns a star per linked group, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.functions.joins import broadcast_if_small
from targetflow.llm.graph import connected_components
from targetflow.llm.skew import join_hot
from targetflow.llm.words import hash_words, mix, windows
from targetflow.session import ensure_checkpoint_dir

_U64 = np.uint64
# Sets of a family that one block holds, and n-grams of all of them.
BLOCK = 1024
BLOCK_GRAMS = 1 << 22
# Most blocks of a band, for numbering the blocks of a family.
BANDWIDTH = 1 << 32
# Sets that walk down a trie together at most, cells of the table of their n-grams, and places where they may stand.
WALKERS = 512
WALKER_CELLS = 1 << 23
WALKER_PLACES = 1 << 18
# Sets times n-grams of the longest, for the sets of one trie. A task takes about 100 bytes for each.
TRIE_CELLS = 1 << 20
# Ways to deal a set into parts before its empty parts count as parts too.
DEALS = 4
# N-grams are counted in so many buckets. A bucket is frequent if its count reaches one for so many
# texts; a task leaves out buckets below that share of its own texts, or below the least count.
BUCKETS = 1 << 22
FREQUENT_SHARE = 500
LEAST_COUNT = 8
# N-grams of the corpus for each task that compares signatures; there are somewhat fewer signatures.
TASK_GRAMS = 1 << 20
# Sketches of a set, each of two of its n-grams. Sets of at least 80 % similarity share one but for about 1 in 400 pairs.
SKETCHES = 6
# Texts with a common sketch that are brought together at most; more of them form several groups.
GATHERED = 2048
# Signatures that a task sends at once, and the bytes sent of each. Different parts that agree in these only
# join two families.
PORTION = 1 << 19
SIGNATURE_BYTES = 5


class Parts:
    """How sets are dealt into parts, by size class, for links of at least ``percent`` similarity.

    Linked sets lie in the same size class or in neighbouring ones, so each set is dealt twice:
    for its own class and for the next. ``frequent`` marks the buckets of n-grams that very many texts have.
    What it marks has no effect on the pairs found, only on how many unrelated sets share a part.
    """

    def __init__(self, percent: int, largest: int, frequent: np.ndarray):
        self.frequent = frequent
        bounds = [1]
        while bounds[-1] <= largest or len(bounds) < 3:
            bounds.append(bounds[-1] * 100 // percent + 1)
        bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)
        # Most n-grams that only one of two linked sets of this class or the one below has.
        self.differences = 2 * (self.bounds[1:] - 1) * (100 - percent) // (100 + percent)
        # Some parts stay empty; there are so many that the others outnumber the differences even
        # for the smallest sets dealt for a class, but for rare bad luck.
        smallest, parts = np.concatenate([[1], self.bounds[:-2]]), self.differences + 2.0
        for _ in range(20):
            empty = parts * np.exp(-smallest / parts)
            parts = np.minimum(self.differences + 2 + empty + 3 * np.sqrt(empty), 4.0 * self.differences + 2)
        self.parts = parts.astype(np.int64)

    def signatures(self, grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set, signature) of every part of the given sets, whose n-grams lie behind one another."""
        owners, found = [], []
        own = np.searchsorted(self.bounds, sizes, side="right") - 1
        for step in (0, 1):
            classes = own + step
            todo = np.flatnonzero((sizes > 0) & (self.differences[classes] > 0))
            for deal in range(DEALS):
                if not len(todo):
                    break
                chosen = np.zeros(len(sizes), dtype=bool)
                chosen[todo] = True
                each = np.repeat(np.arange(len(sizes)), sizes)
                mine = chosen[each]
                each, g = each[mine], grams[mine]
                parts = self.parts[classes[todo]]
                offsets = np.zeros(len(sizes), dtype=np.int64)
                offsets[todo] = np.cumsum(parts) - parts
                salt = mix((classes[each] * DEALS + deal + 1).astype(_U64))
                mixed = mix(g ^ salt)
                at = offsets[each] + ((mixed >> _U64(32)) % self.parts[classes[each]].astype(_U64)).astype(np.int64)
                sums = np.zeros(int(parts.sum()), dtype=_U64)
                np.add.at(sums, at, mix(mixed + _U64(1)))
                filled = np.bincount(at, minlength=len(sums)) > 0
                owner = np.repeat(todo, parts)
                telling = np.bincount(at[~self.frequent[_buckets(g)]], minlength=len(sums)) > 0
                enough = np.bincount(owner[telling], minlength=len(sizes)) > self.differences[classes]
                filled &= telling | ~enough[owner]
                number = np.arange(len(sums)) - offsets[owner]
                # So few filled parts could all differ in a pair that links; such sets are dealt again.
                few = np.bincount(owner[filled], minlength=len(sizes))[todo] <= self.differences[classes[todo]]
                if deal == DEALS - 1:
                    again = np.zeros(len(sizes), dtype=bool)
                    again[todo[few]] = True
                    filled |= again[owner]
                label = mix(((classes[owner] * DEALS + deal) * (1 << 24) + number).astype(_U64))
                owners.append(owner[filled])
                found.append(mix(sums[filled] + label[filled]))
                todo = todo[few]
        if not owners:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U64)
        return np.concatenate(owners), np.concatenate(found)


def _buckets(grams: np.ndarray) -> np.ndarray:
    return (grams & _U64(BUCKETS - 1)).astype(np.int64)


def gram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, set sizes, distinct n-grams behind one another) for blocks of whole texts.

    A-Z count as a-z. A text with fewer than ``size`` words has one n-gram, all its words.
    """
    for first, counts, words in hash_words(texts, lower=True):
        owner = np.repeat(np.arange(len(counts)), counts)
        grams, owners = [], []
        starts = np.cumsum(counts) - counts
        for k in range(1, size):
            short = np.flatnonzero(counts == k)
            grams.append(windows(words, k)[starts[short]] if len(short) else words[:0])
            owners.append(short)
        runs = windows(words, size)
        inside = owner[:len(runs)] == owner[len(owner) - len(runs):]
        grams, owners = np.concatenate([*grams, runs[inside]]), np.concatenate([*owners, owner[:len(runs)][inside]])
        order = np.lexsort((grams, owners))
        grams, owners = grams[order], owners[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        yield first, np.bincount(owners[new], minlength=len(counts)), grams[new]


def _set_ids(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(grams), dtype=_U64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U64)).view(np.int64)


def _sketches(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """SKETCHES numbers for each set that is not empty; how likely two sets share one grows with their similarity.

    The first n-gram from a fixed place on, in the circle of all 64-bit numbers, is a random one of the set, and the
    same in a set that holds it too unless that has another one before it.
    """
    sizes = sizes[sizes > 0]
    first, places = np.cumsum(sizes) - sizes, 2 * SKETCHES
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = np.empty((places, len(sizes)), dtype=_U64)
    for i in range(places):  # the n-grams of a set are sorted
        below = np.bincount(owner[grams < _U64(i * ((1 << 64) // places))], minlength=len(sizes))
        found[i] = grams[first + below % sizes]
    return mix(found[:SKETCHES] + mix(found[SKETCHES:] + np.arange(1, SKETCHES + 1, dtype=_U64)[:, None])).T


def _summaries(size: int):
    """One row per text; the last row of a task has no row_key but the counts of its fuller buckets."""
    names = ["doc_id", "row_key", "n_shingles", "set_id", "sketches", "buckets", "counts"]
    lists = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(BUCKETS, dtype=np.int32), 0
        for batch in batches:
            for first, sizes, grams in gram_sets(batch.column(2), size):
                rows, texts = batch.slice(first, len(sizes)), texts + len(sizes)
                np.add.at(counts, _buckets(grams), 1)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * SKETCHES)]).astype(np.int32)
                sketches = pa.ListArray.from_arrays(pa.array(ends), pa.array(_sketches(sizes, grams).ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).cast(pa.int64()), rows.column(1), pa.array(sizes),
                    pa.array(_set_ids(sizes, grams), mask=sizes == 0), sketches, pa.nulls(len(sizes), lists), pa.nulls(len(sizes), lists)], names)
        full = np.flatnonzero(counts >= max(LEAST_COUNT, texts // FREQUENT_SHARE))
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, lists), pa.array([full], lists), pa.array([counts[full]], lists)], names)
    return run


def _part_rows(size: int, percent: int, frequent: np.ndarray, tasks: int):
    """Signatures for each task, in few bytes: there are about half as many of them as words.

    The sets of a portion of texts are numbered, and a signature goes with two bytes of its set's number
    and SIGNATURE_BYTES of its own. Of the sets of a portion with the same part one is sent, and the others
    are linked to it here (arrays a and b). The first row of a portion lists its sets, from number ``start``."""
    def rows(start: int, ids: np.ndarray, owner: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        sets, number = np.unique(ids, return_inverse=True)
        signatures, number, links = _link_equal(signatures, number[owner])
        task, high = (signatures % _U64(tasks)).astype(np.int32), number >> 16
        order = np.lexsort((number, high, task))
        signatures, number, task, high = signatures[order], number[order], task[order], high[order]
        row = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]) | (high[1:] != high[:-1])]))
        short = np.ascontiguousarray(signatures.view(np.uint8).reshape(-1, 8)[:, 8 - SIGNATURE_BYTES:])

        def binaries(values: np.ndarray, width: int) -> pa.Array:
            ends = np.append(row, len(number)).astype(np.int32) * width
            return pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

        def with_first(values: np.ndarray) -> pa.Array:
            ends = np.full(len(row) + 1, len(values), dtype=np.int32)
            ends[0] = 0
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
        return pa.RecordBatch.from_arrays([
            pa.array(task[row]), pa.array(start + (high[row] << 16)), binaries(number.astype(np.uint16), 2),
            binaries(short, SIGNATURE_BYTES), with_first(sets), with_first(start + links[0]), with_first(start + links[1])],
            ["task", "start", "numbers", "signatures", "sets", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 40
        ids, owners, found, texts, waiting = [], [], [], 0, 0
        for batch in batches:
            for _, sizes, grams in gram_sets(batch.column(0), size):
                owner, signature = Parts(percent, int(sizes.max(initial=1)), frequent).signatures(grams, sizes)
                ids.append(_set_ids(sizes, grams))
                owners.append(owner + texts)
                found.append(signature)
                texts, waiting = texts + len(sizes), waiting + len(signature)
                if waiting >= PORTION:
                    yield rows(start, *map(np.concatenate, (ids, owners, found)))
                    start += texts
                    ids, owners, found, texts, waiting = [], [], [], 0, 0
        if waiting:
            yield rows(start, *map(np.concatenate, (ids, owners, found)))
    return run


def _link_equal(signatures: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures, the smallest set of each, and links (a, b) that join all sets with a common signature.

    Sets may have hundreds of signatures in common. Each set a has one link, to the smallest set it is joined with."""
    order = np.lexsort((ids, signatures))
    signatures, ids = signatures[order], ids[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = signatures[1:] != signatures[:-1]
    least = ids[new][np.cumsum(new) - 1]
    apart = ids != least
    nodes, at = np.unique(np.concatenate([ids[apart], least[apart]]), return_inverse=True)
    root = _roots(len(nodes), *np.split(at, 2))
    joined = root != np.arange(len(nodes))
    return signatures[new], ids[new], np.stack([nodes[joined], nodes[root[joined]]])


def _link_equal_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all rows of one task, links (a, b) that join all numbered sets with a common signature, and the
    set_id of every number a."""
    names = ["a", "b", "set_id"]
    signatures, numbers = [np.zeros(0, dtype=_U64)], [np.zeros(0, dtype=np.int64)]
    for batch in batches:
        for start, number, short, sets in zip(*(batch.column(n) for n in ("start", "numbers", "signatures", "sets"))):
            start, number = start.as_py(), np.frombuffer(number.as_py(), dtype=np.uint16)
            whole = np.zeros((len(number), 8), dtype=np.uint8)
            whole[:, 8 - SIGNATURE_BYTES:] = np.frombuffer(short.as_py(), dtype=np.uint8).reshape(-1, SIGNATURE_BYTES)
            signatures.append(whole.view(_U64)[:, 0])
            numbers.append(start + number.astype(np.int64))
            if len(sets):
                yield pa.RecordBatch.from_arrays([pa.array(start + np.arange(len(sets))), pa.nulls(len(sets), pa.int64()), sets.values], names)
        a = batch.column("a").flatten()
        yield pa.RecordBatch.from_arrays([a, batch.column("b").flatten(), pa.nulls(len(a), pa.int64())], names)
    links = _link_equal(np.concatenate(signatures), np.concatenate(numbers))[2]
    yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1]), pa.nulls(links.shape[1], pa.int64())], names)


def trie_join(sets: list[np.ndarray], percent: int, tree: np.ndarray | None = None,
              side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of the given sets with 100 * |intersection| >= percent * |union|.

    Sets of different ``tree`` are not compared; many small tries cost little more than one. Nor are
    sets of the same ``side``.
    """
    sizes = np.array([len(s) for s in sets])
    tree = np.zeros(len(sets), dtype=np.int64) if tree is None else tree
    grams = mix(np.concatenate(sets).astype(_U64) ^ mix(np.repeat(tree, sizes).astype(_U64)))
    distinct, code, uses = np.unique(grams, return_inverse=True, return_counts=True)
    ranks = np.empty(len(distinct), dtype=np.int64)
    ranks[np.lexsort((distinct, uses))] = np.arange(len(distinct))
    owner = np.repeat(np.arange(len(sets)), sizes)
    # An n-gram of one set only adds to no overlap; it counts in the set's size alone.
    common = uses[code] > 1
    owner, rank = owner[common], ranks[code[common]] - int((uses == 1).sum())
    width = int((uses > 1).sum())
    lengths = np.bincount(owner, minlength=len(sets))
    depth = int(lengths.max(initial=0))
    if not depth:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    ranks = rank[np.lexsort((rank, owner))]
    # Sorted paths list the trie depth first; a node is a stretch of sets with the same beginning.
    # Big-endian bytes sort as the ranks do, and only one table is as wide as the longest path.
    ends = np.cumsum(lengths)
    raw, trees = ranks.astype(">u4").tobytes(), tree.tolist()
    keys = [(t, raw[4 * (end - length):4 * end]) for t, end, length in zip(trees, ends.tolist(), lengths.tolist())]
    row = np.array(sorted(range(len(sets)), key=keys.__getitem__))
    del keys, raw
    starts, lengths, sizes, tree = (ends - lengths)[row], lengths[row], sizes[row], tree[row]
    side = None if side is None else side[row]
    path = np.full((len(sets), depth), -1, dtype=np.int32)
    who, at = _expand(starts, lengths)
    path[who, at - starts[who]] = ranks[at]
    fresh = np.ones(path.shape, dtype=bool)
    for i in range(1, len(path)):
        np.logical_or.accumulate(path[i] != path[i - 1], out=fresh[i])
    left, right = [], []
    step = min(WALKERS, max(1, WALKER_CELLS // width), max(1, WALKER_PLACES // len(sets)))
    for low in range(0, len(sets), step):
        high = min(low + step, len(sets))
        has = np.zeros((high - low, width), dtype=np.int8)
        mine = path[low:high]
        has[np.nonzero(mine >= 0)[0], mine[mine >= 0]] = 1
        a, b = _walk(has, low, path, fresh, lengths, sizes, tree, side, percent)
        left.append(a)
        right.append(b)
    return row[np.concatenate(left)], row[np.concatenate(right)]


def join_in_portions(sets: list[np.ndarray], percent: int, block: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``trie_join`` for sets that are too many and too long for one trie.

    Sets of like size form portions, and every two portions that can link meet in a trie of their own.
    Sets of the same ``block`` are not compared, if blocks are given.
    """
    sizes = np.array([len(s) for s in sets])
    blocks = np.zeros(len(sets), dtype=np.int64) if block is None else block
    order = np.lexsort((sizes, blocks))
    # Sets of a portion could link by their sizes. So the longest set of two portions that meet is at most
    # (100 / percent) ** 2 times as long as that of either, and half a trie less that factor holds a portion.
    most = TRIE_CELLS * percent ** 2 // 20_000
    portions, begin = [], 0
    for end in range(1, len(order) + 1):
        if (end == len(order) or blocks[order[end]] != blocks[order[begin]]
                or (end + 1 - begin) * sizes[order[end]] > most
                or 100 * sizes[order[begin]] < percent * sizes[order[end]]):
            portions.append(order[begin:end])
            begin = end
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for i, one in enumerate(portions):
        for other in portions[i:]:
            if block is not None and blocks[one[0]] == blocks[other[0]]:
                continue
            if 100 * min(sizes[one[-1]], sizes[other[-1]]) < percent * max(sizes[one[0]], sizes[other[0]]):
                continue
            both = one if other is one else np.concatenate([one, other])
            a, b = trie_join([sets[k] for k in both], percent, side=None if other is one else np.arange(len(both)) < len(one))
            left.append(both[a])
            right.append(both[b])
    return np.concatenate(left), np.concatenate(right)


def _walk(has: np.ndarray, first: int, path: np.ndarray, fresh: np.ndarray, lengths: np.ndarray, sizes: np.ndarray,
          tree: np.ndarray, side: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (q, other), q < other, for the sets q from ``first`` on whose n-grams ``has`` marks.

    Walkers go down the trie level by level: set q stands at the node that begins at set ``at``,
    having met ``overlap`` of its n-grams on the way.
    """
    n, depth = path.shape
    roots, own = np.flatnonzero(fresh[:, 0]), tree[first:first + len(has)]
    low = np.searchsorted(tree[roots], own)
    q, at = _expand(low, np.searchsorted(tree[roots], own, side="right") - low)
    q, at = q + first, roots[at]
    overlap = np.zeros(len(q), dtype=np.int32)
    left, right = [], []
    for level in range(depth):
        if not len(q):
            break
        starts = np.flatnonzero(fresh[:, level])
        stops = np.append(starts[1:], n)
        node = np.searchsorted(starts, at)
        alive = (stops[node] - 1 > q) & (path[at, level] >= 0)  # each pair once, from its smaller row
        longest = np.maximum.reduceat(lengths, starts)[node]
        smallest = np.minimum.reduceat(np.where(lengths > level, sizes, np.iinfo(np.int64).max), starts)[node]
        q, at, node = q[alive], at[alive], node[alive]
        overlap = overlap[alive] + has[q - first, path[at, level]]
        most = overlap + (longest[alive] - level - 1)
        alive = most * (100 + percent) >= percent * (sizes[q] + smallest[alive])
        q, at, node, overlap = q[alive], at[alive], node[alive], overlap[alive]
        # Sets that end here; sorting puts them first among those of their node.
        ended = np.add.reduceat((lengths == level + 1).astype(np.int64), starts)[node]
        who, other = _expand(at, ended)
        good = (other > q[who]) & (overlap[who] * (100 + percent) >= percent * (sizes[q[who]] + sizes[other]))
        if side is not None:
            good &= side[q[who]] != side[other]
        left.append(q[who][good])
        right.append(other[good])
        if level + 1 < depth:
            next_starts = np.flatnonzero(fresh[:, level + 1])
            low = np.searchsorted(next_starts, at)
            children = np.searchsorted(next_starts, stops[node]) - low
            who, child = _expand(low, children)
            q, at, overlap = q[who], next_starts[child], overlap[who]
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry i the numbers first[i] to first[i] + count[i] - 1, and beside each its i."""
    who = np.repeat(np.arange(len(first)), count)
    return who, first[who] + np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position linked with each of n, directly or through others."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _join_blocks(size: int, percent: int):
    """Rows arrive sorted by family and block pair. Small groups share a trie, groups of long sets take several."""
    def join(groups: list[tuple[bool, list]]) -> pa.RecordBatch:
        members = [m for _, group in groups for m in group]
        sets = [grams for *_, grams in members]
        # In a pair of blocks only sets of different blocks are compared, each pair of a single block is.
        if len(groups) == 1 and len(sets) * max(map(len, sets)) > TRIE_CELLS:
            a, b = join_in_portions(sets, percent, None if groups[0][0] else np.array([m[0] for m in members]))
        else:
            tree = np.repeat(np.arange(len(groups)), [len(g) for _, g in groups])
            side = np.array([-1 - i if alone else m[0] for i, (alone, m) in enumerate(
                (alone, m) for alone, group in groups for m in group)])
            a, b = trie_join(sets, percent, tree, side)
        ids, copies = np.array([m[1] for m in members]), np.array([m[2] for m in members])
        links = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[_roots(len(ids), a, b)[linked]]),
                                           pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                columns = [batch.column(n).to_pylist() for n in ("family", "low", "high", "block", "set_id", "copies")]
                for first, sizes, grams in gram_sets(batch.column("text"), size):
                    for i, found in enumerate(np.split(grams, np.cumsum(sizes)[:-1]), first):
                        yield tuple(c[i] for c in columns), found
        waiting, sets, longest = [], 0, 0
        for (_, low, high), group in groupby(rows(), key=lambda r: r[0][:3]):
            distinct = {values[4]: (*values[3:], grams) for values, grams in group}  # repeated rows count once
            # A trie is as wide as its longest set, so a long one does not join many that wait.
            width = max(len(m[-1]) for m in distinct.values())
            if waiting and (sets + len(distinct) > BLOCK or (sets + len(distinct)) * max(longest, width) > TRIE_CELLS):
                yield join(waiting)
                waiting, sets, longest = [], 0, 0
            waiting.append((low == high, list(distinct.values())))
            sets, longest = sets + len(distinct), max(longest, width)
        if waiting:
            yield join(waiting)
    return run


def _gathered(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The texts, with those that share a sketch side by side in one task; the others stay where they are."""
    sketched = known.select("row_key", "set_id", F.explode("sketches").alias("sketch"))
    shared = sketched.groupBy("sketch").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    places = (join_hot(sketched, shared, "sketch").groupBy("row_key")
              .agg(F.min(F.struct("least", "n")).alias("s")).select(
                  "row_key", F.col("s.least").alias("place"),
                  F.pmod("row_key", F.ceil(F.col("s.n") / GATHERED)).alias("share"))).checkpoint()
    places = broadcast_if_small(places)
    together = texts.join(places, "row_key").repartition("place", "share").sortWithinPartitions("place", "share")
    return texts.join(places, "row_key", "left_anti").select("text").union(together.select("text"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` on ``size``-word n-grams.

    Returns one row per document: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id in its group), n_links (documents it links with directly), row_key (hash of id and text)
    and first, true for one row_key of each group. Documents without words, or null, link with
    nothing. Groups whose documents all lack an id have a null component_id. n-grams and sets are
    compared by 64-bit fingerprints.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                        F.col(text_col).alias("text"))
    summaries = texts.mapInArrow(_summaries(size), "doc_id long, row_key long, n_shingles long, set_id long, "
                                                   "sketches array<long>, buckets array<long>, counts array<long>").checkpoint()
    known = summaries.filter("row_key is not null").drop("buckets", "counts")
    total = known.agg(F.count("*").alias("texts"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("grams")).first()
    # No more numbers than there are buckets, whatever the size of the corpus.
    full = (summaries.select(F.explode(F.arrays_zip("buckets", "counts")).alias("b")).groupBy("b.buckets")
            .agg(F.sum("b.counts").alias("n")).filter(F.col("n") * FREQUENT_SHARE >= total.texts).select("buckets").toPandas())
    frequent = np.zeros(BUCKETS, dtype=bool)
    frequent[full["buckets"].to_numpy(np.int64)] = True

    sets = known.filter("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("row_key").alias("row_key"), F.min("doc_id").alias("least_id"),
        F.min("n_shingles").alias("grams"), F.floor(F.log(F.min("n_shingles")) / (math.log(100 / percent) + 1e-6)).alias("band"))

    # Each portion of texts sends a signature once, so even a part that most sets share stays small.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total.grams // TASK_GRAMS)
    parts = _gathered(texts.select("row_key", "text"), known).mapInArrow(
        _part_rows(size, percent, frequent, tasks),
        "task int, start long, numbers binary, signatures binary, sets array<long>, a array<long>, b array<long>")
    # Numbers hold for one run over the texts, so links and numbers are written together.
    numbered = parts.repartitionById(tasks, "task").mapInArrow(_link_equal_parts, "a long, b long, set_id long").checkpoint()
    families = connected_components(numbered.filter("set_id is null").select("a", "b"))
    families = (families.join(numbered.filter("set_id is not null").select(F.col("a").alias("node"), "set_id"), "node")
                .select("set_id", F.col("component").alias("family")).distinct())

    # Members of a family are dealt into blocks; every two blocks, and every block alone, meet once. Large
    # families are first divided into bands by set size: linked sets lie in the same band or in neighbouring ones.
    needed = F.greatest(F.count("*") / block, F.sum("grams") / BLOCK_GRAMS)
    families = families.join(sets, "set_id")
    large = (families.groupBy("family").agg(F.count("*").alias("sets"), needed.alias("blocks")).filter("sets > 1")
             .select("family", (F.col("blocks") > 1).alias("large")))
    members = (families.join(large, "family")
               .withColumn("band", F.when(F.col("large"), F.col("band")).otherwise(0)))
    blocks = (members.groupBy("family", "band").agg(F.ceil(needed).cast("int").alias("blocks"))
              .groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks")))
    near = F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1), lambda b: F.map_contains_key("blocks", b))
    others = F.flatten(F.transform(near, lambda b: F.transform(
        F.sequence(F.lit(0), F.col("blocks")[b] - 1), lambda i: b * BANDWIDTH + i)))
    members = members.join(blocks, "family").select(
        "row_key", "family", "set_id", "copies", others.alias("others"),
        (F.col("band") * BANDWIDTH + F.pmod(F.xxhash64("set_id"), F.col("blocks")[F.col("band")])).alias("block")).checkpoint()
    # Most texts are in no family; they are left out before the others are shuffled.
    wanted = texts.select("text", "row_key").join(broadcast_if_small(members.select("row_key")), "row_key", "left_semi")
    fetched = (wanted.join(members, "row_key").withColumn("other", F.explode("others")).drop("others")
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = (fetched.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .mapInArrow(_join_blocks(size, percent), "a long, b long, links long").checkpoint())

    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("set_id"), "component")
    degrees = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    labelled = (sets.join(groups, "set_id", "left").join(degrees, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    first = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"), F.min(
        F.struct(F.col("least_id").isNull(), "least_id", "row_key")).alias("first"))
    labelled = labelled.join(first, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("first.row_key").alias("first_key"))
    return known.join(labelled, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "row_key",
        (F.col("set_id").isNull() | (F.col("row_key") == F.col("first_key"))).alias("first"))
