"""Stretches of a text that repeat the same words over and over, such as a stuck generator's output.

A run is a longest possible stretch with some period: words that far apart are equal. Every run
consists of copies of a Lyndon word, one smaller than all its rotations, in the alphabet's order or
in the reverse order. So the longest Lyndon word starting at each position, the Lyndon array, found
under both orders, points to all runs in a number of steps that grows with the text, not its square.

The arrays come from the first phase of Baier's suffix sorting: positions are grouped by the Lyndon
word that starts there. Groups are taken from the greatest down, and each one's word is appended to
the words of the positions just before it. Positions a word's length apart in one group start equal
words; where three or more of these follow one another, comparing the words around them gives the
ends of the run.

Words of a run with at least four periods stand in three-word sequences that occur three times or
more. All others are left out first, so ordinary prose costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.llm.words import hash_words, mix, windows

RUNS = "array<struct<start:long,length:long,period:long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
LEAST_LENGTH = 6
LEAST_PERIODS = 4
Run = tuple[int, int, int]


def lyndon_groups(codes: list[int]) -> tuple[list[int], list[int]]:
    """For every position the number of its group and the length of the longest Lyndon word there.

    ``codes`` are small integers. Positions are in one group just when these words are equal.
    """
    n, kinds = len(codes), max(codes, default=-1) + 1
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    group, length = list(codes), [1] * kinds
    members: list[list[int]] = [[] for _ in range(kinds)]
    for i, code in enumerate(codes):
        members[code].append(i)
    lower, upper = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    current = kinds - 1
    while current >= 0:
        # Positions of lower groups, and how many words of this group follow each before the next one.
        grown: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in members[current]:
            if group[i] != current:
                continue
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                if left != last:
                    if times:
                        grown.setdefault((group[last], times), []).append(last)
                    last, times = left, 0
                times += 1
        if times:
            grown.setdefault((group[last], times), []).append(last)
        # Those that grew stand just above the group they leave, the more the higher.
        for old, times in sorted(grown, reverse=True):
            new, above = len(members), upper[old]
            positions = grown[old, times]
            for i in positions:
                group[i] = new
            members.append(positions)
            length.append(length[old] + times * length[current])
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
        current = lower[current]
    return group, [length[g] for g in group]


def runs_of(codes: list[int]) -> list[Run]:
    """All runs (start, length, period) with at least 4 periods and 6 words, by start, then period."""
    if not codes:
        return []
    found, n, top = set(), len(codes), max(codes)
    for ordered in (codes, [top - c for c in codes]):
        groups, lengths = map(np.array, lyndon_groups(ordered))
        there = np.arange(n)
        after, before = there + lengths, there - lengths
        again = (after < n) & (groups[np.minimum(after, n - 1)] == groups)
        first = (before < 0) | (groups[np.maximum(before, 0)] != groups)
        for start in np.flatnonzero(again & first).tolist():
            period = int(lengths[start])
            end = start + period
            while end < n and again[end - period]:
                end += period
            if end - start < (LEAST_PERIODS - 1) * period:
                continue
            while end < n and codes[end] == codes[end - period]:
                end += 1
            while start and codes[start - 1] == codes[start - 1 + period]:
                start -= 1
            if end - start >= max(LEAST_LENGTH, LEAST_PERIODS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _suspects(hashes: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the stretches of words that may hold a run; ``text`` numbers the text of each word."""
    triples = windows(hashes, 3)
    if not len(triples):
        return []
    inside = text[2:] == text[:-2]
    _, number, count = np.unique(mix(triples ^ mix(text[2:].astype(np.uint64))), return_inverse=True, return_counts=True)
    frequent = (count[number] >= LEAST_PERIODS - 1) & inside
    covered = np.zeros(len(hashes) + 1, dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(frequent)] |= frequent
    begins = covered.copy()
    begins[1:-1] &= ~covered[:-2] | (text[1:] != text[:-1])
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(~covered | begins)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    long_enough = ends - starts >= LEAST_LENGTH
    return list(zip(starts[long_enough].tolist(), ends[long_enough].tolist()))


def _find(texts: pa.Array) -> list[list[Run]]:
    found: list[list[Run]] = [[] for _ in range(len(texts))]
    for first, counts, hashes in hash_words(texts):
        text = np.repeat(np.arange(len(counts)), counts)
        begins = np.cumsum(counts) - counts
        for lo, hi in _suspects(hashes, text):
            codes = np.unique(hashes[lo:hi], return_inverse=True)[1].tolist()
            at = lo - int(begins[text[lo]])
            found[first + text[lo]] += [(at + start, length, period) for start, length, period in runs_of(codes)]
    return found


def _collapse(text: str | None, runs: list[Run]) -> str:
    words = (text or "").encode().split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, runs (start, length, period in words) and the text with one period left of every run.

    Words are separated by ASCII white space and counted from 0; the words kept are joined by one
    space. A run is listed if it has six words and four periods or more. A null, empty or blank text
    has no runs and an empty text. One row per input row, repeated rows included, without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _find(batch.column(1))
            short = [_collapse(text.as_py(), own) for text, own in zip(batch.column(1), runs)]
            listed = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(listed, RUN_TYPE), pa.array(short, pa.string())],
                                             ["doc_id", "runs", "text"])
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first of equals, null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast(RUNS.removeprefix("array<").removesuffix(">")), better)
