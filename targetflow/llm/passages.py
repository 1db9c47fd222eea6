"""Removal of long passages that occur more than once in a corpus.

A run of ``window`` words is an edge in the de Bruijn graph of the corpus, and a passage found in two
places is a path of edges that the corpus passes twice. Nearly all edges are passed once, so the
graph is never written out edge by edge. Each run belongs to an anchor, the shorter run inside it
with the smallest fingerprint; neighbouring runs share their anchor, equal runs have equal anchors,
and there is one anchor for about fifteen words.

1. The edges of one anchor that follow one another in a text form a path. Paths are counted by
   anchor. An anchor met once has no repeated edge.
2. If all paths of an anchor are equal, nothing branches off: they are repeated as a whole.
3. Only where paths of an anchor differ are their edges looked up in the texts and counted singly.
4. Repeated paths and edges give the places of the words to remove.

Counts are combined before each shuffle, so a passage that a third of all texts share is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from targetflow.llm.skew import join_hot
from targetflow.llm.words import hash_words, mix, windows, word_bounds

WINDOW = 35
ANCHOR_WORDS = 8
RESULT = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string")


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The anchor of every window of a text."""
    return _slide(windows(words, ANCHOR_WORDS), size - ANCHOR_WORDS + 1, np.minimum)


def _paths(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window, number of windows and fingerprint of every path of a text."""
    anchors, edges = _anchors(words, size), windows(words, size)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(starts, len(anchors)))
    place = np.arange(len(edges), dtype=np.uint64) - np.repeat(starts, counts).astype(np.uint64)
    prints = np.add.reduceat(mix(edges + mix(place)), starts)
    # A path may pass an edge twice by itself. Two different entries for it make its edges count singly.
    again, ordered = np.zeros(len(starts), dtype=bool), np.sort(edges)
    if (ordered[1:] == ordered[:-1]).any():
        _, code, uses = np.unique(edges, return_inverse=True, return_counts=True)
        again = np.logical_or.reduceat(uses[code] > 1, starts)
    return (np.append(anchors[starts], anchors[starts][again]), np.append(starts, starts[again]),
            np.append(counts, counts[again]), np.append(prints, ~prints[again]))


def _texts(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index and word fingerprints of every text with at least one window."""
    for first, counts, words in hash_words(column):
        ends = np.cumsum(counts)
        for i in np.flatnonzero(counts >= size):
            yield first + int(i), words[ends[i] - counts[i]:ends[i]]


def _find_paths(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            found = [(keys[i], *_paths(words, size)) for i, words in _texts(batch.column(1), size)]
            if found:
                rows, *parts = zip(*found)
                anchor, start, count, path = (np.concatenate(p) for p in parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(rows, [len(p) for p in parts[0]])), pa.array(anchor.view(np.int64)),
                    pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(path.view(np.int64))],
                    ["row_key", "anchor", "start", "count", "path"])
    return run


def _find_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors = batch.column("row_key").to_numpy(), batch.column("anchors")
            for i, words in _texts(batch.column("text"), size):
                branching = anchors[i].values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(_anchors(words, size), branching))
                edges = windows(words, size)[starts]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), keys[i])), pa.array(starts.astype(np.int32)),
                                                  pa.array(edges.view(np.int64))], ["row_key", "start", "edge"])
    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, paths in zip(batch.column("text"), batch.column("starts"), batch.column("paths")):
                raw = (text.as_py() or "").encode()
                if not (starts.is_valid or paths.is_valid and len(paths)):
                    n_words.append(len(raw.split()))
                    n_removed.append(0)
                    kept.append(text.as_py())
                    continue
                begin, end = word_bounds(raw)
                change = np.zeros(len(begin) + 1, dtype=np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size, -1)
                if paths.is_valid and len(paths):
                    at, count = (paths.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + count - 1 + size, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_words.append(len(begin))
                n_removed.append(int(gone.sum()))
                # Paths of removed words, each cut with the white space behind it.
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                parts, last = [], 0
                for a, b in edges.reshape(-1, 2):
                    parts.append(raw[last:begin[a]])
                    last = int(begin[b]) if b < len(begin) else int(end[b - 1])
                kept.append(b"".join([*parts, raw[last:]]).decode())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(kept, pa.string()), batch.column("carried")], ["doc_id", "n_words", "n_removed", "text", "carried"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts anywhere else.

    Returns doc_id, n_words, n_removed and the remaining text, one row per input row, and the columns
    named in ``carry`` as a struct ``carried`` (null if there are none). All runs are
    judged on the input, so every copy of a passage goes, in one text or in several, and repeated
    rows lose all their long runs. Words are separated by ASCII white space. A text with fewer words
    than ``window`` stays as it is; a null text stays null with no words. Runs are compared by
    64-bit fingerprints.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                        (F.struct(*carry) if carry else F.lit(None).cast("boolean")).alias("carried"))
    paths = texts.select("row_key", "text").mapInArrow(
        _find_paths(window), "row_key long, anchor long, start int, count int, path long")
    repeated = (paths.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("branches"))
                .filter("n > 1").select("anchor", "branches"))
    places = join_hot(paths.drop("path"), repeated, "anchor").groupBy("row_key").agg(
        F.collect_set(F.when(F.col("branches"), F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(~F.col("branches"), F.struct("start", "count"))).alias("paths"))
    edges = (texts.join(places.filter(F.size("anchors") > 0), "row_key")
             .mapInArrow(_find_windows(window), "row_key long, start int, edge long"))
    passed_twice = edges.groupBy("edge").agg(F.count("*").alias("n")).filter("n > 1").select("edge")
    starts = join_hot(edges, passed_twice, "edge").groupBy("row_key").agg(F.collect_set("start").alias("starts"))
    # With all columns of both tables, as above, so that their shuffles are run once and read twice.
    found = texts.join(places, "row_key", "left").join(starts, "row_key", "left")
    return found.mapInArrow(_cut(window), StructType([*RESULT, texts.schema["carried"]]))
