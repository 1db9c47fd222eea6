"""Quality verdicts on documents: boosted trees over statistics of the text.

The statistics describe how a text is written, not what it says: symbols, repeated lines and words,
capitals, digits, word lengths, and words from a list that labelled harmful texts suggest. Trees are
trained on a bounded sample of labelled documents; more repetition, more symbols or more listed
words can never raise a verdict, whatever the sample held.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.llm import boosting

# Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# Labelled documents that a word needs to get on the list of harmful words, and the share of harmful ones among them.
LISTED_DOCUMENTS = 5
LISTED_SHARE = 0.8
WINDOW = 5
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
ENDS = b".,;:!?\"'()"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Feature and direction of its constraint.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1,
            "distinct_words": 0, "capitals": -1, "digits": -1, "exclamations": -1, "bare_lines": 0,
            "listed_words": -1}


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a run of ``size`` words found twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    total, reached = 0, 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            total += i + size - max(i, reached)
            reached = i + size
    return total


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def statistics(text: str | None, listed: frozenset[bytes]) -> tuple[list[int], list[float]]:
    """The counts and the features of one text (null: empty)."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    size = len(text or "") - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines, repeats = duplicate_lines(raw), repeated_words(words)
    upper, digits = (len(raw) - len(raw.translate(None, c)) for c in (UPPER, DIGITS))
    bad = sum(w in listed for w in (x.strip(ENDS) for x in (text or "").lower().encode().split())) if listed else 0
    per_word, per_char = max(n, 1), max(size, 1)
    features = [np.log1p(n), size / per_word, symbols / per_word, lines / (raw.count(b"\n") + 1), repeats / per_word,
                len(set(words)) / per_word, upper / per_char, digits / per_char, raw.count(b"!") / per_word,
                (raw.count(b"\n") + 1) / per_word, float(bad)]
    return [n, size, symbols, lines, repeats], features


@dataclass(frozen=True)
class QualityModel:
    trees: boosting.Trees
    listed: frozenset[bytes] = field(default_factory=frozenset)


def _list_words(sample: DataFrame) -> frozenset[bytes]:
    """Words that mark harmful texts: most of the sampled documents with such a word are harmful."""
    plain = F.regexp_replace(F.lower("text"), r"[.,;:!?\"'()]+(?=\s|$)|(?<=\s|^)[.,;:!?\"'()]+", "")
    words = sample.select("harmful", F.explode(F.array_distinct(F.split(plain, r"[ \t\n\x0B\f\r]+"))).alias("word"))
    counts = words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n"), F.sum("harmful").alias("bad"))
    share = F.col("bad") / F.col("n")
    # As many words as the bounded sample has.
    found = counts.filter((F.col("bad") >= LISTED_DOCUMENTS) & (share >= LISTED_SHARE)).select("word").collect()
    return frozenset(r.word.encode() for r in found)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                  text_col: str = "text") -> QualityModel:
    """Fit on at most ``rows`` labelled documents: good are those of quality 1 that are not toxic.

    Labels without an id or a quality are left out. Without labels, or with one kind only, the
    model accepts every document.
    """
    known = (labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"),
                           F.coalesce(F.col("toxic").cast("int"), F.lit(0)).alias("harmful"))
             .dropna().orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    # One row per labelled id, whatever number of rows repeat it.
    labelled = texts.join(F.broadcast(known), "id").withColumn("text_hash", F.xxhash64("text"))
    one = labelled.groupBy("id", "quality", "harmful").agg(F.min(F.struct("text_hash", "text")).alias("first"))
    sample = one.select("id", "quality", "harmful", "first.text")
    listed = _list_words(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [int(q == 1 and not h) for q, h in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            rows = [statistics(t.as_py(), listed)[1] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["good", "x"])

    measured = sample.select("text", "quality", "harmful").mapInArrow(features, "good int, x array<double>").collect()
    x = np.array([r.x for r in measured], dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model whatever order the rows arrive in
    y = np.array([r.good for r in measured], dtype=float)
    return QualityModel(boosting.train(x[order], y[order], np.array(list(FEATURES.values()))), listed)


def measure(model: QualityModel, text: Column) -> Column:
    """The counts of COUNTS and quality, the probability (0 to 1) that a text is good, as a struct.

    Words are runs of characters other than ASCII white space; a null text is empty, with all
    counts 0.
    """
    names = [*COUNTS, "quality"]

    @F.arrow_udf(f"{', '.join(f'{c} long' for c in COUNTS)}, quality double")
    def run(texts: pa.Array) -> pa.Array:
        measured = [statistics(t.as_py(), model.listed) for t in texts]
        counts = np.array([m[0] for m in measured], dtype=np.int64).reshape(-1, len(COUNTS))
        x = np.array([m[1] for m in measured], dtype=float).reshape(-1, len(FEATURES))
        quality = 1 / (1 + np.exp(-model.trees.log_odds(x)))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), pa.array(quality)], names)
    return run(text)


def judge(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text",
          verdict_col: str = "verdict") -> DataFrame:
    """The input with a struct ``verdict``: the measures of its text, base_failed and kept.

    base_failed: under 10 words, or over a fifth of them in repeated runs. kept: not that, and a
    quality of at least ``threshold``. Rows keep their columns and order; nothing is shuffled. An
    input column of the name ``verdict_col`` is replaced.
    """
    measured = docs.withColumn(verdict_col, measure(model, F.col(text_col)))
    v = F.col(verdict_col)
    failed = (v["n_words"] < 10) | (100 * v["n_repeat_words"] > 20 * v["n_words"])
    return measured.withColumn(verdict_col, v.withField("base_failed", failed).withField(
        "kept", ~failed & (v["quality"] >= threshold)))
