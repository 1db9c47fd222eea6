"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, every run of characters that are no letters becomes one space, and the
2- and 3-grams of what remains are hashed into a fixed number of buckets. Training sums bucket
counts per language on Spark; the resulting matrix of log-probabilities has a fixed size (buckets x
languages, 2 MB for four languages), is shipped to every task, and scores a batch of texts with a
few numpy operations. With very many languages the matrix is cut into blocks of columns that score
the texts one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
GRAMS = (2, 3)
# Languages scored at once, with up to 32 MB of log-probabilities.
BLOCK_LANGUAGES = 64
SMOOTHING = 0.1
UNDETERMINED = "und"
BLOCK_CHARS = 1 << 20
STATE = "doc_id long, lang_pred string, best double, total double"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, length of each text in code points, code points) for blocks of whole texts."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_CHARS, side="right")))
        text = "".join(texts[first:last].to_pylist())
        yield first, lengths[first:last], np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        first = last


def hash_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text of each n-gram, its bucket, whether each text has letters)."""
    for first, lengths, codes in _blocks(texts):
        owner = np.repeat(np.arange(len(lengths)), lengths)
        letter = _letters()[codes]
        with_letters = np.bincount(owner[letter], minlength=len(lengths)) > 0
        starts = np.ones(len(codes), dtype=bool)
        starts[1:] = owner[1:] != owner[:-1]
        keep = letter.copy()
        keep[1:] |= letter[:-1] & ~starts[1:]  # the first of a run of other characters
        codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint32), owner[keep]
        owners, buckets = [], []
        for n in GRAMS:
            size = len(codes) - n + 1
            if size <= 0:
                continue
            gram = np.full(size, n, dtype=np.uint32)
            for i in range(n):
                gram = (gram ^ codes[i:i + size]) * np.uint32(0x9E3779B1)
                gram ^= gram >> np.uint32(15)
            inside = owner[:size] == owner[n - 1:]
            owners.append(owner[:size][inside])
            buckets.append((gram[inside] % np.uint32(BUCKETS)).astype(np.int64))
        empty = np.zeros(0, dtype=np.int64)
        yield (first, len(lengths), np.concatenate(owners or [empty]),
               np.concatenate(buckets or [empty]), with_letters)


@dataclass(frozen=True)
class LanguageModel:
    """Some languages in alphabetical order, with their log-probabilities."""

    languages: list[str]
    weights: np.ndarray  # by bucket and language
    priors: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and log-score of each text's likeliest language, and the log of the sum over all; minus infinity without letters."""
        parts = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        for _, n, owner, bucket, with_letters in hash_grams(texts):
            sums = np.tile(self.priors, (n, 1))
            # n-grams of one order are sorted by text, so each order is summed in runs.
            cuts = np.flatnonzero(np.diff(owner, prepend=-1) != 0)
            if len(cuts):
                np.add.at(sums, owner[cuts], np.add.reduceat(self.weights[bucket], cuts, axis=0))
            best = sums.max(axis=1)
            total = best + np.log(np.exp(sums - best[:, None]).sum(axis=1))
            parts.append((sums.argmax(axis=1), np.where(with_letters, best, -np.inf), np.where(with_letters, total, -np.inf)))
        number, best, total = map(np.concatenate, zip(*parts))
        return number, best, total


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[LanguageModel]:
    """Fit on every row with a text and a language; rows without either are left out.

    Returns the model in blocks of languages. Each task sums its counts before they are shuffled, so a
    language that holds most rows is no hot key, and what reaches the driver is bounded by buckets x
    languages.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            names, code = np.unique(langs.astype(str), return_inverse=True)
            sums = np.zeros(len(names) * (BUCKETS + 1), dtype=np.int64)
            for first, n, owner, bucket, _ in hash_grams(batch.column(1)):
                own = code[first:first + n]
                sums += np.bincount(own[owner] * (BUCKETS + 1) + bucket, minlength=len(sums))
                sums += np.bincount(own * (BUCKETS + 1) + BUCKETS, minlength=len(sums))
            for name, part in zip(names, sums.reshape(-1, BUCKETS + 1)):
                totals[name] = totals.get(name, 0) + part
        for name, part in totals.items():
            used = np.flatnonzero(part)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used, "n": part[used]})

    ensure_checkpoint_dir(labelled.sparkSession)
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).checkpoint()
    texts = {r.lang: r.n for r in counts.filter(F.col("bucket") == BUCKETS).select("lang", "n").collect()}
    names, models = sorted(texts), []
    for first in range(0, len(names), BLOCK_LANGUAGES):
        own = names[first:first + BLOCK_LANGUAGES]
        table = np.full((BUCKETS, len(own)), SMOOTHING)
        rows = (counts.filter(F.col("lang").between(own[0], own[-1]) & (F.col("bucket") < BUCKETS)).groupBy("lang")
                .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("n")))
        for row in rows.toLocalIterator():
            table[row.buckets, own.index(row.lang)] += row.n
        models.append(LanguageModel(own, np.log(table / table.sum(axis=0)), np.log([texts[name] / sum(texts.values()) for name in own])))
    return models


def _scored_by(model: LanguageModel, last: bool):
    """Score texts with one block of languages and keep the best language so far; the last block drops the text."""
    names = np.array(model.languages, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, lang, before, total, text = batch.columns
            number, best, own_total = model.score(text)
            before = before.to_numpy(zero_copy_only=False)
            better = best > before
            langs = np.where(better, names[number], lang.to_numpy(zero_copy_only=False))
            columns = [doc_id, pa.array(langs, pa.string()), pa.array(np.where(better, best, before)),
                       pa.array(np.logaddexp(total.to_numpy(zero_copy_only=False), own_total))]
            yield pa.RecordBatch.from_arrays(columns if last else [*columns, text], batch.schema.names[:5 - last])
    return run


def predict_language(docs: DataFrame, models: list[LanguageModel], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score, the share of the likeliest language in the posterior (0 to 1).

    A text that is null or has no letters is ``und`` with score 0, as is every text when the model
    was trained on no rows. Ties go to the language first in alphabetical order. One row per row.
    """
    none = F.lit(float("-inf"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("lang_pred"),
                       none.alias("best"), none.alias("total"), F.col(text_col).alias("text"))
    for number, model in enumerate(models, 1):
        last = number == len(models)
        rows = rows.mapInArrow(_scored_by(model, last), STATE if last else f"{STATE}, text string")
    known = F.col("lang_pred").isNotNull()
    return rows.select("doc_id", F.coalesce("lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"),
                       F.when(known, F.exp(F.col("best") - F.col("total"))).otherwise(0.0).alias("score"))
