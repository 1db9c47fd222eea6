"""Phrases whose words stand together more often than apart, mined from suffix subtrees.

A suffix tree of a corpus holds the count of every phrase, but fits no memory. As phrases have few
words, suffixes are truncated to that depth, and the tree is cut vertically: suffixes that start
alike form a subtree, and subtrees are dealt into groups that each fit a memory budget. A group is
built on its own, level by level, and the count of a phrase is the total of the leaves below it.

A first pass counts single words. It tells which words are too rare for any phrase, so suffixes end
before them, and which are so frequent that the subtree below one of them could exceed the budget:
there the next word joins the prefix. Each task sums equal suffixes before they are shuffled, so a
line that fills a third of the corpus costs a few rows per task.

Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line ends; phrases lie within
a piece. Words are compared by 64-bit fingerprints, phrases by the fingerprints of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetflow.llm.words import BLOCK_BYTES, WHITE_SPACE, hash_block, mix, text_buffers
from targetflow.session import ensure_checkpoint_dir

LONGEST = 4
UNKNOWN = "und"
# Suffixes that a group of subtrees may hold, at about 10 bytes each.
BUDGET = 1 << 22
# Suffixes whose subtrees are built at once, at about 100 bytes each.
BUILT = 1 << 19
# The budget grows with corpora of over BUDGET * MOST_HEAVY words, to bound the list of frequent words.
MOST_HEAVY = 1 << 20
# Words that every task can name by number, the most frequent ones; others are sent with the suffixes.
COMMON_WORDS = 1 << 16
# Bits of the filter for words that are no longer rare: 8 MB, whatever the size of the vocabulary.
FILTER_BITS = 1 << 26
# Words a task holds before it sums and sends their suffixes; with one more block, fewer than 2 ** CODE_BITS.
HELD_WORDS = 1 << 20
CODE_BITS = 21

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[_ENDS_PIECE] = 32
_U64 = np.uint64


def _blocks(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive stretches of about BLOCK_BYTES that cut no word."""
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        hi = lo
        while hi < end:
            reach, hi = hi, min(hi + BLOCK_BYTES, end)
            spaces = np.flatnonzero(WHITE_SPACE[raw[reach:hi]])
            text = int(offsets[np.searchsorted(offsets, hi, side="right") - 1])
            cut = max(reach + int(spaces[-1]) + 1 if len(spaces) else lo, text)
            if hi < end and cut > lo:
                hi = cut
                break
        yield lo, hi
        lo = hi


def _read_words(batch: pa.RecordBatch, pieces: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of words of (text, lang) rows: first byte, end, text number, fingerprint with language, piece number.

    Pieces are numbered from ``pieces`` on.
    """
    raw, offsets = text_buffers(batch.column(0))
    langs = batch.column(1).fill_null(UNKNOWN).dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
                      for name in langs.dictionary.to_pylist()], dtype=_U64)
    for lo, hi in _blocks(raw, offsets):
        part = raw[lo:hi]
        cuts = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, side="right")] - lo
        starts, ends, words = hash_block(_SPACED[part], np.append(cuts, len(part)), True)
        breaks = np.union1d(np.flatnonzero(_ENDS_PIECE[part]), cuts[cuts < len(part)])
        text = np.searchsorted(offsets, starts + lo, side="right") - 1
        salt = salts[langs.indices.to_numpy()[text]] if len(text) else np.zeros(0, _U64)
        yield starts + lo, ends + lo, text, mix(words ^ salt), pieces + np.searchsorted(breaks, starts, side="right")
        pieces += len(breaks)


def count_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Occurrences of every word by language: lang, key, word, n. A null language is ``und``.

    ``key`` identifies the word within its language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, _ = text_buffers(batch.column(0))
            for starts, ends, text, keys, _ in _read_words(batch):
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                spelled = [raw[a:b].tobytes().lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                langs = batch.column(1).take(pa.array(text[first])).fill_null(UNKNOWN)
                yield pa.RecordBatch.from_arrays([langs.cast(pa.string()), pa.array(keys.view(np.int64)),
                                                  pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                                                 ["lang", "key", "word", "n"])
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counted = rows.mapInArrow(run, "lang string, key long, word string, n long")
    return counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _word_filter(words: DataFrame) -> np.ndarray:
    """A fixed number of bits, those of the given words' keys set."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    pages = (words.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page in pages:
        at = (page.page - 1) * len(page.bits)
        bits[at:at + len(page.bits)] = np.frombuffer(page.bits, np.uint8)
    return bits


def _sorted_keys(words: DataFrame) -> np.ndarray:
    return np.sort(np.array([r.key for r in words.select("key").collect()], np.int64).view(_U64))


def _is_in(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(keys.shape, dtype=bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _packed_suffixes(keys: np.ndarray, pieces: np.ndarray, count: int, bits: np.ndarray, heavy: np.ndarray,
                     common: np.ndarray, groups: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Suffixes that start at the first ``count`` words, summed and dealt to groups.

    A group gets the keys of its words that aren't common and, for every suffix, the numbers of its
    words: 0 for none, then the common words, then those of the group.
    """
    place = keys % _U64(FILTER_BITS)
    known = (bits[(place >> _U64(3)).astype(np.int64)] >> (place & _U64(7)).astype(np.uint8)) & 1 == 1
    words, codes = np.unique(keys[known], return_inverse=True)
    # Three codes fit one number, as a task holds fewer words than a code can count.
    code = np.zeros(len(keys) + LONGEST, dtype=np.int64)
    code[:len(keys)][known] = codes + 1
    piece = np.append(pieces, np.full(LONGEST, -1))
    columns, alive = [code[:count]], code[:count] > 0
    for depth in range(1, LONGEST):
        alive = alive & (code[depth:depth + count] > 0) & (piece[depth:depth + count] == piece[:count])
        columns.append(np.where(alive, code[depth:depth + count], 0))
    first, second, third, fourth = (column[columns[1] > 0] for column in columns)
    if not len(first):
        return
    triple, number = np.unique(first << 2 * CODE_BITS | second << CODE_BITS | third, return_inverse=True)
    suffix, n = np.unique(number << CODE_BITS | fourth, return_counts=True)
    triple, last = triple[suffix >> CODE_BITS], (1 << CODE_BITS) - 1
    suffixes = np.stack([triple >> 2 * CODE_BITS, triple >> CODE_BITS & last, triple & last, suffix & last])
    # A prefix has two words, and more while all of them are heavy.
    table = np.append(_U64(0), words)
    frequent = np.append(False, _is_in(heavy, words))
    group, all_heavy = np.zeros(len(suffix), dtype=_U64), np.ones(len(suffix), dtype=bool)
    for depth, at in enumerate(suffixes):
        group = np.where(all_heavy | (depth < 2), mix(group ^ table[at]), group)
        all_heavy &= frequent[at]
    shared = np.append(0, np.where(_is_in(common, words), np.searchsorted(common, words) + 1, 0))
    group = (group % _U64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        used, short = np.unique(suffixes[:, part], return_inverse=True)
        rare = (used > 0) & (shared[used] == 0)
        numbers = np.where(rare, len(common) + np.cumsum(rare), shared[used])
        yield int(group[part[0]]), table[used[rare]].tobytes(), _by_byte(numbers[short].ravel()), n[part].astype("<u4").tobytes()


def _by_byte(codes: np.ndarray) -> bytes:
    """First bytes of all codes, word by word, then second bytes and so on: most of them repeat and compress well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(data: pa.Buffer) -> np.ndarray:
    """The codes again, one row for each word of the suffixes."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(LONGEST, -1)


def _suffixes(docs: DataFrame, bits: np.ndarray, heavy: np.ndarray, common: np.ndarray, groups: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces = np.zeros(0, _U64), np.zeros(0, np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def send(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal keys, pieces
            keys = np.concatenate([keys, *[k for k, _ in held]])
            pieces = np.concatenate([pieces, *[p for _, p in held]])
            held.clear()
            # Suffixes of the last words may go on in the next block.
            count = len(keys) if last else max(0, len(keys) - LONGEST + 1)
            rows = list(zip(*_packed_suffixes(keys, pieces, count, bits, heavy, common, groups)))
            keys, pieces = keys[count:], pieces[count:]
            if rows:
                kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds)], ["group", "words", "suffixes", "n"])
        seen = 0
        for batch in batches:
            for _, _, _, block, piece in _read_words(batch, seen):
                if len(block):
                    held.append((block, piece))
                    seen = int(piece[-1])
                if sum(len(k) for k, _ in held) >= HELD_WORDS:
                    yield from send(False)
            seen += 1
        yield from send(True)
    return docs.mapInArrow(run, "group long, words binary, suffixes binary, n binary")


def _subtree_counts(least: int, heavy: np.ndarray, common: np.ndarray):
    """Build a group's truncated subtrees level by level; return its phrases and their leaf totals.

    A phrase of heavy words alone may have leaves in other groups, so it is returned whatever its total.
    """
    def build(words: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node = np.zeros(len(n), dtype=np.int64)
        split = np.ones(len(n), dtype=bool)
        for depth in range(LONGEST):
            there = words[:, depth] != 0
            words, n, node, split = words[there], n[there], node[there], split[there]
            if not len(n):
                break
            branch = node << 32 | np.unique(words[:, depth], return_inverse=True)[1]
            order = np.argsort(branch, kind="stable")
            words, n, branch, split = words[order], n[order], branch[order], split[order]
            firsts = np.flatnonzero(np.diff(branch, prepend=-1) != 0)
            total = np.add.reduceat(n, firsts)
            split &= _is_in(heavy, words[:, depth])
            stays = (total >= least) | split[firsts]
            if depth:
                yield words[firsts[stays], :depth + 1], total[stays]
            sizes = np.diff(firsts, append=len(n))
            kept = np.repeat(stays, sizes)
            node = np.repeat(np.cumsum(stays) - 1, sizes)[kept]
            words, n, split = words[kept], n[kept], split[kept]

    def run(rows: pa.Table) -> pa.Table:
        blocks = []
        for table, suffixes, counts in zip(*[rows.column(c) for c in ("words", "suffixes", "n")]):
            blocks.append((np.frombuffer(table.as_buffer(), _U64), suffixes.as_buffer(), np.frombuffer(counts.as_buffer(), "<u4")))
        # Suffixes that share two words are always built together.
        parts = ceil(sum(len(n) for _, _, n in blocks) / BUILT)
        phrases, totals = [], []
        for part in range(parts):
            words, counts = [], []
            for rare, suffixes, n in blocks:
                table, codes = np.concatenate([np.zeros(1, _U64), common, rare]), _from_bytes(suffixes)
                own = mix(mix(table[codes[0]]) + table[codes[1]]) % _U64(parts) == part
                words.append(table[codes[:, own].T])
                counts.append(n[own].astype(np.int64))
            for found, total in build(np.concatenate(words), np.concatenate(counts)):
                phrases += found.view(np.int64).tolist()
                totals.append(total)
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())),
                         "f": pa.array(np.concatenate(totals or [np.zeros(0, np.int64)]))})
    return run


def count_phrases(docs: DataFrame, words: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang",
                  budget: int = BUDGET) -> DataFrame:
    """Counts of all phrases of 1 to 4 words with ``least`` occurrences or more: words (their keys), f.

    ``words`` is the result of ``count_words`` for the same texts.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(budget, ceil(total / MOST_HEAVY))
    usual = words.filter(F.col("n") >= least)
    heavy = _sorted_keys(usual.filter(F.col("n") > budget))
    common = _sorted_keys(usual.orderBy(F.desc("n"), "key").limit(COMMON_WORDS))
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    grouped = _suffixes(rows, _word_filter(usual), heavy, common, max(1, ceil(total / budget))).groupBy("group")
    found = grouped.applyInArrow(_subtree_counts(least, heavy, common), "words array<long>, f long")
    longer = found.groupBy("words").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)
    return usual.select(F.array("key").alias("words"), F.col("n").alias("f")).unionByName(longer)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more by how firmly they hold together: words, a, l, r, score.

    Cut in two, a phrase found ``a`` times has parts found ``l`` and ``r`` times. Its score is
    2,000,000 * a / (l + r), rounded down, at the weakest cut; the first of equals.
    """
    part, rest = counts.select(F.col("words").alias("part"), F.col("f").alias("l")), counts.select(F.col("words").alias("rest"), F.col("f").alias("r"))
    cuts = (counts.filter(F.size("words") > 1).select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("part", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words"))))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    return (cuts.join(part, "part").join(rest, "rest").groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def drop_fragments(scored: DataFrame, percent: int = 80) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    longer = scored.filter(F.size("words") > 2)
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("words", start, n))))
    around = longer.select(F.explode(inner).alias("words"), F.col("a").alias("outer_a")).groupBy("words").agg(F.max("outer_a").alias("outer_a"))
    inside = F.coalesce(100 * F.col("outer_a") >= percent * F.col("a"), F.lit(False))
    return scored.join(around, "words", "left").filter(~inside).drop("outer_a")


def top_phrases(docs: DataFrame, most: int = 2000, least: int = 30, percent: int = 80, text_col: str = "text",
                lang_col: str = "lang", budget: int = BUDGET) -> DataFrame:
    """The firmest phrases of 2 to 4 words of every language: lang, rank, phrase, a, l, r, n, score.

    ``n`` counts all words of the language. Ties in score go to the more frequent phrase, then to the
    first in byte order. Null and empty texts have no words; repeated rows count repeatedly; a table
    without frequent phrases gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text_col, lang_col).checkpoint()
    scored = drop_fragments(score_phrases(count_phrases(docs, words, least, text_col, lang_col, budget).checkpoint()), percent)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    usual = words.filter(F.col("n") >= least)
    firsts = usual.select(F.col("key").alias("first"), "lang")
    ranked = scored.withColumn("first", F.element_at("words", 1)).join(firsts, "first").drop("first")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the end of the list are all kept until the words are spelled out.
    ranked = ranked.withColumn("_place", F.rank().over(best)).filter(F.col("_place") <= most)
    spelled = (ranked.select("words", F.posexplode("words").alias("at", "key")).join(usual.select("key", "word"), "key")
               .groupBy("words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    listed = ranked.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    return listed.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
