import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from targetflow.llm import collocations
from tests.llm.texts import ODD


def brute_force(rows, most, least, percent):
    """Count every phrase directly; rows are (text, lang)."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for p, n in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], n)
        scored = []
        for p, a in found.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < percent * a or not inside[p]:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(rng):
    """Random words, repeated lines, punctuation, capitals and odd texts in three languages."""
    line = "Das ist eine oft gelesene Zeile, die jeder kennt"
    rows = []
    for i in range(400):
        words = [rng.choice("abcdefghÉé") + rng.choice(["", "", "x", " "]) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" "] * 8 + ["\t ", ". ", "\n", ",", "; "]) for w in words)
        rows.append((text + line * (i % 3 == 0), rng.choice(["en", "en", "de", None])))
    return rows + [(t, "en") for t in ODD] + [("one two three " * 50, "und")]


def check(spark, rows, **limits):
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, words string")
    found = collocations.top_phrases(docs.repartition(5), **limits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def test_phrases_equal_a_direct_count(spark):
    rows = made_up_rows(random.Random(3))
    assert check(spark, rows, most=150, least=8) == brute_force(rows, 150, 8, 80)


def test_subtrees_built_in_parts_equal_the_whole():
    """Suffixes of a group, in several blocks and parts, give the counts of all of them together."""
    rng = np.random.default_rng(6)
    words = rng.integers(1, 6, 4000).astype(np.uint64) << np.uint64(40)
    pieces = np.arange(len(words)) // 37
    bits = np.full(collocations.FILTER_BITS // 8, 255, np.uint8)
    common = np.unique(words)[1:3]
    rows = [list(collocations._packed_suffixes(words[i:i + 1003], pieces[i:i + 1003], 1000, bits, words[:0], common, 1))[0]
            for i in range(0, 4000, 1000)]
    table = collocations.pa.table(list(map(list, zip(*rows))), ["group", "words", "suffixes", "n"])
    expected = Counter(tuple(words[i:i + n].tolist()) for n in (2, 3, 4) for i in range(len(words) - n + 1)
                       if pieces[i] == pieces[i + n - 1])
    for built in (collocations.BUILT, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(collocations, "BUILT", built)
            found = collocations._subtree_counts(5, words[:0], common)(table).to_pylist()
        assert {tuple(r["words"]): r["f"] for r in found} == {p: n for p, n in expected.items() if n >= 5}


def test_subtrees_of_frequent_words_are_split(spark):
    """A budget of a few suffixes makes most words heavy, so prefixes of all lengths occur."""
    rows = made_up_rows(random.Random(4))
    assert check(spark, rows, most=10**6, least=3, budget=700) == brute_force(rows, 10**6, 3, 80)


def test_long_texts_are_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 64)
    monkeypatch.setattr(collocations, "HELD_WORDS", 40)
    rng = random.Random(5)
    texts = [t for t, _ in made_up_rows(rng)]
    batch = collocations.pa.RecordBatch.from_arrays(
        [collocations.pa.array(texts), collocations.pa.array(["en"] * len(texts))], ["text", "lang"])
    raw, _ = collocations.text_buffers(batch.column(0))
    found = [(int(t), raw[a:b].tobytes(), int(p)) for starts, ends, text, _, piece in collocations._read_words(batch)
             for a, b, t, p in zip(starts, ends, text, piece)]
    expected, number = [], 0
    for i, text in enumerate(texts):
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode()):
            number += 1
            expected += [(i, w, number) for w in re.findall(rb"[^\x20\x09]+", piece)]
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [a[2] == b[2] for a, b in zip(found, found[1:])] == [a[2] == b[2] for a, b in zip(expected, expected[1:])]


def test_nothing_to_find(spark):
    assert check(spark, []) == []
    assert check(spark, [(None, None), ("", "en"), ("a b c", "en")]) == []
