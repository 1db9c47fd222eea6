import random
import re

from pyspark.sql import functions as F

from targetflow.llm.repetitions import collapse_repetitions, lyndon_groups, runs_of, strongest_run
from tests.llm.texts import ODD, words


def longest_lyndon(codes, i):
    """Length of the longest prefix of codes[i:] that is smaller than all its proper suffixes."""
    return max(j - i for j in range(i + 1, len(codes) + 1)
               if all(codes[i:j] < codes[k:j] for k in range(i + 1, j)))


def all_runs(text):
    """Test every period at every place."""
    found, n = {}, len(text)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start + period
            while end < n and text[end] == text[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, length, p) for (s, length), p in found.items())


def repetitive(rng, n):
    text = []
    while len(text) < n:
        root = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        text += (root * rng.randrange(1, 8))[:rng.randrange(1, 40)]
    return text


def test_lyndon_words_of_every_position():
    rng = random.Random(1)
    for _ in range(200):
        codes = repetitive(rng, rng.randrange(0, 25))
        groups, lengths = lyndon_groups(codes)
        assert lengths == [longest_lyndon(codes, i) for i in range(len(codes))]
        roots = [tuple(codes[i:i + n]) for i, n in enumerate(lengths)]
        assert len(set(zip(groups, roots))) == len(set(groups)) == len(set(roots))


def test_runs_equal_a_direct_search():
    rng = random.Random(2)
    for _ in range(300):
        codes = repetitive(rng, rng.randrange(0, 150))
        assert runs_of(codes) == all_runs(codes)


def test_texts(spark):
    rng = random.Random(3)
    texts = [*ODD, "a " * 20000, " ".join("xyzz" * 9), "\t".join(words(rng, 3000, 9)) + "\x0b" + "b c\n" * 70]
    texts += [" ".join(map(str, repetitive(rng, rng.randrange(100)))) for _ in range(300)]
    texts += [" ".join(words(rng, 200)) for _ in range(50)]
    rows = [(i % 300, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    out = collapse_repetitions(docs).withColumn("best", strongest_run(F.col("runs")))
    found = sorted((r.doc_id, r.text, [tuple(x) for x in r.runs], r.best and tuple(r.best)) for r in out.collect())
    expected = []
    for key, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(own) if len(own) < 20000 else [(0, len(own), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((key, " ".join(w for i, w in enumerate(own) if i not in dropped), runs, best))
    assert found == sorted(expected, key=lambda r: r[:3])


def test_empty_table(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).collect() == []
