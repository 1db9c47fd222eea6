import random
from collections import Counter

from targetflow.llm.passages import remove_repeated_passages

from .texts import ODD, documents, edited, words


def brute_force(texts, size):
    """Words of every text, and which of them a repeated window covers."""
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - size + 1):
            if counts[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), [x.decode() for i, x in enumerate(w) if i not in gone]))
    return out


def test_removed_words_equal_brute_force(spark):
    rng = random.Random(2)
    shared = [words(rng, n) for n in (34, 35, 36, 60, 200)]
    texts = [*ODD, "again " * 60, "ab cd " * 40]
    for _ in range(60):
        parts = [words(rng, rng.randrange(0, 80)) for _ in range(2)]
        parts.insert(1, edited(rng, rng.choice(shared), rng.randrange(2)))
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += texts[-2:]
    found = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert [(r.n_words, r.n_removed, (r.text or "").split()) for r in found] == brute_force(texts, 35)
    untouched = [(texts[r.doc_id], r.text) for r in found if not r.n_removed]
    assert len(untouched) > 10 and all(a == b for a, b in untouched)


def test_layout_around_a_cut_stays_and_repeated_rows_count(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"first line\n\n{passage} \nlast  line"), (None, passage), (None, passage), (3, "alone")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in found) == [
        (1, 0, "alone"), (40, 40, ""), (40, 40, ""), (44, 40, "first line\n\nlast  line")]
    assert remove_repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0
