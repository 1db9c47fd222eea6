import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from targetflow.llm import ngram_join
from targetflow.llm.graph import connected_components
from targetflow.llm.ngram_join import BUCKETS, SIGNATURE_BYTES, _part_rows, near_duplicates, trie_join

from .texts import ODD, documents, edited, words


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1)))


def brute_force(texts, size, percent):
    """(set size, smallest linked id, direct links) of every text."""
    sets = [shingles(t, size) for t in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    return {i: (len(sets[i]), group[i], links[i]) for i in range(len(texts))}


def corpus(seed):
    rng, out = random.Random(seed), list(ODD)
    for length in (4, 9, 12, 21, 40, 90, 250):
        for _ in range(3):
            base = words(rng, length)
            out += [" ".join(edited(rng, base, rng.randrange(0, 1 + length // 12))) for _ in range(7)]
            out += [" ".join(base[:-1]).upper(), " ".join(base), "  ".join(base) + "\n"]
    out += [" ".join(words(rng, 6, 4)) for _ in range(60)]  # short texts of few words
    return out


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1024), (5, 80, 1024), (3, 90, 4), (2, 60, 1024)])
def test_groups_equal_brute_force(spark, size, percent, block):
    texts = corpus(size * percent)
    found = near_duplicates(documents(spark, texts), size, percent, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(texts, size, percent)
    assert sum(r.first for r in found) == len({r.component_id for r in found})


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 40))) for _ in range(120)]
    for percent in (50, 80, 100):
        a, b = trie_join(sets, percent)
        expected = {(i, j) for i, j in combinations(range(len(sets)), 2)
                    if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))}
        assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())} == expected
        assert len(a) == len(expected)


@pytest.mark.parametrize("blocks", [1, 2])
def test_groups_of_long_texts_take_several_small_tries(monkeypatch, blocks):
    rng, texts = random.Random(blocks), []
    for length in (60, 150, 170, 400, 420, 450):  # made-up texts; those of 400 words and more are alike
        base = words(rng, length) if length <= 400 else base + words(rng, length - len(base))
        texts += [" ".join(edited(rng, base, rng.randrange(0, 12))) for _ in range(12)]
    rng.shuffle(texts)
    n, block = len(texts), np.arange(len(texts)) % blocks
    rows = pa.RecordBatch.from_pydict({"family": [7] * n, "low": [0] * n, "high": [blocks - 1] * n, "block": block,
                                       "set_id": np.arange(n), "copies": [1] * n, "text": texts})
    cells = []

    def small_trie(sets, *args, **kwargs):
        cells.append(len(sets) * max(map(len, sets)))
        return trie_join(sets, *args, **kwargs)
    monkeypatch.setattr(ngram_join, "trie_join", small_trie)
    monkeypatch.setattr(ngram_join, "TRIE_CELLS", 5000)
    found = {a: links for batch in ngram_join._join_blocks(3, 80)(iter([rows]))
             for a, links in zip(batch["a"].to_pylist(), batch["links"].to_pylist())}
    sets, expected = [shingles(t, 3) for t in texts], {}
    for i, j in combinations(range(n), 2):
        if (blocks == 1 or block[i] != block[j]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            expected[i], expected[j] = expected.get(i, 0) + 1, expected.get(j, 0) + 1
    assert found == expected and len(found) > n // 3
    assert len(cells) > 1 and max(cells) <= 5000


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x y"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.n_links) for r in near_duplicates(docs).collect())
    assert found == [("3", "3", 0), ("7", "7", 3), ("7", "7", 3), ("None", "7", 3), ("None", "7", 3), ("None", "None", 0)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_line_that_all_texts_share(spark):
    rng = random.Random(8)
    line, texts = words(rng, 12), []
    for _ in range(60):
        base = words(rng, rng.choice([3, 15, 60, 200]))
        texts += [" ".join(line + edited(rng, base, rng.randrange(0, 1 + len(base) // 20))) for _ in range(4)]
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(texts, 5, 80)


def test_signatures_take_few_bytes_however_many_tasks(spark):
    rng = random.Random(3)
    texts = spark.createDataFrame([(" ".join(words(rng, 300)),) for _ in range(200)], "text string").coalesce(1)
    schema = "task int, start long, numbers binary, signatures binary, sets array<long>, a array<long>, b array<long>"
    rows = texts.mapInArrow(_part_rows(5, 80, np.zeros(BUCKETS, dtype=bool), 50), schema).collect()
    assert len({r.task for r in rows}) == 50
    assert sum(len(r.sets) for r in rows) == 200
    signatures = sum(len(r.signatures) for r in rows) // SIGNATURE_BYTES
    assert signatures > 200 * 100
    assert sum(len(r.numbers) for r in rows) == 2 * signatures


def test_near_copies_have_few_links_however_many_parts_they_share(spark, monkeypatch):
    rng, texts = random.Random(12), []
    for _ in range(30):  # made-up texts
        base = words(rng, 300)
        texts += [" ".join(edited(rng, base, 3)) for _ in range(5)]
    rng.shuffle(texts)
    links = []

    def counted(edges):
        links.append(edges.count())
        return connected_components(edges)
    monkeypatch.setattr(ngram_join, "connected_components", counted)
    found = near_duplicates(documents(spark, texts).repartition(6)).collect()
    assert len({r.component_id for r in found}) == 30
    assert links[0] < 1.5 * len(texts)
