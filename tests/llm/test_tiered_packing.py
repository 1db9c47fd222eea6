import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from targetflow.llm import tiered_packing, word_ids
from tests.llm.texts import ODD, documents, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(rng):
    texts = [" ".join(words(rng, rng.randrange(1, 300))) for _ in range(300)]
    return [*texts, " ".join(words(rng, 9000)), *ODD, *ODD, "a\x1cb c", "It's <|endoftext|> ΌΣΟΣ, Éa!! x9-y", "été İx K"]


def test_ids_equal_the_library(monkeypatch):
    texts = made_up_texts(random.Random(1))
    plain = Tokenizer.from_file(FILE)
    plain.no_truncation()
    plain.no_padding()
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    for kept in (word_ids.KEPT, 50):
        monkeypatch.setattr(word_ids, "KEPT", kept)
        encoder = word_ids.WordIds(FILE)
        found = []
        for i in range(0, len(texts), 40):
            ids, offsets = encoder.encode(texts[i:i + 40])
            found += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert found == expected


def test_windows_are_full_and_documents_mostly_whole():
    rng = random.Random(2)
    for n in (0, 1, 2, 50, 3000):
        pieces = [(i, 0, min(4096, int(rng.lognormvariate(5.5, 1.2)) + 1)) for i in range(n)]
        windows = tiered_packing.fill_windows(pieces)
        covered = defaultdict(list)
        for window in windows:
            size = sum(length for _, _, length in window)
            assert size & (size - 1) == 0 and size <= 4096
            for document, start, length in window:
                covered[document].append((start, length))
        for document, _, length in pieces:
            at = 0
            for start, part in sorted(covered[document]):
                assert start == at and part > 0
                at += part
            assert at == length
        if n == 3000:
            assert sum(len(parts) > 1 for parts in covered.values()) < n / 20


def test_every_token_has_one_place(spark):
    texts = made_up_texts(random.Random(3))
    docs = documents(spark, texts).repartition(3)
    rows = tiered_packing.pack_by_tier(docs, FILE).collect()
    plain = Tokenizer.from_file(FILE)
    expected = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    places, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in rows:
        own = expected[r.doc_id]
        assert r.doc_tokens == len(own)
        assert r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        places[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        steps[r.step_group][r.sequence_id] = r.context
    for parts, size in [*((places[i], len(own)) for i, own in expected.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at & (at - 1) == 0 and at <= 4096
    assert all(sum(s.values()) <= tiered_packing.STEP_TOKENS for s in steps.values())
    assert sum(sum(s.values()) == tiered_packing.STEP_TOKENS for s in steps.values()) >= len(steps) - 3


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    rows = tiered_packing.pack_by_tier(docs.coalesce(1), FILE).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows if r.doc_id) and sum(r.length for r in rows) == 3 + 3 + 2 + 1
    assert tiered_packing.pack_by_tier(docs.limit(0), FILE).collect() == []
