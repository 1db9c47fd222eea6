import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from targetflow.llm import byte_bpe, packing, token_files, word_bpe

from .texts import ODD, documents, words

# Made-up texts with everything that splitting and lower-casing treat specially.
ALPHABET = "aAbß éÉΣσİ'sretdll  \n\x1c\x85\x00\x7f\xa012٣½²!?.,#中字𝔘é😀"


def made_up(seed, n=300):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(80))) for _ in range(n)]
    return [*ODD, *texts, "a<|endoftext|>b <|startoftext|>", "I'll DON'T we've", "the " * 3000, " " * 5000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(path("byte_bpe_50k.json"))


def test_byte_ids_equal_the_library(byte_tokenizer):
    encoder = byte_bpe.load(path("byte_bpe_50k.json"))
    for text in made_up(1):
        assert encoder.encode(text).tolist() == byte_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n"])
def test_byte_ids_of_very_long_white_space(byte_tokenizer, space):
    text = "a" + space * 1_500_000 + "b<|endoftext|>"
    ids = byte_bpe.load(path("byte_bpe_50k.json")).encode(text)
    assert ids.tolist() == byte_tokenizer.encode(text, add_special_tokens=False).ids


def test_word_ids_and_decoding_equal_the_library(spark):
    library, texts = Tokenizer.from_file(path("word_bpe_49k.json")), made_up(2)
    found = word_bpe.encode_and_decode(documents(spark, texts), path("word_bpe_49k.json")).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch, byte_tokenizer):
    texts = made_up(3)
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, "no id"), (7, "again"), (7, "again")]
    rows += [(1000, t) for t in made_up(4, 100)]  # one key with many rows
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs.repartition(5), scratch, path("byte_bpe_50k.json"))

    def ids(text):
        return np.array([*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")

    found = sorted(token_files.read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in found]
    assert keys == sorted((k for k, _ in rows), key=lambda k: (k is not None, k or 0))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(k), ids(t).tobytes()) for k, t in rows)

    files = token_files.TokenFiles(scratch)
    for key in {k for k, _ in rows if k is not None}:
        assert sorted(x.tolist() for x in files.get(key)) == sorted(ids(t).tolist() for k, t in rows if k == key)
    assert not any(files.get(k) for k in range(2000, 4000))


def test_token_files_of_no_rows(spark, scratch):
    docs = documents(spark, ["a"]).limit(0)
    assert token_files.write_token_files(docs, scratch, path("byte_bpe_50k.json")) == []
    assert token_files.read_token_files(spark, scratch).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(0).integers(-2**62, 2**62, 20000).view(np.uint64)
    keys = np.unique(keys)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("block", [4096, 60])
def test_packing_places_every_token_once(spark, byte_tokenizer, block):
    rng = random.Random(6)
    texts = [*made_up(5, 20), *(" ".join(words(rng, rng.randrange(1, 500))) for _ in range(200))]
    docs = documents(spark, texts)
    placed = packing.pack(packing.cut_into_pieces(docs.union(docs.limit(3)), path("byte_bpe_50k.json")), block=block).collect()
    ids = [np.array([*byte_tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for t in texts]
    assert sum(r.length for r in placed) == sum(map(len, ids)) + sum(map(len, ids[:3]))
    sequences = {}
    for r in placed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.length == min(1024, len(ids[r.doc_id])) or r.piece == 0 and len(ids[r.doc_id]) > 1024
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    least = -(-sum(r.length for r in placed) // 1024)
    assert len(sequences) <= (1.02 if block > 1000 else 1.1) * least + 1


def test_packing_no_rows(spark):
    assert packing.pack(packing.cut_into_pieces(documents(spark, ["a"]).limit(0), path("byte_bpe_50k.json"))).count() == 0


def test_crossover_keeps_every_document():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 1024) for _ in range(300)]
    first = packing.best_fit(list(range(300)), lengths, 1024, [])
    second = packing.best_fit(rng.sample(range(300), 300), lengths, 1024, [])
    child = packing.crossover(first, second, lengths, 1024, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert max(sum(lengths[i] for i in b) for b in child) <= 1024


def test_emptiest_sequences_of_all_blocks_are_packed_together(spark):
    # Each block of about 40 pieces of 100 tokens leaves room; only one sequence of all may stay open.
    pieces = spark.range(400).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "100L AS length", "id AS ids_crc32")
    placed = packing.pack(pieces, size=1000, block=40).collect()
    assert len(placed) == 400 and len({r.sequence_id for r in placed}) == 40
    assert len({(r.sequence_id, r.offset) for r in placed}) == 400
