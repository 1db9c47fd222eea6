"""Every job over whole tables against plain Python, on tables with nulls, repeated rows and repeated ids."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from targetflow.llm import queries
from tests.llm import test_chat_and_personal_data, test_collocations, test_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(odd_dir):
    return pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()


def digest(text):
    return sha256(text.encode()).hexdigest()


def rows_of(df, names):
    """The rows of a job as a multiset, after a check that its first columns are ``names``."""
    assert df.columns[:len(names)] == names
    return Counter(tuple(r)[:len(names)] for r in df.collect())


def quality_counts(text):
    words, seen, again = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        again += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for starts in runs.values() if len(starts) > 1 for i in starts for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_document_quality(spark, odd_dir, docs):
    found = queries.document_quality(spark, odd_dir)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows_of(found, names) == Counter((d["doc_id"], *quality_counts(d["text"])) for d in docs)
    assert found.columns[7] == "kept" and found.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_near_copy_groups(spark, odd_dir, docs):
    sets = []
    for d in docs:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in d["text"] or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    holders, group = defaultdict(list), list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 90 * (len(own) + len(sets[j]) - n):
                group[root(i)] = root(j)
        for s in own:
            holders[s].append(i)
    # Rows with the same id are one document to the links.
    by_id = {}
    for i, d in enumerate(docs):
        if d["doc_id"] is not None:
            group[root(i)] = root(by_id.setdefault(d["doc_id"], i))
    least = {}
    for i, d in enumerate(docs):
        if d["doc_id"] is not None:
            least[root(i)] = min(least.get(root(i), d["doc_id"]), d["doc_id"])
    expected = Counter((d["doc_id"], len(s), least.get(root(i))) for i, (d, s) in enumerate(zip(docs, sets)))
    assert rows_of(queries.near_copy_groups(spark, odd_dir), ["doc_id", "n_shingles", "component_id"]) == expected


def test_repeated_passages(spark, odd_dir, docs):
    expected = Counter((d["doc_id"], n, gone, digest(" ".join(kept))) for d, (n, gone, kept) in zip(
        docs, test_passages.brute_force([d["text"] for d in docs], 35)))
    assert rows_of(queries.repeated_passages(spark, odd_dir), ["doc_id", "n_words", "n_removed", "kept_sha256"]) == expected


def test_document_languages(spark, odd_dir, docs):
    found = queries.document_languages(spark, odd_dir)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows, known = found.collect(), {d["lang"] for d in docs if d["lang"]}
    held = {d["doc_id"]: zlib.crc32(str(d["doc_id"]).encode()) % 4 == 2 for d in docs if d["doc_id"] is not None}
    assert len(rows) == len(docs) and all(r.held_out == held.get(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows} <= known | {"und"}
    unwritten = Counter(d["doc_id"] for d in docs if not any(c.isalpha() for c in d["text"] or ""))
    assert Counter(r.doc_id for r in rows if r.lang_pred == "und") == unwritten


def encoded(docs, name, end):
    """Every document's ids with the end id, by document id (a repeated id has several)."""
    tokenizer, out = Tokenizer.from_file(queries.tokenizer_file(name)), defaultdict(list)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = tokenizer.encode_batch([d["text"] or "" for d in docs], add_special_tokens=False)
    for d, e in zip(docs, texts):
        out[d["doc_id"]].append(np.array([*e.ids, *end], "<u4"))
    return out


def test_token_file_contents(spark, odd_dir, docs):
    ids = encoded(docs, "byte_bpe_50k.json", [0])
    found = queries.token_file_contents(spark, odd_dir)
    assert found.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = sorted(found.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (d, len(i), zlib.crc32(i.tobytes())) for d, several in ids.items() for i in several)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    written = [r.doc_id for r in rows if r.doc_id is not None]
    assert written == sorted(written)


@pytest.mark.parametrize("job, name, most", [("packed_sequences", "byte_bpe_50k.json", 1024), ("tier_packed_sequences", "word_bpe_49k.json", 4096)])
def test_packing_keeps_every_token_once(spark, odd_dir, docs, job, name, most):
    ids, rows = encoded(docs, name, [2]), getattr(queries, job)(spark, odd_dir).collect()
    assert sum(r.length for r in rows) == sum(len(i) for several in ids.values() for i in several)
    sequences = defaultdict(list)
    for r in rows:
        assert any(zlib.crc32(i[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for i in ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= most


def test_word_tokens(spark, odd_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for d, several in encoded(docs, "word_bpe_49k.json", []).items():
        for ids in (i.tolist() for i in several):
            text = tokenizer.decode(ids, skip_special_tokens=False)
            expected[d, len(ids), digest(" ".join(map(str, ids))), digest(text)] += 1
    assert rows_of(queries.word_tokens(spark, odd_dir), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == expected


def test_personal_data_spans(spark, odd_dir, docs):
    kinds, expected = ["email", "ip", "card", "phone"], Counter()
    for d in docs:
        spans = test_chat_and_personal_data.plain_spans(d["text"])
        counts = Counter(kind for _, kind, _ in spans)
        expected[d["doc_id"], *(counts[k] for k in range(4)), digest(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans))] += 1
    assert rows_of(queries.personal_data_spans(spark, odd_dir), ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256"]) == expected


def test_nearest_vectors(spark, odd_dir):
    rows = [(r["vec_id"], np.floor(64 * np.array(r["embedding"], float)).astype(int)) for r in
            pq.read_table(f"{odd_dir}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    expected = Counter()
    for q, (query, vector) in enumerate(rows):
        if query is not None and query % 20 == 0:
            scores = sorted((-int(vector @ other), v) for i, (v, other) in enumerate(rows) if i != q and v is not None)
            expected.update((query, rank, v, -s) for rank, (s, v) in enumerate(scores[:20], 1))
    assert rows_of(queries.nearest_vectors(spark, odd_dir), ["query_id", "rank", "vec_id", "score"]) == expected


def test_firm_phrases(spark, odd_dir, docs):
    found = rows_of(queries.firm_phrases(spark, odd_dir), ["lang", "rank", "phrase", "a", "l", "r", "n", "score"])
    assert found == Counter(test_collocations.brute_force([(d["text"], d["lang"]) for d in docs], 2000, 30, 80))
