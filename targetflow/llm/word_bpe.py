"""BPE with word ends: encode distinct words along their trie, decode to token strings.

A word's prefixes recur in many other words ("then", "thenth", "thenthed"). BPE has a property that
lets them share work: the encoding of a prefix is the encoding of a shorter prefix plus one last
token, and that last token is the only one ending there which stays apart from the token before it.
So one number per prefix, its last token, describes its whole encoding. The distinct words of a
batch are inserted into a trie by sorting them, which lists the trie depth first: neighbours share
the path of their common prefix, and only the letters beyond it are worked out.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from targetflow.llm.byte_bpe import byte_symbols

SCHEMA = "doc_id long, ids array<int>, decoded string"
# Words kept encoded between batches of a task; a full table is dropped and built anew.
KEPT_WORDS = 400_000
# Texts encoded at once, in characters; bounds the words a task holds.
BATCH_CHARS = 8_000_000


class WordBpe:
    """Encoder for tokenizer files with lower-casing, white space dropped and a word-end suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._rank = {pair: i for i, pair in enumerate(pairs)}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The file's \\s is Unicode white space, which excludes the separators U+001C to U+001F.
        self._pieces = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}"))
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self._letters = {b: c for c, b in byte_symbols().items()}
        # Tokens that BPE itself can produce, without their suffix; others never end a prefix.
        inner, final = {}, {}
        for token, i in self.vocab.items():
            if len(self._merge(self._symbols(token))) == 1:
                if self.suffix and token.endswith(self.suffix):
                    final[token.removesuffix(self.suffix)] = i
                else:
                    inner[token] = i
        self._inner, self._final = _by_ending(inner), _by_ending(final if self.suffix else inner)
        self._apart: dict[int, bool] = {}
        self._encoded: dict[str, tuple[int, ...]] = {w: (i,) for w, i in self.special.items()}

    def _symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            body = token.removesuffix(self.suffix)
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        symbols = list(symbols)
        while len(symbols) > 1:
            rank, at = min((self._rank.get(pair, 1 << 30), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE on the joined strings of two tokens gives back these two tokens."""
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            known = self._merge([*self._symbols(a), *self._symbols(b)]) == [a, b]
            if len(self._apart) > 4 * KEPT_WORDS:
                self._apart.clear()
            self._apart[key] = known
        return known

    def encode_words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of distinct words, given in the byte alphabet of the vocabulary."""
        out: dict[str, tuple[int, ...]] = {}
        known = self._apart.get
        # Per prefix length of the current word: its last token and where that token starts.
        lasts, starts, before = [0], [0], ""
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(lasts), size) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del lasts[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, size + 1):
                table = self._inner if end < size else self._final
                start = end - 1
                while start >= 0:
                    token = table.get(word[start:end])
                    if token is None:
                        start = -1
                    elif token >= 0:
                        if start == 0:
                            break
                        last = lasts[start]
                        apart = known(last << 32 | token)
                        if apart or apart is None and self.stay_apart(last, token):
                            break
                    start -= 1
                if start < 0:
                    raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")
                if end < size:
                    lasts.append(token)
                    starts.append(start)
            ids = [token]
            while start:
                ids.append(lasts[start])
                start = starts[start]
            ids.reverse()
            out[word] = tuple(ids)
            before = word
        return out

    def split(self, text: str) -> list[str]:
        """Words of a text after lower-casing; special tokens stand for themselves."""
        if self._special is None:
            return self._words(text)
        out, at = [], 0
        for m in self._special.finditer(text):
            out += self._words(text[at:m.start()])
            out.append(m[0])
            at = m.end()
        return out + self._words(text[at:]) if at else self._words(text)

    def _words(self, text: str) -> list[str]:
        # Sigma is lower-cased letter by letter, whatever its place in the word.
        return self._pieces.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _in_bytes(self, word: str) -> str:
        return "".join(map(self._letters.__getitem__, word.encode()))

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids behind one another, and the n + 1 offsets of the texts."""
        split = [self.split(t) if t else [] for t in texts]
        new = set().union(*split).difference(self._encoded)
        if len(self._encoded) + len(new) > KEPT_WORDS:
            self._encoded = {w: (i,) for w, i in self.special.items()}
            new = set().union(*split).difference(self._encoded)
        spelled = {w: self._in_bytes(w) for w in new}
        encoded = self.encode_words(list(spelled.values()))
        self._encoded.update((w, encoded[b]) for w, b in spelled.items())
        get, ids, offsets = self._encoded.__getitem__, [], [0]
        for words in split:
            ids += chain.from_iterable(map(get, words))
            offsets.append(len(ids))
        return np.array(ids, dtype=np.int32), np.array(offsets, dtype=np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, as the file defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _by_ending(tokens: dict[str, int]) -> dict[str, int]:
    """Ids of tokens, and -1 for every other string that some token ends with."""
    endings = {token[i:]: -1 for token in tokens for i in range(1, len(token))}
    return endings | tokens


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to: doc_id, ids, decoded.

    A null or empty text has no ids and decodes to an empty text. One row per input row, repeated
    rows included; no shuffle, since each task encodes the distinct words it meets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(tokenizer)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                to, chars = at, 0
                while to < len(texts) and (to == at or chars + len(texts[to] or "") <= BATCH_CHARS):
                    chars += len(texts[to] or "")
                    to += 1
                ids, offsets = model.encode_batch(texts[at:to])
                decoded = [model.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    keys[at:to].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                    pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
                at = to
    return docs.select(id_col, text_col).mapInArrow(run, SCHEMA)
