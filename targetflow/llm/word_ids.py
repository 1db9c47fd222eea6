"""Token ids of tokenizer files that lower-case texts and drop white space.

There no token spans white space, so the ids of a text are those of its stretches between white
space, one after the other. Each worker encodes a stretch once and then looks it up.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np
from tokenizers import Tokenizer

from targetflow.llm.byte_bpe import byte_symbols

# Stretches kept between batches. A full table keeps its first half, as frequent words are met early.
KEPT = 1_000_000
MARKS = ".,;:!?#*$%&()-"
# Letters from here on are left to the tokenizers library, which knows how to normalize them.
OTHER_SCRIPTS = "ɐ"
# Characters that str.split() takes for white space but Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds:
    """Encodes lists of texts exactly as the tokenizers library does."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = {b: c for c, b in byte_symbols().items()}
        self._parts: dict[str, bytes] = {}
        self._number: dict[str, int] = {}
        self._ids, self._begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _shrink(self) -> None:
        half = KEPT // 2
        self._parts = dict(islice(self._parts.items(), half))
        self._number = dict(islice(self._number.items(), half))
        self._begins = self._begins[:half + 1]
        self._ids = self._ids[:self._begins[-1]]

    def _part(self, text: str) -> bytes:
        """Ids of letters or of marks alone."""
        spelled = text if text.isascii() else "".join(map(self._letters.__getitem__, text.encode()))
        ids = self._parts[text] = array("i", [t.id for t in self._tokenizer.model.tokenize(spelled)]).tobytes()
        return ids

    def _encode(self, text: str) -> bytes:
        word = text.rstrip(MARKS)
        letters, known = word.lower(), self._parts.get
        if letters.isalpha() and (letters.isascii() or max(letters) < OTHER_SCRIPTS):
            ids = known(letters) or self._part(letters)
            return ids if len(word) == len(text) else ids + (known(text[len(word):]) or self._part(text[len(word):]))
        return array("i", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids behind one another, and the n + 1 offsets of the texts. A null text has no ids."""
        # A text with other separators is one stretch of its own.
        split = [[t] if SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        stretches = list(chain.from_iterable(split))
        if len(self._number) > KEPT:
            self._shrink()
        number = np.fromiter(map(self._number.get, stretches, repeat(-1)), np.int64, len(stretches))
        missing = np.flatnonzero(number < 0)
        if len(missing):
            unknown = [stretches[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            encoded = list(map(self._encode, new))
            self._number.update(zip(new, range(len(self._number), len(self._number) + len(new))))
            ends = self._begins[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4)
            self._begins = np.concatenate([self._begins, ends])
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(encoded), np.int32)])
            number[missing] = [self._number[u] for u in unknown]
        sizes = self._begins[number + 1] - self._begins[number]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._begins[number] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(counts))]


@lru_cache(maxsize=2)
def load(path: str) -> WordIds:
    """One encoder per Python worker and file."""
    return WordIds(path)
