"""Token ids of a byte-level BPE tokenizer, read from its JSON file."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule that byte-level tokenizers with ``use_regex`` apply before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary of a byte-level BPE."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts exactly as the tokenizer file does, special tokens found in the text included.

    Where ids follow the order of the merges and nothing else changes the text, a text's ids are
    fixed by the vocabulary alone, and tiktoken finds them several times faster than the
    tokenizers library; any other file is left to that library, and so is a text that tiktoken
    refuses, such as one with a million spaces in a row.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._path, self._fast = path, None
        if self._plain(spec):
            codes = byte_symbols()
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            ranks = {bytes(codes[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                     if token not in special}
            self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @staticmethod
    def _plain(spec: dict) -> bool:
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        vocab = model["vocab"]
        special = {t["content"] for t in spec["added_tokens"]}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [vocab[m] for m in merged]
        flags = ("single_word", "lstrip", "rstrip")
        return (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                and bool(split.get("use_regex", True)) and not split.get("add_prefix_space")
                and not model.get("dropout") and not model.get("ignore_merges")
                and not any(t[f] for t in spec["added_tokens"] for f in flags)
                and all(a < b for a, b in zip(order, order[1:]))
                and len(vocab.keys() - special) == 256 + len(order))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a null text has none."""
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if self._fast is not None:
            try:
                return np.array(self._fast.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
            except ValueError:  # the split rule ran out of stack
                pass
        return np.array(self._general.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder per Python worker and file."""
    return ByteBpe(path)
