"""Made-up texts for the tests: random words from a small or large vocabulary, and odd rows."""

import random

ODD = [None, "", " \n\t ", "one", "a b", "#### $$$", "\n\n\n", "x" * 5000, "été à l'école", "中文 字 😀", "same same same same same same"]


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str], edits: int) -> list[str]:
    """A near copy: some words replaced by new ones."""
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**9)}"
    return out


def documents(spark, texts):
    """Documents with ids from 0 and columns whose names clash with those the operators use."""
    rows = [(i, t, "x", i, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, start long, row_key int")
