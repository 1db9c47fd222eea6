"""Folds over array columns that keep every step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies an array. Long ones are folded in parts, so each copy is short.
PART = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parts(items: Column, size: int = PART) -> Column:
    """The array cut into arrays of ``size``."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.slice(items, start, size))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The results of ``step(result so far, item)`` after every item; they are of SQL type ``kind``."""
    def extend(done: Column, item: Column) -> Column:
        return F.concat(done, F.array(step(F.element_at(done, -1), item).cast(kind)))

    def add(done: Column, part: Column) -> Column:
        last = F.array(F.element_at(F.element_at(done, -1), -1))
        return F.concat(done, F.array(F.aggregate(part, last.cast(f"array<{kind}>"), extend)))
    start = F.array(F.array(first.cast(kind))).cast(f"array<array<{kind}>>")
    # Each part begins with the last result of the one before.
    return F.flatten(F.transform(F.aggregate(parts(items), start, add), lambda part: F.slice(part, F.lit(2), F.size(part))))
