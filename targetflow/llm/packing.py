"""Packing of tokenised documents into sequences of fixed length by a grouping genetic algorithm.

A packing is a set of bins (sequences), and what makes one good is its well-filled bins, so these
are what the algorithm hands on: crossover puts whole well-filled bins of one packing into another,
removes the bins that hold the same documents, and best-fits the documents displaced by that.

Documents are dealt into blocks of a few thousand. Several islands, each a task of its own, evolve
packings of the same block; between epochs every island receives the best packing of its neighbour.
Blocks are independent, so the work grows with the number of documents and no task sees more than
one block. The search gathers a block's free room in few bins; the emptiest bin of every block is
then opened, and the documents of these are packed together in the same way.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.llm.byte_bpe import load
from targetflow.session import ensure_checkpoint_dir

BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 16
# Share of a packing's bins, the fullest, from which crossover draws.
GOOD_SHARE = 0.5
# How often the emptiest bins of all blocks are packed together at most.
LEVELS = 8
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
STATE_SCHEMA = "block long, island int, item long, length long, bin int, bins int"

Bins = list[list[int]]


def cut_into_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts and checksums of the pieces to pack: doc_id, piece, start, length, ids_crc32.

    A document is its ids followed by ``end_id`` (a null text has the end id alone). Only documents
    longer than ``size`` are cut: into pieces of ``size``, the first of which takes what is left over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), end_id).astype("<u4")
                lo, hi = 0, len(ids) % size or min(size, len(ids))
                for piece in range(ceil(len(ids) / size)):
                    out.append((key, piece, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes())))
                    lo, hi = hi, hi + size
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(id_col, text_col).mapInArrow(run, PIECE_SCHEMA)


def best_fit(items: list[int], lengths: list[int], size: int, bins: Bins) -> Bins:
    """Put each item into the fullest bin that still has room for it, or into a new one."""
    room: dict[int, list[int]] = {}
    mask = 0  # bit r is set while some bin has room r
    for b, members in enumerate(bins):
        left = size - sum(lengths[i] for i in members)
        room.setdefault(left, []).append(b)
        mask |= 1 << left
    for item in items:
        need = lengths[item]
        fitting = mask >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
            bins[b].append(item)
        else:
            left, b = size, len(bins)
            bins.append([item])
        room.setdefault(left - need, []).append(b)
        mask |= 1 << left - need
    return bins


def crossover(a: Bins, b: Bins, lengths: list[int], size: int, rng: random.Random) -> Bins:
    """Inject well-filled bins of ``b`` into ``a`` and best-fit the documents that displaces."""
    fullest = sorted(b, key=lambda m: -sum(lengths[i] for i in m))[:max(1, int(len(b) * GOOD_SHARE))]
    injected = rng.sample(fullest, max(1, len(fullest) // 2))
    present = {i for members in injected for i in members}
    kept, displaced = [list(m) for m in injected], []
    for members in a:
        if present.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [i for i in members if i not in present]
    # The emptiest bins are opened too, so their documents can find better places.
    kept.sort(key=lambda m: sum(lengths[i] for i in m))
    opened = max(1, len(kept) // 50)
    displaced += [i for members in kept[:opened] for i in members]
    return best_fit(sorted(displaced, key=lambda i: -lengths[i]), lengths, size, kept[opened:])


def evolve(lengths: list[int], size: int, elites: list[Bins], seed: int) -> Bins:
    """The packing with the fewest bins found, and of these the one with its free room in the fewest.

    The search ends early only once all bins but one are full, as no packing is better.
    """
    full, last = divmod(sum(lengths), size)
    perfect, rng = (full + (last > 0), -full * size ** 2 - last ** 2), random.Random(seed)

    def cost(bins: Bins) -> tuple[int, int]:
        return len(bins), -sum(sum(lengths[i] for i in m) ** 2 for m in bins)

    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [e for e in elites if e] or [best_fit(order, lengths, size, [])]
    while len(population) < POPULATION:
        noisy = sorted(order, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.2))
        population.append(best_fit(noisy, lengths, size, []))
    population.sort(key=cost)
    for _ in range(GENERATIONS):
        if cost(population[0]) == perfect:
            break
        a, b = rng.sample(population, 2)
        population.append(crossover(a, b, lengths, size, rng))
        population = sorted(population, key=cost)[:POPULATION]
    return population[0]


def _bins(numbers: np.ndarray) -> Bins:
    """Member lists from the bin number of each item; no bins if any is missing."""
    if not len(numbers) or (numbers < 0).any():
        return []
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(size: int, epoch: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        elites = [_bins(rows["own"].to_numpy()), _bins(rows["guest"].to_numpy())]
        island = int(rows["island"].iloc[0])
        bins = evolve(rows["length"].tolist(), size, elites, seed=epoch * 1000 + island)
        numbers = np.empty(len(rows), dtype=np.int32)
        for b, members in enumerate(bins):
            numbers[members] = b
        return rows[["block", "island", "item", "length"]].assign(bin=numbers, bins=len(bins))
    return run


def pack(pieces: DataFrame, size: int = 1024, block: int = BLOCK) -> DataFrame:
    """Place pieces (columns of ``cut_into_pieces``) in sequences: adds sequence_id and offset.

    Every sequence holds at most ``size`` tokens, its pieces behind one another from offset 0.
    Full pieces have a sequence of their own; the others are packed. No piece is dropped: repeated
    rows and rows without a doc_id are packed like any other. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    # The row number must not change between the uses below, so it is written with the pieces.
    pieces = pieces.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    full = pieces.filter(F.col("length") >= size).withColumns({"sequence_id": F.col("item") * 2 + 1, "offset": F.lit(0).cast("long")})
    rest = pieces.filter(F.col("length") < size)
    packed = rest.join(_place(rest.select("item", "length"), size, block), "item").unionByName(full)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _place(items: DataFrame, size: int, block: int, level: int = 0) -> DataFrame:
    """item, sequence_id and offset of every item; ``level`` counts how often bins were opened before."""
    count = items.count()
    blocks = max(1, ceil(count / block))
    items = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    none = F.lit(-1)
    state = items.withColumns({"island": F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))), "own": none, "guest": none})
    for epoch in range(EPOCHS):
        if epoch:
            neighbour = F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island")
            guests = state.select("block", neighbour, "item", F.col("bin").alias("guest"))
            state = state.withColumnRenamed("bin", "own").join(guests, ["block", "island", "item"])
        state = state.groupBy("block", "island").applyInPandas(_epoch(size, epoch), STATE_SCHEMA).checkpoint()
    best = state.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best"))
    chosen = (state.join(best.select("block", F.col("best.island").alias("island")), ["block", "island"], "left_semi")
              .groupBy("block").applyInPandas(_offsets(blocks, level), "item long, length long, sequence_id long, offset long, opened boolean"))
    if blocks == 1 or level == LEVELS - 1:
        return chosen.select("item", "sequence_id", "offset")
    chosen = chosen.checkpoint()
    again = _place(chosen.filter("opened").select("item", "length"), size, block, level + 1)
    return chosen.filter("NOT opened").select("item", "sequence_id", "offset").unionByName(again)


def _offsets(blocks: int, level: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bin", "item"], ignore_index=True)
        offset = rows.groupby("bin")["length"].cumsum() - rows["length"]
        number = rows["bin"].astype("int64") * blocks + rows["block"]
        filled = rows.groupby("bin")["length"].sum()
        return pd.DataFrame({"item": rows["item"], "length": rows["length"], "sequence_id": (number * LEVELS + level) * 2,
                             "offset": offset, "opened": rows["bin"] == filled.idxmin()})
    return run
