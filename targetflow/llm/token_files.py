"""Token ids on disk: raw little-endian shards with a minimal perfect hash index over their keys.

``write_token_files`` sorts documents by key, encodes them and writes, per shard,

* ``<shard>.ids``: the ids of its documents behind one another, as unsigned 16-bit integers where
  the vocabulary allows it, else 32-bit, ready for ``numpy.memmap``;
* ``<shard>.idx``: a numpy archive that maps each key to its records in constant time.

The index stores no keys to search through. A minimal perfect hash function gives each of the n
distinct keys its own slot from 0 to n - 1; the slot holds a fingerprint, which tells a stored key
from a foreign one (a foreign key passes with probability 2**-32), and the key's first record.

``read_token_files`` reads whole shards back on Spark; ``TokenFiles`` fetches single documents.
Folders may be on any file system pyarrow can open (``hdfs://``, ``s3://``, ``file:/`` or a path).
"""

from __future__ import annotations

import io
import json
import posixpath
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.llm.byte_bpe import load
from targetflow.llm.words import mix

_U64 = np.uint64
MANIFEST = "manifest.json"
MANIFEST_SCHEMA = "shard string, position int, documents long, tokens long, first_key long, width int"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Ids gathered in memory before a task writes them or hands them on.
BATCH_IDS = 1 << 20


class PerfectHash:
    """Minimal perfect hash function over distinct 64-bit keys.

    Level by level, every remaining key is hashed to one of as many bits as keys remain; keys
    alone on their bit settle there, the others go on to the next level with another seed. A key's
    slot is the number of set bits before its own, so n keys fill the slots 0 to n - 1.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._starts = np.cumsum(sizes) - sizes
        self._before = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1, dtype=_U64))) % _U64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, rest = [], keys
        while len(rest):
            size = max(len(rest), 2)
            at = cls._place(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            rest = rest[~alone[at]]
        sizes = np.array([len(x) for x in levels], dtype=np.int64)
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that were not indexed."""
        found = np.full(len(keys), -1, dtype=np.int64)
        rest = np.arange(len(keys))
        for level, (size, start) in enumerate(zip(self.sizes, self._starts)):
            if not len(rest):
                break
            at = self._place(keys[rest], level, int(size)) + start
            here = self.bits[at]
            found[rest[here]] = self._before[at[here]]
            rest = rest[~here]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys * _U64(0xD6E8FEB86659FD93)) >> _U64(32)).astype(np.uint32)


class ShardIndex:
    """Keys, record bounds and hash index of one shard. Records are sorted by key, null keys first."""

    def __init__(self, nulls: int, starts: np.ndarray, hashing: PerfectHash, prints: np.ndarray,
                 firsts: np.ndarray, counts: np.ndarray, keys: np.ndarray):
        self.nulls, self.starts, self.hashing = nulls, starts, hashing
        self.prints, self.firsts, self.counts, self.keys = prints, firsts, counts, keys

    @classmethod
    def build(cls, keys: np.ndarray, nulls: int, lengths: np.ndarray) -> "ShardIndex":
        """``keys``: of the records after the ``nulls`` records without a key, ascending."""
        starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        distinct, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
        raw = distinct.view(_U64)
        hashing = PerfectHash.build(raw)
        slots = hashing.slots(raw)
        by_slot = np.empty(len(slots), dtype=np.int64)
        by_slot[slots] = np.arange(len(slots))
        return cls(nulls, starts, hashing, fingerprints(raw)[by_slot], firsts[by_slot] + nulls,
                   counts[by_slot], distinct)

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key (0 records if it is not in the shard)."""
        raw = np.asarray(keys, dtype=np.int64).view(_U64)
        slots = self.hashing.slots(raw)
        if not len(self.prints):
            return np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
        known = (slots >= 0) & (self.prints[slots] == fingerprints(raw))
        return self.firsts[slots], np.where(known, self.counts[slots], 0)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, nulls=self.nulls, starts=self.starts, sizes=self.hashing.sizes,
                 bits=np.packbits(self.hashing.bits), prints=self.prints, firsts=self.firsts,
                 counts=self.counts, keys=self.keys)
        return out.getvalue()

    @classmethod
    def parse(cls, data: bytes) -> "ShardIndex":
        with np.load(io.BytesIO(data)) as z:
            bits = np.unpackbits(z["bits"], count=int(z["sizes"].sum())).astype(bool)
            return cls(int(z["nulls"]), z["starts"], PerfectHash(z["sizes"], bits), z["prints"],
                       z["firsts"], z["counts"], z["keys"])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def _shard_writer(folder: str, tokenizer: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One shard per task. A repeated attempt puts the same bytes in the same place."""
        encoder, (store, root) = load(tokenizer), _open(folder)
        position = TaskContext.get().partitionId()
        name = f"part-{position:06d}"
        unfinished = posixpath.join(root, f"{name}.{uuid.uuid4().hex}.unfinished")
        keys, lengths, nulls, out = [], [], 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(unfinished)
            pending, held = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), end_id)
                if key.is_valid:
                    keys.append(key.as_py())
                else:
                    nulls += 1
                lengths.append(len(ids))
                pending.append(ids.astype(f"<u{width}"))
                held += len(ids)
                if held >= BATCH_IDS:
                    out.write(np.concatenate(pending).tobytes())
                    pending, held = [], 0
            if pending:
                out.write(np.concatenate(pending).tobytes())
        if out is None:
            return
        out.close()
        index = ShardIndex.build(np.array(keys, dtype=np.int64), nulls, np.array(lengths))
        with store.open_output_stream(unfinished + ".idx") as f:
            f.write(index.dump())
        store.move(unfinished + ".idx", posixpath.join(root, f"{name}.idx"))
        store.move(unfinished, posixpath.join(root, f"{name}.ids"))
        yield pa.RecordBatch.from_pydict({
            "shard": [name], "position": pa.array([position], pa.int32()), "documents": [len(lengths)],
            "tokens": [int(sum(lengths))], "first_key": pa.array([None if nulls else keys[0]], pa.int64()),
            "width": pa.array([width], pa.int32())})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> list[dict]:
    """Encode every text, append ``end_id``, and write shards in ascending key order to ``folder``.

    A null text counts as empty and so holds the end id alone. Null keys come first. Rows that
    share a key are ordered by a hash of their text, which also lets a key with very many rows
    spread over several shards; equal rows are all kept. An empty table writes no shard. Returns
    the manifest, one entry per shard in key order, which is also saved beside the shards.
    """
    top = max([end_id, *_vocabulary(tokenizer)])
    width = 2 if top < 1 << 16 else 4
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    shards = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_shard_writer(folder, tokenizer, end_id, width), MANIFEST_SCHEMA)
              .collect())
    manifest = [r.asDict() for r in sorted(shards, key=lambda r: r.position)]
    start = 0
    for entry in manifest:
        entry["start"] = start
        start += entry["tokens"]
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(posixpath.join(root, MANIFEST)) as f:
        f.write(json.dumps(manifest).encode())
    return manifest


def _vocabulary(tokenizer: str) -> list[int]:
    with open(tokenizer, encoding="utf-8") as f:
        spec = json.load(f)
    return [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]


def _shard_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                index = _read_index(store, root, entry["shard"])
                firsts, counts = index.records(index.keys)
                records = np.arange(index.nulls + int(counts.sum()))
                keys = np.zeros(len(records), dtype=np.int64)
                keys[index.nulls:] = np.repeat(index.keys, counts)
                # Where the index sends each key, record by record.
                places = np.repeat(firsts - (np.cumsum(counts) - counts), counts)
                records[index.nulls:] = places + np.arange(len(places))
                yield from _records(store, root, entry, index, records, keys)
    return read


def _records(store, root: str, entry: dict, index: ShardIndex, records: np.ndarray,
             keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    width, at = entry["width"], 0
    with store.open_input_file(posixpath.join(root, f"{entry['shard']}.ids")) as f:
        while at < len(records):
            lo = index.starts[records[at]]
            to = int(np.searchsorted(index.starts, lo + BATCH_IDS, side="right")) - 1
            to = min(max(to, at + 1), len(records))
            chosen = records[at:to]
            hi = index.starts[chosen[-1] + 1]
            ids = np.frombuffer(f.read_at(int(hi - lo) * width, int(lo) * width), f"<u{width}").astype("<u4")
            bounds = index.starts[chosen[0]:chosen[-1] + 2]
            payload = pa.Array.from_buffers(pa.binary(), len(chosen), [
                None, pa.py_buffer(((bounds - lo) * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[at:to], pa.int64(), mask=np.arange(at, to) < index.nulls),
                pa.array(bounds[:-1] + entry["start"], pa.int64()),
                pa.array(np.diff(bounds), pa.int64()), payload], ["doc_id", "start", "n_tokens", "ids"])
            at = to


def _read_index(store, root: str, shard: str) -> ShardIndex:
    with store.open_input_file(posixpath.join(root, f"{shard}.idx")) as f:
        return ShardIndex.parse(f.read())


def read_manifest(folder: str) -> list[dict]:
    store, root = _open(folder)
    with store.open_input_file(posixpath.join(root, MANIFEST)) as f:
        return json.loads(f.read())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens, ids (unsigned 32-bit, little-endian)."""
    manifest = read_manifest(folder)
    if not manifest:
        return spark.createDataFrame([], READ_SCHEMA)
    rows = [(e["shard"], e["width"], e["start"]) for e in manifest]
    shards = spark.createDataFrame(rows, "shard string, width int, start long")
    return shards.repartition(len(rows)).mapInArrow(_shard_reader(folder), READ_SCHEMA)


class TokenFiles:
    """Keyed access to single documents of a folder, without Spark."""

    def __init__(self, folder: str):
        self._store, self._root = _open(folder)
        self._manifest = read_manifest(folder)
        least = np.iinfo(np.int64).min
        self._firsts = [least if e["first_key"] is None else e["first_key"] for e in self._manifest]
        self._indexes: dict[str, ShardIndex] = {}

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this key (none if the key is unknown)."""
        found, i = [], bisect_right(self._firsts, key) - 1
        while i >= 0:
            entry = self._manifest[i]
            name = entry["shard"]
            if name not in self._indexes:
                self._indexes[name] = _read_index(self._store, self._root, name)
            index = self._indexes[name]
            first, count = (int(x[0]) for x in index.records(np.array([key])))
            with self._store.open_input_file(posixpath.join(self._root, f"{name}.ids")) as f:
                here = []
                for r in range(first, first + count):
                    lo, hi = int(index.starts[r]), int(index.starts[r + 1])
                    raw = f.read_at((hi - lo) * entry["width"], lo * entry["width"])
                    here.append(np.frombuffer(raw, f"<u{entry['width']}").astype(np.uint32))
            found = here + found
            if self._firsts[i] != key:  # only then can an earlier shard not hold it
                break
            i -= 1
        return found
