"""Sorted arrays of 64-bit keys in the shared folder, memory-mapped by the tasks that look keys up.

Keys are spread evenly by hashing beforehand; each shard holds one range of
them, so shards follow each other in order and none grows with a frequent key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "shard int, keys binary, counts binary"
# Keys gathered in a task before they are summed and sent on.
_GATHER = 1 << 20


def mounted(path: str) -> str:
    """The file-system path of a shared folder; it must be mounted on every machine."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{path} can't be memory-mapped: spark.checkpoint.dir must name a mounted folder")
    return parts.path


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones, in 64 bits."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)


def packed(parts: Iterable[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Count keys that arrive in pieces and emit them shard by shard, as few compact rows."""
    held: list[np.ndarray] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= _GATHER:
            yield from _rows(np.concatenate(held), shards)
            held = []
    if held:
        yield from _rows(np.concatenate(held), shards)


def _edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range starts and ends in sorted keys."""
    lows = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, lows), [len(keys)]])


def _rows(keys: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    keys, counts = summed(keys, np.ones(len(keys), np.uint32))
    edges = _edges(keys, shards)
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[shard], edges[shard + 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([keys[own].tobytes()]), pa.array([counts[own].astype(np.uint32).tobytes()])],
            ["shard", "keys", "counts"])


def unpacked(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard number, keys and summed counts of one shard's rows."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
    return table.column("shard")[0].as_py(), *summed(keys, counts)


def save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one shard's array; a task that runs twice leaves the same file."""
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{name}-{shard:07d}.npy"
    draft = f"{target}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, values)
    os.replace(draft, target)


@lru_cache(maxsize=4096)
def load(folder: str, name: str, shard: int) -> np.ndarray:
    """Map one shard's array into memory. A missing file is an error: the folder isn't mounted on this machine."""
    return np.load(f"{folder}/{name}-{shard:07d}.npy", mmap_mode="r")


def find(folder: str, name: str, shards: int, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Look sorted keys up: for each shard that holds any, the keys' slice, which are there and their places."""
    edges = _edges(keys, shards)
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[shard], edges[shard + 1])
        stored = load(folder, name, shard)
        at = np.searchsorted(stored, keys[own])
        there = at < len(stored)
        there[there] = stored[at[there]] == keys[own][there]
        if there.any():
            yield shard, own, there, at


def by_shard(rows: DataFrame, shards: int, merge, schema: str) -> DataFrame:
    """Apply a function to all rows of each shard, and to a row without keys for shards that have none."""
    none = F.lit(b"")
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), none.alias("keys"), none.alias("counts"))
    return rows.unionByName(every, allowMissingColumns=True).groupBy("shard").applyInArrow(merge, schema)
