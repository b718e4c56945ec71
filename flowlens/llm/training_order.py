"""Write tokenised documents as fixed-stride shards in a shuffled training order.

Documents are packed into sequences of equal length. A keyed Feistel
permutation gives every sequence a slot of its own in the global order without
sorting or remembering anything; a shard file holds one range of slots, so a
reader seeks to any slot and goes on from there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.frames import pieces, read_documents, scratch_path, stored, texts_of
from flowlens.llm.sorted_shards import mounted
from flowlens.llm.tokens import RANK_FILE, encode_text, read_ranks
from flowlens.llm.words import mixed

LENGTH = 1024
SHARD_SLOTS = 4096
# Ends every document and fills the last sequence of each task; free in the 50,256-token vocabularies.
END = 50256
_WIDTH = np.dtype("<u2")
_ROUNDS = 4


def slots_of(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Permute 0 to ``count`` - 1: the slot of each number, by a Feistel network over the next power of four.

    A result beyond ``count`` is permuted again until it falls inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


@dataclass(frozen=True)
class TrainingOrder:
    """Where shards lie and how to read them."""

    folder: str
    count: int
    length: int = LENGTH
    shard_slots: int = SHARD_SLOTS

    def read(self, slot: int = 0) -> Iterator[np.ndarray]:
        """Token ids of all sequences from a slot on, in training order."""
        stride = self.length * _WIDTH.itemsize
        while slot < self.count:
            with open(f"{self.folder}/{slot // self.shard_slots:07d}.bin", "rb") as file:
                file.seek(slot % self.shard_slots * stride)
                while chunk := file.read(stride):
                    yield np.frombuffer(chunk, _WIDTH)
                    slot += 1


def packed_sequences(docs: DataFrame, ranks: bytes, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Pack the tokens of each task's documents into sequences: ``part``, ``number`` in it and ``ids``.

    Every document, also an empty or NULL one, is followed by ``END``.
    """
    def pack(batches):
        held, number = [], 0
        part = TaskContext.get().partitionId()

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            data, n = ids.tobytes(), len(ids) // length
            step = length * _WIDTH.itemsize
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), pa.array(range(number, number + n), pa.int64()),
                 pa.array([data[i * step:(i + 1) * step] for i in range(n)], pa.binary())], ["part", "number", "ids"])

        for piece in pieces(batches, text):
            for value in texts_of(piece, text).to_pylist():
                held += encode_text(ranks, value)
                held.append(END)
            whole = len(held) // length * length
            yield rows(np.array(held[:whole], _WIDTH))
            number, held = number + whole // length, held[whole:]
        if held:
            yield rows(np.array(held + [END] * (length - len(held)), _WIDTH))

    return docs.select(text).mapInArrow(pack, "part int, number long, ids binary")


def sent_by_shard(slot: np.ndarray, ids: pa.Array, shard_slots: int) -> pa.RecordBatch:
    """One compressed row per shard with all sequences that go there, as they take most of the shuffle's disk space."""
    codec = pa.Codec("zstd")
    by_slot = np.argsort(slot)
    slot, ids = slot[by_slot], ids.take(pa.array(by_slot)).to_pylist()
    shards, starts = np.unique(slot // shard_slots, return_index=True)
    runs = list(zip(starts, np.append(starts[1:], len(slot))))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards.astype(np.int32)), pa.array([slot[i:j].tobytes() for i, j in runs], pa.binary()),
         pa.array([codec.compress(b"".join(ids[i:j]), asbytes=True) for i, j in runs], pa.binary())], ["shard", "slots", "ids"])


def write_in_training_order(docs: DataFrame, ranks: bytes, key: int, text: str = "text", length: int = LENGTH,
                            shard_slots: int = SHARD_SLOTS) -> tuple[TrainingOrder, DataFrame]:
    """Write all sequences to shards and list them: ``slot``, ``shard``, ``offset`` in bytes and ``n_tokens``.

    Another ``key`` gives another order of the same sequences. An empty table
    writes nothing. Repeated rows are written as often as they occur. The
    shared folder must be mounted on every machine.
    """
    spark = docs.sparkSession
    sequences = stored(packed_sequences(docs, ranks, text, length), "sequences", compression="zstd")
    sizes = {r.part: r.n for r in sequences.groupBy("part").agg(F.count("*").alias("n")).collect()}
    parts = sorted(sizes)
    starts = dict(zip(parts, np.cumsum([0, *(sizes[p] for p in parts)]).tolist()))
    order = TrainingOrder(mounted(scratch_path(spark, "training-order")), sum(sizes.values()), length, shard_slots)
    sent = spark.sparkContext.broadcast(starts)
    stride = length * _WIDTH.itemsize

    def place(batches):
        for batch in batches:
            first = np.array([sent.value[p] for p in batch.column(0).to_pylist()], np.int64)
            slot = slots_of(first + batch.column(1).to_numpy(), order.count, key)
            yield sent_by_shard(slot, batch.column(2), shard_slots)

    def write(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        slots = [np.frombuffer(x, np.int64) for x in table.column("slots").to_pylist()]
        ids = [np.frombuffer(codec.decompress(x, len(s) * stride, asbytes=True), _WIDTH).reshape(-1, length)
               for x, s in zip(table.column("ids").to_pylist(), slots)]
        slot = np.concatenate(slots)
        by_slot = np.argsort(slot)
        shard = table.column("shard")[0].as_py()
        os.makedirs(order.folder, exist_ok=True)
        draft = f"{order.folder}/{uuid.uuid4().hex}"
        with open(draft, "wb") as file:
            file.write(np.concatenate(ids)[by_slot].tobytes())
        os.replace(draft, f"{order.folder}/{shard:07d}.bin")
        return pa.table({"slot": slot[by_slot], "shard": np.full(len(slot), shard, np.int32)})

    placed = sequences.select("part", "number", "ids").mapInArrow(place, "shard int, slots binary, ids binary")
    written = placed.groupBy("shard").applyInArrow(write, "slot long, shard int")
    return order, stored(written, "slots").select(
        "slot", "shard", (F.col("slot") % shard_slots * stride).alias("offset"), F.lit(length).alias("n_tokens"))


def shuffled_training_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents, write them in training order and list every sequence's place."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return write_in_training_order(read_documents(spark, data_dir, "text"), ranks, key=1)[1]
