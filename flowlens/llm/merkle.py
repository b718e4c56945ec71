"""Merkle manifest of a table: one digest for everything, and a proof for each row that it belongs to it.

The rows of each group are the leaves of a tree in which every few neighbours
share a parent; the groups' roots are the leaves of a last tree. Nodes are
labelled by their place. An upward sweep reads them in label order, so that all
digests sent to a parent arrive together (time-forward processing); Spark's
sorted shuffle is the priority queue that holds the messages on disk. One task
handles a small subtree at a time and sends its digest on to the next sweep. A
sweep back from the root brings every subtree the rest of its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowlens.llm.frames import looked_up, stored

FAN = 3
# Levels of a tree that one task folds at a time, and the leaves below them.
HEIGHT = 6
WIDTH = FAN ** HEIGHT

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its UTF-8 length, a colon and its text; NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a digest leads to by a proof; equal to the manifest's root if neither was changed."""
    return F.aggregate(proof, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _subtree() -> Column:
    """Number of the subtree that a node belongs to."""
    return F.expr(f"at div {WIDTH}")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The digests of a subtree level by level; the whole tree has ``size`` nodes at the lowest."""
    levels = [digests]
    while size > 1 and len(levels) <= HEIGHT:
        below, size = levels[-1], -(-size // FAN)
        levels.append([hashlib.sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return levels


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows in label order into subtrees; each starts with its only row that is marked ``first``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(batch.schema.get_field_index("first")).to_numpy(zero_copy_only=False)).tolist()
        edges = [0, *starts, batch.num_rows]
        for number, (start, end) in enumerate(zip(edges, edges[1:])):
            if number and held:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _in_label_order(nodes: DataFrame) -> DataFrame:
    """Bring the nodes of each subtree together, in order of their places."""
    return nodes.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "at")


def _folded_up(nodes: DataFrame) -> DataFrame:
    """The roots of all subtrees, as the nodes of the next sweep."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _subtrees(batches):
            size = part["size"][0].as_py()
            levels = _levels(part["digest"].to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [part["tree"].chunk(0)[:1], pa.array([part["subtree"][0].as_py()], pa.int64()),
                 pa.array([-(-size // FAN ** (len(levels) - 1))], pa.int64()), pa.array(levels[-1])], ["tree", "at", "size", "digest"])

    own = nodes.select("tree", "at", "size", "digest", _subtree().alias("subtree"),
                       (F.col("at") % WIDTH == 0).alias("first"))
    return _in_label_order(own).mapInArrow(run, "tree string, at long, size long, digest string")


def _sent_down(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Nodes with the messages to their subtrees, whose proofs are completed for each node."""
    kept_names = nodes.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _subtrees(batches):
            message, own = part.slice(0, 1), part.slice(1).combine_chunks()
            upper = message["proof"][0].as_py()
            levels = _levels(own["digest"].to_pylist(), own["size"][0].as_py())
            before, after = [], []
            for leaf in range(own.num_rows):
                at = leaf
                for level in levels[:-1]:
                    run_start = at - at % FAN
                    before.append("".join(level[run_start:at]))
                    after.append("".join(level[at + 1:run_start + FAN]))
                    at //= FAN
                before += [step["before"] for step in upper]
                after += [step["after"] for step in upper]
            ends = np.arange(own.num_rows + 1, dtype=np.int32) * (len(levels) - 1 + len(upper))
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            same = [pa.array([message[c][0].as_py()] * own.num_rows, pa.string()) for c in ("subroot", "root")]
            kept = [own[c].chunk(0) for c in kept_names]
            yield pa.RecordBatch.from_arrays([*kept, *same, pa.ListArray.from_arrays(ends, steps)], schema.names)

    schema = StructType([*nodes.schema.fields, StructField("subroot", StringType()), StructField("root", StringType()), messages.schema["proof"]])
    rows = nodes.withColumns({"subtree": _subtree(), "first": F.lit(False)})
    sent = messages.select("tree", F.col("at").alias("subtree"), F.lit(-1).cast("long").alias("at"), F.lit(True).alias("first"),
                           "subroot", "root", "proof")
    return _in_label_order(rows.unionByName(sent, allowMissingColumns=True)).mapInArrow(run, schema)


def _proven(nodes: DataFrame, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the nodes; ``at_top`` gives them for the roots of the trees."""
    above = stored(_folded_up(nodes), "subtrees")
    done = above.where("size > 1").isEmpty()
    messages = (at_top(above) if done else _proven(above, at_top)).select("tree", "at", "subroot", "root", "proof")
    return _sent_down(nodes, stored(messages, "proofs"))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree in order (``at``, from 0) and add their count as ``size``.

    Sorted ranges are numbered apart and then shifted by the sizes of the ranges before them.
    """
    # Stored first, as Spark reads the rows once more to choose the ranges.
    ranges = stored(nodes, "digests").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "leaves")
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    counts = ranges.groupBy("tree", "range").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shifts = stored(counts.select("tree", "range", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("start")).alias("shift")), "ranges")
    return looked_up(ranges, shifts, ["tree", "range"], F.col("at")).withColumn("at", F.col("at") + F.col("shift")).drop("range", "shift")


def manifest(rows: DataFrame, column: str, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add a struct column with ``subroot``, ``root`` and ``proof`` to rows with a digest each.

    The rows of a group, in ascending ``order`` (NULL first, equal ones by
    digest), are the leaves of a tree. While several nodes remain, every
    ``FAN`` neighbours, the last ones fewer, get a parent: the SHA-256 of their
    digests. What remains is the ``subroot``. The subroots, in order of their
    groups (NULL first), lead to the ``root`` likewise. ``proof`` holds the
    digests ``before`` and ``after`` the row's own node at each level up to the
    root. All rows and other columns stay, repeated rows included; select few
    columns, as all are shuffled. An empty table gives no rows.
    """
    # A mark before the group's name tells a NULL from an empty name and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest")),
                     "key", "digest")

    def above_groups(subroots: DataFrame) -> DataFrame:
        tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
        found = _proven(stored(tops, "subroots"), lambda root: root.withColumns({
            "subroot": F.lit(""), "root": F.col("digest"), "proof": F.array().cast(_PROOF)}))
        return found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "proof")

    found = _proven(stored(leaves, "placed-leaves"), above_groups)
    return found.select("row.*", F.struct("subroot", "root", "proof").alias(column))
