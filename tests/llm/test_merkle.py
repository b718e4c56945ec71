"""Manifests compared with trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flowlens.llm import merkle as M

SCHEMA = "doc_id long, source string, text string, root string, At int"


def joined(digests):
    return sha256("".join(digests).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests and, per leaf, the sibling digests from below."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 3
            proofs[leaf] += level[start:place] + level[place + 1:start + 3]
            at[leaf] = place // 3
        level = [joined(level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def leaf_of(row):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])


def brute_force(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for source in order:
        mine = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        inner[source] = mine, *tree([leaf_of(r) for r in mine])
    root, outer = tree([inner[s][1] for s in order])
    return sorted((str(row[0]), leaf_of(row), inner[s][1], root, joined(proof + outer[n]))
                  for n, s in enumerate(order) for row, proof in zip(inner[s][0], inner[s][2]))


def found(table):
    own = table.withColumn("leaf", M.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return M.manifest(own, "m"), own.columns


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1, 1], [2, 1], [3000, 27, 28, 4, 1, 730, 9]])
def test_manifest_matches_brute_force(spark, sizes):
    """Sources of many sizes, one of them NULL and one empty, in rows of mixed order."""
    names = [None, "", "é", "z", "=", "src10", "src9"]
    rows = [(i * 7919 % 10007, names[s], f"text {i}\n" if i % 5 else None, "x", i) for s, n in enumerate(sizes) for i in range(n)]
    if len(sizes) > 4:
        rows += [rows[5], rows[5], (None, "z", "no id", None, None), (None, "z", "", None, None), (rows[8][0], rows[8][1], "same id", "x", 1)]
    table, columns = found(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    assert table.columns == [*columns, "m"]
    got = table.select("doc_id", "leaf", "m.subroot", "m.root", M.proof_digest(F.col("m.proof")),
                       (M.folded(F.col("leaf"), F.col("m.proof")) == F.col("m.root")).alias("right")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == brute_force(rows) and all(r.right for r in got)


def test_changed_rows_do_not_fold_to_the_root(spark):
    """The change is made up for the test."""
    rows = [(i, "a" if i % 3 else "b", f"text {i}", None, i) for i in range(50)]
    table, _ = found(spark.createDataFrame(rows, SCHEMA))
    claimed = M.row_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 7, "text 8").otherwise(F.col("text")))
    wrong = table.where(M.folded(claimed, F.col("m.proof")) != F.col("m.root"))
    assert [r.doc_id for r in wrong.collect()] == [7]


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA))[0].count() == 0
