"""Group near-duplicate documents with DartMinHash signatures.

A document is a weighted set: its five-word runs with their counts. Every unit
of an element's weight is a region at which hashed darts arrive in order of
rank, the same darts in whichever document the region lies. Each signature
coordinate keeps its earliest dart, so two documents agree in a coordinate with
the probability of their weighted Jaccard similarity. Bands of coordinates are
joined for candidates, which are then compared exactly.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from flowlens.llm.components import connected
from flowlens.llm.frames import free_name, looked_up, pieces, read_documents, stored, texts_of, with_text_column
from flowlens.llm.words import PLAIN, mixed, numbered, shingles_of, words_of

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band with probability 6e-5.
BANDS, ROWS = 32, 6
LEADERS = 3
# Near copies from which their common text is taken, and how many common texts are sent to every task.
_SAMPLE, _SENT = 128, 256
# Darts expected per signature: all coordinates are hit in 98 of 100 documents, the others get more.
_DARTS = BANDS * ROWS * (math.log(BANDS * ROWS) + 4)
_UNHIT = np.uint64(2 ** 64 - 1)


def regions_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The unit-weight regions of each text: sorted keys, the text of each, and the number per text.

    The n-th occurrence of a word run is the n-th region of that element. A
    text of one to four words is a single run.
    """
    words = words_of(texts, PLAIN)
    hashes, at = shingles_of(words, SHINGLE)
    owner = words.owners[at]
    for size in range(1, SHINGLE):
        if (words.counts == size).any():
            short, place = shingles_of(words, size)
            alone = words.counts[words.owners[place]] == size
            hashes = np.concatenate([hashes, short[alone]])
            owner = np.concatenate([owner, words.owners[place[alone]]])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    nth = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    return mixed(hashes + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), owner, np.bincount(owner, minlength=len(texts))


def signatures(keys: np.ndarray, owner: np.ndarray, totals: np.ndarray, darts: float = _DARTS) -> np.ndarray:
    """Throw darts up to a rank that suits each text's weight; keep the earliest per coordinate.

    Returns one row per text. Coordinates hold the dart's rank above its
    identity; texts without regions stay unhit.
    """
    size = BANDS * ROWS
    out = np.full(len(totals) * size, _UNHIT)
    limit = darts / np.maximum(totals, 1)
    live, rank, thrown = np.arange(len(keys)), np.zeros(len(keys)), 0
    while len(live):
        # Few regions left means light texts with many darts per region: throw several at once.
        step = 1 if len(live) > 4096 else 64
        number = np.arange(thrown + 1, thrown + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        dart = mixed(keys[live][:, None] + number)
        gaps = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        gaps[:, 0] += rank
        ranks = np.cumsum(gaps, axis=1)
        near = ranks <= limit[owner[live]][:, None]
        text = np.broadcast_to(owner[live][:, None], near.shape)[near]
        identity = mixed(dart[near] + np.uint64(1))
        place = text * size + ((identity >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        when = ranks[near].astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(out, place, when << np.uint64(32) | identity & np.uint64(0xFFFFFFFF))
        last = near[:, -1]
        live, rank, thrown = live[last], ranks[last, -1], thrown + step
    out = out.reshape(len(totals), size)
    again = np.flatnonzero((out == _UNHIT).any(axis=1) & (totals > 0))
    if len(again):
        mine = np.isin(owner, again)
        out[again] = signatures(keys[mine], np.searchsorted(again, owner[mine]), totals[again], darts * 2)
    return out


def bands_of(signature: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band of coordinates."""
    identity = (signature & np.uint64(0xFFFFFFFF)).reshape(len(signature), BANDS, ROWS)
    out = np.broadcast_to(numbered(BANDS, 7), identity.shape[:2]).copy()
    for row in range(ROWS):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + identity[:, :, row])
    return out.view(np.int64)


def sketches_of(signature: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, sixteen coordinates to a 64-bit number."""
    bits = (signature & np.uint64(15)).reshape(len(signature), -1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(bits, axis=2).view(np.int64)


def may_be_similar(left: Column, right: Column, least: float) -> Column:
    """Whether two sketches agree in as many coordinates as ``least`` lets expect, less 4.5 standard deviations."""
    size = BANDS * ROWS

    def differing(i: int) -> Column:
        x = left[i].bitwiseXOR(right[i])
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    most = size * (1 - least) * 15 / 16 + 4.5 * math.sqrt(size * least * (1 - least))
    return sum((differing(i) for i in range(1, size // 16)), differing(0)) <= most


SIGNED = StructType([StructField("copy", BinaryType()), StructField("weight", IntegerType()),
                     StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))])


def _sign(text: str):
    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            keys, owner, totals = regions_of(texts_of(batch, text))
            edges = np.append(0, np.cumsum(totals))
            digest = np.empty((len(totals), 2), np.uint64)
            for half in range(2):
                sums = np.append(np.uint64(0), np.cumsum(mixed(keys + np.uint64(half + 1)), dtype=np.uint64))
                digest[:, half] = sums[edges[1:]] - sums[edges[:-1]]
            signature = signatures(keys, owner, totals)
            bands, sketch = (pa.ListArray.from_arrays(np.arange(len(totals) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                             for x in (bands_of(signature), sketches_of(signature)))
            raw = digest.tobytes()
            return pa.StructArray.from_arrays(
                [pa.array([raw[i:i + 16] for i in range(0, len(raw), 16)], pa.binary()),
                 pa.array(totals.astype(np.int32)), bands, sketch], ["copy", "weight", "bands", "sketch"])
        return compute
    return prepare


def _similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of texts pair by pair; 1 where both have no words."""
    # A sorted key joins the pair's number and 44 bits of the region's hash.
    sides = [regions_of(side) for side in (left, right)]
    tagged = np.sort(np.concatenate([owner.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20)
                                     for keys, owner, _ in sides]))
    both = tagged[1:][tagged[1:] == tagged[:-1]] >> np.uint64(44)
    shared = np.bincount(both.astype(np.int64), minlength=len(left))
    union = sides[0][2] + sides[1][2] - shared
    return np.where(union > 0, shared / np.maximum(union, 1), 1.0)


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (``a``, ``b``) pairs whose texts reach a similarity, by exact comparison."""
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches):
        for batch in batches:
            for piece in pieces([batch], "text_a"):
                close = _similarity(texts_of(piece, "text_a"), texts_of(piece, "text_b")) >= least
                yield piece.select(["a", "b"]).filter(pa.array(close))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.select("a", "b").schema)


def _common(members: pa.Table) -> pa.Table:
    """The regions of several near copies, sorted, and how rare it is to change them.

    Regions that most copies have make up the common text. They hold the
    complement of the number of copies without them, so they are negative;
    others hold the number of copies with them.
    """
    keys, counts = np.unique(regions_of(pa.concat_arrays(members.column("text").chunks))[0], return_counts=True)
    times = np.where(counts > len(members) / 2, ~(len(members) - counts), counts).astype(np.int16)
    known = times != 1
    return pa.table({"anchor": members.column("anchor")[:1], "regions": pa.array([keys[known].tobytes()], pa.binary()),
                     "times": pa.array([times[known].tobytes()], pa.binary())})


def _changes():
    """Per text, the regions in which it differs from the common text, those that few copies change first."""
    def compute(batch: pa.RecordBatch) -> pa.Array:
        keys, _, totals = regions_of(texts_of(batch, "text"))
        common = (batch.column(batch.schema.get_field_index(name)).to_pylist() for name in ("regions", "times"))
        out = []
        for own, regions, times in zip(np.split(keys, np.cumsum(totals)[:-1]), *common):
            regions, times = np.frombuffer(regions, np.uint64), np.frombuffer(times, np.int16)
            lacking = (times < 0) & ~np.isin(regions, own)
            added = own[~np.isin(own, regions[times < 0])]
            at = np.minimum(np.searchsorted(regions, added), max(len(regions) - 1, 0))
            seen = np.where(regions[at] == added, times[at], 1) if len(regions) else np.ones(len(added), np.int16)
            changes = np.concatenate([added, regions[lacking]])
            order = np.lexsort((changes, np.concatenate([seen, ~times[lacking]])))
            out.append((changes[order] >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return pa.array(out, pa.list_(pa.int32()))
    return compute


def pairs_by_changes(members: DataFrame, leaders: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Candidate pairs (``one``, ``other``) of bucket members that changed enough of a common text alike.

    Near copies of one text share most regions, so these don't tell which of
    them are similar to each other; their changes against the common text do.
    Two texts differ in the changes that only one of them has. Let a member's
    ``surplus`` be its number of changes less ``(1 - least) / (1 + least)``
    times its weight: a pair is similar exactly if it shares at least half the
    sum of its surpluses. If that is not positive, both are similar to the
    member of least surplus. All other similar pairs share one of the first
    changes of both, before too few are left. This holds for any common text
    and any order of changes, so a sample of the members will do for these.
    """
    anchors = leaders.where("place = 1").select("bucket", F.col("one.group").alias("anchor"))
    own = stored(members.join(anchors, "bucket").select("anchor", "one", F.col("one.node").alias("id"))
                 .dropDuplicates(["anchor", "id"]), "anchored")
    any_order = Window.partitionBy("anchor").orderBy(F.xxhash64("id"), "id")
    sample = own.select("anchor", "id").withColumn("place", F.row_number().over(any_order)).where(F.col("place") <= _SAMPLE)
    common = stored(sample.join(texts, "id").select("anchor", "text").groupBy("anchor")
                    .applyInArrow(_common, "anchor long, regions binary, times binary"), "common-texts")
    compared = looked_up(own.join(texts, "id"), common, ["anchor"], F.col("id"), _SENT)
    changed = stored(with_text_column(compared, "changes", ArrayType(IntegerType()), "text", _changes).select(
        "anchor", "id", "one", "changes",
        (F.size("changes") - F.col("one.weight") * ((1 - least) / (1 + least)) - 1e-6).alias("surplus")), "changes")
    nearest = stored(changed.groupBy("anchor").agg(F.min("surplus").alias("low"), F.min_by("one", F.struct("surplus", "id")).alias("other")),
                     "nearest")
    placed = looked_up(changed, nearest, ["anchor"], F.col("id"))
    # Of any other pair, one member at least lies outside.
    outside = F.col("surplus") + F.col("low") > 0
    beyond = stored(placed.where(outside).groupBy("anchor").agg(F.min("surplus").alias("high")), "beyond")
    inner = looked_up(changed, beyond, ["anchor"], F.col("id")).where("high is not null")

    def first_changes(rows: DataFrame, bound: str, name: str) -> DataFrame:
        """The changes of which a similar pair shares one, if the other surplus is ``bound`` or more."""
        wanted = F.size("changes") - F.ceil((F.col("surplus") + F.col(bound)) / 2) + 1
        return rows.select("anchor", F.col("one").alias(name), (F.size("changes") - F.col("surplus") / 2).alias(f"{name}_last"),
                           (F.col("surplus") / 2).alias(f"{name}_half"),
                           F.posexplode(F.slice("changes", F.lit(1), F.greatest(wanted, F.lit(0)).cast("int"))).alias(f"{name}_at", "change"))

    alike = first_changes(placed.where(outside), "low", "one").join(first_changes(inner, "high", "other"), ["anchor", "change"])
    alike = alike.where("one_at <= one_last - other_half and other_at <= other_last - one_half")
    return placed.where(~outside).select("one", "other").union(alike.select("one", "other"))


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with ``class_id``, the smallest id in its group of near-duplicates.

    Documents whose five-word runs (A-Z read as a-z, punctuation ignored)
    have a weighted Jaccard similarity of at least ``similarity`` are linked;
    linked documents form a group. Documents without words, NULL texts
    included, are copies of each other. Rows sharing an id count as one
    document. Rows without an id take the class of their exact copies, or NULL.
    Other columns are ignored.

    Exact copies are reduced to one document first. Members of a band bucket
    are then compared with its ``LEADERS`` most central ones, and in buckets
    that still hold several groups with the next leaders, until a turn links
    nothing; so thousands of near copies fall into one group at a few
    comparisons each. At last those members of a bucket that are still in
    different groups are compared if they changed enough alike.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(with_text_column(own, "s", SIGNED, "text", _sign("text")).select("id", "s.*"), "signatures")
    copies = signed.groupBy("copy").agg(F.min("id").alias("node"))
    nodes = stored(signed.join(copies, "copy").drop("copy"), "copies")
    single = nodes.where((F.col("id") == F.col("node")) & (F.col("weight") > 0)).dropDuplicates(["node"])
    rows = single.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "bucket"), "buckets")
    texts = stored(own.join(stored(members.select(F.col("node").alias("id")).distinct(), "candidates"), "id", "left_semi")
                   .dropDuplicates(["id"]), "candidate-texts")
    # A member of many large buckets lies in the middle of its near copies and is similar to most of them.
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    members = stored(members.join(central, "node").join(single.select("node", "weight", "sketch"), "node"), "members")

    def compared(left: str, right: str, pairs: DataFrame) -> DataFrame:
        """The similar ones of candidate pairs in different groups."""
        a, b = F.col(left), F.col(right)
        close = pairs.where((a["group"] != b["group"]) & (a["weight"] >= similarity * b["weight"])
                            & (b["weight"] >= similarity * a["weight"])
                            & may_be_similar(a["sketch"], b["sketch"], similarity))
        names = close.select(F.greatest(a["node"], b["node"]).alias("a"), F.least(a["node"], b["node"]).alias("b"))
        # Few bytes, but much work for each pair: spread them whatever their size.
        spread = names.distinct().repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return stored(similar_pairs(spread, texts, similarity), "links")

    groups = None
    for turn in count():
        now = (members.withColumn("group", F.col("node")) if groups is None else
               members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
        one = now.select("bucket", "central", F.struct("node", "group", "weight", "sketch").alias("one"))
        spread = one.groupBy("bucket").agg(F.min("one.group").alias("low"), F.max("one.group").alias("high"))
        unsettled = one.join(spread.where("low < high").select("bucket"), "bucket", "left_semi")
        order = Window.partitionBy("bucket").orderBy(F.desc("central"), "one.node")
        leaders = unsettled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= (turn + 1) * LEADERS)
        new = leaders.where(F.col("place") > turn * LEADERS).select("bucket", F.col("one").alias("other"))
        links = compared("one", "other", unsettled.join(new, "bucket"))
        if groups is not None and links.isEmpty():
            break
        groups = connected(links if groups is None else links.union(groups.toDF("a", "b")))
    # All leaders so far were compared with every member of their bucket.
    leaders = stored(leaders, "leaders")
    done = leaders.select("bucket", F.col("one.node").alias("node"))
    rest = unsettled.withColumn("node", F.col("one.node")).join(done, ["bucket", "node"], "left_anti").select("bucket", "one")
    spread = rest.groupBy("bucket").agg(F.min("one.group").alias("low"), F.max("one.group").alias("high"))
    rest = stored(rest.join(spread.where("low < high").select("bucket"), "bucket", "left_semi"), "unsettled")
    links = compared("one", "other", pairs_by_changes(rest, leaders, texts, similarity))
    groups = connected(links.union(groups.toDF("a", "b")))
    return nodes.join(groups, "node", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group", "node").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the class of near-duplicates it belongs to."""
    return duplicate_classes(read_documents(spark, data_dir, "doc_id", "text"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of smaller id; all columns stay.

    Of rows that share an id all are kept or none; rows without an id are kept.
    """
    repeated = free_name(docs, "repeated")
    classes = duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias(repeated)).distinct()
    return docs.join(stored(classes, "repeated"), F.col("doc_id") == F.col(repeated), "left_anti")
