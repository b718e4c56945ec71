"""Find benchmark passages in documents by winnowed fingerprints.

Both sides keep the smallest hash of five-word runs in every window of six such
runs. Any ten consecutive words that they share fill one window, so they share
its fingerprint; each shared fingerprint is then extended word by word to the
span around it. Nothing of the documents is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from flowlens.llm.frames import free_name, read_documents, texts_of, with_text_column
from flowlens.llm.words import PLAIN, Words, shingles_of, words_of

# Characters of benchmark text in one block; the driver and every task hold one block's index.
BLOCK_CHARS = 8_000_000
GRAM = 5
# Pairs of document and benchmark positions compared in one step.
_PAIRS = 1 << 20


def winnowed(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text: the last of the smallest gram hashes in every run of ``window`` grams.

    Returns hashes and the position of their first word. Texts with fewer
    grams than ``window`` have no fingerprints.
    """
    hashes, at = shingles_of(words, gram)
    n = len(hashes) - window + 1
    if n <= 0:
        return hashes[:0], at[:0]
    best, where = hashes[:n].copy(), np.arange(n)
    for k in range(1, window):
        later = hashes[k:n + k]
        better = later <= best
        best[better] = later[better]
        where[better] = np.flatnonzero(better) + k
    whole = at[window - 1:] - at[:n] == window - 1
    owners = words.owners
    whole &= owners[at[window - 1:]] == owners[at[:n]]
    chosen = np.unique(where[whole])
    return hashes[chosen], at[chosen]


@dataclass
class BenchmarkIndex:
    """Word hashes of benchmark items with their fingerprints in sorted order."""

    window: int
    names: list[tuple[str, ...]]
    words: np.ndarray
    first: np.ndarray
    prints: np.ndarray
    print_at: np.ndarray
    # Items shorter than the window, by their length: sorted hashes of the whole item, and the item.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(rows: list[tuple[str | None, str | None]], window: int) -> BenchmarkIndex:
    """Index (item id, text) rows. Items with the same words are held once, with all their ids."""
    words = words_of(pa.array([text or "" for _, text in rows], pa.string()), PLAIN)
    names: dict[bytes, set[str]] = {}
    for row, (name, _) in enumerate(rows):
        key = words.hashes[words.first[row]:words.first[row + 1]].tobytes()
        if key:
            names.setdefault(key, set()).update([] if name is None else [name])
    hashes = [np.frombuffer(key, np.uint64) for key in names]
    first = np.cumsum([0, *map(len, hashes)])
    items = Words(np.concatenate([np.empty(0, np.uint64), *hashes]), first, first[:0], first[:0])
    prints, print_at = winnowed(items, GRAM, window - GRAM + 1)
    order = np.argsort(prints, kind="stable")
    short = {}
    for size in sorted({len(h) for h in hashes if len(h) < window}):
        grams, at = shingles_of(items, size)
        owner = items.owners[at]
        alone = items.counts[owner] == size
        by = np.argsort(grams[alone])
        short[size] = (grams[alone][by], owner[alone][by])
    return BenchmarkIndex(window, [tuple(sorted(v)) for v in names.values()], items.hashes, first,
                          prints[order], print_at[order], short)


def _fingerprint_hits(words: Words, index: BenchmarkIndex):
    """Yield shared spans of at least a window: first words, ends, and the item of each."""
    prints, at = winnowed(words, GRAM, index.window - GRAM + 1)
    low = np.searchsorted(index.prints, prints)
    many = np.searchsorted(index.prints, prints, side="right") - low
    found = np.flatnonzero(many)
    total = np.cumsum(many[found])
    doc_end = np.repeat(words.first[1:], words.counts)
    doc_start = np.repeat(words.first[:-1], words.counts)
    item_of = np.repeat(np.arange(len(index.names)), np.diff(index.first))
    start = 0
    while start < len(found):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + _PAIRS, side="right")))
        own = found[start:stop]
        copies = many[own]
        place = np.repeat(at[own], copies)
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        other = index.print_at[np.repeat(low[own], copies) + within]
        item = item_of[other]
        left, right = np.zeros(len(place), np.int64), np.full(len(place), GRAM)
        reach = index.window - GRAM
        for side, step in ((left, -1), (right, 1)):
            live = np.arange(len(place))
            for k in range(reach):
                offset = -(k + 1) if step < 0 else GRAM + k
                p, q, i = place[live] + offset, other[live] + offset, item[live]
                ok = (p >= doc_start[place[live]]) & (p < doc_end[place[live]]) & (q >= index.first[i]) & (q < index.first[i + 1])
                live, p, q = live[ok], p[ok], q[ok]
                live = live[words.hashes[p] == index.words[q]]
                side[live] += 1
        hit = left + right >= index.window
        yield (place - left)[hit], (place + right)[hit], item[hit]
        start = stop


def _short_hits(words: Words, index: BenchmarkIndex):
    """Yield the places where the words of a whole short item stand."""
    for size, (grams, items) in index.short.items():
        hashes, at = shingles_of(words, size)
        found = np.searchsorted(grams, hashes)
        found[found == len(grams)] = 0
        hit = grams[found] == hashes
        yield at[hit], at[hit] + size, items[found[hit]]


def _merged(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any span."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


RESULT = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    StructField("items", ArrayType(StringType())),
])


def find_shared(texts: pa.Array, index: BenchmarkIndex) -> list[tuple[int, list[dict], list[str]]]:
    """For each text its number of words, the merged word spans shared with items, and these items' ids."""
    words = words_of(texts, PLAIN)
    hits = [*_fingerprint_hits(words, index), *_short_hits(words, index)]
    out = [(int(n), [], []) for n in words.counts]
    if not any(len(h[0]) for h in hits):
        return out
    starts, ends, items = (np.concatenate([h[k] for h in hits]) for k in range(3))
    owners = words.owners
    inside = _merged(starts, ends, len(words.hashes))
    opens, closes = inside.copy(), inside.copy()
    joined = inside[1:] & inside[:-1] & (owners[1:] == owners[:-1])
    opens[1:] &= ~joined
    closes[:-1] &= ~joined
    for a, b in zip(np.flatnonzero(opens).tolist(), (np.flatnonzero(closes) + 1).tolist()):
        base = int(words.first[owners[a]])
        out[owners[a]][1].append({"start": a - base, "end": b - base})
    for text, item in sorted(set(zip(owners[starts].tolist(), items.tolist()))):
        out[text][2].extend(index.names[item])
    return [(n, spans, sorted(set(names))) for n, spans, names in out]


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int):
    """Index the benchmark block by block, each of a bounded size."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = 1 + chars // BLOCK_CHARS
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block)
        yield index_items([tuple(row) for row in part.collect()], window)


def with_shared_passages(docs: DataFrame, benchmark: DataFrame, column: str, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Add a struct column telling which words of each document also stand in a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as
    a-z. A word is shared if it lies in ``window`` consecutive words of an item;
    an item of fewer words counts where it stands whole. ``spans`` holds the
    shared word ranges (end exclusive, merged where they touch), ``items`` the distinct ids of
    the items found, sorted as text; items without an id add spans only. NULL
    and empty texts have no words, on both sides. An empty benchmark finds nothing.

    The benchmark is taken in blocks of at most ``BLOCK_CHARS`` characters (and one item),
    each sent to all tasks; beyond one block the documents pass through one
    step per block, which merges what the steps before have found.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    for number, index in enumerate(_blocks(benchmark, item_id, item_text, window)):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        before = column if number else None
        into = free_name(docs, column)
        docs = with_text_column(docs, into, RESULT, text, _step(sent, text, before))
        if before:
            docs = docs.drop(before).withColumnRenamed(into, column)
    return docs


def _step(sent, text: str, before: str | None):
    def prepare():
        index = sent.value
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                          ("items", pa.list_(pa.string()))])

        def compute(batch: pa.RecordBatch) -> pa.Array:
            found = find_shared(texts_of(batch, text), index)
            if before:
                known = batch.column(batch.schema.get_field_index(before)).to_pylist()
                found = [(n, _joined(spans + k["spans"]), sorted({*items, *k["items"]}))
                         for (n, spans, items), k in zip(found, known)]
            return pa.array([{"n_words": n, "spans": s, "items": i} for n, s, i in found], kind)
        return compute
    return prepare


def _joined(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and in which items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = with_shared_passages(read_documents(spark, data_dir, "doc_id", "text"), benchmark, "shared")
    hit = F.aggregate("shared.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "shared.n_words", hit.alias("n_hit"), F.size("shared.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("shared.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "shared.spans")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark; all their columns stay."""
    name = free_name(docs, "shared")
    return with_shared_passages(docs, benchmark, name).where(F.size(f"{name}.spans") == 0).drop(name)
