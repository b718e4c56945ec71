"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs into sorted arrays in the shared folder, a
range of hashed keys per shard. Scoring tasks map these arrays into memory, so
a task's own memory does not follow the model's size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from flowlens.llm import sorted_shards as shards
from flowlens.llm.frames import pieces, read_documents, scratch_path, texts_of, with_text_column
from flowlens.llm.words import SPACED_LOWER, words_of

# Hashes of the marks before the first and after the last word of a text.
BEGIN, END = np.uint64(1), np.uint64(2)
# Characters of text behind one shard; its pairs fit into a task's memory several times over.
SHARD_CHARS = 16_000_000


def scattered(x: np.ndarray) -> np.ndarray:
    """Spread numbers evenly over 64 bits; ``gathered`` turns them back."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gathered(x: np.ndarray) -> np.ndarray:
    for factor in (0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(32))


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with an end mark after each, the token before each, and where texts start and end."""
    words = words_of(texts, SPACED_LOWER)
    edges = words.first + np.arange(len(words.first))
    tokens = np.empty(edges[-1], np.uint64)
    marks = np.zeros(len(tokens), bool)
    marks[edges[1:] - 1] = True
    tokens[marks], tokens[~marks] = END, words.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[edges[:-1]] = BEGIN
    return tokens, before, edges


@dataclass(frozen=True)
class Model:
    """Where the counts lie and what holds for the whole corpus.

    ``starts`` numbers the words: the number of a word is its shard's start
    plus its place there. ``pair_discounts`` and ``word_discounts`` are
    subtracted from counts of 1, 2 and more.
    """

    folder: str
    shards: int
    starts: tuple[int, ...]
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    unseen_share: float


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3))


def _numbers(folder: str, count: int, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Word numbers of sorted hashes, -1 for unknown words."""
    out = np.full(len(hashes), -1)
    for shard, own, there, at in shards.find(folder, "words", count, hashes):
        out[own][there] = starts[shard] + at[there]
    return out


def _gather(text: str, keys_of, count: int):
    def run(batches):
        return shards.packed((keys_of(texts_of(piece, text)) for piece in pieces(batches, text)), count)
    return run


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and word pairs of all texts.

    Words stand between ASCII white space, A-Z read as a-z. NULL and empty
    texts are texts without words: an end mark after a begin mark. An empty
    table gives a model that knows no word. At most 2**32 different words.
    """
    spark = docs.sparkSession
    docs = docs.select(text)
    chars = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    count = 1 + chars // SHARD_CHARS
    folder = shards.mounted(scratch_path(spark, "language-model"))

    def words(texts: pa.Array) -> np.ndarray:
        tokens, before, _ = tokens_of(texts)
        return scattered(np.concatenate([tokens, before[before == BEGIN]]))

    def save_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = shards.unpacked(table)
        shards.save(folder, "words", shard, keys)
        shards.save(folder, "counts", shard, counts)
        begin = int(counts[keys == scattered(np.array([BEGIN]))].sum())
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)],
                         "total": [int(counts.sum(dtype=np.int64)) - begin]})

    found = shards.by_shard(docs.mapInArrow(_gather(text, words, count), shards.PACKED), count, save_words,
                            "shard int, size long, total long").collect()
    sizes = np.zeros(count, np.int64)
    sizes[[r.shard for r in found]] = [r.size for r in found]
    starts = np.cumsum(np.append(0, sizes))
    if starts[-1] >= 1 << 32:
        raise ValueError("more than 2**32 different words")

    def pairs(texts: pa.Array) -> np.ndarray:
        tokens, before, _ = tokens_of(texts)
        known, place = np.unique(scattered(np.concatenate([before, tokens])), return_inverse=True)
        number = _numbers(folder, count, starts, known).astype(np.uint64)[place]
        return scattered(number[:len(tokens)] << np.uint64(32) | number[len(tokens):])

    def save_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = shards.unpacked(table)
        once = counts == 1
        shards.save(folder, "single-pairs", shard, keys[once])
        shards.save(folder, "pairs", shard, keys[~once])
        shards.save(folder, "pair-counts", shard, counts[~once])
        both = gathered(keys)
        first, second = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        # Per word: texts of different words before it, and how many pairs it opens once, twice and more often.
        kinds = [second, *(first[np.minimum(counts, 3) == k] for k in (1, 2, 3))]
        rows = []
        for kind, numbers in enumerate(kinds):
            own, many = np.unique(numbers, return_counts=True)
            edges = np.searchsorted(own, starts.astype(np.uint64))
            rows += [(s, kind, (own[a:b] - np.uint64(starts[s])).astype(np.uint32).tobytes(), many[a:b].astype(np.uint32).tobytes(), None)
                     for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        rows.append((-1, 0, b"", b"", [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [len(counts)]))
        names = ["shard", "kind", "keys", "counts", "sizes"]
        kinds_of = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.table({n: pa.array(v, t) for n, v, t in zip(names, zip(*rows), kinds_of)})

    def save_uses(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        if shard < 0:
            sizes_of = np.sum(table.column("sizes").to_pylist(), axis=0)
            return pa.table({"shard": pa.array([shard], pa.int32()), "sizes": [sizes_of.tolist()]})
        uses = np.zeros((4, sizes[shard]), np.uint32)
        for kind, keys, counts in zip(*(table.column(c).to_pylist() for c in ("kind", "keys", "counts"))):
            if kind is not None:
                uses[kind, np.frombuffer(keys, np.uint32)] += np.frombuffer(counts, np.uint32)
        shards.save(folder, "uses", shard, uses)
        return pa.table({"shard": pa.array([shard], pa.int32()), "sizes": [[int((uses[0] == k).sum()) for k in (1, 2, 3, 4)]
                                                                         + [int((uses[0] > 0).sum())]]})

    counted = shards.by_shard(docs.mapInArrow(_gather(text, pairs, count), shards.PACKED), count, save_pairs,
                              "shard int, kind int, keys binary, counts binary, sizes array<long>")
    result = shards.by_shard(counted, count, save_uses, "shard int, sizes array<long>").collect()
    pair_sizes = next((r.sizes for r in result if r.shard < 0), [0] * 5)
    word_sizes = np.sum([[0] * 5, *(r.sizes for r in result if r.shard >= 0)], axis=0).tolist()
    word_discounts = _discounts(word_sizes[:4])
    many = word_sizes[4] - word_sizes[0] - word_sizes[1]
    unseen = word_discounts[0] * word_sizes[0] + word_discounts[1] * word_sizes[1] + word_discounts[2] * many
    return Model(folder, count, tuple(starts.tolist()), sum(r.total for r in found), word_sizes[4], pair_sizes[4],
                 _discounts(pair_sizes[:4]), word_discounts, unseen / pair_sizes[4] if pair_sizes[4] else 1.0)


def _less(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]


def probabilities(model: Model, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability after the one before it, and its count in training."""
    known, place = np.unique(scattered(np.concatenate([before, tokens])), return_inverse=True)
    number, count = np.full(len(known), -1), np.zeros(len(known), np.int64)
    uses = np.zeros((4, len(known)), np.int64)
    for shard, own, there, at in shards.find(model.folder, "words", model.shards, known):
        number[own][there] = model.starts[shard] + at[there]
        count[own][there] = shards.load(model.folder, "counts", shard)[at[there]]
        uses[:, own][:, there] = shards.load(model.folder, "uses", shard)[:, at[there]]
    alone = _less(uses[0], model.word_discounts) / max(model.pairs, 1) + model.unseen_share / (model.words + 1)
    left_over = np.where(count > 0, np.array(model.pair_discounts) @ uses[1:] / np.maximum(count, 1), 1.0)
    first, second = place[:len(tokens)], place[len(tokens):]
    pair = scattered(number[first].astype(np.uint64) << np.uint64(32) | number[second].astype(np.uint64))
    pair, where = np.unique(pair, return_inverse=True)
    seen = np.zeros(len(pair), np.int64)
    for _, own, there, _ in shards.find(model.folder, "single-pairs", model.shards, pair):
        seen[own][there] = 1
    for shard, own, there, at in shards.find(model.folder, "pairs", model.shards, pair):
        seen[own][there] = shards.load(model.folder, "pair-counts", shard)[at[there]]
    seen = np.where((number[first] >= 0) & (number[second] >= 0), seen[where], 0)
    own = _less(seen, model.pair_discounts) / np.maximum(count[first], 1)
    return own + left_over[first] * alone[second], count[second]


SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                     StructField("base_score", DoubleType()), StructField("score", DoubleType())])


def with_scores(docs: DataFrame, model: Model, column: str, text: str = "text") -> DataFrame:
    """Add a struct column with each text's log10 probability (``score``) and number of tokens.

    ``base_score`` is that of single words with one added to every count. The
    end of a text counts as a token, so NULL and empty texts have one. Rows
    and other columns stay as they are.
    """
    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            tokens, before, edges = tokens_of(texts_of(batch, text))
            chance, count = probabilities(model, tokens, before)
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            sums = [np.add.reduceat(x, edges[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
            return pa.StructArray.from_arrays([pa.array(x) for x in (np.diff(edges), *sums)], SCORES.names)
        return compute

    return with_text_column(docs, column, SCORES, text, prepare)


def held_out(doc_id: Column, fold: int = 2, folds: int = 7) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model trained on six of seven documents."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    model = train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return with_scores(docs, model, "lm").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")
