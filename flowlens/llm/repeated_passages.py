"""Find and remove sentences and lines that repeat within or across documents.

Units are whole lines of any length and, within a line, its sentences, so that
a copied passage is found wherever it was pasted into a line.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlens.llm.frames import free_name, pieces, read_documents, stored, texts_of

# Shorter sentences recur by chance within other lines; they count together with their neighbours.
MIN_WORDS = 8

_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"(?:[^.!?]|[.!?](?!\s))+[.!?]*")
_WORD = re.compile(r"[^\W_]+")


def _digest(words: str) -> bytes:
    return hashlib.blake2b(words.encode(), digest_size=16).digest()


def _runs(sizes: list[int], least: int) -> set[tuple[int, int]]:
    """The shortest runs with ``least`` words from each sentence on, and up to each sentence.

    Together they cover every sentence of any longer run, wherever that starts and ends.
    """
    sums = [0]
    for size in sizes:
        sums.append(sums[-1] + size)
    onward = ((i, bisect_left(sums, sums[i] + least)) for i in range(len(sizes)))
    back = ((bisect_right(sums, sums[j] - least) - 1, j) for j in range(1, len(sums)))
    return {(i, j) for i, j in [*onward, *back] if i >= 0 and j < len(sums)}


def units_of(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each line that isn't blank, and of its sentences in runs of enough words.

    Case, spacing and punctuation don't count, except in lines without letters and digits.
    """
    for line in _LINE.finditer(text):
        words = _WORD.findall(line[0].lower())
        whole = " ".join(words) or "".join(line[0].split())
        if not whole:
            continue
        yield line.start(), line.end(), _digest(whole)
        if len(words) <= min_words:
            continue
        edges, parts = [line.start()], []
        for part in _SENTENCE.finditer(text, line.start(), line.end()):
            if own := _WORD.findall(part[0].lower()):
                edges.append(part.end())
                parts.append(own)
        edges[-1] = line.end()
        for i, j in sorted(_runs([len(p) for p in parts], min_words) - {(0, len(parts))}):
            yield edges[i], edges[j], _digest(" ".join(w for p in parts[i:j] for w in p))


def repeated_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each unit that stands earlier elsewhere: ``doc_id``, ``start`` and ``end`` in characters.

    ``first_doc_id`` and ``first_start`` tell where the kept occurrence stands:
    the smallest document id, then the smallest start. Units may overlap or lie
    in each other; one that overlaps its own kept occurrence is no repeat. Rows
    that share an id and a text repeat each other at equal places and are then
    kept. Texts that are NULL or empty, and rows without an id, have no units.
    Other columns are ignored.
    """
    def split(batches):
        for piece in pieces(batches, "text"):
            rows = [(doc, *unit) for doc, t in zip(piece.column(0).to_pylist(), texts_of(piece, "text").to_pylist())
                    for unit in units_of(t, min_words)]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "end", "digest"])

    own = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    units = stored(own.mapInArrow(split, "doc_id long, start int, end int, digest binary"), "units")
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
    # Stored, so that Spark can split the join where one line stands in very many places.
    first = stored(first.where("n > 1").drop("n"), "first-places")
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("start") >= F.col("first.end"))
    return units.join(first, "digest").where(later).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def without_repeats(docs: DataFrame, repeats: DataFrame, column: str = "removed", doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Cut repeated units from the texts and add the removed (``start``, ``end``) spans as a column.

    Spans keep their places in the original text. Documents without repeats stay as they are, with no spans.
    """
    spans = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = spans.select(F.struct("*").alias(free_name(docs, "cut")))
    cut = F.col(spans.columns[0])

    @F.udf(StringType())
    def rest(value, removed):
        if not removed or value is None:
            return value
        kept, at = [], 0
        for span in removed:
            kept.append(value[at:span.start])
            at = max(at, span.end)
        return "".join(kept) + value[at:]

    joined = docs.join(spans, F.col(doc_id) == cut["doc_id"], "left")
    names = [rest(F.col(text), cut["spans"]).alias(text) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*names, F.coalesce(cut["spans"], F.array().cast("array<struct<start:int,end:int>>")).alias(column))


def repeated_document_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated lines and sentences of all documents, each with the occurrence that is kept."""
    return repeated_units(read_documents(spark, data_dir, "doc_id", "text"))
