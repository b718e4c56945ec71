"""Find credentials in documents with patterns and a conditional random field.

Patterns find credentials of known form. The field tags every token as the
begin or inside of a secret, or as outside, from its shape, the words around it
and properties of its text; it learns from the pattern matches of a bounded
sample of documents and adds secrets that no pattern covers.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flowlens.llm import chain_field
from flowlens.llm.frames import free_name, read_documents, texts_of, with_text_column
from flowlens.llm.words import WordRule, text_bytes, words_of

# Kinds of credentials: pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
LEARNED = "learned"
# Texts that the field learns from: with an assignment, and any; longer ones are left out of the sample.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 20_000
_WINDOW = 12

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_LETTERS[128:] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_INSIDE = _LETTERS | _DIGITS
_INSIDE[[43, 45, 46, 47, 95]] = True  # + - . / _
TOKENS = WordRule(_INSIDE, lower=True)
_BUCKETS = 512
_SIZES = np.array([4, 8, 12, 16, 24, 40])
_SHARES = np.array([1e-9, 0.1, 0.3, 0.6])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all pattern matches, by start and then by kind as listed."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _before(flags: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(flags, dtype=np.int32))


def features_of(texts: pa.Array):
    """Feature numbers of all tokens, one column per kind, and the tokens themselves."""
    data, offsets = text_bytes(texts)
    tokens = words_of(texts, TOKENS)
    a, b, owner = tokens.starts, tokens.ends, tokens.owners
    size = b - a
    digit, upper = _before(_DIGITS[data]), _before((data >= 65) & (data <= 90))
    kind = _DIGITS[data].astype(np.int8) + 2 * _LETTERS[data]
    change = _before(np.append(False, kind[1:] != kind[:-1]) if len(kind) else kind)
    sign = _before((data == 61) | (data == 58))
    previous = np.append(0, b[:-1])[:len(a)]
    assigned = sign[a] > sign[np.maximum(previous, offsets[owner])]
    word = (tokens.hashes % np.uint64(_BUCKETS)).astype(np.int64)
    head = np.ones(len(a), bool)
    head[1:] = owner[1:] != owner[:-1]
    last = np.append(head[1:], True)[:len(a)]

    def beside(values, edge, step):
        return np.where(edge, _BUCKETS, np.roll(values, step))

    before = beside(word, head, 1)
    text_digits = (digit[offsets[1:]] - digit[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    columns = [
        (np.searchsorted(_SIZES, size, side="right"), 7),
        (np.searchsorted(_SHARES, (digit[b] - digit[a]) / np.maximum(size, 1)), 5),
        (np.searchsorted(_SHARES, (upper[b] - upper[a]) / np.maximum(size, 1)), 5),
        (np.searchsorted(_SHARES, (change[b] - change[np.minimum(a + 1, b)]) / np.maximum(size, 1)), 5),
        (assigned.astype(np.int64) * 7 + np.searchsorted(_SIZES, size, side="right"), 14),
        (before, _BUCKETS + 1),
        (np.where(head, _BUCKETS, beside(before, head, 1)), _BUCKETS + 1),
        (beside(word, last, -1), _BUCKETS + 1),
        (np.searchsorted(_SHARES / 10, text_digits)[owner], 5),
    ]
    starts = np.cumsum([0, *(n for _, n in columns)])
    return np.stack([c + s for (c, _), s in zip(columns, starts)], axis=1).reshape(-1, len(columns)), tokens, int(starts[-1])


def _char_places(data: np.ndarray, start: int, places: list[int]) -> list[int]:
    """Characters before each byte place of a text that starts at ``start``."""
    return [int(np.count_nonzero((data[start:p] & 0xC0) != 0x80)) for p in places]


def learn(texts: list[str]) -> chain_field.ChainField:
    """Train the field on the pattern matches of sample texts, in windows of a few tokens.

    Texts with fewer tokens than a window give a field that tags nothing.
    """
    array = pa.array(texts, pa.large_string())
    features, tokens, size = features_of(array)
    data, offsets = text_bytes(array)
    labels = np.zeros(len(tokens.starts), np.int64)
    for i, text in enumerate(texts):
        own = slice(tokens.first[i], tokens.first[i + 1])
        for start, end, kind in pattern_spans(text):
            value = PATTERNS[kind][0].match(text, start)
            start = value.start(PATTERNS[kind][1])
            low, high = (offsets[i] + len(text[:p].encode()) for p in (start, end))
            hit = np.flatnonzero((tokens.starts[own] < high) & (tokens.ends[own] > low)) + own.start
            labels[hit], labels[hit[:1]] = 2, 1
    whole = len(labels) // _WINDOW * _WINDOW
    windows = labels[:whole].reshape(-1, _WINDOW)
    hit = windows.any(axis=1)
    # All windows with a secret, and ten times as many without, evenly spread.
    rest = np.flatnonzero(~hit)
    chosen = np.concatenate([np.flatnonzero(hit), rest[::max(1, len(rest) // (10 * int(hit.sum()) + 500))]])
    return chain_field.train(features[:whole].reshape(-1, _WINDOW, features.shape[1])[chosen], windows[chosen], size)


def fit(docs: DataFrame, text: str = "text") -> chain_field.ChainField:
    """Learn from at most ``2 * SAMPLE_DOCS`` texts, chosen by a hash of the text."""
    texts = docs.select(F.col(text).alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    hinted = texts.where(F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)['\"]? *[:=]"))
    rows = [r.text for part in (hinted, texts) for r in part.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCS).collect()]
    return learn(list(dict.fromkeys(rows)))


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())]))


def find_secrets(texts: pa.Array, field: chain_field.ChainField) -> list[list[tuple[int, int, str]]]:
    """All secrets of each text by start; learned ones add letters or digits to the patterns' matches."""
    values = texts.to_pylist()
    out = [pattern_spans(t) for t in values]
    features, tokens, _ = features_of(texts)
    labels = chain_field.decode(field, features, tokens.first)
    tagged = np.flatnonzero(labels)
    if not len(tagged):
        return out
    data, offsets = text_bytes(texts)
    owner = tokens.owners[tagged]
    opens = np.append(True, (labels[tagged[1:]] == 1) | (np.diff(tagged) > 1) | (np.diff(owner) > 0))
    heads = np.flatnonzero(opens)
    for a, b in zip(heads, np.append(heads[1:], len(tagged)) - 1):
        doc = int(owner[a])
        start, end = _char_places(data, offsets[doc], [tokens.starts[tagged[a]], tokens.ends[tagged[b]]])
        near = [(s, e) for s, e, _ in out[doc] if s < end and e > start]
        if not near or any(values[doc][p].isalnum() and not any(s <= p < e for s, e in near) for p in range(start, end)):
            out[doc].append((start, end, LEARNED))
    order = {kind: k for k, kind in enumerate([*PATTERNS, LEARNED])}
    return [sorted(spans, key=lambda s: (s[0], order[s[2]])) for spans in out]


def with_secrets(docs: DataFrame, field: chain_field.ChainField, column: str, text: str = "text") -> DataFrame:
    """Add an array column of secrets: ``start``, ``end`` (exclusive, in characters) and ``kind``.

    Matches of one pattern don't overlap each other, those of two patterns may.
    NULL and empty texts have none. Rows and other columns stay as they are.
    """
    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            found = find_secrets(texts_of(batch, text), field)
            return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found],
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))
        return compute

    return with_text_column(docs, column, SPANS, text, prepare)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets found by patterns and by the learned field."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    found = with_secrets(docs, fit(docs), "found")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(kind) for kind in PATTERNS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != LEARNED)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def redacted(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """Documents with every secret replaced by ``mark``; columns and rows stay the same otherwise."""
    name = free_name(docs, "found")
    found = with_secrets(docs, fit(docs, text), name, text)

    @F.udf(StringType())
    def hidden(value, spans):
        out, at = [], 0
        for span in spans:
            if span.end > at:
                out += [value[at:max(at, span.start)], mark] if span.start >= at else []
                at = span.end
        return "".join(out) + value[at:]

    clean = F.when(F.size(name) > 0, hidden(F.col(text), F.col(name))).otherwise(F.col(text))
    return found.withColumn(text, clean).drop(name)
