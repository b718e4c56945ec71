"""Byte-level BPE encoding of whole documents with a local rank file, and decoding to raw bytes.

The tiktoken library merges the bytes; the rank file and the split pattern are
parameters. Long texts are cut into parts first, always between a character
that is no white space and one that is: a match of the split pattern never
covers such a pair, so the parts give the ids of the whole text. Very long runs
of white space, at which the library's pattern search fails, are encoded apart.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from flowlens.llm.frames import read_documents, texts_of, with_text_column

# Contractions, words, numbers and symbols with an optional space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters encoded in one call.
PART_CHARS = 1 << 16
_BOUNDARY = regex.compile(r"(?<=\S)[ \n]")
_LONG_SPACE = regex.compile(r"\s{20000,}+")
# Encodes a text as one match of the split pattern.
_UNSPLIT = r"(?s:.+)"


def read_ranks(path: str) -> bytes:
    """The rank file's content: under a megabyte, sent to the tasks with their code."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=8)
def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding for a rank file's content, built once per Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of ``size`` characters or a little more."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(ranks: bytes, text: str) -> list[int]:
    """Ids of one text, special tokens read as ordinary text."""
    encoding = codec(ranks)
    if len(text) <= PART_CHARS:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for space in _LONG_SPACE.finditer(text):
        # The pattern leaves the last white-space character to the text that follows.
        end = space.end() - (space.end() < len(text))
        for part in parts(text[start:space.start()]):
            ids += encoding.encode_ordinary(part)
        ids += codec(ranks, _UNSPLIT).encode_ordinary(text[space.start():end])
        start = end
    for part in parts(text[start:]):
        ids += encoding.encode_ordinary(part)
    return ids


def decode_ids(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    """The bytes that little-endian 32-bit ids stand for; they need not be valid UTF-8."""
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode(docs: DataFrame, ranks: bytes, column: str = "tokens", text: str = "text",
           decode: bool = False) -> DataFrame:
    """Add a struct column with each text's ``ids`` (little-endian unsigned 32-bit integers).

    With ``decode`` the struct also holds the bytes decoded from these ids, for
    round-trip checks. NULL and empty texts have no ids. Rows and all other
    columns stay as they are, repeated rows included.
    """
    fields = ["ids", "decoded"][:1 + decode]

    def prepare():
        encoding = codec(ranks)

        def compute(batch: pa.RecordBatch) -> pa.Array:
            ids = [np.array(encode_text(ranks, t), "<u4").tobytes() for t in texts_of(batch, text).to_pylist()]
            values = [ids, [decode_ids(encoding, i) for i in ids]] if decode else [ids]
            return pa.StructArray.from_arrays([pa.array(v, pa.binary()) for v in values], fields)
        return compute

    return with_text_column(docs, column, StructType([StructField(f, BinaryType()) for f in fields]), text, prepare)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode(read_documents(spark, data_dir, "doc_id", "text"), ranks, decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token ids: ``doc_id``, ``n_tokens`` and ``ids``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), "tokens.ids")
