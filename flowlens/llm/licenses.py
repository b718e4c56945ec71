"""Find license notices by an exact set-similarity join of text blocks with license templates.

The words of the templates are ordered by their frequency in all documents. A
block that holds enough of a template's words must hold one of the template's
rarest, so only those are looked up; candidates then pass a length and a
position filter before their common words are counted. Blocks are lines and,
for notices wrapped over several lines, overlapping stretches of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from flowlens.llm.frames import pieces, read_documents, texts_of, with_text_column
from flowlens.llm.words import PLAIN, Words, text_bytes, words_of

# Wording by which licenses announce themselves, the label of each, and words that must not be missing: short
# notices share all others with those of other licenses.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC NC"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "GNU General"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation", ""),
    ("mit", "Released under the MIT License", "MIT"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla"),
]
# Phrases that count wherever their words stand in a row.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
CONTAINMENT = 0.8


@dataclass
class TemplateIndex:
    """Template words as ranks from rare to frequent, and the postings of each template's prefix."""

    least: float
    labels: list[str]
    hashes: np.ndarray
    ranks: np.ndarray
    members: np.ndarray
    needed: np.ndarray
    first: np.ndarray
    # Words of text within which a wrapped notice must stand: the template's own number and a quarter more.
    widths: np.ndarray
    # Prefix entries sorted by rank: the template and the place of the word in it.
    posted: np.ndarray
    template: np.ndarray
    place: np.ndarray


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), PLAIN).hashes


def index_templates(templates: Iterable[tuple[str, str, str]], frequency: dict[int, int], least: float) -> TemplateIndex:
    """Order every template's distinct words by ``frequency`` (word hash to count) and post the rarest."""
    templates = [(label, _hashes(text), _hashes(needed)) for label, text, needed in templates if len(_hashes(text))]
    widths = np.array([len(words) * 5 // 4 for _, words, _ in templates], np.int64)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *[w for _, w, _ in templates]]))
    order = np.lexsort((known, [frequency.get(int(h), 0) for h in known]))
    ranks = np.empty(len(known), np.int64)
    ranks[order] = np.arange(len(known))
    sets = [np.unique(ranks[np.searchsorted(known, words)]) for _, words, _ in templates]
    needed = [np.isin(s, ranks[np.isin(known, words)]) for s, (_, _, words) in zip(sets, templates)]
    entries = sorted((int(rank), t, i) for t, s in enumerate(sets)
                     for i, rank in enumerate(s[:len(s) - math.ceil(least * len(s) - 1e-9) + 1]))
    posted, template, place = np.array(entries, np.int64).reshape(-1, 3).T
    return TemplateIndex(least, [label for label, _, _ in templates], known, ranks,
                         np.concatenate([np.empty(0, np.int64), *sets]), np.concatenate([np.empty(0, bool), *needed]),
                         np.cumsum([0, *map(len, sets)]), widths,
                         posted, template, place)


def known_words(words: Words, index: TemplateIndex) -> tuple[np.ndarray, np.ndarray]:
    """Positions and ranks of the words that any template holds."""
    at = np.searchsorted(index.hashes, words.hashes)
    at[at == len(index.hashes)] = 0
    own = np.flatnonzero(index.hashes[at] == words.hashes) if len(index.hashes) else at[:0]
    return own, index.ranks[at[own]]


def matching_blocks(blocks: np.ndarray, ranks: np.ndarray, index: TemplateIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (block, template) pairs at or above the containment threshold, with their containment."""
    size = max(len(index.hashes), 1)
    tokens = np.unique(blocks * size + ranks)
    block, rank = tokens // size, tokens % size
    starts = np.searchsorted(block, block)
    held = np.searchsorted(block, block, side="right") - starts
    place = np.arange(len(tokens)) - starts
    low = np.searchsorted(index.posted, rank)
    many = np.searchsorted(index.posted, rank, side="right") - low
    token = np.repeat(np.arange(len(tokens)), many)
    entry = np.repeat(low, many) + np.arange(len(token)) - np.repeat(np.cumsum(many) - many, many)
    template, inside = index.template[entry], index.place[entry]
    # The first common word of a pair bounds how many can follow.
    pair, head = np.unique(block[token] * len(index.labels) + template, return_index=True)
    token, template, inside = token[head], template[head], inside[head]
    sizes = np.diff(index.first)
    need = np.ceil(index.least * sizes - 1e-9)[template]
    after = np.minimum(sizes[template] - inside, held[token] - place[token])
    keep = (held[token] >= need) & (after >= need)
    token, template = token[keep], template[keep]
    many = sizes[template]
    member = np.repeat(index.first[template], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    found = np.isin(np.repeat(block[token], many) * size + index.members[member], tokens)
    common = np.bincount(np.repeat(np.arange(len(token)), many)[found], minlength=len(token))
    share = common / np.maximum(many, 1)
    pair = np.repeat(np.arange(len(token)), many)
    missing = np.bincount(pair[~found & index.needed[member]], minlength=len(token))
    enough = (common >= need[keep]) & (missing == 0)
    return block[token][enough], template[enough], share[enough]


def _most_together(places: list[int], ranks: list[int], width: int, needed: set[int]) -> int:
    """The most different ranks within ``width`` places in a row that hold all ``needed`` ones."""
    held: Counter[int] = Counter()
    most = low = 0
    for place, rank in zip(places, ranks):
        held[rank] += 1
        while place - places[low] >= width:
            held[ranks[low]] -= 1
            if not held[ranks[low]]:
                del held[ranks[low]]
            low += 1
        if len(held) > most and needed <= held.keys():
            most = len(held)
    return most


def wrapped_notices(words: Words, own: np.ndarray, ranks: np.ndarray, index: TemplateIndex) -> Iterator[tuple[int, int, float]]:
    """Text, template and containment of notices in stretches of about a template's length, across line breaks."""
    step = int(index.widths.max(initial=1))
    # Each block spans two steps and starts one after the last, so any stretch lies whole in one of them.
    first_block = np.cumsum(np.append(0, words.counts // step + 2))
    text = words.owners[own]
    later = first_block[text] + (own - words.first[text]) // step + 1
    block, template, _ = matching_blocks(np.concatenate([later - 1, later]), np.concatenate([ranks, ranks]), index)
    owner = np.searchsorted(first_block, block, side="right") - 1
    # A block's number is that of its second step.
    start = words.first[owner] + (block - first_block[owner] - 1) * step
    low = np.searchsorted(own, np.maximum(start, words.first[owner]))
    high = np.searchsorted(own, np.minimum(start + 2 * step, words.first[owner + 1]))
    for doc, t, a, b in zip(owner.tolist(), template.tolist(), low.tolist(), high.tolist()):
        own_words = slice(index.first[t], index.first[t + 1])
        members = index.members[own_words]
        needed = set(members[index.needed[own_words]].tolist())
        inside = np.flatnonzero(np.isin(ranks[a:b], members)) + a
        share = _most_together(own[inside].tolist(), ranks[inside].tolist(), int(index.widths[t]), needed) / len(members)
        if share >= index.least - 1e-9:
            yield doc, t, share


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where a phrase's words stand in a row within one text."""
    n = len(words.hashes) - len(phrase) + 1
    if n <= 0:
        return np.empty(0, np.int64)
    at = np.flatnonzero(words.hashes[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words.hashes[at + k] == phrase[k]]
    owners = words.owners
    return at[owners[at] == owners[at + len(phrase) - 1]]


def _frequencies(docs: DataFrame, text: str, templates: list[tuple[str, str, str]]) -> dict[int, int]:
    """How often each template word occurs in all documents."""
    index = index_templates(templates, {}, 1.0)

    def count(batches):
        total = np.zeros(len(index.hashes), np.int64)
        for piece in pieces(batches, text):
            total += np.bincount(known_words(words_of(texts_of(piece, text), PLAIN), index)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    hashes = index.hashes[np.argsort(index.ranks)]
    return {int(hashes[r.word]): r.n for r in rows}


FOUND = StructType([
    StructField("n_words", LongType()), StructField("places", ArrayType(LongType())),
    StructField("phrases", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
    StructField("score", DoubleType())])


def with_licenses(docs: DataFrame, column: str, text: str = "text", templates: list[tuple[str, str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES, least: float = CONTAINMENT) -> DataFrame:
    """Add a struct column with the license labels of each document.

    ``labels`` are those of all templates of which a line, or a stretch of
    about the template's length over several lines, holds at least the share
    ``least`` of the distinct words and all needed ones, and of all phrases found; ``score``
    is the largest share reached, 1 for a phrase and 0 without labels.
    ``places`` holds the first word of every phrase found (from 0), once per
    phrase. Words are runs of letters, digits and characters beyond ASCII, A-Z
    read as a-z. NULL and empty texts have no words. Rows and other columns
    stay as they are. Templates are a short list given by the caller.
    """
    index = index_templates(templates, _frequencies(docs, text, templates), least)
    sought = [(label, _hashes(phrase)) for label, phrase in phrases]

    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            texts = texts_of(batch, text)
            words = words_of(texts, PLAIN)
            out = [{"n_words": n, "places": [], "phrases": set(), "labels": set(), "score": 0.0} for n in words.counts.tolist()]
            owners = words.owners
            breaks = np.searchsorted(np.flatnonzero(text_bytes(texts)[0] == 10), words.starts)
            lines = np.cumsum(np.append(0, (np.diff(breaks) != 0) | (np.diff(owners) != 0)))[:len(owners)]
            own, ranks = known_words(words, index)
            block, template, share = matching_blocks(lines[own], ranks, index)
            on_lines = zip(owners[np.searchsorted(lines, block)].tolist(), template.tolist(), share.tolist())
            for doc, t, s in chain(on_lines, wrapped_notices(words, own, ranks, index)):
                out[doc]["labels"].add(index.labels[t])
                out[doc]["score"] = max(out[doc]["score"], s)
            for label, phrase in sought:
                for at in phrase_places(words, phrase).tolist():
                    doc = out[owners[at]]
                    doc["places"].append(at - int(words.first[owners[at]]))
                    doc["phrases"].add(label)
                    doc["labels"].add(label)
                    doc["score"] = 1.0
            for doc in out:
                doc["phrases"], doc["labels"] = sorted(doc["phrases"]), sorted(doc["labels"])
            return pa.array(out, pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("phrases", pa.list_(pa.string())),
                                            ("labels", pa.list_(pa.string())), ("score", pa.float64())]))
        return compute

    return with_text_column(docs, column, FOUND, text, prepare)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the license phrases and notices found in it."""
    found = with_licenses(read_documents(spark, data_dir, "doc_id", "text"), "found")
    return found.select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"), F.array_max("found.places").alias("last_word"),
        F.array_join("found.phrases", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score")
