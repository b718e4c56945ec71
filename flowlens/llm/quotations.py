"""Turn messages that quote each other into conversations without the quotes.

Quoted lines and whole quoted passages, with what they quote themselves, are
hashed and looked up in the earlier messages, which tells what a message replies to.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.frames import pieces, stored, texts_of

# Shorter lines are too common to tell their origin alone; a whole message of few words still does.
MIN_WORDS = 3
_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?|")
_WORD = re.compile(r"\w+")
_INTRODUCTION = re.compile(r".*\bwrote:\s*")
# Ranges of message ids in which origins are looked up apart, so that a frequent line is no single task's work.
SLICES = 256


def parsed(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and its text without the marks."""
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)[0]
        lines.append((marks.count(">"), line[len(marks):]))
    return lines


def own_text(lines: list[tuple[int, str]]) -> str:
    """The unquoted lines, without those that introduce a quote."""
    kept = [line for i, (level, line) in enumerate(lines)
            if not level and not (_INTRODUCTION.fullmatch(line) and i + 1 < len(lines) and lines[i + 1][0])]
    return "\n".join(kept).strip("\n")


def marks_of(lines: list[tuple[int, str]], quoted: int) -> list[int]:
    """Hashes of the lines and passages from quote level ``quoted`` on, which counts as level 0.

    A passage is all text of a level. It counts alone and together with the
    levels it quotes, and each line also together with the passage it answers.
    """
    levels: dict[int, list[str]] = {}
    for i, (level, line) in enumerate(lines):
        opens = i + 1 < len(lines) and lines[i + 1][0] > level and _INTRODUCTION.fullmatch(line)
        if level >= quoted and not opens and (words := _WORD.findall(line.lower())):
            levels.setdefault(level - quoted, []).append(" ".join(words))
    out = {("line", level, line) for level, own in levels.items() for line in own if line.count(" ") + 1 >= MIN_WORDS}
    if 1 in levels:
        out |= {("answer", line, *levels[1]) for line in levels.get(0, [])}
    context = hashlib.blake2b(digest_size=8)
    for level in range(max(levels, default=-1) + 1):
        context.update(repr(levels.get(level, [])).encode())
        if level or 0 in levels:
            out.add(("passage", level, context.hexdigest()))
    return sorted(int.from_bytes(hashlib.blake2b(repr(x).encode(), digest_size=8).digest(), "little", signed=True) for x in out)


def _parse(batches):
    for piece in pieces(batches, "text"):
        rows = []
        for number, text in zip(piece.column(0).to_pylist(), texts_of(piece, "text").to_pylist()):
            lines = parsed(text)
            rows.append((number, own_text(lines), max(level for level, _ in lines), marks_of(lines, 0), marks_of(lines, 1)))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["message_id", "text", "levels", "written", "quoted"])


def nearest_origins(messages: DataFrame) -> DataFrame:
    """For each mark that a message quotes, the last earlier message that wrote it: ``message_id`` and ``origin``."""
    edges = messages.agg(F.percentile_approx("message_id", [i / SLICES for i in range(1, SLICES)], 10_000)).first()[0] or []
    bounds = F.lit(sorted(set(edges))).cast("array<long>") if edges else F.array().cast("array<long>")
    own = messages.select("message_id", F.size(F.filter(bounds, lambda e: e < F.col("message_id"))).alias("slice"), "written", "quoted")
    asked = own.select("message_id", "slice", F.explode("quoted").alias("mark"))
    wrote = own.select("message_id", "slice", F.explode("written").alias("mark"))
    both = stored(asked.select("mark", "slice", "message_id", F.lit(None).cast("long").alias("origin")).union(
        wrote.select("mark", "slice", "message_id", F.col("message_id").alias("origin"))), "marks")
    earlier = Window.partitionBy("mark", "slice").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("origin").over(earlier)).where("origin is null")
    before = Window.partitionBy("mark").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = both.groupBy("mark", "slice").agg(F.max("origin").alias("last")).withColumn("far", F.max("last").over(before))
    found = near.join(last.select("mark", "slice", "far"), ["mark", "slice"])
    return found.select("message_id", F.coalesce("near", "far").alias("origin")).where("origin is not null").distinct()


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message: ``thread_id``, ``depth``, ``message_id``, ``parent_id``, ``levels`` and its own ``text``.

    Message ids grow with time. Candidates for what a message replies to are
    the nearest earlier messages that wrote a line or passage it quotes, at
    any level. The one that shares most of them is its parent, the latest in a
    tie. Messages without a known origin start a thread, which takes
    their id. Sorted by thread, depth and id, replies follow what they answer.
    ``levels`` is the deepest quote level. NULL texts count as empty; rows
    without an id are left out, repeated ids give one row each. Other columns are ignored.
    """
    own = messages.where(F.col(message_id).isNotNull()).select(
        F.col(message_id).cast("long").alias("message_id"), F.col(text).alias("text"))
    parsed_rows = stored(own.mapInArrow(
        _parse, "message_id long, text string, levels int, written array<long>, quoted array<long>"), "messages")
    votes = (nearest_origins(parsed_rows).join(parsed_rows.select("message_id", "quoted"), "message_id")
             .join(parsed_rows.select(F.col("message_id").alias("origin"), "written"), "origin")
             .select("message_id", "origin", F.size(F.array_intersect("quoted", "written")).alias("count")))
    replies = votes.groupBy("message_id").agg(F.max_by("origin", F.struct("count", "origin")).alias("parent_id"))
    links = stored(replies, "replies")
    # Every pass doubles the distance to the ancestor that a message knows.
    reached = links.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("depth"))
    while True:
        reached = stored(reached, "ancestors")
        further = reached.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"))
        joined = reached.join(further, "ancestor", "left")
        if joined.where("next is not null").isEmpty():
            break
        reached = joined.select("message_id", F.coalesce("next", "ancestor").alias("ancestor"),
                                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return (parsed_rows.drop("written", "quoted").join(links, "message_id", "left").join(reached, "message_id", "left")
            .select(F.coalesce("ancestor", "message_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", "levels", "text"))
