"""Quality rules whose thresholds adapt to each language and source.

Every document is measured once with built-in functions. Quantile sketches of
the measures, one per language and source, give the usual range; documents far
outside it are rejected. Sketches merge, so a source with few documents
borrows the sketch of its language, and a rare language that of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.frames import free_name, read_documents, stored

# ASCII white space, which separates words, and the characters counted as symbols.
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Documents that fail whatever their source: fewer words, or a larger percentage of repeated ones.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A group with fewer usable documents takes the sketches of its language, or of all documents.
MIN_GROUP = 100


@dataclass(frozen=True)
class Measure:
    """A share or mean of each document that is rejected when it is unusually high.

    The limit lies above the group's ``upper`` quantile by ``SPREADS`` times
    the distance from the median to that quantile. The quantile is chosen so
    that the junk a measure finds lies above it and can't widen the limit.
    ``least`` is the smallest distance, for groups in which nearly all
    documents are alike.
    """

    name: str
    value: Callable[[dict[str, Column]], Column]
    upper: float
    least: float


SPREADS = 6
MEASURES = [
    Measure("symbol_share", lambda m: F.try_divide(m["n_symbols"], m["word_chars"]), 0.9, 0.005),
    Measure("duplicate_line_share", lambda m: F.try_divide(m["n_dup_lines"], m["n_lines"]), 0.95, 0.05),
    Measure("repeated_word_share", lambda m: F.try_divide(m["n_repeat_words"], m["n_words"]), 0.95, 0.01),
    Measure("mean_word_length", lambda m: F.try_divide(m["word_chars"], m["n_words"]), 0.9, 0.1),
]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words of an array lie in runs of three words that occur twice or more in it.

    Runs are compared by their 64-bit hashes; only texts with a repeated run are sorted.
    """

    def of_sorted(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: F.coalesce(x["run"] == F.get(s, i - 1)["run"], F.lit(False))
                         | F.coalesce(x["run"] == F.get(s, i + 1)["run"], F.lit(False)))
        return bound(F.array_sort(F.transform(twice, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda n, step: n + step))

    runs = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   1, F.size(words) - 2)
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bound(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(bound(F.sort_array(F.transform(
            r, lambda x, i: F.struct(x.alias("run"), i.alias("at")))), of_sorted)))).cast("long")


def counts_of(text: Column) -> Column:
    """A struct with the counts that the rules use; NULL is read as an empty text."""
    text = F.coalesce(text, F.lit(""))

    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(words, lambda w: bound(lines, lambda rows: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(rows).cast("long").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"))))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def thresholds(measured: DataFrame, keys: list[str], measures: str) -> DataFrame:
    """One row per group of ``keys`` with the upper limit of every measure, named ``max_<measure>``.

    ``keys`` go from the coarser to the finer one. Groups of fewer than
    ``MIN_GROUP`` documents take the merged sketches of the coarser group.
    """
    names = [m.name for m in MEASURES]
    fine = measured.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(measures)[m]).alias(m) for m in names])
    fine = stored(fine, "quality-sketches")
    out = fine
    for level in range(len(keys) - 1, -1, -1):
        coarse = fine.groupBy(*keys[:level]).agg(
            F.sum("n").alias("up_n"), *[F.kll_merge_agg_double(m).alias(f"up_{m}") for m in names])
        joined = out.alias("a").join(
            F.broadcast(coarse).alias("b") if not level else coarse.alias("b"),
            [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys[:level]] or F.lit(True))
        few = F.col("a.n") < MIN_GROUP
        out = joined.select(
            *[F.col(f"a.{k}") for k in keys], F.when(few, F.col("b.up_n")).otherwise(F.col("a.n")).alias("n"),
            *[F.when(few, F.col(f"b.up_{m}")).otherwise(F.col(f"a.{m}")).alias(m) for m in names])

    def limit(m: Measure) -> Column:
        middle = F.kll_sketch_get_quantile_double(m.name, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(m.name, F.lit(m.upper))
        return (upper + SPREADS * F.greatest(upper - middle, F.lit(m.least))).alias(f"max_{m.name}")

    return out.select(*keys, *[limit(m) for m in MEASURES])


def judged(docs: DataFrame, column: str, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Add a struct column with each document's counts, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``MIN_WORDS`` words or with too
    many repeated ones. The others set the limits of their language and source
    and are kept if no measure exceeds its limit. NULL texts count as empty;
    NULL languages and sources form groups of their own. Rows and other
    columns stay as they are, repeated rows included.
    """
    counts = counts_of(F.col(text))
    measured = docs.withColumn(column, counts)
    c = {f: F.col(column)[f] for f in [*COUNTS, "n_lines"]}
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
    shares = free_name(measured, "measures")
    measured = stored(
        measured.withColumn(column, F.struct(*[c[f].alias(f) for f in COUNTS], failed.alias("base_failed"),
                                             F.struct(*[m.value(c).alias(m.name) for m in MEASURES]).alias("measures"))),
        "quality-measures")
    usable = measured.where(~F.col(column)["base_failed"]).select(
        F.col(language).alias("lang"), F.col(source).alias("source"), F.col(column)["measures"].alias(shares))
    limits = thresholds(usable, ["lang", "source"], shares)
    limits = limits.select(F.struct("*").alias(free_name(measured, "limits")))
    limit = F.col(limits.columns[0])
    joined = measured.join(limits, F.col(language).eqNullSafe(limit["lang"])
                           & F.col(source).eqNullSafe(limit["source"]), "left")
    own = F.col(column)
    usual = ~F.greatest(*[F.coalesce(own["measures"][m.name] > limit[f"max_{m.name}"], F.lit(False)).cast("int")
                          for m in MEASURES]).cast("boolean")
    verdict = F.struct(*[own[f].alias(f) for f in COUNTS], own["base_failed"].alias("base_failed"),
                       (~own["base_failed"] & usual).alias("kept"), own["measures"].alias("measures"))
    return joined.select(*[F.col(c) for c in docs.columns], verdict.alias(column))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality counts and whether it is kept."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang", "source")
    found = judged(docs, "quality")
    return found.select("doc_id", *[f"quality.{f}" for f in [*COUNTS, "base_failed", "kept"]], "quality.measures.*")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules; all their columns stay."""
    name = free_name(docs, "quality")
    return judged(docs, name).where(F.col(name)["kept"]).drop(name)
