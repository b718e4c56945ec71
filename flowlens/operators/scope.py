"""The failure-cause scope: flow rows joined to the reason and region lookups.

The lookups are left-joined on exact keys and each matching lookup row counts
as one copy of the flow row, so repeated lookup keys multiply the flows they
match. Instead of fanning the fact table out, each lookup is first collapsed
to one row per key carrying its number of copies and, per rule, how many of
those copies match it. A flow row then contributes ``flows * copies`` to the
scope total and ``flows * matching copies`` to each metric. The fact table is
joined once to two tiny, size-checked, broadcast tables and never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import contains_ci, is_true, reusable
from flowlens.functions.sizing import DEFAULT_BROADCAST_ROWS, is_bounded
from flowlens.operators.rules import DEFAULT_RULES, CauseRule, metric_column

REASON_KEY = "_reason_key"
REGION_KEY = "_region_key"


@reusable
def _fact_condition(rule: CauseRule) -> Column:
    """The part of a rule decided by the flow row itself."""
    cond = F.lit(True)
    if rule.column in ("drop_reason", "modules"):
        cond = contains_ci(F.col(rule.column), rule.pattern)
    if rule.empty_reason_only:
        cond = cond & F.coalesce(F.col("drop_reason") == F.lit(""), F.lit(False))
    return cond


def conjunction_name(rules: Sequence[CauseRule]) -> str:
    return "m" + "_".join(str(r.order) for r in rules)


def _collapsed(lookup: DataFrame, collapse) -> DataFrame:
    """A lookup collapsed to one row per key.

    One that is proven small is collapsed in one partition, without a shuffle,
    and broadcast (collapsing never adds rows); a large one is left to Spark.
    """
    if is_bounded(lookup, DEFAULT_BROADCAST_ROWS):
        return F.broadcast(collapse(lookup.coalesce(1)))
    return collapse(lookup)


def _check_none_of(rules: Sequence[CauseRule]) -> None:
    if any(r.on_category and r.empty_reason_only for r in rules):
        raise ValueError("uncategorised flows need category rules without empty_reason_only")


def reason_lookup(drop_reasons: DataFrame, conjunctions: Sequence[Sequence[CauseRule]],
                  none_of: Sequence[CauseRule] | None = None) -> DataFrame:
    """One row per drop_reason key: copies, and per conjunction the copies whose category matches.

    With ``none_of``, ``hits_none`` counts the copies whose category matches
    none of those rules' category patterns (a NULL category matches none).
    """
    aggs = _reason_aggregates(tuple(tuple(c) for c in conjunctions),
                              None if none_of is None else tuple(none_of))
    return drop_reasons.groupBy(F.col("drop_reason").alias(REASON_KEY)).agg(*aggs)


@reusable
def _reason_aggregates(conjunctions: tuple, none_of: tuple | None) -> tuple[Column, ...]:
    aggs = [F.count(F.lit(1)).cast("long").alias("reason_copies")]
    if none_of is not None:
        any_cat = F.lit(False)
        for r in none_of:
            if r.on_category:
                any_cat = any_cat | contains_ci(F.col("category"), r.pattern)
        aggs.append(F.sum(F.when(any_cat, 0).otherwise(1)).cast("long").alias("hits_none"))
    for conj in conjunctions:
        cat_rules = [r for r in conj if r.on_category]
        if not cat_rules:
            continue
        cond = F.lit(True)
        for r in cat_rules:
            cond = cond & contains_ci(F.col("category"), r.pattern)
        aggs.append(F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias("hits_" + conjunction_name(conj)))
    return tuple(aggs)


def region_lookup(regions: DataFrame) -> DataFrame:
    """One row per region id written in decimal, with its number of copies."""
    return regions.groupBy(F.col("region_id").cast("string").alias(REGION_KEY)).agg(
        F.count(F.lit(1)).cast("long").alias("region_copies"))


def cause_scope(flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame | None,
                rules: Sequence[CauseRule] = DEFAULT_RULES,
                conjunctions: Sequence[Sequence[CauseRule]] | None = None,
                keep: Sequence[str] = (), none_of: Sequence[CauseRule] | None = None) -> DataFrame:
    """Flow rows with their weight in the lookup-joined scope and per-rule failed flows.

    ``regions=None`` leaves out the region lookup (every row is one copy).

    Output columns: ``keep`` columns, ``flows`` (raw), ``failed`` (raw failed
    flows, error true), ``scope_flows`` (flows times lookup copies) and one
    long column per conjunction of rules (``m<order>`` for single rules,
    ``m<a>_<b>`` for pairs) holding the failed flows over matching copies.
    With ``none_of`` an ``uncategorised`` column holds the failed flows over
    copies that meet none of those rules.
    """
    if conjunctions is None:
        conjunctions = [(r,) for r in rules]
    if none_of is not None:
        _check_none_of(none_of)
    reasons = _collapsed(drop_reasons, lambda rows: reason_lookup(rows, conjunctions, none_of))
    joined = flows.join(reasons, flows["drop_reason"] == reasons[REASON_KEY], "left")
    if regions is not None:
        regs = _collapsed(regions, region_lookup)
        joined = joined.join(regs, flows["region_id"] == regs[REGION_KEY], "left")
    cols = _scope_columns(tuple(tuple(c) for c in conjunctions), tuple(keep),
                          None if none_of is None else tuple(none_of), regions is not None)
    return joined.select(*cols)


@reusable
def _scope_columns(conjunctions: tuple, keep: tuple, none_of: tuple | None, with_regions: bool) -> tuple:
    """The output columns of a cause scope; they depend only on the rules and kept columns."""
    region_copies = F.coalesce(F.col("region_copies"), F.lit(1)) if with_regions else F.lit(1)
    reason_copies = F.coalesce(F.col("reason_copies"), F.lit(1))
    failed = is_true(F.col("error"))
    cols = [F.col(c) for c in keep]
    cols += [F.col("flows"),
             F.when(failed, F.col("flows")).otherwise(F.lit(0)).alias("failed"),
             (F.col("flows") * reason_copies * region_copies).alias("scope_flows")]
    for conj in conjunctions:
        cond = failed
        for r in conj:
            cond = cond & _fact_condition(r)
        if any(r.on_category for r in conj):
            copies = F.coalesce(F.col("hits_" + conjunction_name(conj)), F.lit(0))
        else:
            copies = reason_copies
        cols.append(F.when(cond, F.col("flows") * copies * region_copies).otherwise(F.lit(0))
                    .cast("long").alias(conjunction_name(conj)))
    if none_of is not None:
        fact_hit = F.lit(False)
        for r in none_of:
            if not r.on_category:
                fact_hit = fact_hit | _fact_condition(r)
        uncovered = F.coalesce(F.col("hits_none"), F.lit(1))
        cols.append(F.when(failed & ~fact_hit, F.col("flows") * uncovered * region_copies).otherwise(F.lit(0))
                    .cast("long").alias("uncategorised"))
    return tuple(cols)


@reusable
def metric_sums(rules: Sequence[CauseRule] = DEFAULT_RULES) -> tuple[Column, ...]:
    """Aggregates over a cause scope: scope total and one sum per rule."""
    out = [F.coalesce(F.sum("scope_flows"), F.lit(0)).cast("long").alias("total_flows")]
    out += [F.coalesce(F.sum(metric_column(r)), F.lit(0)).cast("long").alias(metric_column(r)) for r in rules]
    return tuple(out)
