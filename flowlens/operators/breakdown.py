"""Turn per-group metric sums into ranked metric rows.

A grouped aggregate yields one wide row per group (``total_flows``,
``m1`` .. ``mk``). Each wide row becomes ``k`` metric rows through an array of
structs that is sorted inside the row and exploded with its position, so the
ranking needs no window and no further shuffle: it runs where the aggregate
finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import metric_value, rate, reusable
from flowlens.operators.rules import DEFAULT_RULES, CauseRule, metric_column


@reusable
def ranked_entries(rules: Sequence[CauseRule] = DEFAULT_RULES, top_k: int | None = None) -> Column:
    """The row's metrics as an array of structs sorted by count descending, then metric order.

    Each struct holds ``metric_order``, ``metric`` and ``flows_count``; with
    ``top_k`` only the first ``k`` are kept.
    """
    entries = F.array(*[
        F.struct((-F.col(metric_column(r))).alias("neg_count"), F.lit(r.order).alias("metric_order"),
                 F.lit(r.label).alias("metric"), F.col(metric_column(r)).alias("flows_count"))
        for r in rules])
    ranked = F.array_sort(entries)
    if top_k is not None:
        ranked = F.slice(ranked, 1, int(top_k)) if top_k > 0 else F.filter(ranked, lambda e: F.lit(False))
    return ranked


@reusable
def cause_lines(rules: Sequence[CauseRule] = DEFAULT_RULES, top_k: int | None = None,
                total_col: str = "total_flows") -> Column:
    """The report text of a row's largest causes: ``<metric> \n <value>`` joined by `` \n\n ``."""
    return F.array_join(F.transform(
        ranked_entries(rules, top_k),
        lambda e: F.concat(e["metric"], F.lit(" \n "), metric_value(e["flows_count"], F.col(total_col)))),
        " \n\n ")


def metrics_long(wide: DataFrame, group_cols: Sequence[str], rules: Sequence[CauseRule] = DEFAULT_RULES,
                 top_k: int | None = None) -> DataFrame:
    """Ranked metric rows per group.

    Within a group every metric shares the group's total, so ordering by
    percentage equals ordering by flow count; the count is compared exactly
    and ties go to the lower metric order. Columns: group columns,
    ``metric_order``, ``metric``, ``flows_count``, ``total_flows``,
    ``percentage``, ``metric_rank``, ``value``. With ``top_k`` only ranks up
    to ``k`` are kept, zero counts included.
    """
    ranked = ranked_entries(rules, top_k)
    exploded = wide.select(*group_cols, "total_flows", F.posexplode(ranked).alias("pos", "entry"))
    return exploded.select(
        *group_cols,
        F.col("entry.metric_order").cast("int").alias("metric_order"),
        F.col("entry.metric").alias("metric"),
        F.col("entry.flows_count").alias("flows_count"),
        F.col("total_flows"),
        rate("entry.flows_count", "total_flows").alias("percentage"),
        (F.col("pos") + 1).cast("int").alias("metric_rank"),
        metric_value("entry.flows_count", "total_flows").alias("value"),
    )
