"""Failure-cause breakdowns: pooled, per customer, per top customer and per hour.

All breakdowns share one shape: the window's flow rows go through
``cause_scope`` (two broadcast lookups collapsed to one row per key), are
summed once per group with one conditional sum per rule, and the wide result
is turned into ranked metric rows inside each row (``metrics_long``). Adding
rules adds columns to the same aggregate, never another scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import contains_ci, rate, total
from flowlens.functions.sql import (metric_sums_sql, metrics_long_sql, rate_sql, rule_condition_sql, scope_sql,
                                    window_sql)
from flowlens.operators.accounts import with_names
from flowlens.operators.breakdown import metrics_long
from flowlens.operators.filters import for_customers, in_window
from flowlens.operators.ranking import top_n
from flowlens.operators.rules import DEFAULT_RULES, EXAMPLE_EXTRA_RULES, CauseRule, metric_column
from flowlens.operators.scope import cause_scope, conjunction_name, metric_sums
from flowlens.plans.customers import busiest_order
from flowlens.plans.defaults import (DEFAULT_CUSTOMER_IDS, DEFAULT_END, DEFAULT_START, NEXT_END, NEXT_START, TOP_K,
                                     TOP_N)

BREAKDOWN_COLUMNS = ["metric_order", "metric", "flows_count", "total_flows", "percentage", "metric_rank", "value"]


def customer_cause_sums(flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                        rules: Sequence[CauseRule] = DEFAULT_RULES,
                        keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One row per key: raw flows and failures plus the scope total and one sum per rule.

    Columns: keys, ``raw_total_flows``, ``raw_failed_flows`` (no lookup
    copies, as the customer ranking counts them), ``total_flows`` (scope
    total over copies) and ``m<order>`` per rule.
    """
    scope = cause_scope(flows, drop_reasons, regions, rules, keep=keys)
    return scope.groupBy(*keys).agg(total("flows").alias("raw_total_flows"),
                                    total("failed").alias("raw_failed_flows"), *metric_sums(rules))


def failure_breakdown(flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame, start: int = DEFAULT_START,
                      end: int = DEFAULT_END, customer_ids: Iterable[int] | None = None,
                      rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The metrics pooled over all customers (``customer_ids=None``) or a list of them; one row per rule."""
    scoped = cause_scope(for_customers(in_window(flows, start, end), customer_ids), drop_reasons, regions, rules)
    return metrics_long(scoped.agg(*metric_sums(rules)), [], rules).select(*BREAKDOWN_COLUMNS)


def failure_breakdown_all(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END):
    return failure_breakdown(flows, drop_reasons, regions, start, end)


def failure_breakdown_customers(flows, drop_reasons, regions, customer_ids=DEFAULT_CUSTOMER_IDS,
                                start=DEFAULT_START, end=DEFAULT_END):
    return failure_breakdown(flows, drop_reasons, regions, start, end, customer_ids=customer_ids)


def custom_rule_breakdown(flows, drop_reasons, regions, rules: Sequence[CauseRule] = DEFAULT_RULES + EXAMPLE_EXTRA_RULES,
                          start=DEFAULT_START, end=DEFAULT_END):
    """The pooled breakdown under caller-supplied rules, ranked over all rules."""
    return failure_breakdown(flows, drop_reasons, regions, start, end, rules=rules)


def metric_breakdown_by_customer(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                                 rules: Sequence[CauseRule] = DEFAULT_RULES, top_k: int | None = None) -> DataFrame:
    """The metrics of every customer with rows in the window, ranked within each customer."""
    wide = customer_cause_sums(in_window(flows, start, end), drop_reasons, regions, rules)
    return metrics_long(wide, ["customer_id"], rules, top_k=top_k).select("customer_id", *BREAKDOWN_COLUMNS)


def top_causes_all_customers(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END, k: int = TOP_K):
    """The ``k`` largest causes of every customer in the window, zero counts included."""
    return metric_breakdown_by_customer(flows, drop_reasons, regions, start, end, top_k=k)


def customer_cause_profiles(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                            rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """One wide row per customer: scope total and each metric's unrounded share of it."""
    wide = customer_cause_sums(in_window(flows, start, end), drop_reasons, regions, rules)
    return wide.select("customer_id", "total_flows",
                       *[rate(metric_column(r), "total_flows").alias(f"m{r.order}_pct") for r in rules])


def ranked_top_customers(per_customer: DataFrame, accounts: DataFrame, n: int,
                         rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Top ``n`` name groups from per-customer sums, carrying the scope total and rule sums along.

    Columns: customer_rank, customer_id, name, failed_flows and total_flows
    (raw, multiplied by account copies), scope_total_flows and ``m<order>``.
    Carrying the metric sums through the ranking keeps the plan a single line
    from the scan: nothing joins back to the per-customer aggregate.
    """
    sums = per_customer.select("customer_id", F.col("raw_failed_flows").alias("failed_flows"),
                               F.col("raw_total_flows").alias("total_flows"),
                               F.col("total_flows").alias("scope_total_flows"),
                               *[metric_column(r) for r in rules])
    named = with_names(sums, accounts, ["failed_flows", "total_flows"],
                       carry=("scope_total_flows", *[metric_column(r) for r in rules]))
    return top_n(named, n, busiest_order())


def top_customer_breakdown(flows, accounts, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                           n: int = TOP_N, rules: Sequence[CauseRule] = DEFAULT_RULES,
                           top_k: int | None = None) -> DataFrame:
    """All metrics for each of the window's top customers, from a single pass over the window.

    One per-customer aggregate carries both the ranking sums and the rule
    sums, so the window is scanned once and the ranking feeds the metrics
    directly.
    """
    per_customer = customer_cause_sums(in_window(flows, start, end), drop_reasons, regions, rules)
    top = ranked_top_customers(per_customer, accounts, n, rules).drop("total_flows") \
        .withColumnRenamed("scope_total_flows", "total_flows")
    return metrics_long(top, ["customer_rank", "customer_id", "name"], rules, top_k=top_k).select(
        "customer_rank", "customer_id", "name", *BREAKDOWN_COLUMNS)


def top_customer_causes(flows, accounts, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                        n: int = TOP_N, k: int = TOP_K, rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The ``k`` largest causes of each top customer; every rank has exactly ``k`` rows."""
    out = top_customer_breakdown(flows, accounts, drop_reasons, regions, start, end, n, rules, top_k=k)
    return out.select("customer_rank", "metric_rank", "customer_id", "name", "metric_order", "metric",
                      "flows_count", "total_flows", "percentage", "value")


def metric_overlap_counts(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                          rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Failed flows over copies meeting two metrics at once, for every pair of metrics."""
    pairs = list(combinations(sorted(rules, key=lambda r: r.order), 2))
    scoped = cause_scope(in_window(flows, start, end), drop_reasons, regions, rules, conjunctions=pairs)
    sums = scoped.agg(*[F.coalesce(F.sum(conjunction_name(p)), F.lit(0)).cast("long").alias(conjunction_name(p))
                        for p in pairs])
    entries = F.array(*[F.struct(F.lit(a.order).alias("metric_a"), F.lit(b.order).alias("metric_b"),
                                 F.col(conjunction_name((a, b))).alias("overlap_flows")) for a, b in pairs])
    return sums.select(F.inline(entries)).select(F.col("metric_a").cast("int"), F.col("metric_b").cast("int"),
                                                  "overlap_flows")


def uncategorised_failures_by_customer(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                                       rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Per customer, failed flows over copies and the part that no rule explains."""
    scoped = cause_scope(in_window(flows, start, end), drop_reasons, regions, rules, conjunctions=[],
                         keep=["customer_id", "error"], none_of=rules)
    copies = F.col("scope_flows")
    grouped = scoped.filter(F.col("error") == F.lit(True)).groupBy("customer_id").agg(
        total(copies).alias("failed_flows"), total("uncategorised").alias("uncategorised_flows"))
    return grouped.select("customer_id", "failed_flows", "uncategorised_flows",
                          (rate("uncategorised_flows", "failed_flows") / 100.0).alias("share"))


def mitm_suspect_customers(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                           min_flows: int = 100, min_ratio: float = 0.75) -> DataFrame:
    """Customers whose unexplained failures (metric 3) mostly involve the TLS module (metric 4)."""
    rules = [r for r in DEFAULT_RULES if r.order in (3, 4)]
    wide = customer_cause_sums(in_window(flows, start, end), drop_reasons, regions, rules)
    return (wide.filter((F.col("m4") >= min_flows) & (F.col("m4") >= F.col("m3") * F.lit(min_ratio)))
            .select("customer_id", F.col("m3").alias("unknown_flows"), F.col("m4").alias("mitm_flows"),
                    (F.col("m4").cast("double") / F.col("m3")).alias("ratio")))


def breakdown_window_compare(flows, drop_reasons, regions, start_a=DEFAULT_START, end_a=DEFAULT_END,
                             start_b=NEXT_START, end_b=NEXT_END,
                             rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Pooled breakdowns of two windows side by side, from one scan covering both."""
    ts = F.col("bucket_ts")
    in_a = ts.between(T.epoch_literal(start_a), T.epoch_literal(end_a))
    in_b = ts.between(T.epoch_literal(start_b), T.epoch_literal(end_b))
    rows = flows.filter(in_a | in_b).withColumn("_in_a", in_a).withColumn("_in_b", in_b)
    scoped = cause_scope(rows, drop_reasons, regions, rules, keep=["_in_a", "_in_b"])
    sums = []
    for side in ("a", "b"):
        flag = F.col(f"_in_{side}")
        sums.append(F.coalesce(F.sum(F.when(flag, F.col("scope_flows"))), F.lit(0)).cast("long").alias(f"total_{side}"))
        for r in rules:
            sums.append(F.coalesce(F.sum(F.when(flag, F.col(metric_column(r)))), F.lit(0)).cast("long")
                        .alias(f"{metric_column(r)}_{side}"))
    wide = scoped.agg(*sums)
    entries = F.array(*[F.struct(F.lit(r.order).alias("metric_order"), F.lit(r.label).alias("metric"),
                                 F.col(f"{metric_column(r)}_a").alias("flows_count_a"),
                                 F.col(f"{metric_column(r)}_b").alias("flows_count_b")) for r in rules])
    out = wide.select("total_a", "total_b", F.inline(entries))
    return out.select(
        F.col("metric_order").cast("int"), "metric", "flows_count_a",
        rate("flows_count_a", "total_a").alias("percentage_a"), "flows_count_b",
        rate("flows_count_b", "total_b").alias("percentage_b"),
        (rate("flows_count_b", "total_b") - rate("flows_count_a", "total_a")).alias("delta"))


def hourly_metric_rollup(flows, drop_reasons, regions, rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The pooled metrics for every UTC hour of data (whole table)."""
    rows = flows.withColumn("hour", T.hour_start(F.col("bucket_ts")))
    wide = cause_scope(rows, drop_reasons, regions, rules, keep=["hour"]).groupBy("hour").agg(*metric_sums(rules))
    entries = F.array(*[F.struct(F.lit(r.order).alias("metric_order"), F.col(metric_column(r)).alias("flows_count"))
                        for r in rules])
    out = wide.select("hour", "total_flows", F.inline(entries))
    return out.select("hour", F.col("metric_order").cast("int"), "flows_count", "total_flows",
                      rate("flows_count", "total_flows").alias("percentage"))


def sampled_failure_breakdown(flows, drop_reasons, regions, start=DEFAULT_START, end=DEFAULT_END,
                              fraction: float = 0.1, seed: int = 17,
                              rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Estimate the pooled breakdown from a Bernoulli row sample of the window."""
    sample = in_window(flows, start, end).sample(withReplacement=False, fraction=float(fraction), seed=seed)
    wide = cause_scope(sample, drop_reasons, regions, rules).agg(*metric_sums(rules))
    entries = F.array(*[F.struct(F.lit(r.order).alias("metric_order"), F.lit(r.label).alias("metric"),
                                 F.col(metric_column(r)).alias("flows_count")) for r in rules])
    out = wide.select("total_flows", F.inline(entries))
    return out.select(F.col("metric_order").cast("int"), "metric",
                      (F.col("flows_count") / F.lit(float(fraction))).alias("est_flows_count"),
                      rate("flows_count", "total_flows").alias("est_percentage"))


def reason_metric_map(drop_reasons: DataFrame, rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Which category rules each drop-reason lookup row feeds."""
    cat_rules = [r for r in rules if r.on_category]
    flags = [contains_ci("category", r.pattern).alias(f"m{r.order}") for r in cat_rules]
    out = drop_reasons.select("drop_reason", "category", *flags)
    matches = sum((F.col(f"m{r.order}").cast("int") for r in cat_rules), F.lit(0))
    return out.withColumn("matches", matches.cast("int"))


# Reference queries (DuckDB, default parameters) that the tests compare the jobs with.
def _breakdown_sql(where: str, rules=DEFAULT_RULES) -> str:
    return (f"WITH s AS ({scope_sql(where)}), w AS (SELECT {metric_sums_sql(rules)} FROM s) "
            f"{metrics_long_sql('w', [], rules)}")


FAILURE_BREAKDOWN_ALL_SQL = _breakdown_sql(window_sql(DEFAULT_START, DEFAULT_END, "f.bucket_ts"))
FAILURE_BREAKDOWN_CUSTOMERS_SQL = _breakdown_sql(
    window_sql(DEFAULT_START, DEFAULT_END, "f.bucket_ts") +
    f" AND f.customer_id IN ({', '.join(str(i) for i in DEFAULT_CUSTOMER_IDS)})")
CUSTOM_RULE_BREAKDOWN_SQL = _breakdown_sql(window_sql(DEFAULT_START, DEFAULT_END, "f.bucket_ts"),
                                           DEFAULT_RULES + EXAMPLE_EXTRA_RULES)

_PER_CUSTOMER = (f"WITH s AS ({scope_sql(window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts'), 'f.customer_id')}), "
                 f"w AS (SELECT customer_id, {metric_sums_sql(DEFAULT_RULES)} FROM s GROUP BY customer_id) ")
METRIC_BREAKDOWN_BY_CUSTOMER_SQL = _PER_CUSTOMER + metrics_long_sql("w", ["customer_id"], DEFAULT_RULES)
TOP_CAUSES_ALL_CUSTOMERS_SQL = _PER_CUSTOMER + metrics_long_sql("w", ["customer_id"], DEFAULT_RULES, top_k=TOP_K)
CUSTOMER_CAUSE_PROFILES_SQL = _PER_CUSTOMER + "SELECT customer_id, total_flows, " + ", ".join(
    f"{rate_sql(f'm{r.order}', 'total_flows')} AS m{r.order}_pct" for r in DEFAULT_RULES) + " FROM w"
MITM_SUSPECT_CUSTOMERS_SQL = _PER_CUSTOMER + (
    "SELECT customer_id, m3 AS unknown_flows, m4 AS mitm_flows, CAST(m4 AS DOUBLE) / m3 AS ratio FROM w "
    "WHERE m4 >= 100 AND m4 >= 0.75 * m3")

_TOP_SCOPE = f"""
WITH j AS (
  SELECT f.customer_id, CASE WHEN a.account IS NULL OR a.account = '' THEN CAST(f.customer_id AS VARCHAR)
         ELSE a.account END AS name, f.flows, f.error
  FROM flows f LEFT JOIN accounts a ON f.customer_id = a.config_id
  WHERE {window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts')}
), g AS (SELECT customer_id, name, sum(flows) AS t FROM j GROUP BY customer_id, name),
top AS (SELECT CAST(row_number() OVER (ORDER BY t DESC, customer_id, name) AS INTEGER) AS customer_rank,
               customer_id, name FROM g ORDER BY t DESC, customer_id, name LIMIT {TOP_N}),
s AS ({scope_sql(window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts'), 'f.customer_id')}),
pc AS (SELECT customer_id, {metric_sums_sql(DEFAULT_RULES)} FROM s GROUP BY customer_id),
w AS (SELECT top.customer_rank, top.customer_id, top.name, pc.* EXCLUDE (customer_id)
      FROM top JOIN pc ON top.customer_id = pc.customer_id)
"""
TOP_CUSTOMER_BREAKDOWN_SQL = _TOP_SCOPE + metrics_long_sql("w", ["customer_rank", "customer_id", "name"],
                                                           DEFAULT_RULES)
TOP_CUSTOMER_CAUSES_SQL = _TOP_SCOPE + (
    "SELECT customer_rank, metric_rank, customer_id, name, metric_order, metric, flows_count, total_flows, "
    "percentage, value FROM (" + metrics_long_sql("w", ["customer_rank", "customer_id", "name"], DEFAULT_RULES,
                                                   top_k=TOP_K) + ")")

_PAIRS = list(combinations(DEFAULT_RULES, 2))
METRIC_OVERLAP_COUNTS_SQL = (
    f"WITH s AS ({scope_sql(window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts'))}) " + " UNION ALL ".join(
        f"SELECT CAST({a.order} AS INTEGER) AS metric_a, CAST({b.order} AS INTEGER) AS metric_b, "
        f"CAST(coalesce(sum(CASE WHEN error AND {rule_condition_sql(a)} AND {rule_condition_sql(b)} "
        f"THEN flows END), 0) AS BIGINT) AS overlap_flows FROM s" for a, b in _PAIRS))

_ANY_RULE = " OR ".join(f"coalesce({rule_condition_sql(r)}, FALSE)" for r in DEFAULT_RULES)
UNCATEGORISED_FAILURES_BY_CUSTOMER_SQL = (
    f"WITH s AS ({scope_sql(window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts'), 'f.customer_id')}) "
    f"SELECT customer_id, CAST(sum(flows) AS BIGINT) AS failed_flows, "
    f"CAST(coalesce(sum(CASE WHEN NOT ({_ANY_RULE}) THEN flows END), 0) AS BIGINT) AS uncategorised_flows, "
    f"CASE WHEN sum(flows) = 0 THEN 0.0 ELSE CAST(coalesce(sum(CASE WHEN NOT ({_ANY_RULE}) THEN flows END), 0) "
    f"AS DOUBLE) / CAST(sum(flows) AS DOUBLE) END AS share "
    f"FROM s WHERE error GROUP BY customer_id")

BREAKDOWN_WINDOW_COMPARE_SQL = f"""
WITH a AS ({_breakdown_sql(window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts'))}),
b AS ({_breakdown_sql(window_sql(NEXT_START, NEXT_END, 'f.bucket_ts'))})
SELECT a.metric_order, a.metric, a.flows_count AS flows_count_a, a.percentage AS percentage_a,
       b.flows_count AS flows_count_b, b.percentage AS percentage_b, b.percentage - a.percentage AS delta
FROM a JOIN b ON a.metric_order = b.metric_order
"""

HOURLY_METRIC_ROLLUP_SQL = (
    f"WITH s AS ({scope_sql('TRUE', 'to_timestamp(floor(epoch(f.bucket_ts) / 3600) * 3600) AS hour')}), "
    f"w AS (SELECT hour, {metric_sums_sql(DEFAULT_RULES)} FROM s GROUP BY hour) " + " UNION ALL ".join(
        f"SELECT hour, CAST({r.order} AS INTEGER) AS metric_order, m{r.order} AS flows_count, total_flows, "
        f"{rate_sql(f'm{r.order}', 'total_flows')} AS percentage FROM w" for r in DEFAULT_RULES))

REASON_METRIC_MAP_SQL = "SELECT drop_reason, category, " + ", ".join(
    f"coalesce({rule_condition_sql(r)}, FALSE) AS m{r.order}" for r in DEFAULT_RULES if r.on_category) + \
    ", CAST(" + " + ".join(f"CAST(coalesce({rule_condition_sql(r)}, FALSE) AS INTEGER)"
                           for r in DEFAULT_RULES if r.on_category) + " AS INTEGER) AS matches FROM drop_reasons"
