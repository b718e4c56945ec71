"""Where failures concentrate, and what probably lies behind those without a recorded reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import is_true, module_tokens, sum_when, total
from flowlens.functions.sql import window_sql
from flowlens.operators.filters import in_window
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START
from flowlens.session import shared_dir

# The dimensions of a combination; bit i of ``fixed`` is set if it fixes the i-th.
DIMENSIONS = ["day", "customer_id", "region_id", "module"]
# A hotspot has at least this part of the window's failed flows beyond what its surroundings explain.
PARTS = 1000


def failure_hotspots(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END, parts: int = PARTS) -> DataFrame:
    """Combinations of day, customer, region and module that fail more than any of their surroundings explain.

    The surroundings are the combinations that free some of the dimensions,
    the whole window included. A combination with fewer failed flows than a
    hotspot needs can't be one, and neither can any within it. So only the few
    with enough are kept, whatever the size of the table, and compared. The
    many customers and regions without enough are left out before combining.
    """
    shared_dir(flows.sparkSession)
    window = in_window(flows, start, end)
    failed = window.agg(sum_when(is_true("error"), "flows")).first()[0]
    rows = without_rare(window, failed, parts).groupBy(T.utc_date(F.col("bucket_ts")).alias("day"), "customer_id", "region_id", "modules").agg(
        total("flows").alias("total_flows"), sum_when(is_true("error"), "flows").alias("failed_flows"))
    # Once with the module free, and once for each module.
    nothing = F.array(F.lit(None).cast("string"))
    rows = rows.withColumn("module", F.explode(F.concat(nothing, F.coalesce(module_tokens("modules"), F.array().cast("array<string>")))))
    choices = []
    for fixed in range(8):
        chosen = [d for i, d in enumerate(DIMENSIONS[:3]) if fixed >> i & 1]
        choice = F.struct(F.lit(fixed).alias("fixed"), *[(F.col(d) if d in chosen else F.lit(None).cast(rows.schema[d].dataType)).alias(d)
                                                         for d in DIMENSIONS[:3]])
        choices.append(F.when(reduce(Column.__and__, [F.col(d).isNotNull() for d in chosen], F.lit(True)), choice))
    combined = rows.select("module", "total_flows", "failed_flows", F.explode(F.filter(F.array(*choices), lambda c: c.isNotNull())).alias("c"))
    fixed = (F.col("c.fixed") + F.when(F.col("module").isNotNull(), 8).otherwise(0)).alias("fixed")
    sums = combined.groupBy(fixed, *[f"c.{d}" for d in DIMENSIONS[:3]], "module").agg(
        total("total_flows").alias("total_flows"), total("failed_flows").alias("failed_flows"))
    kept = sums.filter((F.col("failed_flows") > 0) & (F.col("failed_flows") * parts >= failed)).checkpoint()

    own_rate = F.when(F.col("total_flows") == 0, F.lit(0.0)).otherwise(F.col("failed_flows") / F.col("total_flows"))
    around = kept.select(F.col("fixed").alias("_fixed"), *[F.col(d).alias(f"_{d}") for d in DIMENSIONS], own_rate.alias("rate"))
    subsets = F.filter(F.sequence(F.lit(0), F.col("fixed") - 1), lambda s: s.bitwiseAND(F.col("fixed")) == s)
    inner = kept.filter("fixed > 0").withColumn("freed", F.explode(subsets))
    same = [F.when(F.col("freed").bitwiseAND(F.lit(1 << i)) > 0, F.col(d)).eqNullSafe(F.col(f"_{d}")) for i, d in enumerate(DIMENSIONS)]
    measured = inner.join(around, [F.col("freed") == F.col("_fixed"), *same]).groupBy(*DIMENSIONS, "total_flows", "failed_flows").agg(
        F.max("rate").alias("rate"))
    found = measured.withColumn("excess", F.col("failed_flows") - F.col("total_flows") * F.col("rate"))
    return found.filter((F.col("excess") > 0) & (F.col("excess") * parts >= failed)).drop("rate")


def without_rare(flows: DataFrame, failed: int, parts: int) -> DataFrame:
    """The flows with NULL for every customer and region that has less than one of ``parts`` parts of the ``failed`` flows.

    At most ``parts`` customers and as many regions remain. No combination fixes a NULL.
    """
    rows = flows
    for d in ("customer_id", "region_id"):
        enough = flows.filter(is_true("error")).groupBy(F.col(d).alias("_value")).agg(total("flows").alias("_failed")).filter(
            (F.col("_failed") > 0) & (F.col("_failed") * parts >= failed)).select("_value")
        rows = rows.join(F.broadcast(enough), F.col(d) == F.col("_value"), "left").withColumn(d, F.col("_value")).drop("_value")
    return rows


FEATURES = ["customer_id", "region_id", "module_set", "hour"]


def unknown_failure_causes(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """The drop reasons that probably lie behind each customer's failures without a recorded one (naive Bayes).

    Failures with a reason say how often it goes with each customer, region,
    set of modules and hour. A failure without one is split among all reasons
    in proportion to how well they go with its values. The reasons are a short
    list of codes; their counts per value travel as maps.
    """
    rows = in_window(flows, start, end).filter(is_true("error") & F.col("drop_reason").isNotNull()).select(
        "customer_id", "region_id", T.hour_start(F.col("bucket_ts")).alias("hour"), "drop_reason", "flows",
        F.array_join(F.array_sort(F.coalesce(module_tokens("modules"), F.array().cast("array<string>"))), ",").alias("module_set"))
    known = rows.filter("drop_reason != ''")
    # A struct counts also when its value is NULL.
    sizes = rows.agg(*[F.count_distinct(F.struct(f)).alias(f"n_{f}") for f in FEATURES])
    reasons = known.groupBy("drop_reason").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("drop_reason", "n")).alias("reasons"))
    split = rows.filter("drop_reason = ''").groupBy(*FEATURES).agg(total("flows").alias("flows"))
    for f in FEATURES:
        seen = known.groupBy(F.col(f).alias(f"_{f}"), "drop_reason").agg(F.count("*").alias("n")).groupBy(f"_{f}").agg(
            F.map_from_entries(F.collect_list(F.struct("drop_reason", "n"))).alias(f"seen_{f}"))
        split = split.join(seen, F.col(f).eqNullSafe(F.col(f"_{f}")), "left")
    split = split.join(F.broadcast(sizes)).join(F.broadcast(reasons))

    def weight(reason: Column) -> Column:
        shares = [(F.coalesce(F.try_element_at(f"seen_{f}", reason["drop_reason"]), F.lit(0)) + 1) / (reason["n"] + F.col(f"n_{f}")) for f in FEATURES]
        return reduce(Column.__mul__, shares, reason["n"].cast("double"))

    weighed = split.withColumn("weights", F.transform("reasons", lambda r: F.struct(r["drop_reason"].alias("drop_reason"), weight(r).alias("weight"))))
    whole = F.aggregate("weights", F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    return weighed.select("customer_id", (F.col("flows") / whole).alias("unit"), F.inline("weights")).groupBy("customer_id", "drop_reason").agg(
        F.sum(F.col("unit") * F.col("weight")).alias("estimated_flows"))


# Reference queries (DuckDB) that the tests compare the jobs with.
_TOKENS = ("list_distinct(list_filter(list_transform(string_split(modules, ','), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), "
           "lambda x: x <> ''))")
_WINDOW = window_sql(DEFAULT_START, DEFAULT_END)
FAILURE_HOTSPOTS_SQL = f"""
WITH r AS (SELECT CAST(bucket_ts AT TIME ZONE 'UTC' AS DATE) AS day, customer_id, region_id, flows, CASE WHEN error THEN flows ELSE 0 END AS failed,
                  unnest(list_prepend(NULL, coalesce({_TOKENS}, []))) AS module FROM flows WHERE {_WINDOW}),
g AS (SELECT CASE WHEN m & 1 > 0 THEN day END AS day, CASE WHEN m & 2 > 0 THEN customer_id END AS customer_id,
             CASE WHEN m & 4 > 0 THEN region_id END AS region_id, module, m | CASE WHEN module IS NULL THEN 0 ELSE 8 END AS fixed,
             CAST(sum(flows) AS BIGINT) AS total_flows, CAST(sum(failed) AS BIGINT) AS failed_flows
      FROM r, (SELECT CAST(range AS INTEGER) AS m FROM range(8)) WHERE m & 4 = 0 OR region_id IS NOT NULL GROUP BY ALL),
w AS (SELECT failed_flows AS f FROM g WHERE fixed = 0),
hot AS (SELECT g.*, CAST(range AS INTEGER) AS freed FROM g, w, range(15) WHERE g.fixed > 0 AND failed_flows * {PARTS} >= f AND range < g.fixed
        AND CAST(range AS INTEGER) & g.fixed = range),
x AS (SELECT hot.day, hot.customer_id, hot.region_id, hot.module, hot.total_flows, hot.failed_flows,
             max(CASE WHEN g.total_flows = 0 THEN 0 ELSE g.failed_flows / g.total_flows END) AS rate
      FROM hot JOIN g ON g.fixed = hot.freed AND (freed & 1 = 0 OR g.day = hot.day) AND (freed & 2 = 0 OR g.customer_id = hot.customer_id)
                     AND (freed & 4 = 0 OR g.region_id = hot.region_id) AND (freed & 8 = 0 OR g.module = hot.module) GROUP BY ALL)
SELECT day, customer_id, region_id, module, total_flows, failed_flows, failed_flows - total_flows * rate AS excess FROM x, w
WHERE failed_flows - total_flows * rate > 0 AND (failed_flows - total_flows * rate) * {PARTS} >= f
"""


def _unknown_failure_causes_sql() -> str:
    n = " ".join(f"LEFT JOIN (SELECT {f}, drop_reason, count(*) AS c FROM known GROUP BY ALL) n{i} "
                 f"ON n{i}.{f} IS NOT DISTINCT FROM u.{f} AND n{i}.drop_reason = k.drop_reason" for i, f in enumerate(FEATURES))
    weight = " * ".join(["CAST(k.n AS DOUBLE)"] + [f"(coalesce(n{i}.c, 0) + 1) / (k.n + (SELECT count(*) FROM (SELECT DISTINCT {f} FROM r)))"
                                                   for i, f in enumerate(FEATURES)])
    return f"""
WITH r AS (SELECT row_number() OVER () AS id, customer_id, region_id, drop_reason, flows, floor(epoch(bucket_ts) / 3600) AS hour,
                  array_to_string(list_sort(coalesce({_TOKENS}, [])), ',') AS module_set
           FROM flows WHERE {_WINDOW} AND error AND drop_reason IS NOT NULL),
known AS (SELECT * FROM r WHERE drop_reason <> ''), k AS (SELECT drop_reason, count(*) AS n FROM known GROUP BY ALL),
w AS (SELECT u.id, u.customer_id, u.flows, k.drop_reason, {weight} AS weight FROM r u JOIN k ON u.drop_reason = '' {n})
SELECT customer_id, drop_reason, sum(flows * share) AS estimated_flows
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY id) AS share FROM w) GROUP BY ALL
"""


UNKNOWN_FAILURE_CAUSES_SQL = _unknown_failure_causes_sql()
