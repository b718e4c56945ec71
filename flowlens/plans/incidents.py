"""Periods in which unusually many customers fail at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import rate, total
from flowlens.functions.sizing import broadcast_if_bounded
from flowlens.functions.sql import metric_sums_sql, metrics_long_sql, rate_sql, scope_sql
from flowlens.operators.breakdown import ranked_entries
from flowlens.operators.rules import DEFAULT_RULES, CauseRule
from flowlens.plans.breakdown import customer_cause_sums
from flowlens.plans.timeseries import CUSTOMER_BUCKET_SERIES_SQL, customer_bucket_series
from flowlens.session import shared_dir

# A customer is hit in a bucket when at least this percentage of its flows fail.
HIT_PERCENTAGE = 50
# An incident bucket has this many hit customers, and this many times the usual share of them.
MIN_HIT_CUSTOMERS = 10
TIMES_USUAL = 2


def incident_buckets(flows: DataFrame, min_hit: int = MIN_HIT_CUSTOMERS, times_usual: int = TIMES_USUAL) -> DataFrame:
    """The buckets of all incidents with the ``incident_start`` of theirs.

    The usual share of hit customers is that over all buckets. Shares are
    compared as whole numbers. The runs are found among the incident buckets
    alone, whose number is bounded by the calendar.
    """
    shared_dir(flows.sparkSession)
    hit = F.count(F.when(F.col("percentage") >= HIT_PERCENTAGE, 1))
    buckets = customer_bucket_series(flows).groupBy("bucket").agg(hit.alias("hit"), F.count("*").alias("customers")).checkpoint()
    usual = buckets.agg(total("hit").alias("all_hit"), total("customers").alias("all_customers"))
    share, needed = (F.col(a).cast("decimal(38,0)") * F.col(b) for a, b in (("hit", "all_customers"), ("all_hit", "customers")))
    unusual = buckets.join(F.broadcast(usual)).filter((F.col("hit") >= min_hit) & (share >= needed * times_usual))
    in_time = Window.orderBy("bucket")
    run = F.unix_seconds("bucket") - T.BUCKET_SECONDS * F.row_number().over(in_time)
    return unusual.select("bucket", run.alias("run")).select(
        "bucket", F.min("bucket").over(Window.partitionBy("run")).alias("incident_start"))


def platform_incidents(flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                       rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """One row per incident: its extent, the customers hit, all flows in its buckets and their main cause.

    Incidents are found from the flows per customer and bucket. The flow rows
    of their buckets, usually few, are then read again with the cause lookups.
    """
    found = broadcast_if_bounded(incident_buckets(flows).checkpoint())
    rows = flows.withColumn("bucket", T.bucket_start(F.col("bucket_ts"))).join(found, "bucket")
    keys = ["incident_start", "customer_id"]
    sums = customer_cause_sums(rows, drop_reasons, regions, rules, keys=[*keys, "bucket"])
    measures = ["raw_total_flows", "raw_failed_flows", "total_flows", *[f"m{r.order}" for r in rules]]
    hit = rate("raw_failed_flows", "raw_total_flows") >= HIT_PERCENTAGE
    # Counted per customer first, so no task collects the customers of a large incident.
    customers = sums.groupBy(*keys).agg(F.max(hit.cast("int")).alias("hit"), *[total(m).alias(m) for m in measures])
    incidents = customers.groupBy("incident_start").agg(total("hit").alias("hit_customers"), *[total(m).alias(m) for m in measures])
    extent = found.groupBy("incident_start").agg(F.max("bucket").alias("incident_end"), F.count("*").cast("int").alias("buckets"))
    return incidents.join(extent, "incident_start").select(
        "incident_start", "incident_end", "buckets", "hit_customers", F.col("raw_total_flows").alias("total_flows"),
        F.col("raw_failed_flows").alias("failed_flows"), ranked_entries(tuple(rules), 1)[0]["metric"].alias("main_metric"))


# Reference query (DuckDB) that the tests compare the job with.
_BUCKET = "to_timestamp(floor(epoch({}) / 900) * 900)"
PLATFORM_INCIDENTS_SQL = f"""
WITH series AS ({CUSTOMER_BUCKET_SERIES_SQL}),
b AS (SELECT bucket, count(*) AS n, count(*) FILTER (WHERE percentage >= {HIT_PERCENTAGE}) AS h FROM series GROUP BY bucket),
i AS (SELECT bucket FROM b WHERE h >= {MIN_HIT_CUSTOMERS} AND h * (SELECT sum(n) FROM b) >= {TIMES_USUAL} * n * (SELECT sum(h) FROM b)),
r AS (SELECT bucket, epoch(bucket) - {T.BUCKET_SECONDS} * row_number() OVER (ORDER BY bucket) AS run FROM i),
inc AS (SELECT bucket, min(bucket) OVER (PARTITION BY run) AS incident_start FROM r),
extent AS (SELECT incident_start, max(bucket) AS incident_end, CAST(count(*) AS INTEGER) AS buckets FROM inc GROUP BY incident_start),
hit AS (SELECT incident_start, count(DISTINCT customer_id) AS hit_customers FROM inc JOIN series USING (bucket)
        WHERE percentage >= {HIT_PERCENTAGE} GROUP BY incident_start),
raw AS (SELECT incident_start, CAST(sum(flows) AS BIGINT) AS total_flows, CAST(coalesce(sum(flows) FILTER (WHERE error), 0) AS BIGINT) AS failed_flows
        FROM flows JOIN inc ON {_BUCKET.format('bucket_ts')} = inc.bucket GROUP BY incident_start),
scope AS (SELECT incident_start, {metric_sums_sql(DEFAULT_RULES)} FROM ({scope_sql('TRUE')}) s
          JOIN inc ON {_BUCKET.format('s.bucket_ts')} = inc.bucket GROUP BY incident_start),
cause AS ({metrics_long_sql('scope', ['incident_start'], DEFAULT_RULES, top_k=1)})
SELECT incident_start, incident_end, buckets, hit_customers, total_flows, failed_flows, metric AS main_metric
FROM extent JOIN hit USING (incident_start) JOIN raw USING (incident_start) JOIN (SELECT incident_start, metric FROM cause) USING (incident_start)
"""
