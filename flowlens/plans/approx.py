"""Approximate aggregates: distinct counts, percentiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and percentiles use Spark's
mergeable quantile summaries, so every group keeps a bounded sketch however
many rows it holds (the customer with a tenth of all rows included), and the
sketches merge across tasks like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import total
from flowlens.operators.filters import in_window
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START

# Relative standard deviation of the distinct-count sketches (1%: 5% is five deviations).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def approx_distinct_customers_by_day(flows: DataFrame) -> DataFrame:
    """Estimated distinct customers per UTC day of bucket_ts."""
    return flows.groupBy(T.utc_date(F.col("bucket_ts")).alias("day")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_distinct_customers_by_region(flows: DataFrame, start: int = DEFAULT_START,
                                        end: int = DEFAULT_END) -> DataFrame:
    """Estimated distinct customers per non-null region text in the window."""
    rows = in_window(flows, start, end).filter(F.col("region_id").isNotNull())
    return rows.groupBy("region_id").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_bucket_flow_percentiles(flows: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of each customer's per-bucket total flows."""
    per_bucket = flows.groupBy("customer_id", T.bucket_start(F.col("bucket_ts")).alias("bucket")).agg(
        total("flows").alias("f"))
    pct = F.percentile_approx("f", [0.5, 0.95], PERCENTILE_ACCURACY)
    out = per_bucket.groupBy("customer_id").agg(F.count(F.lit(1)).alias("buckets"), pct.alias("_p"))
    return out.select("customer_id", "buckets", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_ingest_lag_percentiles(flows: DataFrame) -> DataFrame:
    """Rows and approximate median and 99th percentile of arrival lag (seconds) per bucket day."""
    lag = T.lateness_seconds(F.col("bucket_ts"), F.col("ingest_ts"))
    pct = F.percentile_approx(lag, [0.5, 0.99], PERCENTILE_ACCURACY)
    out = flows.groupBy(T.utc_date(F.col("bucket_ts")).alias("day")).agg(F.count(F.lit(1)).alias("rows"),
                                                                           pct.alias("_p"))
    return out.select("day", "rows", F.col("_p")[0].alias("p50_lag"), F.col("_p")[1].alias("p99_lag"))


def approx_heavy_hitter_customers(flows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers carrying at least ``min_share`` of all flows, with their flow volume.

    Flows are summed per customer with Spark's spill-capable hash aggregate
    (memory per task stays bounded; partial sums absorb the largest customer),
    then compared with the grand total, a one-row aggregate of the same sums.
    The volumes are exact, which is within any error bound a sketch would give.
    """
    sums = flows.groupBy("customer_id").agg(total("flows").alias("est_flows"))
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    grand = sums.agg(total("est_flows").alias("_grand")).withColumn("_one", F.lit(1))
    joined = sums.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one")
    return joined.filter((F.col("_grand") > 0) & (F.col("est_flows") >= F.col("_grand") * F.lit(min_share))) \
        .select("customer_id", "est_flows")
