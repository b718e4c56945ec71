"""Customers whose traffic stopped for unusually long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.plans.hygiene import FLOWS_QUARANTINE_SQL, flows_quarantine

# A silence is reported when it lasts this many times the customer's average distance between active buckets.
TIMES_USUAL = 10


def traffic_dropouts(flows: DataFrame, times_usual: int = TIMES_USUAL) -> DataFrame:
    """Silences that are long for the customer, those that last until now included.

    Only rows with a valid time and with flows count. 'Now' is the latest
    active bucket of any customer, for which the bucket times are read once more.
    """
    active = flows_quarantine(flows).filter("quarantine_reason IS NULL AND flows > 0").select("customer_id", "bucket_ts")
    latest = F.broadcast(active.agg(F.unix_seconds(F.max("bucket_ts")).alias("latest")))
    own = Window.partitionBy("customer_id")
    buckets = active.distinct().join(latest).select(
        "customer_id", "bucket_ts", "latest", F.lead("bucket_ts").over(own.orderBy("bucket_ts")).alias("active_again"),
        F.count("*").over(own).alias("active"), F.unix_seconds(F.min("bucket_ts").over(own)).alias("first"))
    step = F.lit(T.BUCKET_SECONDS)
    # A silence that goes on ends with the latest bucket, in which the customer isn't active either.
    end = F.coalesce(F.unix_seconds("active_again"), F.col("latest") + step)
    silent = ((end - F.unix_seconds("bucket_ts")) / step - 1).cast("long")
    span = ((F.col("latest") - F.col("first")) / step + 1).cast("long")
    return buckets.withColumns({"silent_buckets": silent, "span": span}).filter(
        (F.col("silent_buckets") > 0) & (F.col("silent_buckets") * F.col("active") >= times_usual * F.col("span"))).select(
        "customer_id", F.timestamp_seconds(F.unix_seconds("bucket_ts") + step).alias("silent_from"), "active_again", "silent_buckets")


# Reference query (DuckDB) that the tests compare the job with.
TRAFFIC_DROPOUTS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(epoch(bucket_ts) AS BIGINT) AS b FROM ({FLOWS_QUARANTINE_SQL})
           WHERE quarantine_reason IS NULL AND flows > 0),
g AS (SELECT *, (SELECT max(b) FROM a) AS latest, lead(b) OVER (PARTITION BY customer_id ORDER BY b) AS nxt,
             count(*) OVER (PARTITION BY customer_id) AS n, min(b) OVER (PARTITION BY customer_id) AS first FROM a),
s AS (SELECT *, (coalesce(nxt, latest + 900) - b) // 900 - 1 AS silent FROM g)
SELECT customer_id, to_timestamp(b + 900) AS silent_from, to_timestamp(nxt) AS active_again, CAST(silent AS BIGINT) AS silent_buckets
FROM s WHERE silent > 0 AND silent * n >= {TIMES_USUAL} * ((latest - first) // 900 + 1)
"""
