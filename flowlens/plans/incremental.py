"""Keeping the daily customer rollup current as flow rows arrive.

Flows are consumed by UTC date of arrival (``ingest_ts``), one day after the
other. The sums of each arrival day are stored in a folder of their own, split
by bucket day, and the rollup adds them up. A log holds the number of rows and
a checksum per arrival day, written once the day is done: a run takes only the
days that differ from it, so a stopped run goes on after its last day, replaced
rows are noticed, and applying a day twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.plans.timeseries import daily_customer_rollup
from flowlens.sources.sinks import read_if_exists, replace_partitions, replace_table

KEYS = ["customer_id", "day"]
MEASURES = ["rows", "total_flows", "failed_flows", "unknown_failed_flows", "null_error_flows"]
ROLLUP_COLUMNS = KEYS + MEASURES
# The columns that the rollup depends on.
SUMMED = ["bucket_ts", "customer_id", "flows", "error", "drop_reason"]
# The arrival day of rows without an arrival time.
UNDATED = dt.date(1970, 1, 1)


def pending_days(flows: DataFrame, log: str) -> DataFrame:
    """Arrival days whose rows differ from those applied, by their number and checksum."""
    arrived = F.coalesce(T.utc_date(F.col("ingest_ts")), F.lit(UNDATED)).alias("arrival_day")
    found = flows.groupBy(arrived).agg(F.count("*").alias("applied_rows"),
                                       F.sum(F.xxhash64(*SUMMED).cast("decimal(38,0)")).alias("checksum"))
    done = read_if_exists(flows.sparkSession, log)
    return found if done is None else found.join(done, found.columns, "left_anti")


def rows_arrived_on(flows: DataFrame, day: dt.date) -> DataFrame:
    """The flows of one arrival day; the day's bounds reach the scan."""
    if day == UNDATED:
        return flows.filter(F.coalesce(T.utc_date(F.col("ingest_ts")), F.lit(UNDATED)) == F.lit(day))
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return flows.filter((F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(start + dt.timedelta(days=1))))


def apply_day(flows: DataFrame, day: dt.date, parts: str, table: str) -> None:
    """Replace the sums of one arrival day and rewrite the rollup of the bucket days that it touches or touched before.

    Only the folders of these bucket days are read.
    """
    own = f"{parts}/arrival_day={day}"
    before = read_if_exists(flows.sparkSession, own)
    touched = set() if before is None else {r.day for r in before.select("day").distinct().collect()}
    sums = replace_table(daily_customer_rollup(rows_arrived_on(flows, day)), own, ["day"])
    touched |= {r.day for r in sums.select("day").distinct().collect()}
    wanted = F.col("day").isin([d for d in touched if d]) | (F.col("day").isNull() if None in touched else F.lit(False))
    current = flows.sparkSession.read.schema(sums.schema).parquet(parts).filter(wanted).groupBy(*KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    replace_partitions(current, table, ["day"])


def daily_rollup_upsert(flows: DataFrame, out_dir: str) -> DataFrame:
    """Bring the rollup up to date with all rows that have arrived and return it."""
    table, parts, log = f"{out_dir}/table", f"{out_dir}/by-arrival", f"{out_dir}/applied-days"
    pending = pending_days(flows, log)
    for row in sorted(pending.collect()):
        apply_day(flows, row.arrival_day, parts, table)
        replace_partitions(flows.sparkSession.createDataFrame([row], pending.schema), log, ["arrival_day"])
    stored = read_if_exists(flows.sparkSession, table)
    return daily_customer_rollup(flows.limit(0)) if stored is None else stored.select(*ROLLUP_COLUMNS)
