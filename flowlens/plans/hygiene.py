"""Data-hygiene jobs over the flow table and its lookups.

Repeated deliveries, clock problems, late arrivals and lookup gaps are found
with grouped aggregates over the columns that define a delivery. The lookups
are collapsed to one row per key before they meet the fact table, so checking
a key never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import is_true, module_tokens, rate, strip_ws, sum_when, total
from flowlens.functions.sizing import broadcast_if_bounded
from flowlens.functions.sql import window_sql
from flowlens.operators.filters import in_window
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START
from flowlens.schemas import FLOW_VALUE_COLUMNS

LATE_SECONDS = 3600
STALE_DAYS = 30


def copies_together(flows: DataFrame) -> DataFrame:
    """The flows with all copies of a row in one partition.

    Few rows have copies. Grouping them before the shuffle as well would fill
    each reading task's memory and save next to nothing.
    """
    return flows.repartition(*FLOW_VALUE_COLUMNS)


def flows_duplicate_groups(flows: DataFrame) -> DataFrame:
    """Sets of two or more rows equal in every column but ingest_ts (NULLs equal)."""
    arrivals = copies_together(flows).groupBy(*FLOW_VALUE_COLUMNS, "ingest_ts").agg(F.count(F.lit(1)).alias("_n"))
    grouped = arrivals.groupBy(*FLOW_VALUE_COLUMNS).agg(
        F.sum("_n").cast("int").alias("copies"), F.count("ingest_ts").cast("int").alias("arrivals"),
        F.min("ingest_ts").alias("first_ingest_ts"), F.max("ingest_ts").alias("last_ingest_ts"))
    return grouped.filter(F.col("copies") >= 2)


def flows_deduplicated(flows: DataFrame) -> DataFrame:
    """One row per set of repeated deliveries, carrying the earliest arrival time."""
    return copies_together(flows).groupBy(*FLOW_VALUE_COLUMNS).agg(F.min("ingest_ts").alias("ingest_ts"))


def quarantine_reason(bucket_ts: F.Column, ingest_ts: F.Column) -> F.Column:
    """'off_grid', 'ahead' (bucket after arrival) or 'stale' (over 30 days old at arrival); NULL when valid."""
    stale = F.unix_micros(ingest_ts) - F.unix_micros(bucket_ts) > F.lit(STALE_DAYS * T.DAY_SECONDS * T.MICROS)
    return (F.when(~T.on_grid(bucket_ts), F.lit("off_grid"))
            .when(bucket_ts > ingest_ts, F.lit("ahead"))
            .when(stale, F.lit("stale")))


def flows_quarantine(flows: DataFrame) -> DataFrame:
    """Every flow row with its quarantine reason, NULL for valid rows."""
    return flows.withColumn("quarantine_reason", quarantine_reason(F.col("bucket_ts"), F.col("ingest_ts")))


def late_arrivals_by_day(flows: DataFrame) -> DataFrame:
    """Per bucket day: rows, flows, rows and flows over an hour late, and the largest lateness."""
    micros = F.unix_micros("ingest_ts") - F.unix_micros("bucket_ts") - F.lit(T.BUCKET_SECONDS * T.MICROS)
    late = micros > F.lit(LATE_SECONDS * T.MICROS)
    keyed = flows.select(T.utc_date(F.col("bucket_ts")).alias("day"), "flows", micros.alias("_lag"),
                         late.alias("_late"))
    out = keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"), sum_when(F.col("_late"), "flows").alias("late_flows"),
        F.max("_lag").alias("_max"))
    step = F.lit(T.MICROS)
    return out.select("day", "rows", "total_flows", "late_rows", "late_flows",
                      ((F.col("_max") - F.pmod(F.col("_max"), step)) / step).cast("long").alias("max_lateness_seconds"))


def _reason_keys(drop_reasons: DataFrame) -> DataFrame:
    return broadcast_if_bounded(drop_reasons.select(F.col("drop_reason").alias("_reason_key")).distinct())


def _region_keys(regions: DataFrame) -> DataFrame:
    return broadcast_if_bounded(regions.select(F.col("region_id").cast("string").alias("_region_key")).distinct())


def flows_quality_profile(flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame) -> DataFrame:
    """One row of data-quality counts over the whole flow table.

    Rows are grouped once by all eight columns (the grouping that finds exact
    repeats); every other count is a condition on the group's values weighted
    by its row count, so the table is read and shuffled once.
    """
    groups = copies_together(flows).groupBy(*flows.columns).agg(F.count(F.lit(1)).alias("_n"))
    joined = (groups
              .join(_reason_keys(drop_reasons), F.col("drop_reason") == F.col("_reason_key"), "left")
              .join(_region_keys(regions), F.col("region_id") == F.col("_region_key"), "left"))
    lag = F.unix_micros("ingest_ts") - F.unix_micros("bucket_ts") - F.lit(T.BUCKET_SECONDS * T.MICROS)

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        rows_where(F.col("error").isNull()).alias("null_error_rows"),
        rows_where(F.col("drop_reason").isNull()).alias("null_reason_rows"),
        rows_where(F.col("drop_reason") == "").alias("empty_reason_rows"),
        rows_where(F.col("modules").isNull()).alias("null_modules_rows"),
        rows_where(F.col("region_id").isNull()).alias("null_region_rows"),
        rows_where(F.col("region_id").isNotNull() & F.col("_region_key").isNull()).alias("unmatched_region_rows"),
        rows_where(F.col("drop_reason").isNotNull() & (F.col("drop_reason") != "") & F.col("_reason_key").isNull())
        .alias("unlisted_reason_rows"),
        rows_where(~T.on_grid(F.col("bucket_ts"))).alias("off_grid_rows"),
        rows_where(F.col("bucket_ts") > F.col("ingest_ts")).alias("ahead_rows"),
        rows_where(lag > F.lit(LATE_SECONDS * T.MICROS)).alias("late_rows"),
        rows_where(F.col("flows") == 0).alias("zero_flow_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeat_rows"))


def failed_flows_by_drop_reason(flows: DataFrame, drop_reasons: DataFrame, start: int = DEFAULT_START,
                                end: int = DEFAULT_END) -> DataFrame:
    """Flow and failure totals per raw drop reason, with what the lookup says about it."""
    sums = in_window(flows, start, end).groupBy("drop_reason").agg(
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
        sum_when(is_true("error"), "flows").alias("failed_flows"))
    lookup = drop_reasons.groupBy(F.col("drop_reason").alias("_key")).agg(
        F.count(F.lit(1)).cast("int").alias("lookup_rows"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    joined = sums.join(broadcast_if_bounded(lookup), F.col("drop_reason") == F.col("_key"), "left")
    return joined.select("drop_reason", "rows", "total_flows", "failed_flows",
                         F.coalesce("lookup_rows", F.lit(0)).alias("lookup_rows"),
                         F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))


def unlisted_drop_reasons(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Drop reasons of the flow table that the lookup lacks, flagged when only case or spaces differ."""
    sums = (flows.filter(F.col("drop_reason").isNotNull() & (F.col("drop_reason") != ""))
            .groupBy("drop_reason").agg(F.count(F.lit(1)).alias("rows"),
                                        sum_when(is_true("error"), "flows").alias("failed_flows")))
    exact = _reason_keys(drop_reasons)
    folded = broadcast_if_bounded(drop_reasons.select(F.lower(strip_ws("drop_reason")).alias("_folded"))
                                  .distinct())
    unlisted = sums.join(exact, F.col("drop_reason") == F.col("_reason_key"), "left_anti")
    return unlisted.join(folded, F.lower(strip_ws("drop_reason")) == F.col("_folded"), "left").select(
        "drop_reason", "rows", "failed_flows", F.col("_folded").isNotNull().alias("near_match"))


def lookup_key_duplicates(drop_reasons: DataFrame, regions: DataFrame) -> DataFrame:
    """Lookup keys present in two or more rows; each such key multiplies the flows it matches."""
    reasons = drop_reasons.groupBy(F.col("drop_reason").alias("key")).agg(F.count(F.lit(1)).cast("int").alias("rows"))
    regs = regions.groupBy(F.col("region_id").cast("string").alias("key")).agg(
        F.count(F.lit(1)).cast("int").alias("rows"))
    return (reasons.filter(F.col("rows") >= 2).select(F.lit("drop_reasons").alias("lookup"), "key", "rows")
            .unionByName(regs.filter(F.col("rows") >= 2).select(F.lit("regions").alias("lookup"), "key", "rows")))


def region_failure_breakdown(flows: DataFrame, regions: DataFrame, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """Flows, failures and rate per region text, with the lookup rows the text matches exactly."""
    sums = in_window(flows, start, end).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
        sum_when(is_true("error"), "flows").alias("failed_flows"))
    lookup = regions.groupBy(F.col("region_id").cast("string").alias("_key")).agg(
        F.count(F.lit(1)).cast("int").alias("lookup_rows"),
        F.array_sort(F.collect_set("region_name")).alias("region_names"))
    joined = sums.join(broadcast_if_bounded(lookup), F.col("region_id") == F.col("_key"), "left")
    return joined.select("region_id", "rows", "total_flows", "failed_flows",
                         rate("failed_flows", "total_flows").alias("percentage"),
                         F.coalesce("lookup_rows", F.lit(0)).alias("lookup_rows"),
                         F.coalesce("region_names", F.array().cast("array<string>")).alias("region_names"))


def region_failure_map(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Every regions row with the totals of the flow rows whose region text names it exactly."""
    sums = flows.filter(F.col("region_id").isNotNull()).groupBy(F.col("region_id").alias("_key")).agg(
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
        sum_when(is_true("error"), "flows").alias("failed_flows"))
    joined = regions.join(sums, regions["region_id"].cast("string") == sums["_key"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "region_id", "region_name", "latitude", "longitude", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("total_flows", zero).alias("total_flows"), F.coalesce("failed_flows", zero).alias("failed_flows"),
        rate("failed_flows", "total_flows").alias("percentage"))


def module_failure_breakdown(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Failure volume and rate per processing module token of the comma-separated lists."""
    rows = in_window(flows, start, end).filter(F.col("modules").isNotNull()).select(
        F.explode(module_tokens("modules")).alias("module"), "flows", "error")
    sums = rows.groupBy("module").agg(F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
                                      sum_when(is_true("error"), "flows").alias("failed_flows"))
    return sums.withColumn("percentage", rate("failed_flows", "total_flows"))


def with_day(flows: DataFrame) -> DataFrame:
    """Flow rows with their UTC bucket day, the partition column of the stored flow table."""
    return flows.withColumn("day", T.utc_date(F.col("bucket_ts")))


def day_file_layout(flows_with_day: DataFrame, partitions: int | None = None) -> DataFrame:
    """Arrange rows so each write task holds one contiguous slice of the (day, bucket_ts) order.

    Range partitioning gives every task one day or a few neighbouring days, so
    each task writes few, large files per day folder. A day holding many rows
    is split across tasks by the bucket time, and a bucket or a customer
    holding many by the customer and a hash of the row.
    """
    spark = flows_with_day.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return flows_with_day.repartitionByRange(parts, "day", "bucket_ts", "customer_id",
                                              F.xxhash64("flows", "drop_reason", "modules", "region_id", "ingest_ts"))


# Reference queries (DuckDB) that the tests compare the jobs with.
_V = ", ".join(FLOW_VALUE_COLUMNS)
FLOWS_DUPLICATE_GROUPS_SQL = (
    f"SELECT {_V}, CAST(count(*) AS INTEGER) AS copies, CAST(count(DISTINCT ingest_ts) AS INTEGER) AS arrivals, "
    f"min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts FROM flows GROUP BY ALL "
    f"HAVING count(*) >= 2")
FLOWS_DEDUPLICATED_SQL = f"SELECT {_V}, min(ingest_ts) AS ingest_ts FROM flows GROUP BY ALL"
_GRID = "(epoch_us(bucket_ts) % 900000000 = 0)"
FLOWS_QUARANTINE_SQL = (
    f"SELECT *, CASE WHEN NOT {_GRID} THEN 'off_grid' WHEN bucket_ts > ingest_ts THEN 'ahead' "
    f"WHEN epoch_us(ingest_ts) - epoch_us(bucket_ts) > {STALE_DAYS * 86400 * 1000000} THEN 'stale' END "
    f"AS quarantine_reason FROM flows")
_DAY = "CAST(to_timestamp(floor(epoch(bucket_ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"
_LAG = "(epoch_us(ingest_ts) - epoch_us(bucket_ts) - 900000000)"
LATE_ARRIVALS_BY_DAY_SQL = (
    f"SELECT {_DAY} AS day, count(*) AS rows, CAST(sum(flows) AS BIGINT) AS total_flows, "
    f"count(*) FILTER (WHERE {_LAG} > 3600000000) AS late_rows, "
    f"CAST(coalesce(sum(flows) FILTER (WHERE {_LAG} > 3600000000), 0) AS BIGINT) AS late_flows, "
    f"CAST(floor(max({_LAG}) / 1000000) AS BIGINT) AS max_lateness_seconds FROM flows GROUP BY 1")
FLOWS_QUALITY_PROFILE_SQL = (
    f"SELECT count(*) AS rows, count(*) FILTER (WHERE error IS NULL) AS null_error_rows, "
    f"count(*) FILTER (WHERE drop_reason IS NULL) AS null_reason_rows, "
    f"count(*) FILTER (WHERE drop_reason = '') AS empty_reason_rows, "
    f"count(*) FILTER (WHERE modules IS NULL) AS null_modules_rows, "
    f"count(*) FILTER (WHERE region_id IS NULL) AS null_region_rows, "
    f"count(*) FILTER (WHERE region_id IS NOT NULL AND region_id NOT IN "
    f"(SELECT CAST(region_id AS VARCHAR) FROM regions)) AS unmatched_region_rows, "
    f"count(*) FILTER (WHERE drop_reason IS NOT NULL AND drop_reason <> '' AND drop_reason NOT IN "
    f"(SELECT drop_reason FROM drop_reasons WHERE drop_reason IS NOT NULL)) AS unlisted_reason_rows, "
    f"count(*) FILTER (WHERE NOT {_GRID}) AS off_grid_rows, "
    f"count(*) FILTER (WHERE bucket_ts > ingest_ts) AS ahead_rows, "
    f"count(*) FILTER (WHERE {_LAG} > 3600000000) AS late_rows, count(*) FILTER (WHERE flows = 0) AS zero_flow_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flows)) AS repeat_rows FROM flows")
FAILED_FLOWS_BY_DROP_REASON_SQL = (
    f"WITH s AS (SELECT drop_reason, count(*) AS rows, CAST(sum(flows) AS BIGINT) AS total_flows, "
    f"CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows FROM flows "
    f"WHERE {window_sql(DEFAULT_START, DEFAULT_END)} GROUP BY drop_reason), "
    f"l AS (SELECT drop_reason, CAST(count(*) AS INTEGER) AS n, "
    f"coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS cats "
    f"FROM drop_reasons GROUP BY drop_reason) "
    f"SELECT s.*, coalesce(l.n, 0) AS lookup_rows, coalesce(l.cats, []) AS categories "
    f"FROM s LEFT JOIN l ON s.drop_reason = l.drop_reason")
UNLISTED_DROP_REASONS_SQL = (
    "SELECT drop_reason, count(*) AS rows, CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) "
    "AS failed_flows, lower(regexp_replace(drop_reason, '^\\s+|\\s+$', '', 'g')) IN (SELECT lower(regexp_replace("
    "drop_reason, '^\\s+|\\s+$', '', 'g')) FROM drop_reasons WHERE drop_reason IS NOT NULL) AS near_match "
    "FROM flows WHERE drop_reason IS NOT NULL AND drop_reason <> '' AND drop_reason NOT IN "
    "(SELECT drop_reason FROM drop_reasons WHERE drop_reason IS NOT NULL) GROUP BY drop_reason")
LOOKUP_KEY_DUPLICATES_SQL = (
    "SELECT 'drop_reasons' AS lookup, drop_reason AS key, CAST(count(*) AS INTEGER) AS rows FROM drop_reasons "
    "GROUP BY drop_reason HAVING count(*) >= 2 UNION ALL SELECT 'regions', CAST(region_id AS VARCHAR), "
    "CAST(count(*) AS INTEGER) FROM regions GROUP BY region_id HAVING count(*) >= 2")
_RSUMS = ("count(*) AS rows, CAST(sum(flows) AS BIGINT) AS total_flows, "
          "CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows")
_RATE = ("CASE WHEN coalesce(total_flows, 0) = 0 THEN 0.0 ELSE CAST(failed_flows AS DOUBLE) * 100.0 / "
         "CAST(total_flows AS DOUBLE) END")
REGION_FAILURE_BREAKDOWN_SQL = (
    f"WITH s AS (SELECT region_id, {_RSUMS} FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)} "
    f"GROUP BY region_id), l AS (SELECT CAST(region_id AS VARCHAR) AS k, CAST(count(*) AS INTEGER) AS n, "
    f"coalesce(list_sort(list_distinct(list(region_name) FILTER (WHERE region_name IS NOT NULL))), []) AS names "
    f"FROM regions GROUP BY 1) SELECT s.region_id, rows, total_flows, failed_flows, {_RATE} AS percentage, "
    f"coalesce(l.n, 0) AS lookup_rows, coalesce(l.names, []) AS region_names FROM s LEFT JOIN l ON s.region_id = l.k")
REGION_FAILURE_MAP_SQL = (
    f"WITH s AS (SELECT region_id AS k, {_RSUMS} FROM flows WHERE region_id IS NOT NULL GROUP BY region_id) "
    f"SELECT r.region_id, r.region_name, r.latitude, r.longitude, coalesce(s.rows, 0) AS rows, "
    f"coalesce(s.total_flows, 0) AS total_flows, coalesce(s.failed_flows, 0) AS failed_flows, {_RATE} AS percentage "
    f"FROM regions r LEFT JOIN s ON CAST(r.region_id AS VARCHAR) = s.k")
MODULE_FAILURE_BREAKDOWN_SQL = (
    f"WITH t AS (SELECT flows, error, list_distinct(list_filter(list_transform(string_split(modules, ','), "
    f"lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '')) AS toks FROM flows "
    f"WHERE {window_sql(DEFAULT_START, DEFAULT_END)} AND modules IS NOT NULL), "
    f"u AS (SELECT unnest(toks) AS module, flows, error FROM t) "
    f"SELECT module, {_RSUMS}, CASE WHEN sum(flows) = 0 THEN 0.0 ELSE CAST(coalesce(sum(CASE WHEN error THEN flows "
    f"END), 0) AS DOUBLE) * 100.0 / CAST(sum(flows) AS DOUBLE) END AS percentage FROM u GROUP BY module")


def flows_in_window(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """The flow rows with ``start <= bucket_ts <= end``, unchanged, repeats kept."""
    return in_window(flows, start, end)


ROLLUP_LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}


def failure_rollup_cube(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Flows and failures by (day, region text, drop reason) with subtotals per (day, region), per day and in all.

    ``level`` tells rolled-up NULLs from NULL data: 0 for full detail, 1 per
    (day, region), 2 per day, 3 for the grand total.
    """
    rows = in_window(flows, start, end).withColumn("day", T.utc_date(F.col("bucket_ts")))
    cube = rows.rollup("day", "region_id", "drop_reason").agg(
        F.grouping_id().alias("_gid"), total("flows").alias("total_flows"),
        sum_when(is_true("error"), "flows").alias("failed_flows"))
    level = F.lit(None).cast("int")
    for gid, lvl in ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(lvl)).otherwise(level)
    return cube.select(level.alias("level"), "day", "region_id", "drop_reason", "total_flows", "failed_flows")


FLOWS_IN_WINDOW_SQL = f"SELECT * FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)}"
FAILURE_ROLLUP_CUBE_SQL = (
    f"SELECT CAST(CASE GROUPING_ID(day, region_id, drop_reason) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 "
    f"ELSE 3 END AS INTEGER) AS level, day, region_id, drop_reason, CAST(sum(flows) AS BIGINT) AS total_flows, "
    f"CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows FROM ("
    f"SELECT *, {_DAY} AS day FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)}) "
    f"GROUP BY ROLLUP (day, region_id, drop_reason)")
FLOWS_STORE_BY_DAY_SQL = f"SELECT *, {_DAY} AS day FROM flows"
