"""Time-series views of the flow table: buckets, hours, days and weeks.

Every job first sums flows per (customer, time unit) with a partially
aggregated shuffle, so a customer holding a large share of the rows still
reaches the later window steps as at most one row per time unit. Windows are
always partitioned by customer (or by day); none runs over the whole table in
one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from flowlens.functions import time as T
from flowlens.functions.columns import is_true, rate, sum_when, total
from flowlens.functions.sql import rate_sql, window_sql
from flowlens.operators.filters import in_window
from flowlens.operators.ranking import running_share, top_n_per_group
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START

TREND_ORIGIN = "2026-03-02"


def _sums(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
                                 sum_when(is_true("error"), "flows").alias("failed_flows"))


def failure_rate_by_bucket(flows: DataFrame) -> DataFrame:
    """Rows, flows, failures and rate per 15-minute bucket over all customers."""
    sums = _sums(flows.withColumn("bucket", T.bucket_start(F.col("bucket_ts"))), ["bucket"])
    return sums.withColumn("percentage", rate("failed_flows", "total_flows"))


def customer_bucket_series(flows: DataFrame) -> DataFrame:
    """Flows, failures and rate per (customer, 15-minute bucket)."""
    sums = _sums(flows.withColumn("bucket", T.bucket_start(F.col("bucket_ts"))), ["customer_id", "bucket"])
    return sums.select("customer_id", "bucket", "total_flows", "failed_flows",
                       rate("failed_flows", "total_flows").alias("percentage"))


def failure_rate_by_hour_of_week(flows: DataFrame) -> DataFrame:
    """Traffic and failures per ISO weekday and UTC hour of day (at most 168 rows)."""
    keyed = flows.select(T.iso_weekday(F.col("bucket_ts")).alias("weekday"),
                         T.utc_hour_of_day(F.col("bucket_ts")).alias("hour_of_day"), "flows", "error")
    sums = _sums(keyed, ["weekday", "hour_of_day"])
    return sums.withColumn("percentage", rate("failed_flows", "total_flows"))


def daily_customer_rollup(flows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Daily totals per customer, with failures lacking a reason and flows of unknown outcome."""
    keyed = flows.withColumn("day", T.utc_date(F.col("bucket_ts")))
    err = F.col("error")
    return keyed.groupBy(*extra_keys, "customer_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
        sum_when(is_true(err), "flows").alias("failed_flows"),
        sum_when(is_true(err) & F.coalesce(F.col("drop_reason") == "", F.lit(False)), "flows")
        .alias("unknown_failed_flows"),
        sum_when(err.isNull(), "flows").alias("null_error_flows"))


def customer_activity_span(flows: DataFrame) -> DataFrame:
    """First and last bucket, active UTC days, rows and flows per customer."""
    return flows.groupBy("customer_id").agg(
        F.min("bucket_ts").alias("first_bucket"), F.max("bucket_ts").alias("last_bucket"),
        F.count_distinct(T.unix_day(F.col("bucket_ts"))).cast("int").alias("active_days"),
        F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"))


def cumulative_failures_by_customer(flows: DataFrame) -> DataFrame:
    """Daily totals per customer with running totals over the customer's days."""
    daily = _sums(flows.withColumn("day", T.utc_date(F.col("bucket_ts"))), ["customer_id", "day"])
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("customer_id", "day", "total_flows", "failed_flows",
                        F.sum("total_flows").over(w).alias("cumulative_total"),
                        F.sum("failed_flows").over(w).alias("cumulative_failed"))


def trailing_24h_failure_rates(flows: DataFrame) -> DataFrame:
    """Per customer and hour with rows, failures and flows over the 24 hours ending with that hour."""
    hourly = _sums(flows.withColumn("hour", T.hour_start(F.col("bucket_ts"))), ["customer_id", "hour"])
    w = (Window.partitionBy("customer_id").orderBy(F.unix_seconds("hour"))
         .rangeBetween(-23 * T.HOUR_SECONDS, 0))
    out = hourly.select("customer_id", "hour", F.sum("failed_flows").over(w).alias("failed_24h"),
                        F.sum("total_flows").over(w).alias("total_24h"))
    return out.withColumn("percentage", rate("failed_24h", "total_24h"))


def week_over_week_change(flows: DataFrame) -> DataFrame:
    """Weekly failure rate per customer and its change from the calendar week before."""
    weekly = _sums(flows.withColumn("week", T.week_start(F.col("bucket_ts"))), ["customer_id", "week"])
    weekly = weekly.withColumn("percentage", rate("failed_flows", "total_flows"))
    w = Window.partitionBy("customer_id").orderBy("week")
    previous_week = F.lag("week").over(w)
    out = weekly.withColumn("prev_percentage", F.when(previous_week == F.date_sub("week", 7),
                                                      F.lag("percentage").over(w)))
    return out.select("customer_id", "week", "total_flows", "failed_flows", "percentage", "prev_percentage",
                      (F.col("percentage") - F.col("prev_percentage")).alias("delta"))


def daily_failure_trend(flows: DataFrame, min_days: int = 7, origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line through each customer's daily failure rate (customers with enough days)."""
    daily = _sums(flows.withColumn("day", T.utc_date(F.col("bucket_ts"))), ["customer_id", "day"])
    points = daily.select("customer_id", F.datediff("day", F.to_date(F.lit(origin))).cast("double").alias("x"),
                          rate("failed_flows", "total_flows").alias("y"))
    fit = points.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("days"),
                                            F.regr_slope("y", "x").alias("slope"),
                                            F.regr_intercept("y", "x").alias("intercept"))
    return fit.filter(F.col("days") >= int(min_days))


def failure_spike_buckets(flows: DataFrame, min_flows: int = 500, factor: float = 2.0,
                          margin: float = 10.0) -> DataFrame:
    """Buckets whose failure rate is far above the customer's own rate over all its rows."""
    series = customer_bucket_series(flows)
    # The baseline over all rows equals the rate over all of the customer's buckets, so it is taken
    # from the series itself (one row per bucket per customer) and the flows are read once.
    w = Window.partitionBy("customer_id")
    joined = series.withColumn("baseline", rate(F.sum("failed_flows").over(w), F.sum("total_flows").over(w)))
    return joined.filter((F.col("total_flows") >= int(min_flows))
                         & (F.col("percentage") >= F.col("baseline") * F.lit(factor))
                         & (F.col("percentage") >= F.col("baseline") + F.lit(margin)))


def failure_episodes(flows: DataFrame) -> DataFrame:
    """Runs of consecutive spike buckets per customer (gaps and islands on the bucket index)."""
    spikes = failure_spike_buckets(flows)
    index = (F.unix_seconds("bucket") / T.BUCKET_SECONDS).cast("long")
    w = Window.partitionBy("customer_id").orderBy("bucket")
    islands = spikes.withColumn("_island", index - F.row_number().over(w))
    return islands.groupBy("customer_id", "_island").agg(
        F.min("bucket").alias("episode_start"), F.max("bucket").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("buckets"), total("failed_flows").alias("failed_flows"),
        total("total_flows").alias("total_flows")).drop("_island")


TRIMMED_SCHEMA = Ty.StructType([
    Ty.StructField("customer_id", Ty.LongType()),
    Ty.StructField("baseline", Ty.DoubleType()),
    Ty.StructField("spread", Ty.DoubleType()),
    Ty.StructField("kept_buckets", Ty.IntegerType()),
    Ty.StructField("removed_buckets", Ty.IntegerType()),
    Ty.StructField("rounds", Ty.IntegerType()),
])


def trimmed_baseline_failure_rate(flows: DataFrame, min_flows: int = 100) -> DataFrame:
    """Typical bucket failure rate per customer after iteratively trimming high outliers.

    Each customer's bucket series (at most one value per 15-minute bucket, so
    bounded by the time span and not by the row count) is trimmed in one
    Arrow-batched pandas call; the iteration count depends on the data, which
    a fixed DataFrame plan cannot express.
    """

    def trim_outliers(group: pd.DataFrame) -> pd.DataFrame:
        # Defined inside the job so it is shipped by value: tasks need only pandas.
        values = group["percentage"].to_numpy(dtype="float64")
        rounds = 0
        while True:
            rounds += 1
            mean, spread = values.mean(), values.std()
            keep = values <= mean + 3.0 * spread
            if keep.all():
                break
            values = values[keep]
        return pd.DataFrame({"customer_id": [int(group["customer_id"].iloc[0])], "baseline": [float(mean)],
                             "spread": [float(spread)], "kept_buckets": [len(values)],
                             "removed_buckets": [len(group) - len(values)], "rounds": [rounds]})

    series = customer_bucket_series(flows).filter(F.col("total_flows") >= int(min_flows))
    return series.select("customer_id", "percentage").groupBy("customer_id").applyInPandas(
        trim_outliers, TRIMMED_SCHEMA)


def top_customers_per_day(flows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest customers of every UTC day (no account join)."""
    daily = _sums(flows.withColumn("day", T.utc_date(F.col("bucket_ts"))), ["day", "customer_id"])
    ranked = top_n_per_group(daily, ["day"], n, [F.col("total_flows").desc(), F.col("customer_id").asc()])
    return ranked.select("day", "customer_rank", "customer_id", "total_flows", "failed_flows")


def top_customer_churn(flows: DataFrame, n: int = 5) -> DataFrame:
    """Customers entering or leaving the daily top ``n`` from one calendar day to the next.

    Everything comes from the daily top table (at most ``n`` rows per day),
    which holds every day with rows. A customer's previous and next top days
    come from windows over its own top days; joins with the days tell whether
    there was an earlier day to enter from and a next day to be missing on.
    """
    top = top_customers_per_day(flows, n).select("day", "customer_id")
    mine = Window.partitionBy("customer_id").orderBy("day")
    marked = top.withColumns({"_prev": F.lag("day").over(mine), "_next": F.lead("day").over(mine)})
    entered = marked.filter(F.col("_prev").isNull() | (F.col("_prev") != F.date_sub("day", 1)))
    entered = entered.join(top.agg(F.min("day").alias("_first")), F.col("day") > F.col("_first")).select(
        "day", "customer_id", F.lit("entered").alias("change"))
    gone = marked.filter(F.col("_next").isNull() | (F.col("_next") != F.date_add("day", 1)))
    left = gone.select(F.date_add("day", 1).alias("day"), "customer_id", F.lit("left").alias("change"))
    return entered.unionByName(left.join(top.select("day").distinct(), "day", "left_semi"))


def customer_flow_concentration(flows: DataFrame) -> DataFrame:
    """Every customer's share of all flows and the cumulative share down the ranking."""
    sums = flows.groupBy("customer_id").agg(total("flows").alias("total_flows"))
    ranked = running_share(sums, "total_flows", [F.col("total_flows").desc(), F.col("customer_id").asc()])
    return ranked.select(F.col("position").alias("customer_rank"), "customer_id", "total_flows", "share",
                         "cumulative_share")


def customer_region_spread(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Distinct region texts per customer and the share of its busiest region."""
    per_region = in_window(flows, start, end).groupBy("customer_id", "region_id").agg(total("flows").alias("f"))
    top = F.min(F.when(F.col("region_id").isNotNull(), F.struct((-F.col("f")).alias("neg"), F.col("region_id"))))
    agg = per_region.groupBy("customer_id").agg(
        F.count("region_id").cast("int").alias("regions"), top.alias("_top"), total("f").alias("_total"))
    top_flows = -F.col("_top.neg")
    share = F.when(F.col("_top").isNull() | (F.col("_total") == 0), F.lit(0.0)) \
        .otherwise(top_flows.cast("double") / F.col("_total"))
    return agg.select("customer_id", "regions", F.col("_top.region_id").alias("top_region"), share.alias("top_share"))


def top_customers_per_region(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                             n: int = 3) -> DataFrame:
    """The ``n`` busiest customers of every non-null region text in the window."""
    sums = _sums(in_window(flows, start, end).filter(F.col("region_id").isNotNull()), ["region_id", "customer_id"])
    ranked = top_n_per_group(sums, ["region_id"], n, [F.col("total_flows").desc(), F.col("customer_id").asc()])
    return ranked.select("region_id", "customer_rank", "customer_id", "total_flows", "failed_flows")


def missing_buckets(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Grid buckets of the window for which no flow row exists at all."""
    spark = flows.sparkSession
    first = -(-int(start) // T.BUCKET_SECONDS)
    last = int(end) // T.BUCKET_SECONDS
    grid = spark.range(first, last + 1).select(
        F.timestamp_seconds(F.col("id") * T.BUCKET_SECONDS).alias("bucket_ts"))
    present = in_window(flows, start, end).select("bucket_ts").distinct()
    return grid.join(present, "bucket_ts", "left_anti")


# Reference queries (DuckDB) that the tests compare the jobs with.
_BUCKET = "to_timestamp(floor(epoch(bucket_ts) / 900) * 900)"
_DAY = "CAST(to_timestamp(floor(epoch(bucket_ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"
_SUMS = ("count(*) AS rows, CAST(sum(flows) AS BIGINT) AS total_flows, "
         "CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows")

FAILURE_RATE_BY_BUCKET_SQL = (f"SELECT bucket, rows, total_flows, failed_flows, "
                              f"{rate_sql('failed_flows', 'total_flows')} AS percentage FROM ("
                              f"SELECT {_BUCKET} AS bucket, {_SUMS} FROM flows GROUP BY 1)")
CUSTOMER_BUCKET_SERIES_SQL = (f"SELECT customer_id, bucket, total_flows, failed_flows, "
                              f"{rate_sql('failed_flows', 'total_flows')} AS percentage FROM ("
                              f"SELECT customer_id, {_BUCKET} AS bucket, {_SUMS} FROM flows GROUP BY 1, 2)")
FAILURE_RATE_BY_HOUR_OF_WEEK_SQL = (
    f"SELECT weekday, hour_of_day, rows, total_flows, failed_flows, {rate_sql('failed_flows', 'total_flows')} "
    f"AS percentage FROM (SELECT CAST(isodow({_DAY}) AS INTEGER) AS weekday, "
    f"CAST(floor((epoch(bucket_ts) - floor(epoch(bucket_ts) / 86400) * 86400) / 3600) AS INTEGER) AS hour_of_day, "
    f"{_SUMS} FROM flows GROUP BY 1, 2)")
DAILY_CUSTOMER_ROLLUP_SQL = (
    f"SELECT customer_id, {_DAY} AS day, {_SUMS}, "
    f"CAST(coalesce(sum(CASE WHEN error AND drop_reason = '' THEN flows END), 0) AS BIGINT) AS unknown_failed_flows, "
    f"CAST(coalesce(sum(CASE WHEN error IS NULL THEN flows END), 0) AS BIGINT) AS null_error_flows "
    f"FROM flows GROUP BY 1, 2")
CUSTOMER_ACTIVITY_SPAN_SQL = (
    f"SELECT customer_id, min(bucket_ts) AS first_bucket, max(bucket_ts) AS last_bucket, "
    f"CAST(count(DISTINCT {_DAY}) AS INTEGER) AS active_days, count(*) AS rows, "
    f"CAST(sum(flows) AS BIGINT) AS total_flows FROM flows GROUP BY customer_id")
CUMULATIVE_FAILURES_BY_CUSTOMER_SQL = (
    f"SELECT customer_id, day, total_flows, failed_flows, "
    f"CAST(sum(total_flows) OVER (PARTITION BY customer_id ORDER BY day) AS BIGINT) AS cumulative_total, "
    f"CAST(sum(failed_flows) OVER (PARTITION BY customer_id ORDER BY day) AS BIGINT) AS cumulative_failed "
    f"FROM (SELECT customer_id, {_DAY} AS day, {_SUMS} FROM flows GROUP BY 1, 2)")
TRAILING_24H_FAILURE_RATES_SQL = (
    f"WITH h AS (SELECT customer_id, to_timestamp(floor(epoch(bucket_ts) / 3600) * 3600) AS hour, {_SUMS} "
    f"FROM flows GROUP BY 1, 2) "
    f"SELECT a.customer_id, a.hour, CAST(sum(b.failed_flows) AS BIGINT) AS failed_24h, "
    f"CAST(sum(b.total_flows) AS BIGINT) AS total_24h, {rate_sql('sum(b.failed_flows)', 'sum(b.total_flows)')} "
    f"AS percentage FROM h a JOIN h b ON a.customer_id = b.customer_id "
    f"AND b.hour BETWEEN a.hour - INTERVAL 23 HOUR AND a.hour GROUP BY a.customer_id, a.hour")
WEEK_OVER_WEEK_CHANGE_SQL = (
    f"WITH w AS (SELECT customer_id, CAST({_DAY} - CAST(isodow({_DAY}) - 1 AS INTEGER) AS DATE) AS week, {_SUMS} "
    f"FROM flows GROUP BY 1, 2), p AS (SELECT *, {rate_sql('failed_flows', 'total_flows')} AS percentage FROM w) "
    f"SELECT a.customer_id, a.week, a.total_flows, a.failed_flows, a.percentage, b.percentage AS prev_percentage, "
    f"a.percentage - b.percentage AS delta FROM p a LEFT JOIN p b ON a.customer_id = b.customer_id "
    f"AND b.week = a.week - 7")
DAILY_FAILURE_TREND_SQL = (
    f"WITH d AS (SELECT customer_id, {_DAY} AS day, {_SUMS} FROM flows GROUP BY 1, 2), "
    f"p AS (SELECT customer_id, CAST(day - DATE '{TREND_ORIGIN}' AS DOUBLE) AS x, "
    f"{rate_sql('failed_flows', 'total_flows')} AS y FROM d) "
    f"SELECT customer_id, CAST(count(*) AS INTEGER) AS days, regr_slope(y, x) AS slope, "
    f"regr_intercept(y, x) AS intercept FROM p GROUP BY customer_id HAVING count(*) >= 7")
_SPIKES = (f"WITH s AS ({CUSTOMER_BUCKET_SERIES_SQL}), b AS (SELECT customer_id, "
           f"{rate_sql('sum(CASE WHEN error THEN flows ELSE 0 END)', 'sum(flows)')} AS baseline FROM flows "
           f"GROUP BY customer_id), sp AS (SELECT s.*, b.baseline FROM s JOIN b USING (customer_id) "
           f"WHERE total_flows >= 500 AND percentage >= 2 * baseline AND percentage >= baseline + 10)")
FAILURE_SPIKE_BUCKETS_SQL = _SPIKES + " SELECT * FROM sp"
FAILURE_EPISODES_SQL = _SPIKES + (
    ", g AS (SELECT *, CAST(epoch(bucket) / 900 AS BIGINT) - row_number() OVER (PARTITION BY customer_id "
    "ORDER BY bucket) AS isl FROM sp) SELECT customer_id, min(bucket) AS episode_start, max(bucket) AS episode_end, "
    "CAST(count(*) AS INTEGER) AS buckets, CAST(sum(failed_flows) AS BIGINT) AS failed_flows, "
    "CAST(sum(total_flows) AS BIGINT) AS total_flows FROM g GROUP BY customer_id, isl")
TOP_CUSTOMERS_PER_DAY_SQL = (
    f"SELECT day, CAST(r AS INTEGER) AS customer_rank, customer_id, total_flows, failed_flows FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_flows DESC, customer_id) AS r FROM ("
    f"SELECT {_DAY} AS day, customer_id, {_SUMS} FROM flows GROUP BY 1, 2)) WHERE r <= 5")
TOP_CUSTOMER_CHURN_SQL = (
    f"WITH t AS (SELECT day, customer_id FROM ({TOP_CUSTOMERS_PER_DAY_SQL})), "
    f"d AS (SELECT DISTINCT {_DAY} AS day FROM flows), f AS (SELECT min(day) AS first FROM d), "
    f"ld AS (SELECT day FROM d, f WHERE day > first) "
    f"SELECT t.day, t.customer_id, 'entered' AS change FROM t JOIN ld USING (day) "
    f"WHERE NOT EXISTS (SELECT 1 FROM t p WHERE p.day = t.day - 1 AND p.customer_id = t.customer_id) "
    f"UNION ALL SELECT CAST(p.day + 1 AS DATE), p.customer_id, 'left' FROM t p JOIN ld ON ld.day = p.day + 1 "
    f"WHERE NOT EXISTS (SELECT 1 FROM t c WHERE c.day = p.day + 1 AND c.customer_id = p.customer_id)")
CUSTOMER_FLOW_CONCENTRATION_SQL = (
    "WITH s AS (SELECT customer_id, sum(flows) AS t FROM flows GROUP BY customer_id), "
    "a AS (SELECT sum(t) AS g FROM s) "
    "SELECT row_number() OVER (ORDER BY t DESC, customer_id) AS customer_rank, customer_id, "
    "CAST(t AS BIGINT) AS total_flows, CASE WHEN g = 0 THEN 0.0 ELSE CAST(t AS DOUBLE) / CAST(g AS DOUBLE) END "
    "AS share, CASE WHEN g = 0 THEN 0.0 ELSE CAST(sum(t) OVER (ORDER BY t DESC, customer_id) AS DOUBLE) / "
    "CAST(g AS DOUBLE) END AS cumulative_share FROM s, a")
CUSTOMER_REGION_SPREAD_SQL = (
    f"WITH r AS (SELECT customer_id, region_id, sum(flows) AS f FROM flows "
    f"WHERE {window_sql(DEFAULT_START, DEFAULT_END)} GROUP BY 1, 2), "
    f"t AS (SELECT customer_id, sum(f) AS tot, CAST(count(region_id) AS INTEGER) AS regions FROM r GROUP BY 1), "
    f"b AS (SELECT customer_id, region_id, f, row_number() OVER (PARTITION BY customer_id ORDER BY f DESC, "
    f"region_id) AS rn FROM r WHERE region_id IS NOT NULL) "
    f"SELECT t.customer_id, t.regions, b.region_id AS top_region, CASE WHEN b.region_id IS NULL OR tot = 0 "
    f"THEN 0.0 ELSE CAST(b.f AS DOUBLE) / CAST(tot AS DOUBLE) END AS top_share FROM t LEFT JOIN b "
    f"ON t.customer_id = b.customer_id AND b.rn = 1")
TOP_CUSTOMERS_PER_REGION_SQL = (
    f"SELECT region_id, CAST(r AS INTEGER) AS customer_rank, customer_id, total_flows, failed_flows FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY total_flows DESC, customer_id) AS r FROM ("
    f"SELECT region_id, customer_id, {_SUMS} FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)} "
    f"AND region_id IS NOT NULL GROUP BY 1, 2)) WHERE r <= 3")
MISSING_BUCKETS_SQL = (
    f"SELECT t AS bucket_ts FROM (SELECT to_timestamp(s) AS t FROM range("
    f"{-(-DEFAULT_START // 900) * 900}, {DEFAULT_END // 900 * 900 + 1}, 900) r(s)) g "
    f"WHERE NOT EXISTS (SELECT 1 FROM flows f WHERE f.bucket_ts = g.t)")
