"""What changed: reports that late rows have outdated, and the drivers of a change in the failure rate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import is_true, sum_when, total
from flowlens.functions.sql import display_name_sql, window_sql
from flowlens.operators.accounts import with_names
from flowlens.operators.leaders import window_leaders
from flowlens.operators.ranking import top_n_per_group
from flowlens.plans.customers import busiest_order
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START, NEXT_END, NEXT_START, TOP_N
from flowlens.plans.report import flows_in_pieces, in_windows, of_leaders, stored_requests, valid_requests_sql, with_piece
from flowlens.session import shared_dir


MEASURES = ["total_then", "failed_then", "total_now", "failed_now"]


def report_revisions(requests: DataFrame, flows: DataFrame, accounts: DataFrame, n: int = TOP_N,
                     known_zones: Sequence[str] | None = None) -> DataFrame:
    """The top customers of every valid request as they were when it was made and as they are now.

    'Then' counts the flow rows that had arrived by ``requested_at`` (without
    one, none had). Only customers in either top ``n`` are returned, with a
    NULL rank where they are outside.

    Flows are counts, so a customer had at most its present total then. Once
    ``n`` customers had more than the last of today's leaders has now, nobody
    behind those leaders was in the top ``n``. Few late rows need few leaders;
    windows that these don't settle get more, and at last all customers.
    """
    valid = stored_requests(requests, known_zones).filter(F.col("status") == "ok")
    windows = valid.select(F.col("request_id").alias("window_id"), "ticket", "requested_at", "start", "end")
    parts = []
    for most in (4 * n, 40 * n):
        leaders = window_leaders(flows, accounts, windows, most).checkpoint()
        states = window_states(flows, accounts, windows, leaders).checkpoint()
        behind = leaders.filter(F.col("place") == most).select("window_id", "total")
        least = _top_then(states, n).filter(F.col("rank") == n).select("window_id", F.col("total_then").alias("least"))
        unsettled = behind.join(least, "window_id", "left").filter(F.coalesce(F.col("least") <= F.col("total"), F.lit(True)))
        windows = windows.join(unsettled, "window_id", "left_semi").checkpoint()
        parts.append(states.join(windows, "window_id", "left_anti"))
        if windows.isEmpty():
            break
    else:
        parts.append(window_states(flows, accounts, windows).checkpoint())
    named = reduce(DataFrame.union, parts)
    groups = ["window_id", "ticket", "customer_id", "name", *MEASURES, "rows_then"]
    none = F.lit(None).cast("int")
    now = top_n_per_group(named.withColumn("total_flows", F.col("total_now")), ["window_id"], n, busiest_order(), "rank")
    tops = _top_then(named, n).select(*groups, F.col("rank").alias("rank_then"), none.alias("rank_now")).union(
        now.select(*groups, none, "rank"))
    return tops.groupBy(*groups).agg(F.max("rank_then").alias("rank_then"), F.max("rank_now").alias("rank_now")).select(
        F.col("window_id").alias("request_id"), "ticket", "customer_id", "name", "rank_then", "rank_now", *MEASURES)


def _top_then(states: DataFrame, n: int) -> DataFrame:
    known = states.filter("rows_then > 0").withColumn("total_flows", F.col("total_then"))
    return top_n_per_group(known, ["window_id"], n, busiest_order(), "rank")


def window_states(flows: DataFrame, accounts: DataFrame, windows: DataFrame, leaders: DataFrame | None = None) -> DataFrame:
    """Each name group's sums in each window, over the rows that had arrived by ``requested_at`` and over all rows.

    The flows are summed once, per customer, piece of time between window
    bounds and piece of arrival time between requests; both states are sums
    of these pieces. ``leaders`` limits them to its windows and customers.
    """
    rows, days = flows_in_pieces(of_leaders(flows, leaders), windows, keep=["ticket", "requested_at"])
    # Rows that arrive in the very moment of a request still count, so time is cut right after it.
    moments = windows.select((F.unix_micros("requested_at") + 1).alias("_from")).where("_from is not null")
    rows = with_piece(rows, moments, windows.count(), "ingest_ts", "arrived")
    sums = rows.groupBy("customer_id", "piece", "arrived").agg(
        F.count("*").alias("rows"), total("flows").alias("total"), sum_when(is_true("error"), "flows").alias("failed"))
    known = F.coalesce(F.col("arrived") <= F.col("requested_at"), F.lit(False))
    states = in_windows(sums, days, leaders).groupBy("window_id", "ticket", "customer_id").agg(
        sum_when(known, "rows").alias("rows_then"), sum_when(known, "total").alias("total_then"),
        sum_when(known, "failed").alias("failed_then"), total("total").alias("total_now"), total("failed").alias("failed_now"))
    return with_names(states, accounts, MEASURES, extra_keys=("window_id", "ticket"), carry=("rows_then",))


DIMENSIONS = ("customer_id", "region_id", "drop_reason")


def failure_change_drivers(flows: DataFrame, first: tuple[int, int] = (DEFAULT_START, DEFAULT_END),
                           second: tuple[int, int] = (NEXT_START, NEXT_END),
                           dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """How much each customer, region and drop reason adds to the change in failure rate between two windows.

    A value's contribution is its failures beyond the first window's overall
    rate, as a share of all flows, in the second window less that in the
    first. It covers both a worse rate and more traffic at a bad rate. The
    contributions of a dimension add up to the change in percentage points.
    The windows may overlap; the flows are read once.
    """
    in_first, in_second = (F.col("bucket_ts").between(T.epoch_literal(a), T.epoch_literal(b)) for a, b in (first, second))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    rows = flows.filter(in_first | in_second).select(
        in_first.alias("a"), in_second.alias("b"), "flows", is_true("error").alias("failed"), F.inline(values))
    shared_dir(flows.sparkSession)
    # One row per value, kept because the windows' totals are taken from the same sums.
    sums = rows.groupBy("dimension", "value").agg(
        sum_when(F.col("a"), "flows").alias("total_a"), sum_when(F.col("a") & F.col("failed"), "flows").alias("failed_a"),
        sum_when(F.col("b"), "flows").alias("total_b"),
        sum_when(F.col("b") & F.col("failed"), "flows").alias("failed_b")).checkpoint()
    whole = sums.filter(F.col("dimension") == dimensions[0]).agg(
        total("total_a").alias("all_a"), total("failed_a").alias("all_failed_a"), total("total_b").alias("all_b"))

    def over(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) == 0, F.lit(0.0)).otherwise(part.cast("double") / F.col(whole))

    usual = over(F.col("all_failed_a"), "all_a")
    excess = {s: over(F.col(f"failed_{s}") - usual * F.col(f"total_{s}"), f"all_{s}") for s in "ab"}
    return sums.join(F.broadcast(whole)).select(
        "dimension", "value", "total_a", "failed_a", "total_b", "failed_b", (100 * (excess["b"] - excess["a"])).alias("contribution"))


# Reference queries (DuckDB) that the tests compare the jobs with.
REPORT_REVISIONS_SQL = f"""
WITH valid AS ({valid_requests_sql()}),
named AS (
  SELECT v.request_id, v.ticket, f.customer_id, {display_name_sql('a.account', 'f.customer_id')} AS name, f.flows,
         CASE WHEN f.error THEN f.flows ELSE 0 END AS failed, coalesce(f.ingest_ts <= v.requested_at, FALSE) AS known
  FROM valid v JOIN flows f ON f.bucket_ts BETWEEN to_timestamp(v.s) AND to_timestamp(v.e)
  LEFT JOIN accounts a ON f.customer_id = a.config_id),
g AS (
  SELECT request_id, ticket, customer_id, name, bool_or(known) AS seen,
         CAST(coalesce(sum(flows) FILTER (WHERE known), 0) AS BIGINT) AS total_then,
         CAST(coalesce(sum(failed) FILTER (WHERE known), 0) AS BIGINT) AS failed_then,
         CAST(sum(flows) AS BIGINT) AS total_now, CAST(sum(failed) AS BIGINT) AS failed_now
  FROM named GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seen DESC, total_then DESC, customer_id, name) AS rk_then,
         row_number() OVER (PARTITION BY request_id ORDER BY total_now DESC, customer_id, name) AS rk_now FROM g)
SELECT request_id, ticket, customer_id, name, CASE WHEN seen AND rk_then <= {TOP_N} THEN CAST(rk_then AS INTEGER) END AS rank_then,
       CASE WHEN rk_now <= {TOP_N} THEN CAST(rk_now AS INTEGER) END AS rank_now, total_then, failed_then, total_now, failed_now
FROM r WHERE (seen AND rk_then <= {TOP_N}) OR rk_now <= {TOP_N}
"""

FAILURE_CHANGE_DRIVERS_SQL = f"""
WITH w AS (
  SELECT *, {window_sql(DEFAULT_START, DEFAULT_END)} AS a, {window_sql(NEXT_START, NEXT_END)} AS b FROM flows
  WHERE {window_sql(DEFAULT_START, DEFAULT_END)} OR {window_sql(NEXT_START, NEXT_END)}),
v AS ({' UNION ALL '.join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, flows, coalesce(error, FALSE) AS failed, a, b FROM w" for d in DIMENSIONS)}),
s AS (
  SELECT dimension, value, CAST(coalesce(sum(flows) FILTER (WHERE a), 0) AS BIGINT) AS total_a,
         CAST(coalesce(sum(flows) FILTER (WHERE a AND failed), 0) AS BIGINT) AS failed_a,
         CAST(coalesce(sum(flows) FILTER (WHERE b), 0) AS BIGINT) AS total_b,
         CAST(coalesce(sum(flows) FILTER (WHERE b AND failed), 0) AS BIGINT) AS failed_b
  FROM v GROUP BY dimension, value),
t AS (
  SELECT CAST(sum(total_a) AS DOUBLE) AS ta, CAST(sum(total_b) AS DOUBLE) AS tb, coalesce(sum(failed_a) / nullif(sum(total_a), 0), 0) AS ra
  FROM s WHERE dimension = '{DIMENSIONS[0]}')
SELECT dimension, value, total_a, failed_a, total_b, failed_b,
       100 * (coalesce((failed_b - ra * total_b) / nullif(tb, 0), 0) - coalesce((failed_a - ra * total_a) / nullif(ta, 0), 0)) AS contribution
FROM s, t
"""
