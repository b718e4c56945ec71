"""Customer rankings and failure rates over an epoch window.

The busiest-customer ranking of the on-call report: flows of the window are
summed per customer (one shuffle, partially aggregated on the map side),
joined to the account names (which may multiply the sums, see
``operators.accounts``), and the top ``n`` groups are taken with a bounded
top-n instead of a global sort.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import display_name, is_true, rate, strip_ws, sum_when, summary_line, total
from flowlens.functions.sql import display_name_sql, pct_text_sql, rate_sql, window_sql
from flowlens.operators.accounts import current_accounts, name_copies, with_names
from flowlens.operators.filters import in_window
from flowlens.operators.ranking import top_n
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START, TOP_N

RANKED_COLUMNS = ["customer_rank", "customer_id", "name", "failed_flows", "total_flows", "percentage",
                  "customer_stats"]
def busiest_order() -> list:
    """Total flows descending, then customer id and name ascending."""
    return [F.col("total_flows").desc(), F.col("customer_id").asc(), F.col("name").asc()]


def customer_sums(flows: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Raw total and failed flows (error true; NULL is not failed) per key."""
    return flows.groupBy(*keys).agg(total("flows").alias("total_flows"),
                                    sum_when(is_true("error"), "flows").alias("failed_flows"))


def _with_rates(groups: DataFrame) -> DataFrame:
    return (groups
            .withColumn("percentage", rate("failed_flows", "total_flows"))
            .withColumn("customer_stats", summary_line("name", "failed_flows", "total_flows")))


def customer_failure_rates(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START,
                           end: int = DEFAULT_END) -> DataFrame:
    """Failed flows, total flows, rate and summary line for every (customer_id, name) group in a window."""
    sums = customer_sums(in_window(flows, start, end))
    groups = with_names(sums, accounts, ["failed_flows", "total_flows"])
    return _with_rates(groups).select("customer_id", "name", "failed_flows", "total_flows", "percentage",
                                      "customer_stats")


def top_customers(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                  n: int = TOP_N) -> DataFrame:
    """The ``n`` busiest (customer_id, name) groups by total flows; ties by id, then name."""
    groups = with_names(customer_sums(in_window(flows, start, end)), accounts, ["failed_flows", "total_flows"])
    return _with_rates(top_n(groups, n, busiest_order())).select(*RANKED_COLUMNS)


def top_customers_by_failed_flows(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START,
                                  end: int = DEFAULT_END, n: int = TOP_N) -> DataFrame:
    """The ``n`` groups with the most failed flows; ties by total flows, then id and name."""
    groups = with_names(customer_sums(in_window(flows, start, end)), accounts, ["failed_flows", "total_flows"])
    order = [F.col("failed_flows").desc(), F.col("total_flows").desc(), F.col("customer_id").asc(),
             F.col("name").asc()]
    return _with_rates(top_n(groups, n, order)).select(*RANKED_COLUMNS)


def top_customers_current_names(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START,
                                end: int = DEFAULT_END, n: int = TOP_N) -> DataFrame:
    """Busiest customers named by their current account row, so sums are never multiplied."""
    current = current_accounts(accounts).select("config_id", "account")
    sums = customer_sums(in_window(flows, start, end))
    groups = with_names(sums, current, ["failed_flows", "total_flows"])
    return _with_rates(top_n(groups, n, busiest_order())).select(*RANKED_COLUMNS)


def account_periods(accounts: DataFrame) -> DataFrame:
    """The account of each customer (``config_id``) over time, from ``since`` until just before ``until``.

    Of rows changed at the same time the smallest name that isn't NULL counts.
    A customer's first account also holds for all time before it, and the last
    one has no end.
    """
    changes = accounts.groupBy("config_id", "updated_at").agg(F.min("account").alias("account"))
    in_time = Window.partitionBy("config_id").orderBy(F.col("updated_at").asc_nulls_first())
    since = F.when(F.row_number().over(in_time) > 1, F.col("updated_at"))
    return changes.select("config_id", "account", since.alias("since"), F.lead("updated_at").over(in_time).alias("until"))


def traffic_by_name_at_the_time(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer's traffic under every account name it had, as of the time of the flows.

    Flows are summed per customer and bucket time before they meet the
    accounts, so a busy customer sends few rows to the join.
    """
    sums = customer_sums(flows, ("customer_id", "bucket_ts"))
    periods = account_periods(accounts)
    held = ((F.col("customer_id") == F.col("config_id")) & (F.col("since").isNull() | (F.col("bucket_ts") >= F.col("since")))
            & (F.col("until").isNull() | (F.col("bucket_ts") < F.col("until"))))
    return sums.join(periods, held, "left").groupBy("customer_id", display_name("account", "customer_id").alias("name")).agg(
        F.min("bucket_ts").alias("first_bucket"), F.max("bucket_ts").alias("last_bucket"),
        total("total_flows").alias("total_flows"), total("failed_flows").alias("failed_flows"))


# The characters that Unicode counts as white space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
# What people write where there is no company.
NO_COMPANY = ("", "na", "n/a", "null", "-")


def company_of(account: str | None) -> str | None:
    """The name as it is compared: full-width and other variants of letters unified, lower case, single spaces."""
    if account is None:
        return None
    name = WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", account).lower()).strip(" ")
    return None if name in NO_COMPANY else name


def company_failure_totals(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START,
                           end: int = DEFAULT_END) -> DataFrame:
    """Traffic and failures per company: customers whose current account names differ only in how they are written.

    Customers without a usable name stand for themselves, with a NULL company.
    Names are compared after the flows were summed per customer, so each
    customer's name is normalised once.
    """
    @F.pandas_udf("string")
    def company(names: pd.Series) -> pd.Series:
        return names.map(company_of, na_action="ignore")

    sums = customer_sums(in_window(flows, start, end))
    current = current_accounts(accounts).select("config_id", company("account").alias("company"))
    named = sums.join(current, F.col("customer_id") == F.col("config_id"), "left")
    own = F.when(F.col("company").isNull(), F.col("customer_id"))
    groups = named.groupBy("company", own.alias("own")).agg(
        F.min("customer_id").alias("company_id"), F.count("*").alias("customers"), total("total_flows").alias("total_flows"),
        total("failed_flows").alias("failed_flows"))
    return groups.select("company_id", "company", "customers", "total_flows", "failed_flows",
                         rate("failed_flows", "total_flows").alias("percentage"))


def top_customers_by_failure_rate(flows: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                                  n: int = 10, min_flows: int = 10000) -> DataFrame:
    """Highest failure rates among customers with at least ``min_flows`` flows; no account join."""
    sums = customer_sums(in_window(flows, start, end)).filter(F.col("total_flows") >= int(min_flows))
    sums = sums.withColumn("percentage", rate("failed_flows", "total_flows"))
    order = [F.col("percentage").desc(), F.col("total_flows").desc(), F.col("customer_id").asc()]
    return top_n(sums, n, order).select("customer_rank", "customer_id", "failed_flows", "total_flows",
                                        "percentage")


def customer_display_names(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The display name(s) each customer of the flow table gets, with the account rows behind each."""
    customers = flows.select("customer_id").distinct()
    names = name_copies(accounts)
    joined = customers.join(names, customers["customer_id"] == names["config_id"], "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("name"), F.col("customer_id").cast("string")).alias("name"),
        F.coalesce(F.col("account_rows"), F.lit(0)).cast("int").alias("account_rows"),
        (F.coalesce(F.col("name"), F.col("customer_id").cast("string"))
         == F.col("customer_id").cast("string")).alias("fallback"))


def customers_without_account(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers of the flow table with no account row at all, with their volume."""
    sums = flows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), total("flows").alias("total_flows"),
                                            sum_when(is_true("error"), "flows").alias("failed_flows"))
    ids = accounts.select(F.col("config_id")).distinct()
    return sums.join(ids, sums["customer_id"] == ids["config_id"], "left_anti")


def account_fanout_impact(flows: DataFrame, accounts: DataFrame, start: int = DEFAULT_START,
                          end: int = DEFAULT_END) -> DataFrame:
    """Customers of the window with two or more account rows, and how the join inflates their totals."""
    rows = accounts.groupBy("config_id").agg(F.count(F.lit(1)).cast("int").alias("account_rows")) \
        .filter(F.col("account_rows") >= 2)
    sums = in_window(flows, start, end).groupBy("customer_id").agg(total("flows").alias("raw_total_flows"))
    joined = sums.join(rows, sums["customer_id"] == rows["config_id"])
    return joined.select("customer_id", "account_rows", "raw_total_flows",
                         (F.col("raw_total_flows") * F.col("account_rows")).cast("long").alias("joined_total_flows"))


def account_name_conflicts(accounts: DataFrame) -> DataFrame:
    """Customer ids with more than one account row or name."""
    grouped = accounts.groupBy("config_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.array_sort(F.collect_set("account")).alias("names"),
        F.max(F.col("account").isNull()).alias("has_null"),
        F.count_distinct(F.lower(strip_ws("account"))).alias("_folded"))
    return grouped.filter(F.col("rows") >= 2).select(
        "config_id", "rows", "names", F.coalesce(F.col("has_null"), F.lit(False)).alias("has_null"),
        (F.col("_folded") <= 1).alias("case_space_only"))


def accounts_current(accounts: DataFrame) -> DataFrame:
    """One current account row per config_id (see ``operators.accounts.current_accounts``)."""
    return current_accounts(accounts)


# Reference queries (DuckDB, default parameters) that the tests compare the jobs with.
def top_customers_sql(start: int = DEFAULT_START, end: int = DEFAULT_END, n: int = TOP_N,
                      order: str = "total_flows DESC, customer_id, name", all_groups: bool = False,
                      where: str | None = None) -> str:
    body = f"""
WITH j AS (
  SELECT f.customer_id, {display_name_sql('a.account', 'f.customer_id')} AS name, f.flows, f.error
  FROM flows f LEFT JOIN accounts a ON f.customer_id = a.config_id
  WHERE {where or window_sql(start, end, 'f.bucket_ts')}
), g AS (
  SELECT customer_id, name,
         CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows,
         CAST(coalesce(sum(flows), 0) AS BIGINT) AS total_flows
  FROM j GROUP BY customer_id, name
)"""
    cols = (f"customer_id, name, failed_flows, total_flows, {rate_sql('failed_flows', 'total_flows')} AS percentage, "
            f"name || ' : ' || CAST(failed_flows AS VARCHAR) || '/' || CAST(total_flows AS VARCHAR) || ' : ' || "
            f"{pct_text_sql('failed_flows', 'total_flows')} || '%' AS customer_stats")
    if all_groups:
        return body + f"\nSELECT {cols} FROM g"
    return body + (f"\nSELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS customer_rank, {cols} "
                   f"FROM g ORDER BY {order} LIMIT {int(n)}")


TOP_CUSTOMERS_SQL = top_customers_sql()
CUSTOMER_FAILURE_RATES_SQL = top_customers_sql(all_groups=True)
TOP_CUSTOMERS_BY_FAILED_FLOWS_SQL = top_customers_sql(order="failed_flows DESC, total_flows DESC, customer_id, name")

TOP_CUSTOMERS_BY_FAILURE_RATE_SQL = f"""
WITH g AS (
  SELECT customer_id, CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows,
         CAST(sum(flows) AS BIGINT) AS total_flows
  FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)} GROUP BY customer_id
), r AS (SELECT *, {rate_sql('failed_flows', 'total_flows')} AS percentage FROM g WHERE total_flows >= 10000)
SELECT CAST(row_number() OVER (ORDER BY percentage DESC, total_flows DESC, customer_id) AS INTEGER) AS customer_rank,
       customer_id, failed_flows, total_flows, percentage
FROM r ORDER BY percentage DESC, total_flows DESC, customer_id LIMIT 10
"""

CUSTOMER_DISPLAY_NAMES_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM flows)
SELECT c.customer_id, {display_name_sql('a.account', 'c.customer_id')} AS name,
       CAST(count(a.config_id) AS INTEGER) AS account_rows,
       {display_name_sql('a.account', 'c.customer_id')} = CAST(c.customer_id AS VARCHAR) AS fallback
FROM c LEFT JOIN accounts a ON c.customer_id = a.config_id
GROUP BY ALL
"""

CUSTOMERS_WITHOUT_ACCOUNT_SQL = """
SELECT customer_id, count(*) AS rows, CAST(sum(flows) AS BIGINT) AS total_flows,
       CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows
FROM flows WHERE customer_id NOT IN (SELECT config_id FROM accounts WHERE config_id IS NOT NULL)
GROUP BY customer_id
"""

ACCOUNT_FANOUT_IMPACT_SQL = f"""
WITH a AS (SELECT config_id, count(*) AS n FROM accounts GROUP BY config_id HAVING count(*) >= 2),
s AS (SELECT customer_id, sum(flows) AS t FROM flows WHERE {window_sql(DEFAULT_START, DEFAULT_END)} GROUP BY customer_id)
SELECT s.customer_id, CAST(a.n AS INTEGER) AS account_rows, CAST(s.t AS BIGINT) AS raw_total_flows,
       CAST(s.t * a.n AS BIGINT) AS joined_total_flows
FROM s JOIN a ON s.customer_id = a.config_id
"""

TRAFFIC_BY_NAME_AT_THE_TIME_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, bucket_ts FROM flows),
seen AS (
  SELECT c.*, a.account, row_number() OVER (PARTITION BY c.customer_id, c.bucket_ts ORDER BY
           coalesce(a.updated_at > c.bucket_ts, FALSE),
           CASE WHEN a.updated_at > c.bucket_ts THEN epoch_us(a.updated_at) ELSE -epoch_us(a.updated_at) END NULLS LAST,
           a.account NULLS LAST) AS rk
  FROM c LEFT JOIN accounts a ON c.customer_id = a.config_id)
SELECT f.customer_id, {display_name_sql('s.account', 'f.customer_id')} AS name, min(f.bucket_ts) AS first_bucket,
       max(f.bucket_ts) AS last_bucket, CAST(sum(flows) AS BIGINT) AS total_flows,
       CAST(coalesce(sum(flows) FILTER (WHERE error), 0) AS BIGINT) AS failed_flows
FROM flows f JOIN seen s ON f.customer_id = s.customer_id AND f.bucket_ts = s.bucket_ts AND s.rk = 1 GROUP BY 1, 2
"""

ACCOUNT_NAME_CONFLICTS_SQL = """
SELECT config_id, CAST(count(*) AS INTEGER) AS rows,
       coalesce(list_sort(list_distinct(list(account) FILTER (WHERE account IS NOT NULL))), []) AS names,
       bool_or(account IS NULL) AS has_null,
       count(DISTINCT lower(regexp_replace(account, '^\\s+|\\s+$', '', 'g'))) <= 1 AS case_space_only
FROM accounts GROUP BY config_id HAVING count(*) >= 2
"""

ACCOUNTS_CURRENT_SQL = """
SELECT config_id, account, updated_at, CAST(versions AS INTEGER) AS versions FROM (
  SELECT *, count(*) OVER (PARTITION BY config_id) AS versions,
         row_number() OVER (PARTITION BY config_id ORDER BY updated_at DESC NULLS LAST, account ASC NULLS LAST) AS rn
  FROM accounts) WHERE rn = 1
"""

TOP_CUSTOMERS_CURRENT_NAMES_SQL = f"""
WITH cur AS ({ACCOUNTS_CURRENT_SQL}),
g AS (
  SELECT f.customer_id, {display_name_sql('c.account', 'f.customer_id')} AS name,
         CAST(coalesce(sum(CASE WHEN f.error THEN f.flows END), 0) AS BIGINT) AS failed_flows,
         CAST(coalesce(sum(f.flows), 0) AS BIGINT) AS total_flows
  FROM flows f LEFT JOIN cur c ON f.customer_id = c.config_id
  WHERE {window_sql(DEFAULT_START, DEFAULT_END, 'f.bucket_ts')}
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_flows DESC, customer_id, name) AS INTEGER) AS customer_rank,
       customer_id, name, failed_flows, total_flows, {rate_sql('failed_flows', 'total_flows')} AS percentage,
       name || ' : ' || CAST(failed_flows AS VARCHAR) || '/' || CAST(total_flows AS VARCHAR) || ' : ' ||
       {pct_text_sql('failed_flows', 'total_flows')} || '%' AS customer_stats
FROM g ORDER BY total_flows DESC, customer_id, name LIMIT {TOP_N}
"""
