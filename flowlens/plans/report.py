"""The on-call report: top customers and their largest failure causes as text.

One report covers one epoch window. The same plan serves one window, every
request of a request table, or every day of a date range: windows are rows of
a ``windows`` frame (``window_id``, ``start``, ``end``, ``tz``), and every step
below groups by ``window_id``.

* Sums: for a single window, the window filter is pushed into the Parquet scan
  and flows are summed per customer. For many windows, each row meets the
  windows containing it only after the flows were summed per customer and
  piece of time between two window bounds, so the fact table is read once
  however many windows there are.
* Requests: a request table can name thousands of windows, so the customers
  that lead each window are found first, and only theirs are summed in full.
* Ranking: a per-window top-n (Spark limits every window group before the
  sort), then the ``k`` largest causes per ranked customer from the same sums.
* Text: ordered ``collect_list`` over at most ``n`` customers and ``k`` causes
  per window, joined with the report's separators.
"""

from __future__ import annotations

import functools
import re
import zoneinfo
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import is_true, rate, strip_ws, summary_line, total
from flowlens.functions.sizing import broadcast_if_bounded, is_bounded
from flowlens.functions.sql import display_name_sql, metric_sums_sql, metrics_long_sql, pct_text_sql, scope_sql
from flowlens.operators.accounts import with_names
from flowlens.operators.breakdown import cause_lines
from flowlens.operators.filters import in_window
from flowlens.operators.leaders import window_leaders
from flowlens.operators.ranking import top_n_per_group
from flowlens.operators.rules import DEFAULT_RULES, CauseRule
from flowlens.operators.scope import cause_scope
from flowlens.plans.breakdown import customer_cause_sums
from flowlens.plans.customers import busiest_order
from flowlens.plans.defaults import TOP_K, TOP_N
from flowlens.session import shared_dir

HEADER_TAIL = "\n\nTop Customer Drops(By highest flows): \n\n"
BOUND_PATTERN = re.compile(r"[+-]?[0-9]+")
# Largest number of (window, day) pairs broadcast to the scan tasks.
MAX_BROADCAST_PAIRS = 1_000_000


def parse_bound(text: str) -> int:
    """A window bound typed as text: white space around an optional sign and ASCII digits.

    Raises ``ValueError`` for anything else, before any data is read.
    """
    if text is None:
        raise ValueError("window bound is missing")
    stripped = str(text).strip()
    if not BOUND_PATTERN.fullmatch(stripped):
        raise ValueError(f"window bound {text!r} is not an integer")
    return int(stripped)


def single_window(spark, start: int, end: int, tz: str | None = "UTC") -> DataFrame:
    """The ``windows`` frame of one report."""
    return spark.createDataFrame([(0, int(start), int(end), tz or "UTC")],
                                 "window_id long, start long, end long, tz string")


def window_days(windows: DataFrame, flows: DataFrame, pairs: int, keep: Sequence[str] = ()) -> DataFrame:
    """Every (window, UTC day) pair of the windows, ``pairs`` in all, with the ``keep`` columns of the windows.

    Windows typed as decades long could name millions of days. If so, they are
    clipped to the days of the flows, for which the bucket times are read once more.
    """
    first, last = _first_day(), _last_day()
    if pairs > MAX_BROADCAST_PAIRS:
        low, high = flows.agg(F.min("bucket_ts").alias("low"), F.max("bucket_ts").alias("high")).select(
            T.unix_day(F.col("low")), T.unix_day(F.col("high"))).first()
        first, last = F.greatest(first, F.lit(low).cast("int")), F.least(last, F.lit(high).cast("int"))
    days = windows.select("window_id", *keep, T.epoch_to_ts(F.col("start")).alias("_start_ts"),
                          T.epoch_to_ts(F.col("end")).alias("_end_ts"),
                          F.explode(F.when(first <= last, F.sequence(first, last))).alias("_day"))
    return F.broadcast(days) if pairs <= MAX_BROADCAST_PAIRS or is_bounded(days, MAX_BROADCAST_PAIRS) else days


def _first_day() -> Column:
    return F.floor(F.col("start") / T.DAY_SECONDS).cast("int")


def _last_day() -> Column:
    return F.floor(F.col("end") / T.DAY_SECONDS).cast("int")


def time_pieces(cuts: DataFrame) -> DataFrame:
    """The days that hold ``cuts`` (one column ``_from``, in microseconds), cut at them, as (``_slot``, ``_from``, ``_to``).

    A piece is listed once for each 15-minute slot it meets, so a flow row
    finds its piece among the few of its own slot.
    """
    day, slot = T.DAY_SECONDS * T.MICROS, F.lit(T.BUCKET_SECONDS * T.MICROS)
    cuts = cuts.withColumn("_date", F.col("_from") - F.pmod("_from", F.lit(day)))
    cuts = cuts.select("_date", F.explode(F.array("_date", "_from")).alias("_from")).distinct()
    after = F.lead("_from").over(Window.partitionBy("_date").orderBy("_from"))
    pieces = cuts.select("_from", F.coalesce(after, F.col("_date") + day).alias("_to"))
    return pieces.select("_from", "_to", F.explode(F.sequence(
        F.col("_from") - F.pmod("_from", slot), F.col("_to") - 1, slot)).alias("_slot"))


def with_piece(flows: DataFrame, cuts: DataFrame, most_cuts: int, time: str, name: str) -> DataFrame:
    """Add the start of the piece of time that holds ``time``: the latest cut or midnight before it.

    Each of the ``most_cuts`` cuts adds at most a day's slots and one piece
    that shares a slot, which bounds the table to broadcast. Many cuts share
    their days, so beyond that bound the pieces are counted.
    """
    pieces = time_pieces(cuts)
    if most_cuts * (T.DAY_SECONDS // T.BUCKET_SECONDS + 1) <= MAX_BROADCAST_PAIRS or is_bounded(pieces, MAX_BROADCAST_PAIRS):
        pieces = F.broadcast(pieces)
    micros = F.unix_micros(time)
    slot = micros - F.pmod(micros, F.lit(T.BUCKET_SECONDS * T.MICROS))
    rows = flows.join(pieces, (slot == F.col("_slot")) & (micros >= F.col("_from")) & (micros < F.col("_to")), "left")
    start = F.coalesce(F.col("_from"), micros - F.pmod(micros, F.lit(T.DAY_SECONDS * T.MICROS)))
    return rows.withColumn(name, F.timestamp_micros(start)).drop("_slot", "_from", "_to")


def bounds_of(windows: DataFrame) -> DataFrame:
    """The cuts at which windows start or end. An end is included, so time is cut right after it."""
    return windows.select(F.explode(F.array(F.col("start") * T.MICROS, F.col("end") * T.MICROS + 1)).alias("_from"))


def customer_piece_sums(rows: DataFrame, drop_reasons: DataFrame | None, regions: DataFrame | None,
                        rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Sums per customer and ``piece`` of time. Without rules (rankings only) the lookups are not needed and not joined."""
    if rules:
        scope = cause_scope(rows, drop_reasons, regions, rules, keep=["customer_id", "piece"])
    else:
        scope = rows.select("customer_id", "piece", "flows",
                            F.when(is_true("error"), F.col("flows")).otherwise(0).alias("failed"),
                            F.col("flows").alias("scope_flows"))
    return scope.groupBy("customer_id", "piece").agg(
        *[total(c).alias(c) for c in ("flows", "failed", "scope_flows", *[f"m{r.order}" for r in rules])])


def flows_in_pieces(flows: DataFrame, windows: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The flows that windows can hold with their ``piece``, and the (window, day) pairs with the ``keep`` columns.

    No window starts or ends within a piece, and days without a bound are one piece each.
    """
    windows = windows.filter(F.col("start") <= F.col("end"))
    about = windows.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("windows"),
                        F.sum(_last_day() - _first_day() + 1).alias("pairs")).first()
    # Without any window an empty range is read.
    rows = in_window(flows, *((about.start, about.end) if about.windows else (1, 0)))
    return (with_piece(rows, bounds_of(windows), 2 * about.windows, "bucket_ts", "piece"),
            window_days(windows, rows, about.pairs or 0, keep))


def in_windows(sums: DataFrame, days: DataFrame, leaders: DataFrame | None = None) -> DataFrame:
    """Sums per ``piece``, once for each window that holds the piece; with ``leaders``, only for the customers that lead it."""
    keys = ["_day"]
    if leaders is not None:
        days, keys = days.join(leaders.select("window_id", "customer_id"), "window_id"), ["customer_id", "_day"]
    return sums.withColumn("_day", T.unix_day(F.col("piece"))).join(days, keys).filter(
        F.col("piece").between(F.col("_start_ts"), F.col("_end_ts")))


def of_leaders(flows: DataFrame, leaders: DataFrame | None) -> DataFrame:
    """The flows of the customers that lead any window."""
    return flows if leaders is None else flows.join(broadcast_if_bounded(leaders.select("customer_id").distinct()), "customer_id", "left_semi")


def window_customer_sums(flows: DataFrame, drop_reasons: DataFrame | None, regions: DataFrame | None,
                         windows: DataFrame, rules: Sequence[CauseRule] = DEFAULT_RULES,
                         leaders: DataFrame | None = None) -> DataFrame:
    """Per (window_id, customer_id) sums for many windows from one pass over the flows.

    The flows between the earliest start and the latest end are summed per
    customer and piece of time between two window bounds. These sums then
    meet the windows containing them through an equi-join on their UTC day
    with the (window, day) pairs, broadcast when their number is provably
    bounded (beyond it, a shuffle join on the day, split by adaptive skew
    handling); the exact bounds are applied right after. ``leaders`` limits
    the sums to its pairs of ``window_id`` and ``customer_id``.
    """
    rows, days = flows_in_pieces(of_leaders(flows, leaders), windows)
    joined = in_windows(customer_piece_sums(rows, drop_reasons, regions, rules), days, leaders)
    return joined.groupBy("window_id", "customer_id").agg(
        total("flows").alias("raw_total_flows"), total("failed").alias("raw_failed_flows"),
        total("scope_flows").alias("total_flows"), *[total(f"m{r.order}").alias(f"m{r.order}") for r in rules])


def ranked_window_customers(sums: DataFrame, accounts: DataFrame, n: int = TOP_N,
                            rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Top ``n`` (customer_id, name) groups per window with rate, summary line and rule sums."""
    carried = ("scope_total_flows", *[f"m{r.order}" for r in rules])
    named = with_names(sums.select("window_id", "customer_id",
                                   F.col("raw_failed_flows").alias("failed_flows"),
                                   F.col("raw_total_flows").alias("total_flows"),
                                   F.col("total_flows").alias("scope_total_flows"),
                                   *[f"m{r.order}" for r in rules]),
                       accounts, ["failed_flows", "total_flows"], extra_keys=("window_id",), carry=carried)
    top = top_n_per_group(named, ["window_id"], n, busiest_order())
    return top.select("window_id", "customer_rank", "customer_id", "name", "failed_flows", "total_flows",
                      rate("failed_flows", "total_flows").alias("percentage"),
                      summary_line("name", "failed_flows", "total_flows").alias("customer_stats"), *carried)


def customer_blocks(top: DataFrame, k: int = TOP_K, rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """Each ranked customer's report block: its name, then its ``k`` largest causes."""
    causes = cause_lines(rules, k, total_col="scope_total_flows")
    return top.select("window_id", "customer_rank", "customer_stats",
                      F.concat("name", F.lit(" \n\n "), causes, F.lit(" \n\n")).alias("block"))


def header(start: F.Column, end: F.Column, tz: F.Column) -> F.Column:
    return F.concat(F.lit("From: "), T.local_text(start, tz), F.lit(" To: "), T.local_text(end, tz),
                    F.lit(HEADER_TAIL))


def payload_of(report: F.Column) -> F.Column:
    """JSON comment body: four spaces plus the report without trailing line feeds."""
    body = F.concat(F.lit("    "), F.regexp_replace(report, r"\n+$", ""))
    return F.to_json(F.struct(body.alias("body")))


def report_documents(windows: DataFrame, blocks: DataFrame) -> DataFrame:
    """One report and payload per window row; a window without customers gets only the header.

    ``blocks`` holds at most ``n`` rows per window, so the ordered collect
    per window is bounded by the ranking size.
    """
    bodies = blocks.groupBy("window_id").agg(
        F.array_sort(F.collect_list(F.struct("customer_rank", "customer_stats", "block"))).alias("entries"))
    bodies = bodies.select("window_id", F.concat(
        F.array_join(F.transform("entries", lambda e: e["customer_stats"]), " \n "), F.lit(" \n\n"),
        F.array_join(F.transform("entries", lambda e: e["block"]), "")).alias("body"))
    tz = F.when(F.col("tz").isNull() | (F.col("tz") == ""), F.lit("UTC")).otherwise(F.col("tz"))
    docs = windows.join(bodies, "window_id", "left").select(
        "*", F.concat(header(F.col("start"), F.col("end"), tz), F.coalesce("body", F.lit(""))).alias("report"))
    return docs.drop("body").withColumn("payload", payload_of(F.col("report")))


def window_reports(flows: DataFrame, accounts: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                   windows: DataFrame, n: int = TOP_N, k: int = TOP_K,
                   rules: Sequence[CauseRule] = DEFAULT_RULES, leaders: DataFrame | None = None) -> DataFrame:
    """Report and payload for every row of ``windows`` (columns kept, plus ``report`` and ``payload``)."""
    sums = window_customer_sums(flows, drop_reasons, regions, windows, rules, leaders)
    top = ranked_window_customers(sums, accounts, n, rules)
    return report_documents(windows, customer_blocks(top, k, rules))


def checked_zone(tz: str | None) -> str:
    """The zone to print times in; NULL and '' mean UTC. Raises ``ValueError`` for an unknown name."""
    if tz and tz not in known_time_zones():
        raise ValueError(f"unknown time zone {tz!r}")
    return tz or "UTC"


def ops_duty_report(flows: DataFrame, accounts: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                    start: str = "1772409600", end: str = "1773014400", tz: str = "UTC", n: int = TOP_N,
                    k: int = TOP_K, rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The report of one window as one row (``report``, ``payload``).

    Both bounds and the zone are validated before anything is planned; the
    window filter then reaches the Parquet scan and the flows are read once.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    windows = single_window(flows.sparkSession, lo, hi, checked_zone(tz))
    sums = (customer_cause_sums(in_window(flows, lo, hi), drop_reasons, regions, rules)
            .withColumn("window_id", F.lit(0).cast("long")))
    top = ranked_window_customers(sums, accounts, n, rules)
    return report_documents(windows, customer_blocks(top, k, rules)).select("report", "payload")


def validated_requests(requests: DataFrame, known_zones: Sequence[str]) -> DataFrame:
    """Requests with parsed bounds, status and the first failing field.

    A bound must be an optional sign and ASCII digits once white space is
    trimmed, within 0 .. 253402300799; the zone must be NULL, '' or a known
    IANA zone name.
    """
    def parsed(c):
        text = strip_ws(c)
        shape = F.coalesce(text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))
        digits = F.regexp_extract(text, r"^[+-]?0*([0-9]+)\z", 1)
        negative = text.startswith("-") & (digits != "0")
        short = F.length(digits) <= 12
        value = F.when(shape & ~negative & short, digits.cast("long"))
        ok = F.coalesce(value <= T.MAX_EPOCH_SECONDS, F.lit(False))
        return F.when(ok, value), ok

    start, start_ok = parsed("start_arg")
    end, end_ok = parsed("end_arg")
    tz_ok = F.col("tz").isNull() | (F.col("tz") == "") | (F.find_in_set("tz", F.lit(",".join(known_zones))) > 0)
    reason = (F.when(~start_ok, F.lit("start_arg")).when(~end_ok, F.lit("end_arg"))
              .when(~tz_ok, F.lit("tz")))
    return requests.select(
        "request_id", "ticket", "requested_at", start.alias("start"), end.alias("end"),
        F.when(F.col("tz").isNull() | (F.col("tz") == ""), F.lit("UTC")).otherwise(F.col("tz")).alias("tz"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        reason.alias("error_reason"))


def stored_requests(requests: DataFrame, known_zones: Sequence[str] | None) -> DataFrame:
    """The validated requests, kept in the shared folder because a report plan reads them several times."""
    shared_dir(requests.sparkSession)
    return validated_requests(requests, known_zones or known_time_zones()).checkpoint()


@functools.lru_cache(maxsize=1)
def known_time_zones() -> tuple[str, ...]:
    """IANA zone names known to this installation (read once per process), without its two placeholders."""
    return tuple(sorted(zoneinfo.available_timezones() - {"Factory", "localtime"}))


def duty_requests_reports(requests: DataFrame, flows: DataFrame, accounts: DataFrame, drop_reasons: DataFrame,
                          regions: DataFrame, n: int = TOP_N, k: int = TOP_K,
                          known_zones: Sequence[str] | None = None) -> DataFrame:
    """One row per request: valid ones get their report and payload, invalid ones their reason."""
    checked = stored_requests(requests, known_zones)
    valid = checked.filter(F.col("status") == "ok").select(
        F.col("request_id").alias("window_id"), "start", "end", "tz")
    leaders = window_leaders(flows, accounts, valid, n).checkpoint()
    docs = window_reports(flows, accounts, drop_reasons, regions, valid, n, k, leaders=leaders).select(
        F.col("window_id").alias("request_id"), "report", "payload")
    return checked.join(docs, "request_id", "left").select(
        "request_id", "ticket", "status", "error_reason", "report", "payload")


def request_top_customers(requests: DataFrame, flows: DataFrame, accounts: DataFrame, n: int = TOP_N,
                          known_zones: Sequence[str] | None = None) -> DataFrame:
    """The top-customer rows behind every valid request, tagged with request_id and ticket."""
    checked = stored_requests(requests, known_zones)
    valid = checked.filter(F.col("status") == "ok")
    windows = valid.select(F.col("request_id").alias("window_id"), "start", "end", "tz")
    leaders = window_leaders(flows, accounts, windows, n).checkpoint()
    sums = window_customer_sums(flows, None, None, windows, [], leaders)
    top = ranked_window_customers(sums, accounts, n, rules=[])
    return top.join(valid.select(F.col("request_id").alias("window_id"), "ticket"), "window_id").select(
        F.col("window_id").alias("request_id"), "ticket", "customer_rank", "customer_id", "name", "failed_flows",
        "total_flows", "percentage", "customer_stats")


def daily_windows(spark, first_day: str, last_day: str) -> DataFrame:
    """One window per UTC day: [D 00:00, D+1 00:00], both ends included."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
                                 .alias("day"))
    start = T.date_to_epoch(F.col("day"))
    return days.select(F.unix_date("day").cast("long").alias("window_id"), "day", start.alias("start"),
                       (start + F.lit(T.DAY_SECONDS)).alias("end"), F.lit("UTC").alias("tz"))


def daily_duty_reports(flows: DataFrame, accounts: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                       first_day: str = "2026-03-02", last_day: str = "2026-03-29", n: int = TOP_N,
                       k: int = TOP_K) -> DataFrame:
    """One report per UTC day of a date range, days without data included."""
    windows = daily_windows(flows.sparkSession, first_day, last_day)
    return window_reports(flows, accounts, drop_reasons, regions, windows, n, k).select("day", "report")


# Reference queries (DuckDB) that the tests compare the reports with.
def _reports_sql(windows: str, n: int = TOP_N, k: int = TOP_K) -> str:
    """Report text per window of ``windows`` (``wid``, epoch bounds ``s`` and ``e``, zone ``tz``) as ``wid, report``."""
    nl = "chr(10)"
    window = "f.bucket_ts BETWEEN to_timestamp(d.s) AND to_timestamp(d.e)"
    scope = scope_sql(window, "d.wid, f.customer_id").replace("FROM flows f", f"FROM ({windows}) d JOIN flows f ON TRUE")
    return f"""
WITH days AS ({windows}),
named AS (SELECT d.wid, f.customer_id, {display_name_sql('a.account', 'f.customer_id')} AS name, f.flows, f.error
          FROM days d JOIN flows f ON {window} LEFT JOIN accounts a ON f.customer_id = a.config_id),
g AS (SELECT wid, customer_id, name, CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed,
             CAST(sum(flows) AS BIGINT) AS total FROM named GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY total DESC, customer_id, name) AS rk FROM g
        QUALIFY rk <= {int(n)}),
s AS ({scope}),
w AS (SELECT wid, customer_id, {metric_sums_sql(DEFAULT_RULES)} FROM s GROUP BY wid, customer_id),
m AS ({metrics_long_sql('w', ['wid', 'customer_id'], DEFAULT_RULES, top_k=k)}),
blocks AS (
  SELECT top.wid, top.rk, top.name || ' ' || {nl} || {nl} || ' ' ||
         coalesce(string_agg(m.metric || ' ' || {nl} || ' ' || m.value, ' ' || {nl} || {nl} || ' '
                             ORDER BY m.metric_rank), '') || ' ' || {nl} || {nl} AS block,
         top.name || ' : ' || CAST(top.failed AS VARCHAR) || '/' || CAST(top.total AS VARCHAR) || ' : ' ||
         {pct_text_sql('top.failed', 'top.total')} || '%' AS stats
  FROM top LEFT JOIN m ON m.wid = top.wid AND m.customer_id = top.customer_id
  GROUP BY top.wid, top.rk, top.name, top.failed, top.total),
body AS (SELECT wid, string_agg(stats, ' ' || {nl} || ' ' ORDER BY rk) || ' ' || {nl} || {nl} ||
                     string_agg(block, '' ORDER BY rk) AS body FROM blocks GROUP BY wid)
SELECT days.wid, 'From: ' || strftime(timezone(days.tz, to_timestamp(days.s)), '%Y-%m-%d %H:%M:%S') || ' To: ' ||
       strftime(timezone(days.tz, to_timestamp(days.e)), '%Y-%m-%d %H:%M:%S') || {nl} || {nl} ||
       'Top Customer Drops(By highest flows): ' || {nl} || {nl} || coalesce(body.body, '') AS report
FROM days LEFT JOIN body ON days.wid = body.wid
"""


def _daily_reports_sql(first_day: str = "2026-03-02", last_day: str = "2026-03-29") -> str:
    days = (f"SELECT CAST(x AS DATE) AS wid, CAST(epoch(x) AS BIGINT) AS s, CAST(epoch(x) AS BIGINT) + 86400 AS e, "
            f"'UTC' AS tz "
            f"FROM range(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)")
    return f"SELECT wid AS day, report FROM ({_reports_sql(days)})"


DAILY_DUTY_REPORTS_SQL = _daily_reports_sql()
OPS_DUTY_REPORT_SQL = (
    "SELECT report, to_json({'body': '    ' || regexp_replace(report, chr(10) || '+$', '')}) AS payload FROM ("
    + _reports_sql("SELECT 0 AS wid, CAST(1772409600 AS BIGINT) AS s, CAST(1773014400 AS BIGINT) AS e, 'UTC' AS tz")
    + ")")


def _payload_sql(report: str) -> str:
    return f"to_json({{'body': '    ' || regexp_replace({report}, chr(10) || '+$', '')}})"


def valid_requests_sql() -> str:
    """The requests whose arguments are valid, with their bounds ``s`` and ``e``."""
    zones = ", ".join("'" + z.replace("'", "''") + "'" for z in known_time_zones())

    def bound(c: str) -> str:
        text = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') AND TRY_CAST({text} AS HUGEINT) "
                f"BETWEEN 0 AND {T.MAX_EPOCH_SECONDS} THEN CAST(TRY_CAST({text} AS HUGEINT) AS BIGINT) END")

    return (f"SELECT request_id, ticket, requested_at, s, e FROM (SELECT *, {bound('start_arg')} AS s, {bound('end_arg')} AS e "
            f"FROM duty_requests) WHERE s IS NOT NULL AND e IS NOT NULL AND (tz IS NULL OR tz = '' OR tz IN ({zones}))")


def _request_top_customers_sql(n: int = TOP_N) -> str:
    return f"""
WITH valid AS ({valid_requests_sql()}),
named AS (SELECT v.request_id, v.ticket, f.customer_id, {display_name_sql('a.account', 'f.customer_id')} AS name,
                 f.flows, f.error
          FROM valid v JOIN flows f ON f.bucket_ts BETWEEN to_timestamp(v.s) AND to_timestamp(v.e)
          LEFT JOIN accounts a ON f.customer_id = a.config_id),
g AS (SELECT request_id, ticket, customer_id, name,
             CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT) AS failed_flows,
             CAST(sum(flows) AS BIGINT) AS total_flows FROM named GROUP BY ALL)
SELECT request_id, ticket, CAST(rk AS INTEGER) AS customer_rank, customer_id, name, failed_flows, total_flows,
       CASE WHEN total_flows = 0 THEN 0.0 ELSE CAST(failed_flows AS DOUBLE) * 100.0 / CAST(total_flows AS DOUBLE)
       END AS percentage,
       name || ' : ' || CAST(failed_flows AS VARCHAR) || '/' || CAST(total_flows AS VARCHAR) || ' : ' ||
       {pct_text_sql('failed_flows', 'total_flows')} || '%' AS customer_stats
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_flows DESC, customer_id, name) AS rk FROM g)
WHERE rk <= {int(n)}
"""


REQUEST_TOP_CUSTOMERS_SQL = _request_top_customers_sql()


def _duty_requests_reports_sql() -> str:
    zones = ", ".join("'" + z.replace("'", "''") + "'" for z in known_time_zones())

    def bound(c: str) -> str:
        text = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') AND TRY_CAST({text} AS HUGEINT) "
                f"BETWEEN 0 AND {T.MAX_EPOCH_SECONDS} THEN CAST(TRY_CAST({text} AS HUGEINT) AS BIGINT) END")

    checked = (f"SELECT request_id, ticket, {bound('start_arg')} AS s, {bound('end_arg')} AS e, "
               f"CASE WHEN tz IS NULL OR tz = '' THEN 'UTC' ELSE tz END AS tz, "
               f"CASE WHEN {bound('start_arg')} IS NULL THEN 'start_arg' WHEN {bound('end_arg')} IS NULL THEN 'end_arg' "
               f"WHEN NOT (tz IS NULL OR tz = '' OR tz IN ({zones})) THEN 'tz' END AS error_reason FROM duty_requests")
    windows = f"SELECT request_id AS wid, s, e, tz FROM ({checked}) WHERE error_reason IS NULL"
    return (f"SELECT c.request_id, c.ticket, CASE WHEN c.error_reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, "
            f"c.error_reason, r.report, CASE WHEN r.report IS NOT NULL THEN {_payload_sql('r.report')} END AS payload "
            f"FROM ({checked}) c LEFT JOIN ({_reports_sql(windows)}) r ON c.request_id = r.wid")


DUTY_REQUESTS_REPORTS_SQL = _duty_requests_reports_sql()
STREAMING_OPS_DUTY_REPORT_SQL = (
    f"SELECT report, {_payload_sql('report')} AS payload FROM ("
    + _reports_sql("SELECT 0 AS wid, CAST(epoch(min(bucket_ts)) AS BIGINT) AS s, "
                   "CAST(epoch(max(bucket_ts)) AS BIGINT) AS e, 'UTC' AS tz FROM flows") + ")")
