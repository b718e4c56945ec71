"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A job reads the input tables of the folder (``<folder>/<table>.parquet``),
runs its plan with the default parameters and, where the job keeps a table or
a document, writes it below the shared folder named by
``spark.checkpoint.dir`` (``<shared>/flowlens/<job>/<digest of the data
folder>/``) and returns the stored rows read back. Parameterised variants
live in ``flowlens.plans``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans import approx as A
from flowlens.plans import breakdown as B
from flowlens.plans import changes as Ch
from flowlens.plans import customers as C
from flowlens.plans import hotspots as Ho
from flowlens.plans import hygiene as H
from flowlens.plans import incidents as In
from flowlens.plans import ingest as I
from flowlens.plans import patterns as P
from flowlens.plans import report as R
from flowlens.plans import silences as Si
from flowlens.plans import timeseries as TS
from flowlens.plans.defaults import DEFAULT_END, DEFAULT_START
from flowlens.plans.incremental import daily_rollup_upsert as _upsert_daily_rollup
from flowlens.session import job_dir as _job_root
from flowlens.sources import (append_missing, load_tables, replace_partitions, replace_table, without_stored,
                              write_text_document)
from flowlens.sources.tables import table_path
from flowlens.streaming import jobs as S


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output folder of one job for one input folder, so runs over different inputs never mix."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{_job_root(spark, name)}/{digest}"


# Customer rankings and names.
def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.top_customers(t.flows, t.accounts)


def customer_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.customer_failure_rates(t.flows, t.accounts)


def top_customers_by_failed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.top_customers_by_failed_flows(t.flows, t.accounts)


def top_customers_by_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_customers_by_failure_rate(load_tables(spark, data_dir).flows)


def top_customers_current_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.top_customers_current_names(t.flows, t.accounts)


def customer_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.customer_display_names(t.flows, t.accounts)


def customers_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.customers_without_account(t.flows, t.accounts)


def account_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.account_fanout_impact(t.flows, t.accounts)


def account_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.account_name_conflicts(load_tables(spark, data_dir).accounts)


def company_failure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.company_failure_totals(t.flows, t.accounts)


def traffic_by_name_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.traffic_by_name_at_the_time(t.flows, t.accounts)


def accounts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account rows, stored as a table that each run replaces."""
    current = C.accounts_current(load_tables(spark, data_dir).accounts)
    return replace_table(current, f"{job_dir(spark, 'accounts_current', data_dir)}/table")


# Failure-cause breakdowns.
def failure_breakdown_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.failure_breakdown_all(t.flows, t.drop_reasons, t.regions)


def failure_breakdown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.failure_breakdown_customers(t.flows, t.drop_reasons, t.regions)


def custom_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.custom_rule_breakdown(t.flows, t.drop_reasons, t.regions)


def metric_breakdown_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.metric_breakdown_by_customer(t.flows, t.drop_reasons, t.regions)


def top_causes_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.top_causes_all_customers(t.flows, t.drop_reasons, t.regions)


def customer_cause_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.customer_cause_profiles(t.flows, t.drop_reasons, t.regions)


def mitm_suspect_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.mitm_suspect_customers(t.flows, t.drop_reasons, t.regions)


def top_customer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.top_customer_breakdown(t.flows, t.accounts, t.drop_reasons, t.regions)


def top_customer_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.top_customer_causes(t.flows, t.accounts, t.drop_reasons, t.regions)


def metric_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.metric_overlap_counts(t.flows, t.drop_reasons, t.regions)


def uncategorised_failures_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.uncategorised_failures_by_customer(t.flows, t.drop_reasons, t.regions)


def breakdown_window_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.breakdown_window_compare(t.flows, t.drop_reasons, t.regions)


def hourly_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.hourly_metric_rollup(t.flows, t.drop_reasons, t.regions)


def failure_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ch.failure_change_drivers(_flows(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ho.failure_hotspots(_flows(spark, data_dir))


def unknown_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ho.unknown_failure_causes(_flows(spark, data_dir))


def traffic_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Si.traffic_dropouts(_flows(spark, data_dir))


def platform_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return In.platform_incidents(t.flows, t.drop_reasons, t.regions)


def sampled_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return B.sampled_failure_breakdown(t.flows, t.drop_reasons, t.regions)


def reason_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.reason_metric_map(load_tables(spark, data_dir).drop_reasons)


# Reports.
def ops_duty_report(spark: SparkSession, data_dir: str, start: str = str(DEFAULT_START), end: str = str(DEFAULT_END),
                    tz: str = "UTC") -> DataFrame:
    """The report of one window: stored as a table, a text document and a JSON body, in a folder for the window.

    ``start`` and ``end`` are epoch seconds, both included; ``tz`` is the zone
    of the times in the header. Wrong arguments raise ``ValueError`` before
    any data is read.
    """
    window = f"{R.parse_bound(start)}-{R.parse_bound(end)}-{R.checked_zone(tz).replace('/', '-')}"
    t = load_tables(spark, data_dir)
    report = R.ops_duty_report(t.flows, t.accounts, t.drop_reasons, t.regions, start, end, tz)
    out = f"{job_dir(spark, 'ops_duty_report', data_dir)}/{window}"
    stored = replace_table(report, f"{out}/table")
    write_text_document(stored, "report", f"{out}/report")
    write_text_document(stored, "payload", f"{out}/payload")
    return stored


def duty_requests_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every valid request and a quarantine of invalid ones with their reason.

    One table keyed by request_id, partitioned by status: ``status=ok`` holds
    the reports and ``status=invalid`` the quarantined requests, written in
    one pass. A rerun adds only requests not yet stored, so a stop part-way
    loses and duplicates nothing.
    """
    t = load_tables(spark, data_dir)
    table = f"{job_dir(spark, 'duty_requests_reports', data_dir)}/table"
    requests = without_stored(t.duty_requests, table, ["request_id"])
    results = R.duty_requests_reports(requests, t.flows, t.accounts, t.drop_reasons, t.regions)
    stored = append_missing(results, table, ["request_id"], partition_by=["status"])
    return stored.select("request_id", "ticket", "status", "error_reason", "report", "payload")


def request_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-customer rows per valid request; a rerun adds only requests not yet stored."""
    t = load_tables(spark, data_dir)
    table = f"{job_dir(spark, 'request_top_customers', data_dir)}/table"
    requests = without_stored(t.duty_requests, table, ["request_id"])
    stored = append_missing(R.request_top_customers(requests, t.flows, t.accounts), table, ["request_id"])
    return stored.select("request_id", "ticket", "customer_rank", "customer_id", "name", "failed_flows",
                         "total_flows", "percentage", "customer_stats")


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return Ch.report_revisions(t.duty_requests, t.flows, t.accounts)


def daily_duty_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per day, stored by day; a rerun replaces the days it covers."""
    t = load_tables(spark, data_dir)
    reports = R.daily_duty_reports(t.flows, t.accounts, t.drop_reasons, t.regions)
    stored = replace_partitions(reports, f"{job_dir(spark, 'daily_duty_reports', data_dir)}/table", ["day"])
    return stored.select("day", "report")


# Time series.
def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tables(spark, data_dir).flows


def failure_rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.failure_rate_by_bucket(_flows(spark, data_dir))


def customer_bucket_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.customer_bucket_series(_flows(spark, data_dir))


def failure_rate_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.failure_rate_by_hour_of_week(_flows(spark, data_dir))


def daily_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.daily_customer_rollup(_flows(spark, data_dir))


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.customer_activity_span(_flows(spark, data_dir))


def cumulative_failures_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.cumulative_failures_by_customer(_flows(spark, data_dir))


def trailing_24h_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.trailing_24h_failure_rates(_flows(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.week_over_week_change(_flows(spark, data_dir))


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.daily_failure_trend(_flows(spark, data_dir))


def failure_spike_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.failure_spike_buckets(_flows(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.failure_episodes(_flows(spark, data_dir))


def trimmed_baseline_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.trimmed_baseline_failure_rate(_flows(spark, data_dir))


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.top_customers_per_day(_flows(spark, data_dir))


def top_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.top_customer_churn(_flows(spark, data_dir))


def customer_flow_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.customer_flow_concentration(_flows(spark, data_dir))


def customer_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.customer_region_spread(_flows(spark, data_dir))


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.top_customers_per_region(_flows(spark, data_dir))


def missing_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.missing_buckets(_flows(spark, data_dir))


# Data hygiene.
def flows_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.flows_duplicate_groups(_flows(spark, data_dir))


def flows_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated flows, stored as a table that each run replaces."""
    deduped = H.flows_deduplicated(_flows(spark, data_dir))
    return replace_table(deduped, f"{job_dir(spark, 'flows_deduplicated', data_dir)}/table")


def flows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rows split by their time stamps into a clean table and a quarantine, in one pass.

    The rows are written once, partitioned by ``kind``: ``kind=clean`` is the
    clean flow table and ``kind=quarantine`` the quarantined rows with their
    reason; each folder reads as a table of its own.
    """
    out = job_dir(spark, "flows_quarantine", data_dir)
    marked = H.flows_quarantine(_flows(spark, data_dir))
    kind = F.when(F.col("quarantine_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    stored = replace_table(marked.withColumn("kind", kind), f"{out}/flows", ["kind"])
    return stored.drop("kind")


def flows_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows stored partitioned by bucket day; a load replaces only the days it holds."""
    rows = H.day_file_layout(H.with_day(_flows(spark, data_dir)))
    stored = replace_partitions(rows, f"{job_dir(spark, 'flows_store_by_day', data_dir)}/table", ["day"])
    return stored.select("bucket_ts", "customer_id", "flows", "error", "drop_reason", "modules", "region_id",
                         "ingest_ts", "day")


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_arrivals_by_day(_flows(spark, data_dir))


def flows_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.flows_quality_profile(t.flows, t.drop_reasons, t.regions)


def failed_flows_by_drop_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.failed_flows_by_drop_reason(t.flows, t.drop_reasons)


def unlisted_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.unlisted_drop_reasons(t.flows, t.drop_reasons)


def lookup_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.lookup_key_duplicates(t.drop_reasons, t.regions)


def region_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.region_failure_breakdown(t.flows, t.regions)


def region_failure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return H.region_failure_map(t.flows, t.regions)


def module_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.module_failure_breakdown(_flows(spark, data_dir))


# Flow exports.
def flow_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export rows and quarantined lines; a rerun adds the lines not yet stored, also of known exports."""
    exports = load_tables(spark, data_dir).flow_exports
    out = job_dir(spark, "flow_export_ingest", data_dir)
    # Every new line is classified once and kept in the shared folder; both tables are written from it.
    new = exports
    for table in ("flows", "quarantine"):
        new = without_stored(new, f"{out}/{table}", ["export_id", "line_no"])
    lines = I.classify_export_lines(new).checkpoint(eager=True)
    append_missing(lines.filter("status = 'quarantined'").select("export_id", "line_no", "line", "reason"),
                   f"{out}/quarantine", ["export_id", "line_no"])
    stored = append_missing(lines.filter("status = 'parsed'").select(*I.PARSED_COLUMNS), f"{out}/flows",
                            ["export_id", "line_no"])
    return stored.select(*I.PARSED_COLUMNS)


def flow_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table handed over as tab-separated text files, and what loading them gives; a rerun replaces them."""
    files = f"{job_dir(spark, 'flow_export_files', data_dir)}/files"
    I.flow_lines(_flows(spark, data_dir)).write.mode("overwrite").text(files)
    return I.flows_of_lines(spark.read.text(files, lineSep="\n"))


def flow_export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table with the exported rows that it lacked, stored as a table that each run replaces."""
    t = load_tables(spark, data_dir)
    filled = I.flow_export_backfill(t.flows, t.flow_exports)
    return replace_table(filled, f"{job_dir(spark, 'flow_export_backfill', data_dir)}/table")


def flow_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.flow_export_audit(load_tables(spark, data_dir).flow_exports)


# Approximate aggregates.
def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_day(_flows(spark, data_dir))


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_region(_flows(spark, data_dir))


def approx_bucket_flow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_bucket_flow_percentiles(_flows(spark, data_dir))


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_ingest_lag_percentiles(_flows(spark, data_dir))


def approx_heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_heavy_hitter_customers(_flows(spark, data_dir))


# Incremental and streaming jobs.
def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upsert_daily_rollup(_flows(spark, data_dir), job_dir(spark, "daily_rollup_upsert", data_dir))


def _flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flow_stream(spark, S.single_file_glob(table_path(data_dir, "flows")))


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.customer_totals(_flow_stream(spark, data_dir), job_dir(spark, "streaming_customer_totals", data_dir))


def streaming_bucket_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bucket_failure_rates(_flow_stream(spark, data_dir),
                                  job_dir(spark, "streaming_bucket_failure_rates", data_dir))


def streaming_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.top_customers(_flow_stream(spark, data_dir), t.accounts,
                           job_dir(spark, "streaming_top_customers", data_dir))


def streaming_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.failure_breakdown(_flow_stream(spark, data_dir), t.drop_reasons, t.regions,
                               job_dir(spark, "streaming_failure_breakdown", data_dir))


def streaming_ops_duty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-call report over everything the flow stream has delivered, kept current per batch."""
    t = load_tables(spark, data_dir)
    return S.duty_report(_flow_stream(spark, data_dir), t.accounts, t.drop_reasons, t.regions,
                         job_dir(spark, "streaming_ops_duty_report", data_dir))


def streaming_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spike_alerts(_flow_stream(spark, data_dir), job_dir(spark, "streaming_spike_alerts", data_dir))


def streaming_flows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flows_dedup(_flow_stream(spark, data_dir), job_dir(spark, "streaming_flows_dedup", data_dir))


def streaming_flow_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.export_stream(spark, S.single_file_glob(table_path(data_dir, "flow_exports")))
    return S.export_ingest(stream, job_dir(spark, "streaming_flow_export_ingest", data_dir))


# Window rows, roll-ups and learned patterns.
def flows_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.flows_in_window(_flows(spark, data_dir))


def failure_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.failure_rollup_cube(_flows(spark, data_dir))


def customer_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.customer_cause_clusters(t.flows, t.drop_reasons, t.regions)


def failure_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.failure_forecast_next_day(_flows(spark, data_dir))


def bucket_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.bucket_anomaly_scores(t.flows, t.drop_reasons)
