"""Temporary views for SQL users: the input tables and the read-only jobs, queryable with ``spark.sql``.

A view only names a plan: apart from the small size checks of the lookups,
nothing runs until a query uses it, and every query over a job view gets
that job's full plan (pushed filters, broadcast lookups, partial
aggregation) underneath.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowlens import jobs
from flowlens.sources import load_tables
from flowlens.sources.tables import FlowTables

# Jobs that only read and build no intermediate results while being planned.
READ_ONLY_JOBS = (
    "top_customers", "customer_failure_rates", "top_customers_by_failed_flows", "top_customers_by_failure_rate",
    "top_customers_current_names", "customer_display_names", "customers_without_account", "account_fanout_impact",
    "account_name_conflicts", "failure_breakdown_all", "failure_breakdown_customers", "custom_rule_breakdown",
    "metric_breakdown_by_customer", "top_causes_all_customers", "customer_cause_profiles", "mitm_suspect_customers",
    "top_customer_breakdown", "top_customer_causes", "metric_overlap_counts", "uncategorised_failures_by_customer",
    "breakdown_window_compare", "hourly_metric_rollup", "reason_metric_map", "failure_rate_by_bucket",
    "customer_bucket_series", "failure_rate_by_hour_of_week", "daily_customer_rollup", "customer_activity_span",
    "cumulative_failures_by_customer", "trailing_24h_failure_rates", "week_over_week_change", "daily_failure_trend",
    "failure_spike_buckets", "failure_episodes", "top_customers_per_day", "top_customer_churn",
    "customer_region_spread", "top_customers_per_region", "missing_buckets", "flows_duplicate_groups",
    "late_arrivals_by_day", "flows_quality_profile", "failed_flows_by_drop_reason", "unlisted_drop_reasons",
    "lookup_key_duplicates", "region_failure_breakdown", "region_failure_map", "module_failure_breakdown",
    "flow_export_audit", "flows_in_window", "failure_rollup_cube", "approx_distinct_customers_by_day",
    "approx_distinct_customers_by_region", "approx_bucket_flow_percentiles", "approx_ingest_lag_percentiles",
    "approx_heavy_hitter_customers",
)


def register_views(spark: SparkSession, data_dir: str, names=READ_ONLY_JOBS) -> list[str]:
    """Register the input tables and the named read-only jobs as temporary views; return the view names."""
    tables: FlowTables = load_tables(spark, data_dir)
    registered = []
    for table in ("flows", "accounts", "drop_reasons", "regions", "duty_requests", "flow_exports"):
        getattr(tables, table).createOrReplaceTempView(table)
        registered.append(table)
    for name in names:
        if name not in READ_ONLY_JOBS:
            raise ValueError(f"{name} is not a read-only job")
        getattr(jobs, name)(spark, data_dir).createOrReplaceTempView(name)
        registered.append(name)
    return registered
