"""Each job compared with a DuckDB query that states what it returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from flowlens.plans import breakdown as B
from flowlens.plans import changes as Ch
from flowlens.plans import customers as C
from flowlens.plans import hotspots as Ho
from flowlens.plans import hygiene as H
from flowlens.plans import incidents as In
from flowlens.plans import ingest as I
from flowlens.plans import report as R
from flowlens.plans import silences as Si
from flowlens.plans import timeseries as TS
from tests.compare import assert_same_rows

CASES = {
    "top_customers": (lambda t: C.top_customers(t.flows, t.accounts), C.TOP_CUSTOMERS_SQL),
    "customer_failure_rates": (lambda t: C.customer_failure_rates(t.flows, t.accounts), C.CUSTOMER_FAILURE_RATES_SQL),
    "top_customers_by_failed_flows": (lambda t: C.top_customers_by_failed_flows(t.flows, t.accounts),
                                      C.TOP_CUSTOMERS_BY_FAILED_FLOWS_SQL),
    "top_customers_by_failure_rate": (lambda t: C.top_customers_by_failure_rate(t.flows),
                                      C.TOP_CUSTOMERS_BY_FAILURE_RATE_SQL),
    "top_customers_current_names": (lambda t: C.top_customers_current_names(t.flows, t.accounts),
                                    C.TOP_CUSTOMERS_CURRENT_NAMES_SQL),
    "customer_display_names": (lambda t: C.customer_display_names(t.flows, t.accounts), C.CUSTOMER_DISPLAY_NAMES_SQL),
    "customers_without_account": (lambda t: C.customers_without_account(t.flows, t.accounts),
                                  C.CUSTOMERS_WITHOUT_ACCOUNT_SQL),
    "account_fanout_impact": (lambda t: C.account_fanout_impact(t.flows, t.accounts), C.ACCOUNT_FANOUT_IMPACT_SQL),
    "account_name_conflicts": (lambda t: C.account_name_conflicts(t.accounts), C.ACCOUNT_NAME_CONFLICTS_SQL),
    "accounts_current": (lambda t: C.accounts_current(t.accounts), C.ACCOUNTS_CURRENT_SQL),
    "failure_breakdown_all": (lambda t: B.failure_breakdown_all(t.flows, t.drop_reasons, t.regions),
                              B.FAILURE_BREAKDOWN_ALL_SQL),
    "failure_breakdown_customers": (lambda t: B.failure_breakdown_customers(t.flows, t.drop_reasons, t.regions),
                                    B.FAILURE_BREAKDOWN_CUSTOMERS_SQL),
    "custom_rule_breakdown": (lambda t: B.custom_rule_breakdown(t.flows, t.drop_reasons, t.regions),
                              B.CUSTOM_RULE_BREAKDOWN_SQL),
    "metric_breakdown_by_customer": (lambda t: B.metric_breakdown_by_customer(t.flows, t.drop_reasons, t.regions),
                                     B.METRIC_BREAKDOWN_BY_CUSTOMER_SQL),
    "top_causes_all_customers": (lambda t: B.top_causes_all_customers(t.flows, t.drop_reasons, t.regions),
                                 B.TOP_CAUSES_ALL_CUSTOMERS_SQL),
    "customer_cause_profiles": (lambda t: B.customer_cause_profiles(t.flows, t.drop_reasons, t.regions),
                                B.CUSTOMER_CAUSE_PROFILES_SQL),
    "mitm_suspect_customers": (lambda t: B.mitm_suspect_customers(t.flows, t.drop_reasons, t.regions),
                               B.MITM_SUSPECT_CUSTOMERS_SQL),
    "top_customer_breakdown": (lambda t: B.top_customer_breakdown(t.flows, t.accounts, t.drop_reasons, t.regions),
                               B.TOP_CUSTOMER_BREAKDOWN_SQL),
    "top_customer_causes": (lambda t: B.top_customer_causes(t.flows, t.accounts, t.drop_reasons, t.regions),
                            B.TOP_CUSTOMER_CAUSES_SQL),
    "metric_overlap_counts": (lambda t: B.metric_overlap_counts(t.flows, t.drop_reasons, t.regions),
                              B.METRIC_OVERLAP_COUNTS_SQL),
    "uncategorised_failures_by_customer": (
        lambda t: B.uncategorised_failures_by_customer(t.flows, t.drop_reasons, t.regions),
        B.UNCATEGORISED_FAILURES_BY_CUSTOMER_SQL),
    "breakdown_window_compare": (lambda t: B.breakdown_window_compare(t.flows, t.drop_reasons, t.regions),
                                 B.BREAKDOWN_WINDOW_COMPARE_SQL),
    "hourly_metric_rollup": (lambda t: B.hourly_metric_rollup(t.flows, t.drop_reasons, t.regions),
                             B.HOURLY_METRIC_ROLLUP_SQL),
    "reason_metric_map": (lambda t: B.reason_metric_map(t.drop_reasons), B.REASON_METRIC_MAP_SQL),
}
for _name in ["failure_rate_by_bucket", "customer_bucket_series", "failure_rate_by_hour_of_week",
              "daily_customer_rollup", "customer_activity_span", "cumulative_failures_by_customer",
              "trailing_24h_failure_rates", "week_over_week_change", "daily_failure_trend", "failure_spike_buckets",
              "failure_episodes", "top_customers_per_day", "top_customer_churn", "customer_flow_concentration",
              "customer_region_spread", "top_customers_per_region", "missing_buckets"]:
    CASES[_name] = ((lambda f: (lambda t: f(t.flows)))(getattr(TS, _name)), getattr(TS, _name.upper() + "_SQL"))
for _name in ["flows_duplicate_groups", "flows_deduplicated", "flows_quarantine", "late_arrivals_by_day",
              "module_failure_breakdown"]:
    CASES[_name] = ((lambda f: (lambda t: f(t.flows)))(getattr(H, _name)), getattr(H, _name.upper() + "_SQL"))
CASES["flows_quality_profile"] = (lambda t: H.flows_quality_profile(t.flows, t.drop_reasons, t.regions),
                                  H.FLOWS_QUALITY_PROFILE_SQL)
CASES["failed_flows_by_drop_reason"] = (lambda t: H.failed_flows_by_drop_reason(t.flows, t.drop_reasons),
                                        H.FAILED_FLOWS_BY_DROP_REASON_SQL)
CASES["unlisted_drop_reasons"] = (lambda t: H.unlisted_drop_reasons(t.flows, t.drop_reasons),
                                  H.UNLISTED_DROP_REASONS_SQL)
CASES["lookup_key_duplicates"] = (lambda t: H.lookup_key_duplicates(t.drop_reasons, t.regions),
                                  H.LOOKUP_KEY_DUPLICATES_SQL)
CASES["region_failure_breakdown"] = (lambda t: H.region_failure_breakdown(t.flows, t.regions),
                                     H.REGION_FAILURE_BREAKDOWN_SQL)
CASES["region_failure_map"] = (lambda t: H.region_failure_map(t.flows, t.regions), H.REGION_FAILURE_MAP_SQL)
CASES["flows_in_window"] = (lambda t: H.flows_in_window(t.flows), H.FLOWS_IN_WINDOW_SQL)
CASES["daily_duty_reports"] = (lambda t: R.daily_duty_reports(t.flows, t.accounts, t.drop_reasons, t.regions),
                               R.DAILY_DUTY_REPORTS_SQL)
CASES["request_top_customers"] = (lambda t: R.request_top_customers(t.duty_requests, t.flows, t.accounts),
                                  R.REQUEST_TOP_CUSTOMERS_SQL)
CASES["flow_export_ingest"] = (lambda t: I.flow_export_ingest(t.flow_exports), I.FLOW_EXPORT_INGEST_SQL)
CASES["flow_export_audit"] = (lambda t: I.flow_export_audit(t.flow_exports), I.FLOW_EXPORT_AUDIT_SQL)
CASES["ops_duty_report"] = (lambda t: R.ops_duty_report(t.flows, t.accounts, t.drop_reasons, t.regions),
                            R.OPS_DUTY_REPORT_SQL)
CASES["duty_requests_reports"] = (
    lambda t: R.duty_requests_reports(t.duty_requests, t.flows, t.accounts, t.drop_reasons, t.regions),
    R.DUTY_REQUESTS_REPORTS_SQL)
CASES["report_revisions"] = (lambda t: Ch.report_revisions(t.duty_requests, t.flows, t.accounts), Ch.REPORT_REVISIONS_SQL)
CASES["failure_change_drivers"] = (lambda t: Ch.failure_change_drivers(t.flows), Ch.FAILURE_CHANGE_DRIVERS_SQL)
CASES["platform_incidents"] = (lambda t: In.platform_incidents(t.flows, t.drop_reasons, t.regions), In.PLATFORM_INCIDENTS_SQL)
CASES["flow_export_backfill"] = (lambda t: I.flow_export_backfill(t.flows, t.flow_exports), I.FLOW_EXPORT_BACKFILL_SQL)
CASES["traffic_by_name_at_the_time"] = (lambda t: C.traffic_by_name_at_the_time(t.flows, t.accounts), C.TRAFFIC_BY_NAME_AT_THE_TIME_SQL)
CASES["traffic_dropouts"] = (lambda t: Si.traffic_dropouts(t.flows), Si.TRAFFIC_DROPOUTS_SQL)
CASES["failure_hotspots"] = (lambda t: Ho.failure_hotspots(t.flows), Ho.FAILURE_HOTSPOTS_SQL)
CASES["unknown_failure_causes"] = (lambda t: Ho.unknown_failure_causes(t.flows), Ho.UNKNOWN_FAILURE_CAUSES_SQL)
CASES["failure_rollup_cube"] = (lambda t: H.failure_rollup_cube(t.flows), H.FAILURE_ROLLUP_CUBE_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_query(name, tables, duck):
    build, sql = CASES[name]
    assert_same_rows(build(tables), duck, sql)
