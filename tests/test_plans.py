"""Plan shape: the report reads the fact table once, filters reach the scan, no Python runs."""

from __future__ import annotations

from flowlens.plans import breakdown as B
from flowlens.plans import report as R


def _plan(df) -> str:
    """The physical plan after adaptive execution finished (the final plan only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_scans_flows_once_with_pushed_window(tables):
    df = R.ops_duty_report(tables.flows, tables.accounts, tables.drop_reasons, tables.regions)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "flows.parquet" in line]
    assert len(scans) == 1, scans
    assert "bucket_ts" in scans[0] and "PushedFilters" in scans[0]
    assert "ingest_ts" not in scans[0].split("ReadSchema")[-1]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_breakdown_reads_only_needed_columns(tables):
    plan = _plan(B.failure_breakdown_all(tables.flows, tables.drop_reasons, tables.regions))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "flows.parquet" in line][0]
    schema = scan.split("ReadSchema:")[-1]
    assert "customer_id" not in schema and "ingest_ts" not in schema


def test_many_window_reports_read_flows_once_with_broadcast_days(tables):
    df = R.daily_duty_reports(tables.flows, tables.accounts, tables.drop_reasons, tables.regions)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "flows.parquet" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(bucket_ts" in scans[0]
    assert "CartesianProduct" not in plan
    day_joins = [line for line in plan.splitlines() if "Join" in line and ("_day" in line or "_slot" in line)]
    assert len(day_joins) == 2 and all("BroadcastHashJoin" in line for line in day_joins)


def test_customer_list_filter_reaches_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(B.failure_breakdown_customers(tables.flows, tables.drop_reasons, tables.regions))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "flows.parquet" in line][0]
    pushed = scan.split("PushedFilters:")[1]
    assert "In(customer_id" in pushed and "GreaterThanOrEqual(bucket_ts" in pushed
