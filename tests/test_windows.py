"""The many-window report plan against the single-window report, window by window."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans import approx as A
from flowlens.plans import breakdown as B
from flowlens.plans import customers as C
from flowlens.plans import report as R
from flowlens.sources import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_request_reports_equal_single_reports(small):
    t = small
    rows = R.duty_requests_reports(t.duty_requests, t.flows, t.accounts, t.drop_reasons, t.regions).collect()
    requests = {r.request_id: r for r in t.duty_requests.collect()}
    assert len(rows) == len(requests)
    checked = 0
    for row in rows:
        req = requests[row.request_id]
        if row.status == "invalid":
            assert row.report is None and row.error_reason in ("start_arg", "end_arg", "tz")
            continue
        single = R.ops_duty_report(t.flows, t.accounts, t.drop_reasons, t.regions, req.start_arg, req.end_arg,
                                   tz=req.tz or "UTC").first()
        assert (row.report, row.payload) == (single.report, single.payload), row.request_id
        checked += 1
    assert checked > 0


def test_request_top_customers_equal_single_rankings(small):
    t = small
    got = R.request_top_customers(t.duty_requests, t.flows, t.accounts).collect()
    valid = R.validated_requests(t.duty_requests, R.known_time_zones()).filter("status = 'ok'").collect()
    for req in valid:
        mine = sorted((r.customer_rank, r.customer_id, r.name, r.customer_stats) for r in got
                      if r.request_id == req.request_id)
        want = sorted((r.customer_rank, r.customer_id, r.name, r.customer_stats)
                      for r in C.top_customers(t.flows, t.accounts, req.start, req.end).collect())
        assert mine == want, req.request_id


def test_daily_reports_equal_single_reports(small):
    t = small
    daily = {r.day: r.report for r in R.daily_duty_reports(t.flows, t.accounts, t.drop_reasons, t.regions,
                                                            "2026-03-08", "2026-03-10").collect()}
    assert sorted(daily) == [dt.date(2026, 3, 8), dt.date(2026, 3, 9), dt.date(2026, 3, 10)]
    for day, report in daily.items():
        start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        single = R.ops_duty_report(t.flows, t.accounts, t.drop_reasons, t.regions, str(start), str(start + 86400))
        assert report == single.first().report


def test_sampled_breakdown_close_to_exact(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    exact = {r.metric_order: r.percentage for r in B.failure_breakdown_all(t.flows, t.drop_reasons, t.regions).collect()}
    est = B.sampled_failure_breakdown(t.flows, t.drop_reasons, t.regions).collect()
    assert len(est) == 7
    for r in est:
        assert abs(r.est_percentage - exact[r.metric_order]) <= 1.0


def test_lag_percentiles_and_region_distincts(tables):
    lags = tables.flows.select(F.to_date("bucket_ts").alias("day"),
                               ((F.unix_micros("ingest_ts") - F.unix_micros("bucket_ts")) / 1e6 - 900).alias("lag")) \
        .toPandas()
    got = {r.day: r for r in A.approx_ingest_lag_percentiles(tables.flows).collect()}
    for day, group in lags.groupby("day"):
        values = np.sort(group["lag"].to_numpy())
        n = len(values)
        assert got[day].rows == n
        for q, v in ((0.5, got[day].p50_lag), (0.99, got[day].p99_lag)):
            positions = np.nonzero(np.isclose(values, v))[0] + 1
            assert len(positions) and min(abs(positions - math.ceil(q * n))) <= max(1, 0.01 * n)
    window = tables.flows.filter(F.col("bucket_ts").between(F.timestamp_seconds(F.lit(1772409600)),
                                                            F.timestamp_seconds(F.lit(1773014400))))
    exact = {r.region_id: r.n for r in window.filter("region_id IS NOT NULL").groupBy("region_id")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.region_id: r.distinct_customers for r in A.approx_distinct_customers_by_region(tables.flows).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
