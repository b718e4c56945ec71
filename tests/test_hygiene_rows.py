"""Hygiene jobs on a handful of hand-made rows whose expected outcome is written out."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens import schemas
from flowlens.plans import hygiene as H
from flowlens.plans import timeseries as TS

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Made-up deliveries: (bucket_ts, customer_id, flows, error, drop_reason, modules, region_id, ingest_ts).
ROWS = [
    (t("2026-03-02 00:00:00"), 1, 10, True, "", "tls", "1", t("2026-03-02 00:20:00")),    # on time
    (t("2026-03-02 00:00:00"), 1, 10, True, "", "tls", "1", t("2026-03-02 00:20:00")),    # exact repeat
    (t("2026-03-02 00:00:00"), 1, 10, True, "", "tls", "1", t("2026-03-05 00:20:00")),    # replay, 3 days later
    (t("2026-03-02 00:07:00"), 2, 5, None, None, None, None, t("2026-03-02 00:30:00")),   # off the grid
    (t("2026-03-03 00:00:00"), 2, 0, False, "x", "dns", "07", t("2026-03-02 23:00:00")),  # ahead of arrival
    (t("1970-01-01 00:00:00"), 3, 7, True, "cfg", "proxy", "2", t("2026-03-02 01:00:00")),  # broken clock, stale
    (t("2026-03-02 00:15:00"), 3, 4, False, "cfg", "proxy", "2", t("2026-03-02 03:00:00")),  # late by 2h45m
]


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame(ROWS, schemas.FLOWS)


def test_quarantine_reasons(flows):
    got = [r.quarantine_reason for r in H.flows_quarantine(flows).collect()]
    assert got == [None, None, None, "off_grid", "ahead", "stale", None]


def test_duplicate_groups_and_dedup(flows):
    groups = H.flows_duplicate_groups(flows).collect()
    assert [(g.customer_id, g.copies, g.arrivals) for g in groups] == [(1, 3, 2)]
    assert groups[0].first_ingest_ts.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 0, 20)
    deduped = H.flows_deduplicated(flows)
    assert deduped.count() == 5
    assert H.flows_deduplicated(deduped).count() == 5


def test_late_arrivals(flows):
    days = {r.day: r for r in H.late_arrivals_by_day(flows).collect()}
    d = days[dt.date(2026, 3, 2)]
    assert (d.rows, d.late_rows, d.late_flows) == (5, 2, 14)
    assert d.max_lateness_seconds == 3 * 86400 + 5 * 60
    assert days[dt.date(2026, 3, 3)].max_lateness_seconds == -(3600 + 900)


def test_quality_profile_counts(spark, flows):
    reasons = spark.createDataFrame([("cfg", "Customer Configuration Not Complete")], schemas.DROP_REASONS)
    regions = spark.createDataFrame([(1, "r1", "AA", None, None), (2, "r2", "BB", None, None)], schemas.REGIONS)
    p = H.flows_quality_profile(flows, reasons, regions).first()
    assert (p.rows, p.null_error_rows, p.null_reason_rows, p.empty_reason_rows) == (7, 1, 1, 3)
    assert (p.unmatched_region_rows, p.unlisted_reason_rows, p.off_grid_rows, p.ahead_rows) == (1, 1, 1, 1)
    assert (p.late_rows, p.zero_flow_rows, p.repeat_rows) == (3, 1, 1)


def test_bucket_series_floors_off_grid_rows(flows):
    series = {(r.customer_id, r.bucket.replace(tzinfo=None)): r.total_flows
              for r in TS.customer_bucket_series(flows).collect()}
    assert series[(2, dt.datetime(2026, 3, 2, 0, 0))] == 5
    assert series[(3, dt.datetime(1970, 1, 1, 0, 0))] == 7
