"""Time-series jobs on hand-made rows whose expected outcome is written out."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens import schemas
from flowlens.plans import timeseries as TS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)  # a Monday


def row(at: dt.datetime, customer: int, flows: int, error):
    return (at, customer, flows, error, "", "proxy", "1", at + dt.timedelta(minutes=20))


@pytest.fixture(scope="module")
def flows(spark):
    # Made-up rows: customer 1 has hours 0, 1 and 30 (a gap longer than a day); weeks 1 and 3 (no week 2).
    h = dt.timedelta(hours=1)
    rows = [row(T0, 1, 100, True), row(T0 + h, 1, 100, False), row(T0 + 30 * h, 1, 50, True),
            row(T0 + 14 * 24 * h, 1, 10, False), row(T0 + dt.timedelta(minutes=7), 2, 5, None)]
    return spark.createDataFrame(rows, schemas.FLOWS)


def test_trailing_24h_counts_hours_without_rows_as_empty(flows):
    got = {(r.customer_id, r.hour.replace(tzinfo=None)): (r.failed_24h, r.total_24h)
           for r in TS.trailing_24h_failure_rates(flows).collect()}
    assert got[(1, dt.datetime(2026, 3, 2, 1))] == (100, 200)
    assert got[(1, dt.datetime(2026, 3, 3, 6))] == (50, 50)


def test_week_over_week_needs_the_calendar_week_before(flows):
    got = {r.week: r for r in TS.week_over_week_change(flows).collect() if r.customer_id == 1}
    assert got[dt.date(2026, 3, 2)].prev_percentage is None
    assert got[dt.date(2026, 3, 16)].prev_percentage is None and got[dt.date(2026, 3, 16)].delta is None


def test_missing_buckets_ignore_off_grid_rows(flows):
    start = int(T0.timestamp())
    got = {r.bucket_ts.replace(tzinfo=None) for r in TS.missing_buckets(flows, start, start + 3600).collect()}
    assert got == {dt.datetime(2026, 3, 2, 0, 15), dt.datetime(2026, 3, 2, 0, 30), dt.datetime(2026, 3, 2, 0, 45)}


def test_episodes_split_at_gaps(spark):
    # Made-up spikes: buckets 0, 15 and 45 minutes of a customer whose other buckets are healthy.
    rows = [row(T0 + dt.timedelta(minutes=m), 7, 1000, True) for m in (0, 15, 45)]
    rows += [row(T0 + dt.timedelta(days=1, minutes=15 * i), 7, 1000, False) for i in range(40)]
    got = sorted((r.episode_start.replace(tzinfo=None), r.buckets)
                 for r in TS.failure_episodes(spark.createDataFrame(rows, schemas.FLOWS)).collect())
    assert got == [(dt.datetime(2026, 3, 2, 0, 0), 2), (dt.datetime(2026, 3, 2, 0, 45), 1)]
