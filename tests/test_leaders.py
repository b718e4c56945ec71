"""The busiest customers of many windows, found without summing every customer in every window."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from flowlens import schemas
from flowlens.operators import leaders as L
from flowlens.plans import changes as Ch
from flowlens.plans import report as R

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
START = int(MONDAY.timestamp())
HOUR = dt.timedelta(hours=1)


def flows(spark, rows):
    """Rows of (bucket time, customer, flows, arrival time), made up for the test."""
    return spark.createDataFrame([(t, c, n, False, None, None, None, a) for t, c, n, a in rows], schemas.FLOWS)


def test_leaders_of_overlapping_windows(spark, monkeypatch):
    """Ties, customers without flows, repeated accounts and customers that span batches, against sums in plain Python."""
    dice = random.Random(1)
    rows = [(MONDAY + dt.timedelta(minutes=dice.randrange(600)), c, dice.randrange(3), MONDAY) for c in range(40) for _ in range(dice.choice([1, 30]))]
    accounts = spark.createDataFrame([(c, "twice", None) for c in range(0, 40, 7)] * 2, schemas.ACCOUNTS)
    windows = [(i, START + 60 * dice.randrange(600), START + 60 * dice.randrange(600)) for i in range(40)] + [(99, START, START)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(L, "CELLS", 200)
    try:
        found = L.window_leaders(flows(spark, rows), accounts, spark.createDataFrame(windows, "window_id long, start long, end long"), 3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = []
    for i, start, end in windows:
        sums = Counter()
        for t, c, n, _ in rows:
            if start <= t.timestamp() <= end:
                sums[c] += n * (1 if c % 7 else 2)
        wanted += [(i, c, n, k + 1) for k, (c, n) in enumerate(sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:3])]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_request_sums_hold_only_leaders(spark, monkeypatch):
    """Reports of requests sum only the customers that can be in them."""
    summed = []
    ranked = R.ranked_window_customers
    monkeypatch.setattr(R, "ranked_window_customers", lambda sums, *a, **k: summed.append(sums.count()) or ranked(sums, *a, **k))
    table = flows(spark, [(MONDAY, c, c, MONDAY) for c in range(50)])
    requests = spark.createDataFrame([(i, "a", str(START - i), str(START), None, MONDAY) for i in range(10)], schemas.DUTY_REQUESTS)
    accounts, reasons, regions = (spark.createDataFrame([], s) for s in (schemas.ACCOUNTS, schemas.DROP_REASONS, schemas.REGIONS))
    assert R.duty_requests_reports(requests, table, accounts, reasons, regions, n=2).filter("report like '%49 : 0/49%48 : 0/48%'").count() == 10
    assert R.request_top_customers(requests, table, accounts, n=2).count() == 20
    assert summed == [20, 20]


def test_revisions_where_todays_leaders_arrived_late(spark):
    """The leader at the time of the request is far behind all those whose flows arrived later."""
    rows = [(MONDAY, c, 100 + c, MONDAY + 2 * HOUR) for c in range(60)] + [(MONDAY, 70, 5, MONDAY), (MONDAY, 71, 4, MONDAY)]
    requests = spark.createDataFrame([(1, "a", str(START), str(START), None, MONDAY + HOUR), (2, "b", str(START), str(START), None, MONDAY + 3 * HOUR)],
                                     schemas.DUTY_REQUESTS)
    found = Ch.report_revisions(requests, flows(spark, rows), spark.createDataFrame([], schemas.ACCOUNTS), n=1).collect()
    assert sorted((r.request_id, r.customer_id, r.rank_then, r.rank_now, r.total_then, r.total_now) for r in found) == [
        (1, 59, None, 1, 0, 159), (1, 70, 1, None, 5, 5), (2, 59, 1, 1, 159, 159)]
