"""Incidents, revised reports, companies and drivers of change on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens import schemas
from flowlens.plans import changes as Ch
from flowlens.plans import customers as C
from flowlens.plans import incidents as In

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
QUARTER = dt.timedelta(minutes=15)


def flows(spark, rows):
    """Rows of (bucket time, customer, flows, error), with drop reason, region and arrival time if given."""
    full = [(*r[:4], *(r[4:5] or (None,)), None, *(r[5:6] or (None,)), *(r[6:7] or (r[0],))) for r in rows]
    return spark.createDataFrame(full, schemas.FLOWS)


def test_adjoining_and_separate_incidents(spark):
    """Eleven customers fail in quarters 0, 1 and 3; nine, too few for an incident, in quarter 5."""
    rows = [(MONDAY + q * QUARTER, c, 10, c < failing, "cfg") for q, failing in enumerate([11, 11, 0, 11, 0, 9, 0, 0, 0, 0]) for c in range(20)]
    rows += [(MONDAY + QUARTER, 30, 1, True, ""), (MONDAY + QUARTER + dt.timedelta(minutes=3), 1, 5, True, "cfg")]
    reasons = spark.createDataFrame([("cfg", "x customer configuration"), ("cfg", "copy")], schemas.DROP_REASONS.fieldNames()[:2])
    regions = spark.createDataFrame([], schemas.REGIONS)
    found = In.platform_incidents(flows(spark, rows), reasons, regions).orderBy("incident_start").collect()
    assert [(r.incident_start.astimezone(dt.timezone.utc) - MONDAY, r.incident_end.astimezone(dt.timezone.utc) - MONDAY, *r[2:6]) for r in found] == [
        (0 * QUARTER, QUARTER, 2, 12, 406, 226), (3 * QUARTER, 3 * QUARTER, 1, 11, 200, 110)]
    assert In.platform_incidents(flows(spark, rows[80:100]), reasons, regions).count() == 0


def test_late_rows_revise_a_report(spark):
    """At 01:00 customer 2 leads; a row of customer 1 that arrives a moment later changes the order."""
    hour = dt.timedelta(hours=1)
    start = int(MONDAY.timestamp())
    rows = [(MONDAY, 1, 10, True, None, None, MONDAY + hour), (MONDAY, 2, 20, False), (MONDAY + 2 * QUARTER, 1, 15, None, None, None, MONDAY + hour + dt.timedelta(microseconds=1)),
            (MONDAY + QUARTER, 3, 0, True, None, None, MONDAY + 9 * hour), (MONDAY + 3 * hour, 2, 99, True)]
    requests = [(1, "a", str(start), str(start + 3600), None, MONDAY + hour), (2, "b", str(start), str(start + 3600), None, None),
                (3, "c", "now", str(start), None, MONDAY), (4, "d", str(start + 7200), str(start + 7300), None, MONDAY)]
    accounts = spark.createDataFrame([(1, "Acme", None)], schemas.ACCOUNTS)
    found = Ch.report_revisions(spark.createDataFrame(requests, schemas.DUTY_REQUESTS), flows(spark, rows), accounts, n=2)
    assert sorted(map(tuple, found.collect())) == [
        (1, "a", 1, "Acme", 2, 1, 10, 10, 25, 10), (1, "a", 2, "2", 1, 2, 20, 0, 20, 0),
        (2, "b", 1, "Acme", None, 1, 0, 0, 25, 10), (2, "b", 2, "2", None, 2, 0, 0, 20, 0)]


def test_contributions_add_up(spark):
    day = dt.timedelta(days=1)
    windows = [(int((MONDAY + i * day).timestamp()), int((MONDAY + (i + 1) * day).timestamp())) for i in range(2)]
    rows = [(MONDAY, 1, 80, False, "a"), (MONDAY, 2, 20, True, "A"), (MONDAY + day, 1, 100, False, None), (MONDAY + 2 * day, 2, 100, True, "")]
    found = Ch.failure_change_drivers(flows(spark, rows), *windows).collect()
    # Overall, 20 of 200 flows failed at first and 100 of 200 afterwards.
    for dimension in Ch.DIMENSIONS:
        assert sum(r.contribution for r in found if r.dimension == dimension) == pytest.approx(40)
    own = {r.value: r for r in found if r.dimension == "customer_id"}
    assert tuple(own["1"])[2:6] == (180, 0, 100, 0) and own["1"].contribution == pytest.approx(100 * (-10 / 200 + 18 / 200))
    assert {r.value for r in found if r.dimension == "drop_reason"} == {"a", "A", None, ""}
    assert Ch.failure_change_drivers(flows(spark, rows), (0, 1), windows[1]).where("contribution is null").count() == 0


def test_companies_written_in_different_ways(spark):
    names = ["ＡＣＭＥ　Ltd", " acme\t\n ltd ", "Acme  LTD", "Acme Ltd.", "Café", "cafe", "N/A", None, "", " - ", "ﬁne", "FINE"]
    rows = [(MONDAY, i, 10, i % 2 == 0) for i in range(len(names) + 1)]
    accounts = [(i, n, MONDAY) for i, n in enumerate(names)] + [(0, "Old name", MONDAY - QUARTER), (0, names[0], MONDAY)]
    found = C.company_failure_totals(flows(spark, [*rows, rows[1]]), spark.createDataFrame(accounts, schemas.ACCOUNTS))
    assert sorted(map(tuple, found.collect())) == [
        (0, "acme ltd", 3, 40, 20, 50.0), (3, "acme ltd.", 1, 10, 0, 0.0), (4, "café", 1, 10, 10, 100.0), (5, "cafe", 1, 10, 0, 0.0),
        (6, None, 1, 10, 10, 100.0), (7, None, 1, 10, 0, 0.0), (8, None, 1, 10, 10, 100.0), (9, None, 1, 10, 0, 0.0),
        (10, "fine", 2, 20, 10, 50.0), (12, None, 1, 10, 10, 100.0)]
