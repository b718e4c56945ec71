"""The on-call report on the hand-made edge set: rankings, causes, exact text and payload."""

from __future__ import annotations

import json

import pytest

from flowlens.plans import breakdown as B
from flowlens.plans import customers as C
from flowlens.plans import report as R
from tests import edge_rows as E

M1, M2, M3, M4, M5, M6, M7 = ("Customer Configuration Issues", "Platform Issues - Known issues",
                              "Platform Issues - Unknown issues", "Platform Potential MITM Issues",
                              "Client/Application Issues", "Origin Issues", "Policy Issues")


@pytest.fixture(scope="module")
def edge(spark):
    return E.frames(spark)


def causes_of(df, rank):
    rows = sorted((r for r in df.collect() if r.customer_rank == rank), key=lambda r: r.metric_rank)
    return [(r.metric, r.value) for r in rows]


def test_top_customers_edge(edge):
    flows, accounts, _, _ = edge
    rows = C.top_customers(flows, accounts, E.START, E.END, n=7).orderBy("customer_rank").collect()
    assert [(r.customer_rank, r.customer_id, r.customer_stats) for r in rows] == [
        (1, 1, "Acme : 450/1000 : 45%"),
        (2, 2, "2 : 1/800 : 0.12%"),
        (3, 3, "3 : 100/300 : 33.33%"),
        (4, 4, "4 : 200/300 : 66.67%"),
        (5, 5, 'The "Best" Co : 100/100 : 100%'),
        (6, 6, "NA : 100/100 : 100%"),
        (7, 7, "Idle : 0/0 : 0%"),
    ]
    assert rows[6].percentage == 0.0


def test_top_customer_causes_edge(edge):
    flows, accounts, reasons, regions = edge
    df = B.top_customer_causes(flows, accounts, reasons, regions, E.START, E.END, n=7, k=3)
    assert causes_of(df, 1) == [(M1, "200:20%"), (M3, "150:15%"), (M2, "100:10%")]
    assert causes_of(df, 2) == [(M5, "1:0.12%"), (M1, "0:0%"), (M2, "0:0%")]
    assert causes_of(df, 3) == [(M6, "100:33.33%"), (M7, "100:33.33%"), (M1, "0:0%")]
    assert causes_of(df, 4) == [(M1, "0:0%"), (M2, "0:0%"), (M3, "0:0%")]
    assert causes_of(df, 7) == [(M1, "0:0%"), (M2, "0:0%"), (M3, "0:0%")]


def test_pooled_breakdown_edge(edge):
    flows, _, reasons, regions = edge
    rows = B.failure_breakdown(flows, reasons, regions, E.START, E.END).orderBy("metric_rank").collect()
    assert [(r.metric, r.value) for r in rows] == [
        (M1, "200:7.69%"), (M6, "200:7.69%"), (M7, "200:7.69%"), (M3, "150:5.77%"), (M2, "100:3.85%"),
        (M4, "100:3.85%"), (M5, "1:0.04%")]
    assert {r.total_flows for r in rows} == {2600}


GOLDEN = ("From: 2024-01-01 00:00:00 To: 2024-01-01 01:00:00\n\nTop Customer Drops(By highest flows): \n\n"
          "Acme : 450/1000 : 45% \n 2 : 1/800 : 0.12% \n\nAcme \n\n Customer Configuration Issues \n 200:20% \n\n "
          "Platform Issues - Unknown issues \n 150:15% \n\n Platform Issues - Known issues \n 100:10% \n\n2 \n\n "
          "Client/Application Issues \n 1:0.12% \n\n Customer Configuration Issues \n 0:0% \n\n "
          "Platform Issues - Known issues \n 0:0% \n\n")


def test_golden_report_and_payload(edge):
    flows, accounts, reasons, regions = edge
    row = R.ops_duty_report(flows, accounts, reasons, regions, str(E.START), str(E.END), n=2, k=3).collect()[0]
    assert row.report == GOLDEN
    assert json.loads(row.payload) == {"body": "    " + GOLDEN.rstrip("\n")}


def test_multi_window_plan_gives_same_report(spark, edge):
    flows, accounts, reasons, regions = edge
    windows = spark.createDataFrame([(5, E.START, E.END, "UTC"), (6, 0, 1, None)],
                                    "window_id long, start long, end long, tz string")
    rows = {r.window_id: r.report for r in R.window_reports(flows, accounts, reasons, regions, windows, n=2).collect()}
    assert rows[5] == GOLDEN
    assert rows[6] == "From: 1970-01-01 00:00:00 To: 1970-01-01 00:00:01" + R.HEADER_TAIL


def test_empty_window_gives_header_only(edge):
    flows, accounts, reasons, regions = edge
    row = R.ops_duty_report(flows, accounts, reasons, regions, "0", "1").collect()[0]
    assert row.report == "From: 1970-01-01 00:00:00 To: 1970-01-01 00:00:01" + R.HEADER_TAIL
    pooled = B.failure_breakdown(flows, reasons, regions, 0, 1).collect()
    assert len(pooled) == 7 and {r.value for r in pooled} == {"0:0%"}


def test_report_header_uses_zone(edge):
    flows, accounts, reasons, regions = edge
    row = R.ops_duty_report(flows, accounts, reasons, regions, str(E.START), str(E.END), tz="Asia/Kolkata").collect()[0]
    assert row.report.startswith("From: 2024-01-01 05:30:00 To: 2024-01-01 06:30:00\n\n")


def test_repeated_account_multiplies_sums(spark):
    flows, accounts, reasons, regions = E.frames(spark, accounts=E.ACCOUNTS + [(1, "Acme")])
    rows = C.top_customers(flows, accounts, E.START, E.END).collect()
    assert any(r.customer_stats == "Acme : 900/2000 : 45%" for r in rows)


def test_second_name_makes_second_group(spark):
    flows, accounts, reasons, regions = E.frames(spark, accounts=E.ACCOUNTS + [(1, "Acme EU")])
    rows = C.top_customers(flows, accounts, E.START, E.END).orderBy("customer_rank").collect()
    assert [(r.customer_id, r.name, r.total_flows) for r in rows[:2]] == [(1, "Acme", 1000), (1, "Acme EU", 1000)]
    causes = B.top_customer_causes(flows, accounts, reasons, regions, E.START, E.END)
    assert causes_of(causes, 1) == causes_of(causes, 2)


def test_repeated_region_multiplies_causes(spark):
    flows, accounts, reasons, regions = E.frames(spark, regions=E.REGIONS + [(2, "r2 again", "BB", None, None)])
    causes = B.top_customer_causes(flows, accounts, reasons, regions, E.START, E.END)
    assert causes_of(causes, 1) == [(M3, "300:26.09%"), (M1, "200:17.39%"), (M4, "200:17.39%")]
    flows, accounts, reasons, regions = E.frames(spark, regions=E.REGIONS + [(7, "r7 again", "CC", None, None)])
    causes = B.top_customer_causes(flows, accounts, reasons, regions, E.START, E.END)
    assert causes_of(causes, 2) == [(M5, "2:0.25%"), (M1, "0:0%"), (M2, "0:0%")]


@pytest.mark.parametrize("text", ["", "now", "1.7e9", "17729x", "12 34", None])
def test_bad_bounds_fail_before_planning(edge, text):
    flows, accounts, reasons, regions = edge
    with pytest.raises(ValueError):
        R.ops_duty_report(flows, accounts, reasons, regions, text, "1")


def test_bound_parsing_accepts_padding_and_sign():
    assert R.parse_bound(" 1773964800\n") == 1773964800
    assert R.parse_bound("+5") == 5
    assert R.parse_bound("-0") == 0


def test_request_validation(spark):
    import datetime as dt
    # Made-up requests with typical typing mistakes.
    rows = [(1, "T-1", " 100", "200\n", "UTC"), (2, "T-2", "now", "200", None), (3, "T-3", "100", "x", ""),
            (4, "T-4", "100", "200", "Mars/Base"), (5, "T-5", "1773529200000", "1", None),
            (6, "T-6", "-5", "10", None), (7, "T-7", "20", "10", "Europe/Warsaw")]
    requests = spark.createDataFrame([(*r, dt.datetime(2026, 3, 1)) for r in rows],
                                     "request_id long, ticket string, start_arg string, end_arg string, tz string, "
                                     "requested_at timestamp")
    out = {r.request_id: (r.status, r.error_reason) for r in
           R.validated_requests(requests, R.known_time_zones()).collect()}
    assert out == {1: ("ok", None), 2: ("invalid", "start_arg"), 3: ("invalid", "end_arg"), 4: ("invalid", "tz"),
                   5: ("invalid", "start_arg"), 6: ("invalid", "start_arg"), 7: ("ok", None)}
