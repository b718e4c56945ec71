"""Jobs on a few made-up rows with results worked out by hand: NULLs, ties, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens import jobs, schemas

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
QUARTER = dt.timedelta(minutes=15)
DAY = dt.timedelta(days=1)
# (bucket time, customer, flows, error, drop reason)
FLOWS = [(MONDAY, 1, 10, True, "cfg"), (MONDAY, 1, 10, True, "cfg"), (MONDAY + QUARTER, 2, 20, None, None),
         (MONDAY + QUARTER, 3, 20, False, ""), (MONDAY + 2 * DAY, 2, 5, True, " CFG"), (MONDAY + 3 * DAY, 4, 0, True, "new")]
ACCOUNTS = [(1, "Acme", MONDAY), (1, "Acme", MONDAY), (1, "Beta", None), (2, "", MONDAY), (2, None, MONDAY)]
DROP_REASONS = [("cfg", "B"), ("cfg", "A"), ("cfg", None)]

WORKED = {
    "top_customers_per_day": [
        ("2026-03-02", 1, 1, 20, 20), ("2026-03-02", 2, 2, 20, 0), ("2026-03-02", 3, 3, 20, 0), ("2026-03-04", 1, 2, 5, 5),
        ("2026-03-05", 1, 4, 0, 0)],
    # Nobody leaves on the 3rd, a day without rows.
    "top_customer_churn": [("2026-03-04", 2, "entered"), ("2026-03-05", 4, "entered"), ("2026-03-05", 2, "left")],
    "customer_activity_span": [
        (1, "2026-03-02 00:00:00", "2026-03-02 00:00:00", 1, 2, 20), (2, "2026-03-02 00:15:00", "2026-03-04 00:00:00", 2, 2, 25),
        (3, "2026-03-02 00:15:00", "2026-03-02 00:15:00", 1, 1, 20), (4, "2026-03-05 00:00:00", "2026-03-05 00:00:00", 1, 1, 0)],
    "failure_rate_by_bucket": [
        ("2026-03-02 00:00:00", 2, 20, 20, 100.0), ("2026-03-02 00:15:00", 2, 40, 0, 0.0),
        ("2026-03-04 00:00:00", 1, 5, 5, 100.0), ("2026-03-05 00:00:00", 1, 0, 0, 0.0)],
    "customers_without_account": [(3, 1, 20, 0), (4, 1, 0, 0)],
    "customer_display_names": [(1, "Acme", 2, False), (1, "Beta", 1, False), (2, "2", 2, True), (3, "3", 0, True),
                               (4, "4", 0, True)],
    "accounts_current": [(1, "Acme", "2026-03-02 00:00:00", 3), (2, "", "2026-03-02 00:00:00", 2)],
    "failed_flows_by_drop_reason": [
        ("cfg", 2, 20, 20, 3, ["A", "B"]), (None, 1, 20, 0, 0, []), ("", 1, 20, 0, 0, []), (" CFG", 1, 5, 5, 0, []),
        ("new", 1, 0, 0, 0, [])],
    "unlisted_drop_reasons": [(" CFG", 1, 5, True), ("new", 1, 0, False)],
    # Each account row of a customer counts its flows again.
    "top_customers_by_failed_flows": [
        (1, 1, "Acme", 40, 40, 100.0, "Acme : 40/40 : 100%"), (2, 1, "Beta", 20, 20, 100.0, "Beta : 20/20 : 100%"),
        (3, 2, "2", 10, 50, 20.0, "2 : 10/50 : 20%"), (4, 3, "3", 0, 20, 0.0, "3 : 0/20 : 0%"),
        (5, 4, "4", 0, 0, 0.0, "4 : 0/0 : 0%")],
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="flowlens-worked-")
    flows = [(*row, None, None, row[0] + DAY) for row in FLOWS]
    for name, rows, schema in (("flows", flows, schemas.FLOWS), ("accounts", ACCOUNTS, schemas.ACCOUNTS),
                               ("drop_reasons", DROP_REASONS, schemas.DROP_REASONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", WORKED)
def test_worked_result(spark, folder, name):
    got = getattr(jobs, name)(spark, folder)
    as_text = [F.col(c).cast("string") if t in ("date", "timestamp") else F.col(c) for c, t in got.dtypes]
    assert sorted(map(repr, map(tuple, got.select(as_text).collect()))) == sorted(map(repr, WORKED[name]))
