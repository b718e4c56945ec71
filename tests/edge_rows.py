"""A small hand-made data set covering bounds, NULLs, ties, overlaps and rounding.

All names, ids and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from flowlens import schemas

START = 1704067200  # 2024-01-01 00:00 UTC
END = 1704070800    # 2024-01-01 01:00 UTC

DROP_REASONS = [
    ("cfg", "Customer Configuration Not Complete"),
    ("known", "Platform Issues"),
    ("app", "client/application issues"),
    ("origin", "Upstream Origin Issues (DNS)"),
    ("policy", "Valid Policy Drops"),
    ("both", "Origin Issues; Valid Policy Drops"),
    ("misc", "Uncategorised"),
]
REGIONS = [(1, "r1", "AA", 1.0, 2.0), (2, "r2", "BB", None, None), (7, "r7", "CC", 3.0, 4.0)]
ACCOUNTS = [(1, "Acme"), (2, ""), (4, None), (5, 'The "Best" Co'), (6, "NA"), (7, "Idle")]

# (minute after START, customer_id, flows, error, drop_reason, modules, region_id)
FLOWS = [
    (0, 1, 500, False, "", "proxy", "1"),
    (15, 1, 200, True, "cfg", "proxy", "1"),
    (30, 1, 100, True, "", "proxy,TLS", "2"),
    (30, 1, 50, True, "", None, "2"),
    (45, 1, 50, False, "policy", "tls", "1"),
    (60, 1, 100, True, "known", "tls", "n/a"),
    (75, 1, 9000, True, "cfg", "proxy", "1"),
    (-15, 6, 9000, True, "cfg", "proxy", "1"),
    (15, 2, 799, False, "", "proxy", "07"),
    (15, 2, 1, True, "app", "proxy", "7"),
    (15, 3, 200, False, "", "proxy", "1"),
    (15, 3, 100, True, "both", "proxy", "1"),
    (30, 4, 100, True, "unlisted", "proxy", "1"),
    (30, 4, 100, True, None, "tls", None),
    (30, 4, 100, None, "origin", "proxy", "1"),
    (45, 5, 100, True, "origin", "proxy", "2"),
    (45, 6, 100, True, "policy", "proxy", "2"),
    (45, 7, 0, True, "misc", "proxy", "1"),
]


def ts(minute: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(START + minute * 60, tz=dt.timezone.utc)


def frames(spark, accounts=ACCOUNTS, regions=REGIONS, flows=FLOWS, drop_reasons=DROP_REASONS):
    """flows, accounts, drop_reasons and regions frames of the edge set."""
    flow_rows = [(ts(m), c, f, e, r, mo, rg, ts(m + 20)) for m, c, f, e, r, mo, rg in flows]
    account_rows = [(c, a, None) for c, a in accounts]
    return (spark.createDataFrame(flow_rows, schemas.FLOWS),
            spark.createDataFrame(account_rows, schemas.ACCOUNTS),
            spark.createDataFrame(drop_reasons, schemas.DROP_REASONS),
            spark.createDataFrame(regions, schemas.REGIONS))
