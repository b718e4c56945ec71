"""Operators without a SQL statement, checked against brute force in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flowlens.functions.columns import percent_text
from flowlens.operators.ranking import running_share
from flowlens.plans import approx as A
from flowlens.plans import timeseries as TS


def test_percent_text_rounds_half_even_exactly(spark):
    cases = [(1, 800, "0.12"), (3, 800, "0.38"), (450, 1000, "45"), (1, 8, "12.5"), (203, 20000, "1.02"),
             (2675, 100000, "2.68"), (2665, 100000, "2.66"), (0, 0, "0"), (5, 0, "0"), (1, 3, "33.33"),
             (2, 3, "66.67"), (100, 100, "100"), (1, 1000000, "0")]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(percent_text("n", "d")).collect()]
    assert got == [t for _, _, t in cases]


def test_trimmed_baseline_matches_numpy(tables):
    series = TS.customer_bucket_series(tables.flows).filter("total_flows >= 100").toPandas()
    got = {r.customer_id: r for r in TS.trimmed_baseline_failure_rate(tables.flows).collect()}
    assert set(got) == set(series["customer_id"])
    for cid, group in series.groupby("customer_id"):
        values, rounds = group["percentage"].to_numpy(), 0
        while True:
            rounds += 1
            m, s = values.mean(), values.std()
            keep = values <= m + 3 * s
            if keep.all():
                break
            values = values[keep]
        r = got[cid]
        assert (r.kept_buckets, r.removed_buckets, r.rounds) == (len(values), len(group) - len(values), rounds)
        assert math.isclose(r.baseline, m, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.spread, s, rel_tol=1e-9, abs_tol=1e-9)


def test_running_share_matches_pandas(spark):
    # Made-up totals with many ties, spread over several range partitions.
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id long, total_flows long")
    out = running_share(df, "total_flows", [F.col("total_flows").desc(), F.col("customer_id").asc()], 7).toPandas()
    ref = pd.DataFrame(rows, columns=["customer_id", "total_flows"]).sort_values(
        ["total_flows", "customer_id"], ascending=[False, True]).reset_index(drop=True)
    grand = ref["total_flows"].sum()
    ref["position"] = np.arange(1, len(ref) + 1)
    ref["cumulative_share"] = ref["total_flows"].cumsum() / grand
    merged = ref.merge(out, on="customer_id", suffixes=("", "_got"))
    assert (merged["position"] == merged["position_got"]).all()
    assert np.allclose(merged["cumulative_share"], merged["cumulative_share_got"])
    assert math.isclose(out["cumulative_share"].max(), 1.0)


def test_distinct_estimates_within_bounds(tables):
    flows = tables.flows
    exact = {r.day: r.n for r in flows.groupBy(F.to_date("bucket_ts").alias("day"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.day: r.distinct_customers for r in A.approx_distinct_customers_by_day(flows).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percentiles_are_values_near_target_rank(tables):
    got = {r.customer_id: r for r in A.approx_bucket_flow_percentiles(tables.flows).collect()}
    per_bucket = TS.customer_bucket_series(tables.flows).select("customer_id", "total_flows").toPandas()
    for cid, group in list(per_bucket.groupby("customer_id"))[:200]:
        values = np.sort(group["total_flows"].to_numpy())
        n = len(values)
        assert got[cid].buckets == n
        for q, v in ((0.5, got[cid].p50), (0.95, got[cid].p95)):
            target = math.ceil(q * n)
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= max(1, 0.01 * n)


def test_heavy_hitters_exact_share(tables):
    totals = tables.flows.groupBy("customer_id").agg(F.sum("flows").alias("t")).toPandas()
    grand = totals["t"].sum()
    want = set(totals.loc[totals["t"] >= 0.01 * grand, "customer_id"])
    assert {r.customer_id for r in A.approx_heavy_hitter_customers(tables.flows).collect()} == want


def test_percent_text_exact_beyond_fast_range(spark):
    # Counts far above any real flow volume take the decimal path and still round exactly.
    big = 10 ** 17
    cases = [(big + 5 * 10 ** 12, 2 * big, "50"), (125 * 10 ** 15, 10 ** 18, "12.5"),
             (2675 * 10 ** 13, 10 ** 18, "2.68"), (1, 3 * 10 ** 16, "0")]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    assert [r[0] for r in df.select(percent_text("n", "d")).collect()] == [t for _, _, t in cases]
