"""Streaming jobs against their batch results, including a restart from the checkpoint mid-way."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import time as T
from flowlens.functions.columns import is_true, rate
from flowlens.operators.breakdown import metrics_long
from flowlens.operators.scope import cause_scope, metric_sums
from flowlens.plans import incremental
from flowlens.plans import ingest as I
from flowlens.plans import timeseries as TS
from flowlens.plans.incremental import apply_day, daily_rollup_upsert
from flowlens.sources import load_tables
from flowlens.streaming import jobs as S
from tests.compare import spark_rows
from tests.conftest import data_dir


def _same(a, b):
    return Counter(spark_rows(a.select(*b.columns))) == Counter(spark_rows(b))


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def arrivals(small):
    """The sf0.001 flow table cut into two files in arrival order, the second not yet landed."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "flows.parquet"))
    table = table.sort_by("ingest_ts")
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="flowlens-arrivals-")
    pending = tempfile.mkdtemp(prefix="flowlens-pending-")
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(pending, "part-1.parquet"))
    return folder, pending


def _run_twice(spark, arrivals, job):
    """Run ``job`` on the first file, land the second file, run again from the same checkpoint."""
    folder, pending = arrivals
    run_folder = tempfile.mkdtemp(prefix="flowlens-stream-in-")
    os.link(os.path.join(folder, "part-0.parquet"), os.path.join(run_folder, "part-0.parquet"))
    out = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    job(S.flow_stream(spark, run_folder, 1), out)
    os.link(os.path.join(pending, "part-1.parquet"), os.path.join(run_folder, "part-1.parquet"))
    return job(S.flow_stream(spark, run_folder, 1), out)


def test_customer_totals_survive_restart(spark, small, arrivals):
    got = _run_twice(spark, arrivals, S.customer_totals)
    want = small.flows.groupBy("customer_id").agg(
        F.sum("flows").alias("total_flows"),
        F.coalesce(F.sum(F.when(is_true("error"), F.col("flows"))), F.lit(0)).alias("failed_flows"))
    assert _same(got, want)


def test_breakdown_survives_restart(spark, small, arrivals):
    got = _run_twice(spark, arrivals, lambda st, out: S.failure_breakdown(st, small.drop_reasons, small.regions, out))
    want = metrics_long(cause_scope(small.flows, small.drop_reasons, small.regions).agg(*metric_sums()), [])
    assert _same(got, want)


def test_bucket_rates_survive_restart(spark, small, arrivals):
    got = _run_twice(spark, arrivals, S.bucket_failure_rates)
    b = T.bucket_start(F.col("bucket_ts"))
    rows = small.flows.select(b.alias("bucket"), "flows", "error",
                              (F.unix_micros("ingest_ts") <= F.unix_micros(b) + F.lit(8100 * 10 ** 6)).alias("c"))
    want = rows.groupBy("bucket").agg(
        F.coalesce(F.sum(F.when(F.col("c"), F.col("flows"))), F.lit(0)).alias("total_flows"),
        F.coalesce(F.sum(F.when(F.col("c") & is_true("error"), F.col("flows"))), F.lit(0)).alias("failed_flows"),
        F.count(F.when(F.col("c"), 1)).alias("n"), F.count(F.when(~F.col("c"), 1)).alias("dropped_rows"))
    want = want.filter("n > 0").select("bucket", "total_flows", "failed_flows",
                                       rate("failed_flows", "total_flows").alias("percentage"), "dropped_rows")
    assert _same(got, want)


def _dedup_reference(flows):
    cols = ["bucket_ts", "customer_id", "flows", "error", "drop_reason", "modules", "region_id"]
    w = Window.partitionBy(*cols).orderBy("ingest_ts")
    prev = flows.withColumn("prev", F.lag("ingest_ts").over(w))
    return prev.filter(F.col("prev").isNull()
                       | (F.unix_micros("ingest_ts") - F.unix_micros("prev") > 72 * 3600 * 10 ** 6)).drop("prev")


def test_dedup_survives_restart(spark, small, arrivals):
    got = _run_twice(spark, arrivals, S.flows_dedup)
    assert _same(got, _dedup_reference(small.flows))


def test_spike_alerts_complete_after_restart(spark, small, arrivals):
    got = _run_twice(spark, arrivals, S.spike_alerts)
    b = T.bucket_start(F.col("bucket_ts"))
    rows = small.flows.filter(F.unix_micros("ingest_ts") <= F.unix_micros(b) + F.lit(8100 * 10 ** 6)).select(
            "customer_id", b.alias("bucket"), "flows", "error")
    sums = rows.groupBy("customer_id", "bucket").agg(
        F.sum("flows").alias("total_flows"),
        F.coalesce(F.sum(F.when(is_true("error"), F.col("flows"))), F.lit(0)).alias("failed_flows"))
    sums = sums.withColumn("percentage", rate("failed_flows", "total_flows"))
    want = sums.filter("total_flows >= 500 AND percentage >= 50")
    assert _same(got, want)
    assert got.groupBy("customer_id", "bucket").count().filter("count > 1").count() == 0


def test_export_ingest_stream_equals_batch(spark, small):
    out = tempfile.mkdtemp(prefix="flowlens-export-out-")
    path = S.single_file_glob(os.path.join(data_dir("sf0.001"), "flow_exports.parquet"))
    got = S.export_ingest(S.export_stream(spark, path), out)
    again = S.export_ingest(S.export_stream(spark, path), out)
    want = I.flow_export_ingest(small.flow_exports)
    assert _same(got, want) and _same(again, want)


def test_daily_rollup_follows_arrivals_also_within_a_day(spark, small):
    out = tempfile.mkdtemp(prefix="flowlens-rollup-")
    middle = small.flows.agg(F.timestamp_seconds(F.median(F.unix_seconds("ingest_ts")))).first()[0]
    for flows in (small.flows.limit(0), small.flows.filter(F.col("ingest_ts") <= F.lit(middle)), small.flows, small.flows):
        assert _same(daily_rollup_upsert(flows, out), TS.daily_customer_rollup(flows))


def test_daily_rollup_notices_replaced_rows_and_resumes(spark, monkeypatch):
    """Made-up rows: a day's row is replaced by one of another bucket day, and a run stops on its second day."""
    day, out = 24 * HOUR, tempfile.mkdtemp(prefix="flowlens-rollup-")
    rows = [(T0, 1, 10, True, None, None, None, T0), (T0, 1, 5, False, None, None, None, T0 + day),
            (T0 + day, 2, 7, None, "a", None, None, T0 + day), (T0, 3, 1, None, None, None, None, None)]
    applied = []
    monkeypatch.setattr(incremental, "apply_day", lambda flows, d, *a: (applied.append(str(d)), apply_day(flows, d, *a)))

    def check(rows):
        flows = spark.createDataFrame(rows, schemas.FLOWS)
        assert _same(daily_rollup_upsert(flows, out), TS.daily_customer_rollup(flows))

    check(rows)
    check([*rows[:2], (T0 + day, 2, 8, None, "a", None, None, T0 + day), rows[3]])
    assert applied == ["1970-01-01", "2026-03-02", "2026-03-03", "2026-03-03"]

    def stop(flows, d, *a):
        if str(d) == "2026-03-03":
            raise RuntimeError("stopped")
        applied.append(str(d))
        apply_day(flows, d, *a)

    del applied[:]
    changed = [(*r[:2], r[2] + 1, *r[3:]) for r in rows]
    with monkeypatch.context() as m:
        m.setattr(incremental, "apply_day", stop)
        with pytest.raises(RuntimeError):
            daily_rollup_upsert(spark.createDataFrame(changed, schemas.FLOWS), out)
    check(changed)
    assert applied == ["1970-01-01", "2026-03-02", "2026-03-03"]


def test_streaming_report_equals_batch_report_over_all_rows(spark, small, arrivals):
    from flowlens.plans import report as R

    got = _run_twice(spark, arrivals,
                     lambda st, out: S.duty_report(st, small.accounts, small.drop_reasons, small.regions, out))
    span = small.flows.agg(F.unix_seconds(F.min("bucket_ts")), F.unix_seconds(F.max("bucket_ts"))).first()
    want = R.ops_duty_report(small.flows, small.accounts, small.drop_reasons, small.regions, str(span[0]),
                             str(span[1]))
    assert got.first().report == want.first().report


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
TICK = dt.timedelta(microseconds=1)


def _files_of(*files):
    """A folder with one Parquet file per list of made-up flow rows, in arrival order."""
    moment = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("bucket_ts", moment), ("customer_id", pa.int64()), ("flows", pa.int64()), ("error", pa.bool_()),
                        ("drop_reason", pa.string()), ("modules", pa.string()), ("region_id", pa.string()),
                        ("ingest_ts", moment)])
    folder = tempfile.mkdtemp(prefix="flowlens-made-up-")
    for n, rows in enumerate(files):
        path = os.path.join(folder, f"part-{n}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return folder


def _utc(moment):
    return moment.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("cut", [0, 1, 2, 4, 5])
def test_dedup_edges_on_made_up_rows(spark, cut):
    # Made-up deliveries exercising the 72-hour horizon, chains, identical twins and NULL values.
    a = (T0, 1, 5, True, "", "tls", "1")
    b = (T0, 2, 7, False, "cfg", "proxy", "2")
    c = (T0, 3, 9, None, None, None, None)
    rows = [(*a, T0), (*b, T0 + HOUR), (*b, T0 + HOUR), (*c, T0 + 2 * HOUR), (*c, T0 + 3 * HOUR), (*a, T0 + 72 * HOUR),
            (*a, T0 + 144 * HOUR + TICK)]
    folder = _files_of(rows[:cut], rows[cut:])
    kept = S.flows_dedup(S.flow_stream(spark, folder, 1), tempfile.mkdtemp(prefix="flowlens-dedup-out-")).collect()
    got = sorted((r.customer_id, _utc(r.ingest_ts)) for r in kept)
    assert got == [(1, T0), (1, T0 + 144 * HOUR + TICK), (2, T0 + HOUR), (3, T0 + 2 * HOUR)]


def test_buckets_close_once_and_count_rows_of_equal_arrival_in_the_next_batch(spark):
    # Made-up rows: the second file begins with the arrival time that ended the first, the last moment that counts.
    end = T0 + dt.timedelta(hours=2, minutes=15)

    def row(flows, error, arrival, bucket=T0):
        return (bucket, 1, flows, error, None, None, None, arrival)

    folder = _files_of([row(400, True, T0 + HOUR), row(200, True, end)], [row(100, False, end)],
                       [row(50, True, end + TICK), row(900, True, end + TICK, T0 + 2 * HOUR)], [row(60, True, end + HOUR)])
    out = tempfile.mkdtemp(prefix="flowlens-buckets-")
    rates = S.bucket_failure_rates(S.flow_stream(spark, folder, 1), out).orderBy("bucket").collect()
    assert [(r.total_flows, r.failed_flows, r.dropped_rows) for r in rates] == [(700, 600, 2), (900, 900, 0)]
    totals = spark.read.parquet(f"{out}/closed").filter("counted_rows > 0").collect()
    assert [(r.batch_id, r.total_flows) for r in totals] == [(2, 700)]
    alerts = S.spike_alerts(S.flow_stream(spark, folder, 1), tempfile.mkdtemp(prefix="flowlens-alerts-"))
    assert [r.total_flows for r in alerts.orderBy("bucket").collect()] == [700, 900]


def test_export_stream_without_a_valid_line(spark):
    folder = tempfile.mkdtemp(prefix="flowlens-bad-lines-")
    spark.createDataFrame([(1, 1, "bad")], "export_id long, line_no int, line string").write.parquet(f"{folder}/t")
    assert S.export_ingest(S.export_stream(spark, f"{folder}/t"), f"{folder}/out").count() == 0
