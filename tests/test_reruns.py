"""Jobs and writers that run again after their input has changed, and header times in any session zone."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens import jobs, schemas
from flowlens.functions.time import local_text
from flowlens.plans.report import known_time_zones
from flowlens.session import job_dir
from flowlens.sources import replace_partitions, replace_table
from tests.conftest import data_dir

LINE = "2026-03-02 00:00:00\t7\t5\ttrue\tx\ttls\t1"


def test_a_growing_export_gets_its_new_lines(spark):
    folder = tempfile.mkdtemp(prefix="flowlens-exports-")

    def run(lines):
        rows = [(1, n, line) for n, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "export_id long, line_no int, line string").write.mode("overwrite").parquet(
            f"{folder}/flow_exports.parquet")
        return sorted(r.line_no for r in jobs.flow_export_ingest(spark, folder).select("line_no").collect())

    assert run([LINE, "bad"]) == [1]
    assert run([LINE, "bad", LINE, "worse", LINE]) == [1, 3, 5]
    assert run([LINE, "bad", LINE, "worse", LINE]) == [1, 3, 5]


def test_replaced_tables_keep_no_old_partition(spark):
    path = f"{job_dir(spark, 'test_replace_table')}/t"
    rows = spark.createDataFrame([(1, "valid"), (2, "quarantine")], "v long, kind string")
    replace_table(rows, path, ["kind"])
    assert [r.v for r in replace_table(rows.where("v = 1"), path, ["kind"]).collect()] == [1]
    assert replace_table(rows.limit(0), path, ["kind"]).count() == 0


def test_an_empty_table_can_be_stored_by_day(spark):
    path = f"{job_dir(spark, 'test_empty_days')}/t"
    rows = spark.createDataFrame([(dt.date(2026, 3, 2), 1)], "day date, v long")
    assert replace_partitions(rows.limit(0), path, ["day"]).count() == 0
    assert replace_partitions(rows, path, ["day"]).count() == 1


def test_local_text_does_not_depend_on_the_session_zone(spark):
    def text(epoch, zone):
        return spark.range(1).select(local_text(F.lit(epoch).cast("long"), F.lit(zone))).first()[0]

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert text(1793514600, "UTC") == "2026-11-01 06:30:00"
        assert text(1793514600, "ROC") == "2026-11-01 14:30:00"
        assert text(253402300799, "UTC") == "9999-12-31 23:59:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_known_zone_can_be_rendered(spark):
    zones = spark.createDataFrame([(z,) for z in known_time_zones()], "z string")
    assert zones.select(local_text(F.lit(0).cast("long"), F.col("z")).alias("t")).where("t is null").count() == 0


def test_bad_windows_fail_before_any_read(spark):
    for wrong in ({"start": "soon"}, {"end": "1.5"}, {"tz": "Mars/Base"}):
        with pytest.raises(ValueError):
            jobs.ops_duty_report(spark, "/no/such/folder", **wrong)


def test_the_report_of_a_chosen_window_is_saved(spark):
    folder = data_dir("sf0.001")
    chosen = jobs.ops_duty_report(spark, folder, "1772409600", "1772496000", "Europe/Warsaw").first().report
    assert chosen.startswith("From: 2026-03-02 01:00:00 To: 2026-03-03 01:00:00")
    assert jobs.ops_duty_report(spark, folder).first().report != chosen
    saved = f"{jobs.job_dir(spark, 'ops_duty_report', folder)}/1772409600-1772496000-Europe-Warsaw"
    assert spark.read.text(f"{saved}/report", wholetext=True).first()[0].rstrip("\n") == chosen.rstrip("\n")


def test_flow_files_keep_every_value(spark):
    folder = tempfile.mkdtemp(prefix="flowlens-files-")
    # Made-up texts that look like separators, escapes and NULL marks.
    texts = [None, "", "\\N", "\\", "\\t", "a\tb\nc\\", " x\r", "\r", '"q,"', "\\\\N", "é "]
    moment = dt.datetime(2026, 3, 2, 1, 2, 3, 45, tzinfo=dt.timezone.utc)
    rows = [(moment, i, None, None, t, t, t, None) for i, t in enumerate(texts)] * 2
    flows = spark.createDataFrame(rows, schemas.FLOWS)
    flows.write.parquet(f"{folder}/flows.parquet")
    got = jobs.flow_export_files(spark, folder)
    assert got.schema == flows.schema and sorted(map(repr, got.collect())) == sorted(map(repr, flows.collect()))
    flows.limit(0).write.mode("overwrite").parquet(f"{folder}/flows.parquet")
    assert jobs.flow_export_files(spark, folder).count() == 0
